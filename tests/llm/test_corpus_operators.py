"""The corpus operators on small made-up rows, against plain versions of what they compute.

All texts, credentials and benchmark items here are invented for the tests.
"""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from rentscope.llm import components, contamination, html_text, language, lines, packing, quality
from rentscope.llm import rules, secrets, simhash, windows

DOCS = "doc_id bigint, text string, score string, n_removed string, hash string"


def words(seed, n, letters="abcdefghij"):
    rng = random.Random(seed)
    return ["".join(rng.choice(letters) for _ in range(rng.randint(2, 6))) for _ in range(n)]


def corpus(spark, texts):
    """Rows with nulls, repeats and columns named like the operators' own."""
    return spark.createDataFrame([(i, t, "s", None, "h") for i, t in texts], DOCS)


PASSAGE = words(1, 30)
TEXTS = [(1, " ".join(words(2, 60) + PASSAGE)), (2, " ".join(PASSAGE + words(3, 20))), (3, None), (4, ""),
         (5, " \n\t "), (6, "one two"), (7, "one two"), (7, "one two"), (8, " ".join(words(4, 5000))),
         (9, "the " * 40), (10, "the " * 41), (11, " ".join(words(4, 4999) + ["zz"])), (12, "Ünï\tçode É")]


def test_near_duplicate_groups_equal_all_pairs(spark):
    texts = TEXTS + [(100 + i, " ".join(words(4, 5000)[: 5000 - i])) for i in range(40)]
    got = {(r[0], r[1], r[2]) for r in simhash.near_duplicate_groups(corpus(spark, texts)).collect()}
    prints = [(i, simhash.simhash(t, 4)) for i, t in texts]
    group = {p: min(i for i, q in prints if q == p) for _, p in prints}
    for _ in prints:
        for _, p in prints:
            group[p] = min(group[q] for _, q in prints if (p ^ q).bit_count() <= 4)
    assert got == {(i, f"{p:016x}", group[p]) for i, p in prints}
    assert simhash.simhash(None, 4) == simhash.simhash(" \n", 4) == 0
    assert simhash.near_duplicate_groups(corpus(spark, [])).count() == 0


def test_stages_keep_rows_with_null_and_repeated_ids(spark, scratch):
    a, b, c, d = (" ".join(words(seed, 80)) for seed in (21, 22, 23, 24))
    docs = corpus(spark, [(None, a), (None, b), (None, b), (1, b), (2, c), (2, c), (2, d), (3, d), (None, None)])
    got = simhash.drop_near_duplicates(spark, docs, scratch)
    assert got.columns == docs.columns
    assert sorted((str(r[0]), str(r[1])) for r in got.collect()) == sorted(
        [("None", a), ("1", b), ("2", c), ("2", d), ("None", "None")])
    spark.createDataFrame([(1, b), (2, d)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = contamination.drop_contaminated(spark, docs, scratch)
    assert got.columns == docs.columns
    assert sorted((str(r[0]), str(r[1])) for r in got.collect()) == sorted(
        [("None", a), ("2", c), ("2", c), ("None", "None")])


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    got = dict(components.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def without_repeated_windows(texts):
    first, want = {}, []
    split = [(i, (t or "").encode().split()) for i, t in texts]
    for i, w in split:
        for k in range(len(w) - 12):
            first[tuple(w[k:k + 13])] = min(i, first.get(tuple(w[k:k + 13]), i))
    for i, w in split:
        hit = {k + j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < i for j in range(13)}
        want.append((i, b" ".join(x for k, x in enumerate(w) if k not in hit).decode(), len(w), len(hit)))
    return sorted(want)


@pytest.mark.parametrize("texts", [TEXTS, []])
def test_repeated_windows_equal_brute_force(spark, texts):
    got = windows.remove_repeated_windows(corpus(spark, texts)).collect()
    assert sorted(map(tuple, got)) == without_repeated_windows(texts)


def test_a_common_word_pair_does_not_fill_one_group(spark, monkeypatch):
    def hashed(pair):
        return windows.Words(np.frombuffer(pair.encode(), np.uint8), np.array([0, len(pair)])).hashes(
            np.array([0]), np.array([1]))[0]

    pair = min((" ".join(words(i, 2)) for i in range(20000)), key=hashed)
    own = [[f"{pair} {' '.join(words(f'{i} {k}', 9))}" for k in range(60)] for i in range(100)]
    texts = [(i, " ".join(own[i] + own[i // 2][:5])) for i in range(100)]
    judge, limit = windows._repeated, 1 << 17

    def bounded(window):
        inner = judge(window)

        def run(group):
            assert sum(group.column("size").to_pylist()) < limit
            return inner(group)
        return run

    monkeypatch.setattr(windows, "_repeated", bounded)
    monkeypatch.setattr(windows, "BUCKET_BYTES", 1 << 13)
    monkeypatch.setattr(windows, "FULL_BYTES", 1 << 16, raising=False)
    got = windows.remove_repeated_windows(corpus(spark, texts)).collect()
    assert sorted(map(tuple, got)) == without_repeated_windows(texts)


def test_contamination_equals_brute_force(spark):
    items = [(1, " ".join(PASSAGE[5:25])), (2, "ONE, two!"), (3, None), (4, "..."), (10, " ".join(PASSAGE[:12])),
             (11, "the the the"), (None, "one two")]
    table = spark.createDataFrame(items, "item_id bigint, text string")
    pattern = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def cut(t):
        return pattern.findall((t or "").encode().lower())

    want = []
    for i, t in TEXTS:
        w, hit, found = cut(t), set(), set()
        for item, text in items:
            x = cut(text)
            n = min(10, len(x))
            for k in range(len(x) - n + 1) if n else ():
                for at in range(len(w) - n + 1):
                    if w[at:at + n] == x[k:k + n]:
                        hit |= set(range(at, at + n))
                        found |= {str(item)} - {"None"}
        want.append((i, len(w), len(hit), sorted(found)))
    got = contamination.find_benchmark_text(corpus(spark, TEXTS), table).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    none = contamination.find_benchmark_text(corpus(spark, TEXTS), table.limit(0))
    assert none.where("n_hit > 0").count() == 0


def test_repeated_passages_stay_once(spark):
    passage = "\n".join(" ".join(words(50 + i, 12)) for i in range(12))
    texts = [(1, f"first line\n{passage}\nlast line"), (2, f"{passage}\nother end"), (3, None), (4, ""),
             (5, "a single line"), (6, "a single line"), (2, f"{passage}\nother end")]
    got = lines.remove_repeated_chunks(corpus(spark, texts)).collect()
    by_id = {r["doc_id"]: r for r in got}
    assert len(got) == len(texts) and got[0]["score"] == "s"
    assert by_id[1]["text"] == texts[0][1] and by_id[1]["n_removed"] == 0
    assert by_id[2]["n_removed"] > 0 and by_id[2]["text"].endswith("other end")
    assert len(by_id[2]["text"]) < len(passage) / 2
    assert by_id[3]["text"] is None and by_id[4]["text"] == "" and by_id[6]["text"] == "a single line"
    assert "".join(c for _, _, c in lines.line_chunks("a\nb\nc")).replace("\n", "") == "abc"


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 6])
def test_short_passages_go_whole(spark, size):
    texts, want = [], {}
    for n in range(20):
        own = [" ".join(words(f"{n} {i}", 12)) for i in range(4)]
        passage = [" ".join(words(f"{n} p {i}", 51 if size == 1 else 9)) for i in range(size)]
        texts += [(n, "\n".join([own[0], *passage, own[1]])), (100 + n, "\n".join([own[2], *passage, "", own[3]]))]
        want |= {n: (texts[-2][1], 0), 100 + n: (f"{own[2]}\n{own[3]}", 1)}
    got = lines.remove_repeated_chunks(corpus(spark, texts)).collect()
    assert {r["doc_id"]: (r["text"], r["n_removed"]) for r in got} == want


def test_a_line_repeated_in_a_row_leaves_one_passage(spark):
    got = lines.remove_repeated_chunks(corpus(spark, [(1, "a\na\na\na\nb"), (2, "\n\nc\na\na\n\nd")]))
    assert {r["doc_id"]: r["text"] for r in got.collect()} == {1: "a\na\nb", 2: "\n\nc\nd"}


def test_short_texts_are_encoded_together_and_long_ones_apart():
    texts = ["ab", "", "cd", "e" * 9, "f", ""]
    assert list(packing.portions(texts, 4)) == [(0, ["ab", "", "cd"]), (3, ["e" * 9]), (4, ["f", ""])]
    assert list(packing.portions([], 4)) == []


def test_packing_is_gapless_and_ids_come_back(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = TEXTS + [(20, "Don't stop. <|endoftext|> J̌ ǰ x́ 12,3%%% Σς &&&")]
    rows = packing.pack_documents(corpus(spark, texts), path, length=64).collect()
    tokenizer, total = Tokenizer.from_file(path), 0
    plain = [tokenizer.encode(t or "", add_special_tokens=False).ids for _, t in texts]
    with open(path, encoding="utf-8") as f:
        fast = packing.WordTokens(f.read()).encode([t or "" for _, t in texts])
    assert [list(memoryview(x).cast("I")) for x in fast] == plain
    placed = {}
    for r in rows:
        placed.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        total += r["length"]
    assert total == sum(len(p) + 1 for p in plain)
    for parts in placed.values():
        ends = [0, *[a + n for a, n in sorted(parts)]]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64
    assert packing.pack_documents(corpus(spark, []), path).count() == 0


def test_plan_stays_near_the_bound():
    rng = random.Random(0)
    counts = {}
    for _ in range(20000):
        n = min(2048, int(rng.lognormvariate(6.3, 1)) + 1)
        counts[n] = counts.get(n, 0) + 1
    plan = packing.plan_sequences(counts, 2048)
    ends = {}
    for (n, start, each, first, _), after in zip(plan, [*plan[1:], [0] * 5], strict=True):
        stop = after[1] if after[0] == n else counts[n]
        ends[first] = max(ends.get(first, 0), first + -(-(stop - start) // each))
    assert max(ends.values()) <= 1.01 * sum(n * c for n, c in counts.items()) / 2048 + 1


def test_ids_of_odd_words_equal_the_tokenizer():
    path, rng = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), random.Random(6)
    texts = ["TÜRKİ. İ, İİ! aİ;b", *("".join(rng.choices("aZİßéÉĲŉǅΣ1.,;:!?*$ ", k=rng.randint(1, 12)))
                                     for _ in range(4000))]
    with open(path) as f:
        got = packing.WordTokens(f.read()).encode(texts)
    want = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == want


def test_secrets_equal_a_plain_scan_and_random_strings_are_added(spark):
    rng = random.Random(5)
    key = "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(40))
    texts = [(i, f"é api_key = '{''.join(rng.choice(key) for _ in range(30))}' and "
                 f"the_{'_'.join(words(i, 4, 'aeiounrst'))} secret=token: \"abcdefgh\"") for i in range(60)]
    texts += [(90, f"x {key} y"), (91, None), (92, ""), (93, "AKIA" + "Q" * 16 + " " + "0a" * 12 + " AKIAX")]
    got = {r[0]: r for r in secrets.scan_for_secrets(corpus(spark, texts)).collect()}
    assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                        r"""([A-Za-z0-9+/_.=-]+)""")
    for i, t in texts:
        want = [(m.start(), m.end()) for m in assign.finditer(t or "") if len(m[1]) >= 6]
        assert [(s["start"], s["end"]) for s in got[i]["base"] if s["kind"] == "assign"] == want
    assert [s["kind"] for s in got[93]["base"]] == ["access", "hex"]
    assert [(s["kind"], s["start"], s["end"]) for s in got[90]["spans"]] == [("random", 2, 42)]
    assert not any(s["kind"] == "random" for i in range(60) for s in got[i]["spans"])


@pytest.mark.parametrize("share", [0.01, 0.33])
def test_random_strings_are_found_however_many_there_are(spark, share):
    rng = random.Random(8)
    names = words(9, 80, "aeiounrstldmc")
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys, texts = set(), []
    for i in range(1500):                   # the keys are made up for the test
        value = rng.choice("_-/").join(rng.choices(names, k=6))
        if i % 100 < 100 * share:
            value = "".join(rng.choices(letters, k=rng.choice([20, 32, 40])))
            keys.add(value)
        texts.append((i, " ".join([*rng.choices(names, k=12), value, rng.choice(names)])))
    found = {s["value"] for r in secrets.scan_for_secrets(corpus(spark, texts)).collect()
             for s in r["spans"] if s["kind"] == "random"}
    assert len(found & keys) >= 0.9 * len(keys) and len(found - keys) <= 15
    assert secrets.scan_for_secrets(corpus(spark, [])).count() == 0


def test_line_rules_keep_prose_and_reject_clutter(spark):
    prose = "\n".join(" ".join(words(i, 20)) + "." for i in range(5))
    menu = "\n".join(" | ".join(words(i, 20)) for i in range(5))
    got = {r["doc_id"]: r for r in rules.apply_line_rules(corpus(spark, [
        (1, prose), (2, menu), (3, None), (4, "too short"), (5, "same old words " * 30),
        (6, prose + "\nAll rights reserved.\n" + prose.split("\n")[0])])).collect()}
    assert [got[i]["kept"] for i in range(1, 7)] == [True, False, False, False, False, True]
    assert got[5]["base_failed"] and not got[2]["base_failed"] and got[6]["n_dup_lines"] == 1
    assert "rights" not in got[6]["clean_text"] and got[2]["n_symbols"] == 95
    assert rules.repeated_words(b"a b c x a b c".split()) == 6 and rules.repeated_words([b"a"] * 4) == 4


def test_language_model_tells_alphabets_apart(spark):
    rows = [(i, " ".join(words(i, 60, "aeioul" if i % 2 else "bdkprst")), "xx" if i % 2 else "yy")
            for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.train_language_model(table.where("doc_id < 150"))
    odd = spark.createDataFrame([(300, None, "xx"), (301, "", None), (302, "12 34!", "yy")], table.schema)
    got = {r["doc_id"]: r for r in language.identify_language(table.where("doc_id >= 150").union(odd), model)
           .collect()}
    assert all(got[i]["lang_pred"] == rows[i][2] and 0.5 < got[i]["score"] <= 1 for i in range(150, 200))
    assert [(got[i]["lang_pred"], got[i]["score"]) for i in (300, 301, 302)] == [("und", 0.0)] * 3
    assert language.train_language_model(table.limit(0)) is None


def test_quality_model_finds_clutter_anywhere(spark):
    rows = [(i, " ".join(words(i, 200) + ([w + "!!" for w in words(i, 60)] if i % 2 else []) + words(-i, 40)),
             1 - i % 2) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = quality.train_quality_model(table.where("doc_id < 240"))
    got = quality.score_quality(table.where("doc_id >= 240"), model).collect()
    assert sum(r["predicted"] == r["quality"] for r in got) >= 57
    odd = corpus(spark, [(1, None), (2, ""), (3, rows[0][1])])
    assert [r["score"] for r in quality.score_quality(odd, model).orderBy("doc_id").collect()][:2] == [0, 0]
    assert [tuple(r) for r in quality.keep_good(odd, model).collect()] == [(3, rows[0][1], "s", None, "h")]


def test_main_text_without_what_stands_around_it(spark):
    body = [" ".join(words(i, 25)) for i in range(4)]
    page = (f"<html><head><title>t</title><script>var a='<p>no</p>'</script></head><body><nav><ul><li><a>Home</a>"
            f"</li></ul></nav><article><h1>{body[0]}</h1><p>{body[1]}<br>A&amp;<b>B</b>c<p>{body[2]}"
            f"<!-- <p>x</p> --><p>{body[3]}</p></article><footer>end</footer></body></html>")
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, page)], "page_id bigint, html string")
    got = {r["page_id"]: r for r in html_text.extract_main_text(
        pages, html_text.train_block_reader(pages)).collect()}
    want = f"{body[0]} {body[1]} A&Bc {body[2]} {body[3]}"
    assert [got[i]["text"] for i in (1, 2, 3, 4)] == [want, "", "", want]
    assert got[1]["n_chars"] == len(want)


def test_digest_of_no_items_is_that_of_an_empty_string(spark, data_root):
    got = contamination.document_contamination(spark, os.path.join(data_root, "odd"))
    clean = got.where("n_items = 0").select("items_sha256").distinct().collect()
    assert [r[0] for r in clean] == [hashlib.sha256(b"").hexdigest()]


def test_broken_and_huge_pages_are_read_once(spark):
    pages = ["<a" * 500_000, "x<y " * 250_000, "<a '\"" * 200_000, "<div>" * 100_000 + "</b>" * 100_000]
    assert [len(html_text.page_blocks(p)) for p in pages] == [1, 1, 1, 0]
    rows = [(0, "<p>word here" * 100_000), *((i, "<p>a b<p>c") for i in range(1, 200))]
    got = html_text.extract_main_text(spark.createDataFrame(rows, "page_id bigint, html string"),
                                      html_text.BlockReader()).select("page_id", "n_chars").collect()
    assert len(got) == 200 and len({r[1] for r in got if r[0]}) == 1
