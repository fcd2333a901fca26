"""Phrase mining against a plain count of every phrase; all texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from rentscope.llm import collocations


def plain_collocations(rows, least, top):
    out = []
    for lang in {lang or "und" for _, lang in rows}:
        counts, n = Counter(), 0
        for text, name in rows:
            if (name or "und") != lang:
                continue
            lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
            for piece in re.split("[.,;:!?\n-\r]", lower):
                words = re.findall("[^ \t]+", piece)
                n += len(words)
                counts.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
        kept = {p: a for p, a in counts.items() if a >= least and len(p) > 1}
        inside = {p[i:j] for p, a in kept.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1)
                  if j - i < len(p) and a >= counts[p[i:j]]}
        found = []
        for p, a in kept.items():
            if p not in inside:
                score, _, left, right = min((1000 * a * n // (counts[p[:k]] * counts[p[k:]]), k,
                                             counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, n, -score)
                for i, (score, a, p, left, right) in enumerate(sorted(found)[:top])]
    return sorted(out)


def made_up_texts():
    rng = random.Random(4)
    common = ["New York", "state of the art", "so on and so", "é à la", "x x x x x x x"]
    rows = [(None, "en"), ("", None), (" \t\n", "en"), ("...", "xx"), ("word " * 900, "en")]
    for i in range(300):
        parts = [rng.choice(common) if rng.random() < 0.3 else rng.choice("abcdefghij") * rng.randint(1, 2)
                 for _ in range(rng.randint(1, 40))]
        text = "".join(p + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\r\n"]) for p in parts)
        rows.append((text, rng.choice(["en", "en", "de", None, "und"])))
    return rows + rows[-40:]


@pytest.mark.parametrize(("least", "top"), [(5, 2000), (12, 25)])
def test_phrases_equal_a_plain_count(spark, least, top):
    rows = made_up_texts()
    df = spark.createDataFrame([(*r, 1, "s") for r in rows], "text string, lang string, n int, score string")
    got = collocations.collocations(df.repartition(7), least=least, top=top).collect()
    assert sorted(map(tuple, got)) == plain_collocations(rows, least, top)


def test_no_rows_without_words(spark):
    for rows in ([], [(None, None)]):
        df = spark.createDataFrame(rows, "text string, lang string")
        assert collocations.collocations(df).count() == 0
