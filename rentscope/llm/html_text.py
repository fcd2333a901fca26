"""Main text of web pages: a recurrent network labels every block in the light of the whole page."""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.llm.common import adam, labelled_sample, read_table, with_columns_by_batch

BUCKETS, WIDTH, HIDDEN = 1024, 16, 12
SAMPLE_PAGES = 300          # pages whose words fill the made-up pages that the model learns from
TRAINING_PAGES = 1200
SIDE_BY_SIDE = 128          # pages read together, fewer where they are long:
CELLS = 1 << 18             # blocks that they may have, the longest one's number counted for each
DEEPEST = 512               # elements nest no deeper, as in browsers
# No part gives back what it took and none but quoted text runs past a "<", so that a page full of
# unclosed tags is read once.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/<>]*+)((?:[^<>\"']|\"[^\"]*+\"|'[^']*+')*+)>"
                   r"|<[!?][^<>]*+>", re.S)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
UNSEEN = {"script", "style", "noscript", "template", "svg", "title", "textarea", "iframe"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr"}
CLOSED_BY_NEXT = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}


def page_blocks(page: str) -> list[tuple[tuple[str, ...], str]]:
    """The visible blocks of a page in order: (names on the way to it, text).

    A block is what stands between two tags that begin or end a paragraph, item, cell or box; tags
    within a line don't part words, ``br`` does. Names are tags and the words in class, id and role.
    Unclosed tags end with what they are in. The text of scripts and styles is no block.
    """
    stack: list[tuple[str, tuple[str, ...]]] = []
    blocks, pieces, at = [], [], 0

    def flush() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            blocks.append((tuple(x for n, names in stack if n not in INLINE for x in names), text))

    while True:
        tag = TOKEN.search(page, at)
        pieces.append(page[at:tag.start() if tag else len(page)])
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name == "br":
            pieces.append(" ")
        if name not in INLINE and name != "br":
            flush()
        if tag[1]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == name:
                    del stack[i:]
                    break
        elif name in UNSEEN:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID:
            if stack and (len(stack) == DEEPEST or name in CLOSED_BY_NEXT and stack[-1][0] == name):
                stack.pop()
            own = " ".join("".join(x) for x in NAMES.findall(tag[3])) if tag[3] else ""
            stack.append((name, (name, *re.findall(r"[a-z]+", own.lower()))))
    flush()
    return blocks


class BlockReader:
    """A bidirectional LSTM over the blocks of a page; each block is main text or not.

    A block is read as the mean vector of the names on its path plus that of its hashed words.
    """

    def __init__(self, seed: int = 11):
        rng = np.random.default_rng(seed)

        def init(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)

        self.p = {"names": init(BUCKETS, WIDTH), "words": init(BUCKETS, WIDTH) * np.float32(0.1),
                  "out": init(2 * HIDDEN + WIDTH), "out_b": np.zeros(1, np.float32)}
        for d in "fb":
            self.p |= {f"{d}_in": init(WIDTH, 4 * HIDDEN), f"{d}_state": init(HIDDEN, 4 * HIDDEN),
                       f"{d}_b": np.zeros(4 * HIDDEN, np.float32)}

    @staticmethod
    def hashed(pages: list[list[tuple[tuple[str, ...], str]]]) -> tuple[np.ndarray, ...]:
        """Buckets of names and words, each with the block it is in, and the block's page and place."""
        known: dict = {}

        def bucket(x: str) -> int:
            got = known.get(x)
            if got is None:
                got = known[x] = zlib.crc32(x.encode()) % BUCKETS
            return got

        blocks = [b for page in pages for b in page]
        names = [[bucket(x) for x in path] for path, _ in blocks]
        words = [[bucket(x) for x in text.split()] for _, text in blocks]
        sizes = np.array([len(p) for p in pages], np.int64)
        page = np.repeat(np.arange(len(pages)), sizes)
        return (*(np.array([x for own in part for x in own], np.int64) for part in (names, words)),
                *(np.repeat(np.arange(len(blocks)), [len(own) for own in part]) for part in (names, words)),
                page, np.arange(len(blocks)) - np.repeat(np.cumsum(sizes) - sizes, sizes))

    def _vectors(self, seen: tuple[np.ndarray, ...]) -> np.ndarray:
        names, words, of_name, of_word, page, place = seen
        x = np.zeros((len(page), WIDTH), np.float32)
        for ids, own, table in ((names, of_name, "names"), (words, of_word, "words")):
            n = np.maximum(np.bincount(own, minlength=len(page)), 1)
            rows = self.p[table][ids]
            x += np.stack([np.bincount(own, rows[:, k], len(page)) for k in range(WIDTH)], 1) / n[:, None]
        out = np.zeros((place.max() + 1, page.max() + 1, WIDTH), np.float32)
        out[place, page] = x
        return out

    def _read(self, x: np.ndarray, seen: np.ndarray, d: str, trace: list | None) -> np.ndarray:
        p, n = self.p, HIDDEN
        h = np.zeros((x.shape[1], n), np.float32)
        c, states = h, np.zeros((*x.shape[:2], n), np.float32)
        for t in range(len(x)):
            gates = x[t] @ p[f"{d}_in"] + h @ p[f"{d}_state"] + p[f"{d}_b"]
            gate = 1 / (1 + np.exp(-np.clip(gates[:, :3 * n], -30, 30)))
            new, on = np.tanh(gates[:, 3 * n:]), seen[t][:, None]
            cell = (gate[:, :n] * c + gate[:, n:2 * n] * new) * on      # nothing before a page starts
            top = np.tanh(cell)
            if trace is not None:
                trace.append((h, c, gate, new, top, on))
            h, c = gate[:, 2 * n:] * top, cell
            states[t] = h
        return states

    def main(self, seen: tuple[np.ndarray, ...], traces: dict | None = None) -> tuple[np.ndarray, ...]:
        """The probability that each block is main text: (place, page), with what led to it."""
        x = self._vectors(seen)
        on = np.zeros(x.shape[:2], np.float32)
        on[seen[5], seen[4]] = 1
        sides = [self._read(x[::s], on[::s], d, None if traces is None else traces.setdefault(d, []))[::s]
                 for d, s in (("f", 1), ("b", -1))]
        given = np.concatenate([*sides, x], axis=2)
        return 1 / (1 + np.exp(-np.clip(given @ self.p["out"] + self.p["out_b"], -30, 30))), given, x

    def learn(self, pages: list, labels: list[list[int]], steps: int = 450, size: int = 32) -> None:
        """Backpropagation through the blocks of random pages."""
        rng, step, n = np.random.default_rng(2), adam(self.p, 0.015, steps), HIDDEN
        for _ in range(steps):
            pick = rng.integers(0, len(pages), size)
            seen, traces = self.hashed([pages[i] for i in pick]), {}
            said, given, x = self.main(seen, traces)
            wrong = np.zeros_like(said)
            at = (seen[5], seen[4])
            wrong[at] = (said[at] - np.concatenate([labels[i] for i in pick])) / len(at[0])
            grads = {"out": np.einsum("tb,tbk->k", wrong, given), "out_b": wrong.sum(keepdims=True)[0]}
            back = wrong[:, :, None] * self.p["out"]
            to_x = back[:, :, 2 * n:].copy()
            for d, s, part in (("f", 1, back[:, :, :n]), ("b", -1, back[:, :, n:2 * n])):
                to_x[::s] += self._unroll(d, x[::s], part[::s], traces[d], grads)
            flat = to_x[at]
            for table, ids, own in (("names", seen[0], seen[2]), ("words", seen[1], seen[3])):
                share = flat / np.maximum(np.bincount(own, minlength=len(flat)), 1)[:, None]
                grads[table] = np.stack([np.bincount(ids, share[own, k], BUCKETS) for k in range(WIDTH)],
                                        axis=1).astype(np.float32)
            grads["words"] += np.float32(1e-3) * self.p["words"]    # only telling words keep a weight
            step(grads)

    def _unroll(self, d: str, x: np.ndarray, back: np.ndarray, trace: list, grads: dict) -> np.ndarray:
        p, n = self.p, HIDDEN
        to_h = to_c = np.zeros((x.shape[1], n), np.float32)
        to_x = np.zeros_like(x)
        for name in ("in", "state", "b"):
            grads[f"{d}_{name}"] = np.zeros_like(p[f"{d}_{name}"])
        for t in range(len(x) - 1, -1, -1):
            h, c, gate, new, top, on = trace[t]
            total = back[t] + to_h
            cell = (total * gate[:, 2 * n:] * (1 - top * top) + to_c) * on
            slope = gate * (1 - gate)
            to_gates = np.concatenate([cell * c * slope[:, :n], cell * new * slope[:, n:2 * n],
                                       total * top * slope[:, 2 * n:],
                                       cell * gate[:, n:2 * n] * (1 - new * new)], axis=1)
            grads[f"{d}_in"] += x[t].T @ to_gates
            grads[f"{d}_state"] += h.T @ to_gates
            grads[f"{d}_b"] += to_gates.sum(axis=0)
            to_x[t] = to_gates @ p[f"{d}_in"].T
            to_h, to_c = to_gates @ p[f"{d}_state"].T, cell * gate[:, :n]
        return to_x


# Ways in which pages name their parts: the main text, what stands around it, and what may stand in it.
MAIN = ["article", "main", "main article", "div.content", "div.post.content", "div.entry.content",
        "section.article.body", "div.article", "div.story", "div.main.text", "article.post", "div.text"]
AROUND = ["nav ul li", "nav", "header", "header nav ul li", "footer", "footer p", "footer div.links", "aside",
          "aside section", "div.sidebar", "div.sidebar ul li", "ul.menu li", "div.menu", "div.nav", "div.ad",
          "div.ads", "div.advert", "div.banner.ad", "div.sponsored", "div.promo", "div.cookie.notice",
          "div.consent", "div.notice", "div.alert", "div.popup", "form", "form.search", "form.newsletter p",
          "div.newsletter", "div.breadcrumb", "div.breadcrumbs a", "div.footer", "div.header", "div.top.bar",
          "div.related ul li", "div.share", "div.social", "div.widget", "section.related", "head"]
COMMENTS = ["div.comments div.comment p", "section.comments article.comment p", "ul.comments li", "div.comment",
            "div.replies div.reply p", "ol.comment.list li p"]
TEXT = ["p", "p", "p", "p", "h1", "h2", "h3", "ul li", "ol li", "blockquote p", "pre", "table tr td", "div",
        "section p", "figure figcaption", ""]


def made_up_pages(words: list[str], count: int, seed: int = 4) -> tuple[list, list[list[int]]]:
    """Labelled pages put together from common ways to lay out a page, filled with given words."""
    rng = np.random.default_rng(seed)

    def block(*parts: str) -> tuple[tuple[str, ...], str]:
        size = int(rng.integers(1, rng.integers(3, 50)))
        path = ("html", "body", *re.findall(r"[a-z0-9]+", " ".join(parts)))
        return path, " ".join(words[i] for i in rng.integers(0, len(words), size))

    pages, labels = [], []
    for _ in range(count):
        outer = str(rng.choice(["", "", "div.page", "div.wrapper div.container", "div"]))
        main, inner = outer + " " + str(rng.choice(MAIN)), str(rng.choice(["", "", "div", "section"]))
        page: list = []
        for where, most in (("before", 5), ("main", 0), ("after", 5)):
            if where == "main":
                for _ in range(int(rng.integers(1, 14))):
                    page.append((block(main, inner, str(rng.choice(TEXT))), 1))
                    if rng.random() < 0.08:
                        page.append((block(main, str(rng.choice(AROUND))), 0))
            for _ in range(int(rng.integers(0, most + 1))):
                part = str(rng.choice(AROUND))
                page += [(block(outer, part), 0) for _ in range(int(rng.integers(1, 7)))]
        if rng.random() < 0.4:
            part = str(rng.choice([outer, main])) + " " + str(rng.choice(COMMENTS))
            page += [(block(part), 0) for _ in range(int(rng.integers(1, 8)))]
        pages.append([b for b, _ in page])
        labels.append([y for _, y in page])
    return pages, labels


def train_block_reader(pages: DataFrame, key: str = "page_id", page: str = "html",
                       sample: int = SAMPLE_PAGES) -> BlockReader:
    """Learn from made-up pages with the words of about ``sample`` given ones, drawn by hash."""
    given = pages.where(F.length(page) > 0).select(key, page, F.lit(1).alias("all"))
    rows = sorted(r[page] for r in labelled_sample(given, "all", key, sample).select(page).collect())
    words = [w for r in rows for _, text in page_blocks(r) for w in text.split()] or ["text"]
    model = BlockReader()
    model.learn(*made_up_pages(words, TRAINING_PAGES))
    return model


def extract_main_text(df: DataFrame, model: BlockReader, page: str = "html") -> DataFrame:
    """Add ``text``, the main text of each whole page, and ``n_chars``, its length in characters.

    Character references are decoded, white space within a block becomes one space, and the main
    blocks are joined by a space in their order. A null or empty page, or one without main text,
    gives an empty text. Equal pages give equal texts; columns of these two names are replaced.
    """
    def texts(pages: list[str | None]) -> Iterator[tuple[int, str]]:
        blocks = [page_blocks(p) if p else [] for p in pages]
        order = sorted((i for i, b in enumerate(blocks) if b), key=lambda i: len(blocks[i]))
        while order:                                # pages of like length are read side by side
            some = order[-max(1, min(SIDE_BY_SIDE, CELLS // len(blocks[order[-1]]))):]
            del order[-len(some):]
            said = model.main(model.hashed([blocks[i] for i in some]))[0]
            for k, i in enumerate(some):
                yield i, " ".join(text for (_, text), y in zip(blocks[i], said[:, k].tolist(), strict=False)
                                  if y > 0.5)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        column, out = batch.column(page).to_pylist(), [""] * batch.num_rows
        for low in range(0, len(column), 1000):
            for i, text in texts(column[low:low + 1000]):
                out[low + i] = text
        return [pa.array(out, pa.string()), pa.array([len(t) for t in out], pa.int64())]

    return with_columns_by_batch(df, [T.StructField("text", T.StringType()),
                                      T.StructField("n_chars", T.LongType())], compute)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, train_block_reader(pages)).drop("html")
