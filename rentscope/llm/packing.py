"""Packing tokenised documents into sequences of fixed length by the linear grouping scheme."""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from rentscope.llm.common import map_batches, read_table, stored

GROUPS = 96             # groups of equally many large pieces, each rounded up to its longest
SMALL_SHARE = 2.2       # pieces under this part (1 / 2.2) of a sequence are small
CACHED_WORDS = 500_000  # words whose ids a task remembers, about
ENCODED_TOGETHER = 3_000_000    # characters of texts encoded in one go, about
RANKED_TOGETHER = 200_000   # pieces of one length that one task numbers, about


def _byte_letters() -> dict[int, int]:
    """How byte-level vocabularies write bytes: printable ones as they are, others from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in plain)}


class WordTokens:
    """The token ids of texts, encoding a word once while it is remembered.

    For byte-level tokenizers that change to lower case, never join characters across white space
    and take runs of letters and of signs apart. There a text's ids are those of its words, and a
    word's those of its letters and of the signs behind them. The memory is emptied when full.
    """

    def __init__(self, definition: str):
        self.tokenizer, self.known, self.written = Tokenizer.from_str(definition), {}, _byte_letters()
        self.model = self.tokenizer.model

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = [self._words(t.encode()) for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        here = {w: self.known.get(w) or self._learn(w) for w in set().union(*split)}
        return [b"".join([here[w] for w in words]) for words in split]

    @staticmethod
    def _words(text: bytes) -> list[bytes]:
        """Lower case from the start, so that more words are equal; not where that could change the
        ids: beside the marks of special tokens or combining accents."""
        plain = b"<|" not in text and b"\xcc" not in text and b"\xcd" not in text
        return (text.lower() if plain else text).split()

    def _learn(self, word: bytes) -> bytes:
        letters = word.rstrip(b"!#$%&*,.:;?|")
        if letters and len(letters) < len(word):
            signs = word[len(letters):]
            if letters.isalpha() or self._ends_plainly(letters):
                return ((self.known.get(letters) or self._learn(letters))
                        + (self.known.get(signs) or self._learn(signs)))
        if word.isalpha():      # bytes: A to Z alone, which byte-level vocabularies write as they are
            ids = [t.id for t in self.model.tokenize(word.lower().decode())]
        else:
            text = word.decode()
            if text.isalpha() and max(text) < "\u0100":     # no accent to join, no odd lower case
                ids = [t.id for t in self.model.tokenize(
                    text.lower().encode().decode("latin-1").translate(self.written))]
            else:
                ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        self.known[word] = got = pack(f"<{len(ids)}I", *ids)
        return got

    @staticmethod
    def _ends_plainly(letters: bytes) -> bool:
        """Whether the last character is a letter that lower case leaves one: else it ends in an
        accent, which joins the signs behind it."""
        last = letters.decode()[-1]
        return last.isalpha() and len(last.lower()) == 1


def portions(texts: list[str], size: int = ENCODED_TOGETHER) -> Iterator[tuple[int, list[str]]]:
    """Neighbouring texts of about ``size`` characters together, each lot with its first position.

    The more texts are encoded in one go, the fewer words are looked up again.
    """
    low = held = 0
    for high, text in enumerate(texts, 1):
        held += len(text)
        if held >= size or high == len(texts):
            yield low, texts[low:high]
            low, held = high, 0


def token_pieces(df: DataFrame, definition: str, key: str, text: str, length: int, end_id: int
                 ) -> DataFrame:
    """(key, piece, start, length, ids_crc32): every text's ids and ``end_id``, cut if too long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = WordTokens(definition), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            texts = [t or "" for t in batch.column(text).to_pylist()]
            rows = [(low + i, at // length, at, min(length, len(ids) // 4 - at),
                     zlib.crc32(ids[4 * at:4 * (at + length)]))
                    for low, some in portions(texts)
                    for i, ids in enumerate(x + end for x in tokens.encode(some))
                    for at in range(0, len(ids) // 4, length)]
            own, piece, start, size, crc = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(key).take(pa.array(own, pa.int64())), pa.array(piece, pa.int32()),
                 *[pa.array(x, pa.int64()) for x in (start, size, crc)]],
                names=[key, "piece", "start", "length", "ids_crc32"])

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, text).mapInArrow(
        run, f"`{key}` {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def best_patterns(sizes: np.ndarray, wanted: np.ndarray, room: int) -> list[tuple[np.ndarray, int]]:
    """How often to use which combination of a few sizes: (count of each size, whole uses).

    The linear relaxation of the cutting-stock problem, by column generation: the pattern that the
    current prices favour most enters the basis until none is worth more than one sequence.
    Fractions are rounded down, so some pieces remain.
    """
    n = len(sizes)
    basis = np.diag(room // sizes).astype(float)
    uses = wanted / (room // sizes)
    for _ in range(40 * n):
        price = np.linalg.solve(basis.T, np.ones(n))
        worth, taken = np.zeros(room + 1), np.full(room + 1, -1)
        offer = np.zeros(n)
        for c in range(int(sizes.min()), room + 1):
            np.add(worth[c - sizes], price, out=offer, where=sizes <= c)
            offer[sizes > c] = -1
            best = offer.argmax()
            worth[c], taken[c] = (offer[best], best) if offer[best] > worth[c - 1] else (
                worth[c - 1], -1)
        if worth[room] <= 1 + 1e-7:
            break
        pattern, c = np.zeros(n), room
        while c > 0:
            if taken[c] < 0:
                c -= 1
            else:
                pattern[taken[c]] += 1
                c -= sizes[taken[c]]
        change = np.linalg.solve(basis, pattern)
        ratio = np.where(change > 1e-9, uses / np.maximum(change, 1e-9), np.inf)
        out = int(ratio.argmin())
        uses = np.maximum(uses - ratio[out] * change, 0)
        uses[out] = ratio[out]
        basis[:, out] = pattern
    return [(basis[:, i].astype(int), int(uses[i] + 1e-6)) for i in range(n)]


class Sequences:
    """Sequences filled so far, in runs of equal ones: contents [(length, pieces of it)], copies."""

    def __init__(self, room: int):
        self.room, self.free, self.open = room, [], defaultdict(list)

    def add(self, contents: list[tuple[int, int]], copies: int) -> None:
        free = self.room - sum(length * n for length, n in contents)
        if not self.open[free]:
            insort(self.free, free)
        self.open[free].append((contents, copies))

    def place(self, length: int, count: int) -> None:
        """Best fit: each piece goes where it leaves least room, new sequences come last."""
        while count:
            at = bisect_left(self.free, length)
            if at == len(self.free):
                each = self.room // length
                if count >= each:
                    self.add([(length, each)], count // each)
                if count % each:
                    self.add([(length, count % each)], 1)
                return
            free = self.free[at]
            contents, copies = self.open[free].pop()
            if not self.open[free]:
                self.free.pop(at)
            each = min(free // length, -(-count // copies))
            used = min(copies, count // each)
            if copies > used:
                self.add(contents, copies - used)
            self.add([*contents, (length, each)], used)
            count -= used * each


def plan_sequences(counts: dict[int, int], room: int, groups: int = GROUPS) -> np.ndarray:
    """Where the pieces of each length go; the work depends on ``room``, not on the pieces.

    Rows: length, first number, pieces in each sequence, first sequence, offset there. The pieces
    of a length are numbered from 0; a row holds from its first number to the next row's.

    Large pieces are put into ``groups`` groups of equally many and rounded up to the longest of
    their group. The few sizes left are combined by ``best_patterns``; actual lengths then take
    the rounded ones' places. What remains, and the small pieces, are placed by best fit.
    """
    large = sorted((n for n in counts if room / SMALL_SHARE <= n < room), reverse=True)
    total, before = sum(counts[n] for n in large), 0
    members: dict[int, list[list[int]]] = {}     # by group: [length, pieces], longest first
    for n in large:
        left = counts[n]
        while left:
            group = before * groups // total
            part = min(left, -(-(group + 1) * total // groups) - before)
            members.setdefault(group, []).append([n, part])
            before, left = before + part, left - part
    by_size: dict[int, list[list[int]]] = {}
    for group in members.values():
        by_size.setdefault(group[0][0], []).extend(group)
    filled, rest = Sequences(room), defaultdict(int)
    if by_size:
        sizes = np.array(list(by_size))
        wanted = np.array([sum(p for _, p in by_size[s]) for s in by_size], float)
        for pattern, uses in sorted(best_patterns(sizes, wanted, room), key=lambda x: -x[1]):
            slots = [int(s) for s, n in zip(sizes, pattern, strict=True) for _ in range(n)]
            while uses and slots:
                taken: dict[int, int] = defaultdict(int)
                heads = []
                for s in slots:             # equal slots take from different runs while there are
                    queue = by_size[s]
                    heads.append(queue[min(taken[s], len(queue) - 1)] if queue else None)
                    taken[s] += 1
                if None in heads:
                    break
                need = defaultdict(int)
                for h in heads:
                    need[id(h)] += 1
                part = min([uses, *[h[1] // need[id(h)] for h in heads]])
                if not part:                # a run is too short for its slots: leave it to best fit
                    for h in {id(h): h for h in heads if h[1] < need[id(h)]}.values():
                        rest[h[0]] += h[1]
                        h[1] = 0
                else:
                    contents: dict[int, int] = defaultdict(int)
                    for h in heads:
                        contents[h[0]] += 1
                        h[1] -= part
                    filled.add(list(contents.items()), part)
                    uses -= part
                for s in set(slots):
                    by_size[s] = [q for q in by_size[s] if q[1]]
    for queue in by_size.values():
        for n, part in queue:
            rest[n] += part
    for n in counts:
        if n == room or n < room / SMALL_SHARE:
            rest[n] += counts[n]
    for n in sorted(rest, reverse=True):
        filled.place(n, rest[n])
    rows, sequence, number = [], 0, defaultdict(int)
    for runs in filled.open.values():
        for contents, copies in runs:
            offset = 0
            for n, each in contents:
                rows.append((n, number[n], each, sequence, offset))
                number[n] += each * copies
                offset += n * each
            sequence += copies
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _numbered(pieces: DataFrame, *order: str) -> DataFrame:
    """Number the pieces of each length from 0 (``number``), a bounded lot in each task.

    Pieces are dealt into lots by hash; each lot is numbered by itself, then moved up by the
    pieces in the lots before it. So a length that a third of all pieces have is no single task.
    """
    lots = -(-pieces.count() // RANKED_TOGETHER) or 1
    dealt = pieces.withColumn("lot", F.pmod(F.xxhash64(*order), F.lit(lots)))
    before = (dealt.groupBy("length", "lot").count().withColumn("before", F.sum("count").over(
        Window.partitionBy("length").orderBy("lot").rowsBetween(Window.unboundedPreceding, -1)))
        .select("length", "lot", F.coalesce("before", F.lit(0)).alias("before")))
    own = F.row_number().over(Window.partitionBy("length", "lot").orderBy(*order)) - 1
    return (dealt.withColumn("number", own).join(before, ["length", "lot"])
            .withColumn("number", F.col("number") + F.col("before")).drop("lot", "before"))


def pack_documents(df: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text",
                   length: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack every text into sequences of at most ``length`` tokens: one row for each piece.

    Columns: key, piece, start, length, ids_crc32, sequence_id, offset. A text's ids end with
    ``end_id``; only longer ones are cut. A null or empty text is the end id alone. Equal rows are
    packed each for itself; a null key is kept. An empty table gives no rows. Only the number of
    pieces of each length comes to the driver (at most ``length`` numbers).
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    pieces = stored(token_pieces(df, definition, key, text, length, end_id), "pieces")
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(counts, length)
    steps = plan[:, 0] << 44 | plan[:, 1]
    names, numbered = pieces.columns, _numbered(pieces, key, "piece", "ids_crc32")

    def place(batch: pa.RecordBatch) -> list[pa.Array]:
        size, number = (batch.column(c).to_numpy() for c in ("length", "number"))
        row = plan[np.searchsorted(steps, size << 44 | number, side="right") - 1]
        behind = number - row[:, 1]
        return [*[batch.column(c) for c in names],
                pa.array(row[:, 3] + behind // row[:, 2]),
                pa.array(row[:, 4] + behind % row[:, 2] * size)]

    return map_batches(numbered, [*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                                  T.StructField("offset", T.LongType())], place)


def pack_all_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    return pack_remaining(spark, read_table(spark, folder, "documents"), folder)


def pack_remaining(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The given documents in sequences of 2048 tokens, by the tokenizer in ``TOKENIZER_DIR``."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
