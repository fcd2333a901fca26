"""Substring dedup: word windows that repeat across documents, counted by super-k-mers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.llm.common import byte_view, read_table, shuffles_cleaned, stored

WINDOW = 13                 # words that must repeat
BUCKET_BYTES = 3 << 19      # text of a bucket before its windows are packed, about
FULL_BYTES = 9 << 20        # packed text of a bucket beyond which its windows go by longer runs
RUNS = (2, 6)               # words of the runs that buckets are chosen by, before whole windows
BLOCK_BYTES = 3 << 20       # text that a task cuts up at a time, about
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


class Words:
    """The words of many texts in one byte string, each followed by a space, and their hashes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        word = ~((data == 32) | ((data >= 9) & (data <= 13)))
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        before, after = np.r_[False, word[:-1]], np.r_[word[1:], False]
        first = np.flatnonzero(word & (~before | edge[:-1]))
        size = np.flatnonzero(word & (~after | edge[1:])) + 1 - first
        self.text = np.searchsorted(offsets, first, side="right") - 1
        self.start = np.cumsum(size + 1) - size - 1
        self.end = self.start + size
        self.bytes = np.full(int(size.sum()) + len(size), 32, np.uint8)
        inside = np.ones(len(self.bytes), bool)
        inside[self.end] = False
        self.bytes[inside] = data[word]
        self._sum = np.zeros(len(self.bytes) + 1, np.uint64)
        weighted = self._sum[1:]
        weighted[:] = BASE
        np.cumprod(weighted, out=weighted)
        weighted *= self.bytes + np.uint64(1)
        np.cumsum(weighted, out=weighted)
        self._back = np.full(len(self.bytes), BASE_INVERSE)
        np.cumprod(self._back, out=self._back)

    def hashes(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """A hash of the words from ``first`` to ``last``, wherever they stand."""
        a, b = self.start[first], self.end[last]
        # Bytes are weighted by powers of BASE from the start of all texts; dividing by the power at
        # the first byte takes the place out.
        x = (self._sum[b] - self._sum[a]) * self._back[a]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))


def _least(words: Words, run: int, window: int) -> np.ndarray:
    """For each window, the smallest hash of ``run`` neighbouring words in it."""
    at = np.arange(len(words.start) - run + 1)
    least, width = words.hashes(at, at + run - 1), 1
    while width < window - run + 1:
        step = min(width, window - run + 1 - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    return least


def _stretches(words: Words, window: int, buckets: int, full: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Consecutive windows with the same minimiser: (first window, last window, bucket).

    The minimiser is the smallest hash of a pair of neighbouring words in the window; if its bucket
    is ``full``, that of a longer run, and at last the hash of the whole window. Each of these three
    has ``buckets`` numbers, one after the other. Equal windows have the same bucket.
    """
    n = len(words.start) - window + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3
    valid = np.flatnonzero(words.text[:n] == words.text[window - 1:])
    if not len(valid):
        return (np.zeros(0, np.int64),) * 3
    least, bucket, moved = np.zeros(len(valid), np.uint64), np.zeros(len(valid), np.int64), slice(None)
    for i, run in enumerate((*RUNS, window)):
        least[moved] = _least(words, min(run, window), window)[valid[moved]]
        bucket[moved] = (least[moved] % np.uint64(buckets)).astype(np.int64) + i * buckets
        moved = np.flatnonzero(np.isin(bucket, full))
        if not len(moved):
            break
    new = np.r_[True, (valid[1:] != valid[:-1] + 1) | (words.text[valid[1:]] != words.text[valid[:-1]])
                | (least[1:] != least[:-1])]
    first = np.flatnonzero(new)
    return valid[first], valid[np.r_[first[1:], len(valid)] - 1], bucket[first]


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    size = np.diff(byte_view(batch.column("text"))[1]).cumsum()
    cuts = np.searchsorted(size, np.arange(0, size[-1] if len(size) else 0, BLOCK_BYTES))
    cuts = np.unique(np.r_[0, cuts, batch.num_rows])
    for low, high in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        yield batch.slice(low, high - low)


def _full_buckets(rows: DataFrame, window: int, buckets: int) -> np.ndarray:
    """The numbers of the buckets that would get over ``FULL_BYTES`` of text.

    A common pair of words draws a fixed share of any corpus into its bucket. One pass adds up the
    text by word pair; if that fills buckets, another adds up what moves on to longer runs. Only the
    numbers of full buckets come to the driver. Those of whole windows never count as full: a block
    of texts sends equal windows there once.
    """
    full = np.zeros(0, np.int64)
    for i in range(len(RUNS)):
        found = rows.select("text").mapInArrow(_bucket_sizes(window, buckets, full, i * buckets),
                                               "bucket bigint, size bigint")
        new = [r[0] for r in found.groupBy("bucket").agg(F.sum("size").alias("size"))
               .where(F.col("size") > FULL_BYTES).collect()]
        if not new:
            break
        full = np.r_[full, np.array(new, np.int64)]
    return full


def _bucket_sizes(window: int, buckets: int, full: np.ndarray, least: int):
    """For each block of texts, the bytes that go to each bucket from number ``least`` on."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _blocks(batch):
                words = Words(*byte_view(part.column("text")))
                first, last, bucket = _stretches(words, window, buckets, full)
                own = bucket >= least
                first, last = first[own], last[own]
                some, at = np.unique(bucket[own], return_inverse=True)
                size = np.bincount(at, words.end[last + window - 1] - words.start[first] + 1, len(some))
                yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(size.astype(np.int64))],
                                                 names=["bucket", "size"])

    return run


def _pack(rows: DataFrame, window: int, buckets: int, full: np.ndarray) -> DataFrame:
    """Every stretch of windows as one string in the bucket of its minimiser.

    Within a block of texts, of equal strings only those of the smallest key travel. Where the
    others stand is known to be repeated; that goes along in one bucket below zero for each block.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _blocks(batch):
                yield from block(part)

    def block(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = Words(*byte_view(batch.column("text")))
        first, last, bucket = _stretches(words, window, buckets, full)
        if not len(first):
            return
        text = words.text[first]
        key = batch.column("row_key").to_numpy()[text]
        place = first - np.searchsorted(words.text, text)
        where = np.stack([key, batch.column("row_mark").to_numpy()[text], place,
                          last - first + window], axis=1).astype(np.int64)
        a, b, raw = words.start[first], words.end[last + window - 1], words.bytes.tobytes()
        whole = words.hashes(first, last + window - 1)
        order = np.lexsort((key, whole))
        head = np.r_[True, whole[order[1:]] != whole[order[:-1]]]
        heads = order[np.maximum.accumulate(np.where(head, np.arange(len(order)), 0))]
        later = np.flatnonzero(key[order] > key[heads])
        same = [raw[p:q] == raw[r:s] for p, q, r, s in zip(
            *(x.tolist() for x in (a[order[later]], b[order[later]], a[heads[later]],
                                   b[heads[later]])), strict=True)]
        known = np.zeros(len(first), bool)
        known[order[later[np.array(same, bool)]]] = True
        spread = np.bitwise_xor.reduce(whole) ^ np.uint64(int(key[0]) & 0xFFFFFFFF)
        bucket[known] = -1 - int(spread % np.uint64((len(RUNS) + 1) * buckets))
        order = np.argsort(bucket, kind="stable")
        begin = np.flatnonzero(np.r_[True, bucket[order[1:]] != bucket[order[:-1]]])
        a, b = a.tolist(), b.tolist()
        out = []
        for i, j in zip(begin.tolist(), [*begin[1:].tolist(), len(order)], strict=True):
            own = order[i:j]
            packed = b"" if bucket[own[0]] < 0 else b"\n".join([raw[a[k]:b[k]] for k in own.tolist()])
            out.append((int(bucket[own[0]]), where[own].tobytes(), len(packed),
                        pa.compress(packed, "zstd", asbytes=True)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (
                pa.int64(), pa.binary(), pa.int64(), pa.binary()), strict=True)],
            names=["bucket", "places", "size", "packed"])

    return rows.mapInArrow(run, "bucket bigint, places binary, size bigint, packed binary")


def _repeated(window: int):
    """For one bucket: the stretches of words that a smaller key has too."""
    def run(group: pa.Table) -> pa.Table:
        where = np.concatenate([np.frombuffer(x.as_buffer(), np.int64).reshape(-1, 4)
                                for x in group.column("places")])
        if group.column("bucket")[0].as_py() < 0:
            return spans(where[:, :2], where[:, 2], where[:, 2] + where[:, 3])
        text = b"\n".join([pa.decompress(p.as_buffer(), n.as_py(), "zstd", asbytes=True)
                           for p, n in zip(group.column("packed"), group.column("size"), strict=True)])
        data = np.frombuffer(text, np.uint8)
        words = Words(data, np.r_[0, np.flatnonzero(data == 10) + 1, len(data)])
        at = np.flatnonzero(words.text[:len(words.text) - window + 1] == words.text[window - 1:])
        found = words.hashes(at, at + window - 1)
        order = np.argsort(found)
        equal = found[order[1:]] == found[order[:-1]]
        at = np.sort(at[order[np.r_[False, equal] | np.r_[equal, False]]])
        own = words.text[at]
        keys, raw = where[own, 0].tolist(), words.bytes.tobytes()
        strings = [raw[a:b] for a, b in zip(words.start[at].tolist(),
                                            words.end[at + window - 1].tolist(), strict=True)]
        least: dict[bytes, int] = {}
        for s, k in zip(strings, keys, strict=True):
            if least.setdefault(s, k) > k:
                least[s] = k
        hit = np.array([least[s] < k for s, k in zip(strings, keys, strict=True)], bool)
        at, own = at[hit], own[hit]
        new = np.r_[True, (at[1:] != at[:-1] + 1) | (own[1:] != own[:-1])][:len(at)]
        first = np.flatnonzero(new)
        last = np.r_[first[1:], len(at)][:len(first)] - 1
        shift = where[own[first], 2] - np.searchsorted(words.text, own[first])
        return spans(where[own[first], :2], at[first] + shift, at[last] + shift + window)

    def spans(row: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.Table:
        return pa.table({"key_d": row[:, 0], "mark_d": row[:, 1], "a": a, "b": b})

    return run


def remove_repeated_windows(df: DataFrame, key: str = "doc_id", text: str = "text",
                            window: int = WINDOW) -> DataFrame:
    """(key, text, n_words, n_removed): texts without the words of windows that a smaller key has.

    A window is ``window`` consecutive words of one text; words stand between ASCII white space. A
    word goes if any window over it also starts in a row with a smaller key. All windows are judged
    on the texts as given. The words left are joined by one space. ``key`` is a whole number.
    Windows travel in stretches that share a minimiser, as one string, to the bucket of that
    minimiser, which longer runs of words split if it gets too much; there they are sorted by hash
    and equal ones compared byte by byte.
    A null text has no words. Rows that repeat a key take nothing from each other; a row with a
    null key neither takes nor loses words. An empty table gives no rows.
    """
    rows = df.select(F.col(key).alias("row_key"), F.col(text).alias("text"),
                     F.pmod(F.xxhash64(text), F.lit(1 << 31)).alias("row_mark"))
    used = rows.where("row_key is not null and text is not null")
    size = used.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    found = _pack(used, window, buckets, _full_buckets(used, window, buckets)).groupBy("bucket").applyInArrow(
        _repeated(window), "key_d bigint, mark_d bigint, a bigint, b bigint")
    with shuffles_cleaned(df.sparkSession):     # the packed text is larger than the input
        cuts = stored(found.groupBy("key_d", "mark_d").agg(
            F.collect_list("a").alias("a"), F.collect_list("b").alias("b")), "repeated-windows")
    joined = rows.join(cuts, (rows["row_key"] == cuts["key_d"]) & (rows["row_mark"] == cuts["mark_d"]),
                       "left").select("row_key", "text", "a", "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removed = [], [], []
            for t, a, b in zip(*(batch.column(c).to_pylist() for c in ("text", "a", "b")),
                               strict=True):
                words = t.encode().split() if t else []
                counts.append(len(words))
                if a:
                    edge = np.bincount(a, minlength=len(words) + 1) - np.bincount(
                        b, minlength=len(words) + 1)
                    words = [w for w, n in zip(words, edge.cumsum().tolist(), strict=False) if not n]
                removed.append(counts[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_key"), pa.array(texts, pa.binary()).cast(pa.string()),
                 pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                names=[key, text, "n_words", "n_removed"])

    return joined.mapInArrow(run, T.StructType([
        T.StructField(key, df.schema[key].dataType), T.StructField(text, T.StringType()),
        T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]))


def document_repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat an earlier one, and a digest of the others."""
    return (remove_repeated_windows(read_table(spark, folder, "documents"))
            .select("doc_id", "n_words", "n_removed",
                    F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")))
