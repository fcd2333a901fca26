"""Phrases whose words occur together far more often than by chance, counted over a whole corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.llm.common import byte_view, read_table, stored, text_blocks
from rentscope.llm.windows import Words

LONGEST = 5                 # words of a phrase
LEAST = 100                 # times that a phrase has to occur
TOP = 2000                  # phrases reported for each language
BLOCK_BYTES = 3 << 20       # text that a task cuts up at a time, about
SLOT_BITS, CHUNK_BITS = 27, 20      # slots of the pair filter (16 MB of bits), and of a part of it
FULL = 255                  # a slot's count stops here
PIECE_ENDS = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))


class Pieces:
    """The words of a block of texts, in lower case, and which neighbours stand in one piece."""

    def __init__(self, part: pa.RecordBatch):
        data, offsets = byte_view(part.column("text"))
        ends = PIECE_ENDS[data]
        edge = np.r_[ends, True]
        edge[offsets] = True
        edges = np.flatnonzero(edge)
        lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        lower[ends] = 32
        self.words = Words(lower, edges)
        piece = self.words.text
        text = np.searchsorted(offsets, edges[piece], side="right") - 1
        self.lang = part.column("lang").take(pa.array(text)).dictionary_encode()
        self.together = piece[1:] == piece[:-1]

    def slots(self) -> np.ndarray:
        """The filter's slot for each word and the next; texts of each language have their own."""
        at = np.arange(len(self.together))
        names = self.lang.dictionary.to_pylist()
        salt = np.array([int.from_bytes(n.encode()[:7], "little") for n in names], np.uint64)
        code = self.lang.indices.to_numpy()[:-1] if len(at) else np.zeros(0, int)
        mixed = (self.words.hashes(at, at + 1) + salt[code]) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    def phrases(self, first: np.ndarray, n_words: int) -> tuple[pa.Array, pa.Array]:
        """Language and text of the phrases of ``n_words`` that begin at the given words."""
        start, end = self.words.start[first], self.words.end[first + n_words - 1]
        offsets = np.r_[0, np.cumsum(end - start)]
        place = np.repeat(start - offsets[:-1], end - start) + np.arange(offsets[-1])
        text = pa.LargeStringArray.from_buffers(
            len(first), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(self.words.bytes[place]))
        return self.lang.take(pa.array(first)), text


def _frequent_pairs(docs: DataFrame, least: int) -> np.ndarray:
    """Bits of the slots whose pairs of neighbouring words occur ``least`` times or more together.

    Every pair that frequent has its bit set, with a few others. The filter's size is fixed: as the
    corpus grows it spares less of the counting, but never changes a count.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_blocks(batch, "text", BLOCK_BYTES):
                pieces = Pieces(part)
                slot, n = np.unique(pieces.slots()[pieces.together], return_counts=True)
                chunk, first = np.unique(slot >> CHUNK_BITS, return_index=True)
                inside = (slot & ((1 << CHUNK_BITS) - 1)).astype("<u4")
                n = np.minimum(n, FULL).astype(np.uint8)
                last = np.r_[first[1:], len(slot)][:len(first)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(chunk.astype(np.int32)),
                     pa.array([inside[a:b].tobytes() for a, b in zip(first, last, strict=True)], pa.binary()),
                     pa.array([n[a:b].tobytes() for a, b in zip(first, last, strict=True)], pa.binary())],
                    names=["chunk", "slots", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, slots, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sums = total.setdefault(chunk, np.zeros(1 << CHUNK_BITS, np.uint8))
                at, n = np.frombuffer(slots, "<u4"), np.frombuffer(counts, np.uint8)
                sums[at] = np.minimum(sums[at].astype(np.int16) + n, FULL)
        yield pa.RecordBatch.from_arrays(
            [pa.array([*total], pa.int32()),
             pa.array([np.packbits(s >= min(least, FULL)).tobytes() for s in total.values()], pa.binary())],
            names=["chunk", "bits"])

    chunks = 1 << SLOT_BITS - CHUNK_BITS
    bits = np.zeros((chunks, (1 << CHUNK_BITS) // 8), np.uint8)
    for row in (docs.mapInArrow(count, "chunk int, slots binary, counts binary")
                .repartition(chunks // 4, "chunk").mapInArrow(add, "chunk int, bits binary").collect()):
        bits[row[0]] = np.frombuffer(row[1], np.uint8)
    return bits.ravel()


def phrase_counts(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """(lang, phrase, n): phrases of up to ``longest`` words found ``least`` times or more.

    The empty phrase has the number of all words. Tasks send what they counted in a block of texts,
    so that a phrase that fills the corpus makes few rows.
    """
    frequent = _frequent_pairs(docs, least)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_blocks(batch, "text", BLOCK_BYTES):
                pieces = Pieces(part)
                slot = pieces.slots()
                joined = pieces.together & (frequent[slot >> 3] >> (7 - (slot & 7)) & 1).astype(bool)
                first = np.arange(len(pieces.lang))
                yield _counted(pieces.lang, pa.array([""] * len(first), pa.large_string()))
                for n_words in range(1, longest + 1):
                    if n_words > 1:
                        first = first[first + n_words - 1 < len(pieces.lang)]
                        first = first[joined[first + n_words - 2]]
                    yield _counted(*pieces.phrases(first, n_words))

    return (docs.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase")
            .agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == "")))


def _counted(lang: pa.Array, phrase: pa.Array) -> pa.RecordBatch:
    rows = pa.table({"lang": lang.cast(pa.string()), "phrase": phrase}).group_by(["lang", "phrase"]).aggregate(
        [([], "count_all")]).combine_chunks()
    return pa.RecordBatch.from_arrays(
        [rows[c].combine_chunks().cast(t) for c, t in
         (("lang", pa.string()), ("phrase", pa.string()), ("count_all", pa.int64()))],
        names=["lang", "phrase", "n"])


def collocations(df: DataFrame, text: str = "text", lang: str = "lang", longest: int = LONGEST,
                 least: int = LEAST, top: int = TOP) -> DataFrame:
    """Each language's ``top`` phrases of two words or more by how much their parts attract.

    A phrase found a times is cut in two in the place where its parts, found l and r times, explain
    it best: the lowest of floor(1000 * a * n / (l * r)), n being the number of all words. A phrase
    that always stands inside the same longer one is left out. Phrases don't reach across
    punctuation or line breaks. A null language is ``und``; null and empty texts have no words, and
    an empty table gives no rows.

    The counts are read as two sorted streams, one in the order of the phrases' first words and one
    in that of their last words; each cut is merged with both. The same merge shows which phrases
    have only one continuation.
    """
    docs = df.select(F.col(text).alias("text"), F.coalesce(lang, F.lit("und")).alias("lang"))
    counts = stored(phrase_counts(docs, longest, least), "phrase-counts")
    words = F.split("phrase", " ", -1)
    cuts = (counts.where(F.instr("phrase", " ") > 0)
            .select("lang", "phrase", F.col("n").alias("a"), words.alias("words"),
                    F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("cut"))
            .withColumns({"head": F.concat_ws(" ", F.slice("words", 1, F.col("cut"))),
                          "tail": F.concat_ws(" ", F.slice("words", F.col("cut") + 1, F.size("words")))}))
    by_first = counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    by_last = counts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    total = counts.where(F.col("phrase") == "").select("lang", "n")
    merged = stored(
        cuts.join(by_first.hint("merge"), ["lang", "head"]).join(by_last.hint("merge"), ["lang", "tail"])
        .join(total, "lang")
        .withColumn("score", F.expr("(1000BD * a * n) div (cast(l as decimal(19)) * r)")), "phrase-cuts")
    only_inside = (merged.where((F.col("cut") == F.size("words") - 1) & (F.col("a") >= F.col("l")))
                   .select("lang", F.col("head").alias("phrase"))
                   .unionByName(merged.where((F.col("cut") == 1) & (F.col("a") >= F.col("r")))
                                .select("lang", F.col("tail").alias("phrase"))))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (merged.groupBy("lang", "phrase")
            .agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("best"))
            .join(only_inside, ["lang", "phrase"], "left_anti").select("lang", "phrase", "best.*")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language in all documents."""
    return collocations(read_table(spark, folder, "documents"))
