"""Line dedup: passages of whole lines that repeat anywhere in the corpus are kept once."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.llm.common import ROW, bounded_broadcast, identified, read_table, same_row, stored

LONG_LINE = 50      # a line of more words is a passage by itself


def line_chunks(text: str) -> Iterator[tuple[int, str, str]]:
    """Cut a text before each line with words: (number, that line, it and the blank lines after it).

    Blank lines at the start of the text are a chunk with an empty line.
    """
    lines = text.split("\n")
    starts = [i for i, line in enumerate(lines) if line.strip()]
    if not starts or starts[0]:
        starts.insert(0, 0)
    for n, (i, j) in enumerate(zip(starts, [*starts[1:], len(lines)], strict=True)):
        yield n, lines[i] if lines[i].strip() else "", "\n".join(lines[i:j])


def line_passages(text: str) -> Iterator[tuple[int, int, bytes]]:
    """The shortest passages that can repeat: (first chunk, number of chunks, bytes).

    These are all pairs of neighbouring lines with words, and each long line. Every longer passage
    is a chain of them, so it is found wherever it starts and ends.
    """
    before, gap = "", ""
    for n, line, chunk in line_chunks(text):
        if before and line:
            yield n - 1, 2, f"{gap}\n{line}".encode()
        if len(line.split(None, LONG_LINE)) > LONG_LINE:
            yield n, 1, line.encode()
        before, gap = line, chunk


def _passages(rows: DataFrame, text: str, with_digest: bool) -> DataFrame:
    """One row for each passage: the row it is in, its first chunk, its length and hash."""
    own = [f for f in rows.schema.fields if f.name in ROW]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                part = batch.slice(low, 1000)
                found = [(i, at, size, xxhash.xxh64_intdigest(x),
                          hashlib.blake2b(x, digest_size=16).digest() if with_digest else None)
                         for i, t in enumerate(part.column(text).to_pylist()) if t
                         for at, size, x in line_passages(t)]
                index = pa.array([f[0] for f in found], pa.int64())
                hashes = np.array([f[3] for f in found], np.uint64)
                out = [*[part.column(f.name).take(index) for f in own],
                       pa.array([f[1] for f in found], pa.int32()),
                       pa.array([f[2] for f in found], pa.int32()), pa.array(hashes.view(np.int64))]
                yield pa.RecordBatch.from_arrays(
                    out + [pa.array([f[4] for f in found], pa.binary())] * with_digest,
                    names=[*ROW, "at", "size", "hash"] + ["digest"] * with_digest)

    return rows.mapInArrow(run, T.StructType([
        *own, T.StructField("at", T.IntegerType()), T.StructField("size", T.IntegerType()),
        T.StructField("hash", T.LongType()), *[T.StructField("digest", T.BinaryType())] * with_digest]))


def remove_repeated_chunks(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row, its text without the passages that stand elsewhere; plus ``n_removed``.

    A passage is two or more neighbouring lines with words, or one line of over ``LONG_LINE`` words.
    Of equal passages the one in the row with the smallest key (then the earliest line) stays; the
    others go whole, with the blank lines after them. All are judged on the texts as given. Equal
    means equal bytes, blank lines between included, told by a cryptographic digest of 128 bits.
    ``n_removed`` is the number of stretches taken out; a column of that name is replaced. A null
    text stays null; a text without a repeated passage stays as it is; one that is repeated whole
    becomes empty. Rows equal in key and text are one document and keep the same passages. A null
    key counts as smallest.
    """
    rows = identified(df.select(F.col(key), F.col(text)), key, text)
    repeated = stored(_passages(rows, text, False).groupBy("hash").count().where("count > 1")
                      .select("hash"), "repeated-passages")
    found = stored(_passages(rows, text, True).join(bounded_broadcast(repeated), "hash", "left_semi")
                   .drop("hash"), "passages")
    # Stored, so that the join below can split what meets at a very common passage.
    firsts = stored(found.groupBy("digest").agg(F.min(F.struct(*ROW, "at")).alias("first"),
                                                F.count("*").alias("n")).where("n > 1"), "first-passages")
    # Of a line repeated again and again, the first two make the passage that stays.
    same = F.struct(*ROW).eqNullSafe(F.struct(*[F.col(f"first.{c}").alias(c) for c in ROW]))
    kept = F.when(same, F.greatest(F.col("first.at") + F.col("size") - F.col("at"), F.lit(0))
                  ).otherwise(0)
    later = found.join(firsts.hint("merge"), "digest").withColumn("kept", kept).where("kept < size")
    drop = stored(later.groupBy(*ROW).agg(F.collect_set(F.struct(
        (F.col("at") + F.col("kept")).alias("a"), (F.col("at") + F.col("size")).alias("b")
    )).alias("drop_spans")), "drop-spans")
    marked = identified(df.drop("n_removed"), key, text)
    # These spans grow with the corpus, so they are never broadcast, however few they are.
    marked = marked.join(drop.withColumnsRenamed({c: f"{c}_d" for c in ROW}).hint("merge"),
                         same_row(marked, "_d"), "left").drop(*ROW, *[f"{c}_d" for c in ROW])
    names = [f.name for f in df.drop("n_removed").schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = batch.column(text).to_pylist(), []
            for i, spans in enumerate(batch.column("drop_spans").to_pylist()):
                gone = {n for s in spans or () for n in range(s["a"], s["b"])}
                removed.append(sum(n - 1 not in gone for n in gone))
                if gone:
                    texts[i] = "\n".join(c for n, _, c in line_chunks(texts[i]) if n not in gone)
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()) if n == text else batch.column(n) for n in names]
                + [pa.array(removed, pa.int32())], names=[*names, "n_removed"])

    return marked.mapInArrow(run, T.StructType([
        *df.drop("n_removed").schema.fields, T.StructField("n_removed", T.IntegerType())]))


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without passages kept elsewhere, and how many were taken out."""
    docs = read_table(spark, folder, "documents")
    return remove_repeated_chunks(docs.select("doc_id", "text"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that an earlier one has."""
    names = docs.columns
    packed = docs.select(F.col("doc_id"), F.col("text"), F.struct(
        *[F.col(f"`{c}`") for c in names if c not in ("doc_id", "text")]).alias("rest"))
    return remove_repeated_chunks(packed).select(
        *[F.col(c) if c in ("doc_id", "text") else F.col(f"rest.`{c}`") for c in names])
