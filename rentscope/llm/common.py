"""Helpers shared by the corpus operators: stored steps, byte views of text, labelled samples."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.session import work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of a folder, read by Spark alone (the folder may be any store)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a step's rows to the shared work folder and read them back.

    Cuts the lineage: an executor lost later costs a reread of these files, not the step. The
    reader also knows the table's true size, so joins pick broadcast or shuffle by it.
    """
    spark = df.sparkSession
    path = work_dir(spark, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


ROW = ("_row_key", "_row_mark")       # what names a row: its key and a hash of its text
BROADCAST_ROWS = 1_000_000          # rows of a few numbers that every task may hold (about 50 MB)


def identified(df: DataFrame, key: str, text: str) -> DataFrame:
    """Add the two columns of ``ROW``: rows that repeat a key with another text stay apart."""
    return df.withColumns({ROW[0]: F.col(key), ROW[1]: F.xxhash64(text)})


def same_row(df: DataFrame, suffix: str) -> Column:
    """The join condition between ``df`` and a table of results whose ``ROW`` names end so."""
    return df[ROW[0]].eqNullSafe(F.col(ROW[0] + suffix)) & (df[ROW[1]] == F.col(ROW[1] + suffix))


def row_name(key: str, text: str) -> Column:
    """One value that names a row by key and text, never null; null keys come last in order."""
    return F.struct(F.col(key).isNull().alias("no_key"), F.col(key).alias("key"),
                    F.xxhash64(text).alias("mark"))


def bounded_broadcast(df: DataFrame) -> DataFrame:
    """Mark a narrow lookup table for broadcast if it is small enough; else it is shuffled.

    Meant for tables that a whole corpus of words or chunks is looked up in, where moving the corpus
    costs far more than the count.
    """
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


@contextmanager
def shuffles_cleaned(spark: SparkSession) -> Iterator[None]:
    """Within this block, each query's shuffle files go when the query ends.

    For steps that shuffle several times their input in parts and store each part's result.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def labelled_sample(df: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, the same rows on every run.

    Rows are drawn by a hash of ``key``, so the choice does not depend on partitioning. Rows with a
    null label or key are left out. One count per label comes to the driver.
    """
    rows = df.where(F.col(label).isNotNull() & F.col(key).isNotNull())
    counts = rows.groupBy(label).count().collect()
    if not counts:
        return rows
    shares = F.create_map(*[F.lit(x) for r in counts
                            for x in (r[0], min(1.0, per_label / r["count"]))])
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1_000_003)) / 1_000_003.0
                      < F.element_at(shares, F.col(label)))


def text_slices(text: str, key: str, count: int, length: int) -> Column:
    """``count`` slices of up to ``length`` characters, spread over the whole text by a hash."""
    room = F.greatest(F.length(text) - length, F.lit(0)) + 1
    return F.array(*[
        F.substring(F.col(text), (F.pmod(F.xxhash64(F.col(key), F.lit(i)), room) + 1).cast("int"),
                    F.lit(length)) for i in range(count)])


def byte_view(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a whole text column and where each text starts; a null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:][:len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def text_blocks(batch: pa.RecordBatch, text: str, size: int) -> Iterator[pa.RecordBatch]:
    """A batch in parts of about ``size`` bytes of text each; a longer text is a part by itself."""
    ends = byte_view(batch.column(text))[1][1:]
    cuts = np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, size))
    cuts = np.unique(np.r_[0, cuts, batch.num_rows]).tolist()
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        yield batch.slice(low, high - low)


def cut_pieces(data: np.ndarray, offsets: np.ndarray, size: int, step: int, block: int
               ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut every text into pieces of ``size`` bytes, one each ``step`` bytes, until its end.

    Yields blocks of at most ``block`` pieces as (index of the text, bytes), the last piece of a
    text filled up with zero bytes. An empty text has no piece.
    """
    lengths = np.diff(offsets)
    counts = np.where(lengths > 0, 1 + np.maximum(0, -(-(lengths - size) // step)), 0)
    owner = np.repeat(np.arange(len(lengths)), counts)
    first = np.repeat(np.cumsum(counts) - counts, counts)
    starts = offsets[owner] + (np.arange(len(owner)) - first) * step
    span = np.arange(size)
    for i in range(0, len(owner), block):
        own = owner[i:i + block]
        at = starts[i:i + block, None] + span
        inside = at < offsets[own + 1][:, None]
        yield own, np.where(inside, data[np.where(inside, at, 0)], 0).astype(np.uint8)


def with_columns_by_batch(df: DataFrame, fields: list[T.StructField],
                          compute: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """Append columns computed batch by batch in Python; a column of the same name is replaced."""
    new = {f.name.lower() for f in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in new]
    names = [f.name for f in kept]
    return map_batches(df, kept + fields, lambda batch: [
        *[batch.column(n) for n in names], *compute(batch)])


def map_batches(df: DataFrame, fields: list[T.StructField],
                compute: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """One output batch for each input batch, with the given columns in order."""
    names = [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(compute(batch), names=names)

    return df.mapInArrow(run, T.StructType(fields))


def adam(params: dict[str, np.ndarray], rate: float, over: int | None = None
         ) -> Callable[[dict[str, np.ndarray]], None]:
    """A function that moves the parameters in place against their gradients (Adam).

    With ``over``, the steps shrink evenly to nothing over so many of them.
    """
    mean = {k: np.zeros_like(v) for k, v in params.items()}
    square = {k: np.zeros_like(v) for k, v in params.items()}
    steps = 0

    def step(grads: dict[str, np.ndarray]) -> None:
        nonlocal steps
        steps += 1
        scale = rate * np.sqrt(1 - 0.999 ** steps) / (1 - 0.9 ** steps)
        scale *= 1 - (steps - 1) / over if over else 1
        for k, g in grads.items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.001 * (g * g - square[k])
            params[k] -= scale * mean[k] / (np.sqrt(square[k]) + 1e-8)

    return step
