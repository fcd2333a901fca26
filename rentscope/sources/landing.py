"""Reading landed listing files: gzip CSV with a header, as published upstream.

A gzip file can't be split, so each is unpacked in one task, in parts of bounded size; many files
are read side by side. Every file is read by its own header: upstream moves, adds and drops columns
from one snapshot to the next. Each line is tagged with the file it came from and that file's
landing time, which the snapshot logic turns into the dataset and snapshot date.
"""

from __future__ import annotations

import csv
import gzip
import io
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.functions.cleaning import trim_spaces
from rentscope.schema import LANDING_COLUMNS

READ_BYTES = 8 << 20        # unpacked text parsed at a time; a single line must be shorter
WHOLE_NUMBER = r"^[+-]?[0-9]+(?:\.0*)?\z"


def _header(content: bytes) -> list[str]:
    """The column names of a file; none if it is empty."""
    with io.TextIOWrapper(gzip.open(io.BytesIO(content)), "utf-8-sig", newline="") as text:
        return next(csv.reader(text), [])


def _parts(content: bytes, names: list[str]) -> Iterator[pa.RecordBatch]:
    """The lines of a file as text columns; empty fields are missing values."""
    with arrow_csv.open_csv(
            pa.CompressedInputStream(pa.BufferReader(content), "gzip"),
            read_options=arrow_csv.ReadOptions(block_size=READ_BYTES, use_threads=False),
            parse_options=arrow_csv.ParseOptions(newlines_in_values=True),
            convert_options=arrow_csv.ConvertOptions(
                column_types={n: pa.string() for n in names}, null_values=[""],
                strings_can_be_null=True, quoted_strings_can_be_null=False)) as lines:
        yield from lines


def landed_columns(files: DataFrame) -> list[str]:
    """All column names in the headers of ``files`` (``content``), in about upstream order."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(n, i) for c in batch.column(0) for i, n in enumerate(_header(c.as_py()))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([n for n, _ in found], pa.string()), pa.array([i for _, i in found], pa.int32())],
                names=["name", "place"])

    names = (files.select("content").mapInArrow(read, "name string, place int")
             .groupBy("name").agg(F.avg("place").alias("place")).orderBy("place", "name"))
    return [r["name"] for r in names.collect()]


def unpack_landed_files(files: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The lines of compressed files: ``columns`` as text, then ``source_file`` and ``landed_at``.

    ``files`` has one row per file: ``content`` (its bytes) and the two landing columns. A column
    that a file lacks is NULL in its lines. Without ``columns`` all names in any header are kept,
    which reads the files' first lines beforehand. A file that is damaged, or has a line of more or
    fewer fields than its header, fails the job with its name: half a snapshot is never passed on.
    """
    columns = list(columns) if columns is not None else landed_columns(files)
    schema = T.StructType([*[T.StructField(c, T.StringType()) for c in columns],
                           *[files.schema[c] for c in LANDING_COLUMNS]])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                content, source = batch.column("content")[i].as_py(), batch.column("source_file")[i]
                try:
                    names = _header(content)
                    for part in _parts(content, names) if names else ():
                        n = part.num_rows
                        yield pa.RecordBatch.from_arrays(
                            [*[part.column(c) if c in names else pa.nulls(n, pa.string()) for c in columns],
                             *[pa.repeat(batch.column(c)[i], n) for c in LANDING_COLUMNS]],
                            names=schema.names)
                except (pa.ArrowInvalid, OSError, EOFError, UnicodeDecodeError) as e:
                    raise ValueError(f"landed file {source} can't be read: {e}") from e

    return files.select("content", *LANDING_COLUMNS).mapInArrow(read, schema)


def _typed(c: Column, kind: T.DataType) -> Column:
    """Text as a value of a column's type; text that is none becomes NULL."""
    if isinstance(kind, T.IntegralType):        # upstream writes 3.0 where a column has gaps
        return F.when(trim_spaces(c).rlike(WHOLE_NUMBER), F.split(trim_spaces(c), r"\.")[0].try_cast(kind))
    return c if isinstance(kind, T.StringType) else trim_spaces(c).try_cast(kind)


def type_landed_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Landed text lines in the columns and types of ``schema``, then the columns it doesn't know."""
    kinds = {f.name: f.dataType for f in lines.schema.fields}
    known = [(F.lit(None).cast(f.dataType) if f.name not in kinds
              else F.col(f"`{f.name}`") if kinds[f.name] == f.dataType
              else _typed(F.col(f"`{f.name}`"), f.dataType)).alias(f.name) for f in schema.fields]
    return lines.select(*known, *[F.col(f"`{c}`") for c in lines.columns if c not in schema.names])


def read_landed_csv(spark: SparkSession, paths: str | Sequence[str],
                    schema: T.StructType | None = None) -> DataFrame:
    """The lines of landed files in folders, with ``source_file`` and ``landed_at`` added.

    Without ``schema`` every column is text; with one, its columns come first and are typed.
    """
    files = spark.read.format("binaryFile").load(list(paths) if not isinstance(paths, str) else paths)
    lines = unpack_landed_files(files.select(
        "content", F.col("path").alias("source_file"),
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_at")))
    return lines if schema is None else type_landed_lines(lines, schema)
