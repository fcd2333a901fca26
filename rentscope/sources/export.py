"""Exporting a query result as CSV files and reading it back with its own types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EXPORT_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
                  "nullValue": "", "ignoreLeadingWhiteSpace": "false",
                  "ignoreTrailingWhiteSpace": "false"}


def export_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV with a header; NULL is an empty field, text is quoted as needed.

    By default an existing ``path`` is an error; pass ``mode`` to choose otherwise."""
    df.write.mode(mode).options(**EXPORT_OPTIONS).csv(path)


def read_export(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read an export back with the schema of ``like`` (types kept, nothing inferred)."""
    return (spark.read.schema(like.schema).options(**EXPORT_OPTIONS)
            .option("multiLine", "true").option("mode", "FAILFAST").csv(path))
