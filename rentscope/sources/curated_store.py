"""Curated listings as Parquet partitioned by ``dataset`` and ``snapshot_date``.

Writes replace only the snapshot partitions they contain (dynamic partition overwrite),
so re-curating a snapshot never duplicates it. Reads use the declared schema, so a column
left out of some files (all NULL when they were written) comes back as NULL, and filters
on the partition columns prune whole folders before any file is opened.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.operators.curate import OPEN_DATE, close_dates, drop_null_fields
from rentscope.schema import PARTITION_COLUMNS, curated_schema


def write_curated(df: DataFrame, root: str, drop_null_columns: bool = False,
                  rebalance: bool = True) -> None:
    """Write curated rows; with ``drop_null_columns`` the files omit all-NULL columns.

    Dropping costs one extra aggregate pass over ``df``; the partition columns always stay.
    ``rebalance`` groups rows by snapshot before writing (the ``REBALANCE`` hint), so each
    task writes few snapshot folders; adaptive execution splits a very large snapshot into
    several tasks of the advisory size and merges small ones, avoiding both a hot task and
    a file per task per folder.
    """
    out = drop_null_fields(df, keep=PARTITION_COLUMNS) if drop_null_columns else df
    if rebalance:
        out = out.hint("rebalance", *PARTITION_COLUMNS)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITION_COLUMNS).parquet(root))


def read_curated(spark: SparkSession, root: str,
                 snapshots: Iterable[tuple[str, object]] | None = None,
                 run_date: str | None = None) -> DataFrame:
    """Curated rows with the declared 44-column schema; optionally only some snapshots.

    ``snapshots`` is a small list of (dataset, snapshot_date) pairs; it becomes a
    partition filter, so only those folders are listed and read. ``run_date`` fills the scrape
    dates of a store that was written with open ones.
    """
    schema = curated_schema()
    if run_date is not None:
        schema = schema.add(OPEN_DATE, "boolean")
    df = spark.read.schema(schema).parquet(root)
    if snapshots is not None:
        cond = F.lit(False)
        for d, s in snapshots:
            cond = cond | ((F.col("dataset") == F.lit(d)) & (F.col("snapshot_date") == F.lit(s)))
        df = df.where(cond)
    return df if run_date is None else close_dates(df, run_date)
