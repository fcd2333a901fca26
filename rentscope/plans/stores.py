"""Jobs that store a result and read it back: staged text, curated Parquet, CSV export."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.operators import curate as C
from rentscope.operators import market as M
from rentscope.plans.listings import curated_listings, current_listings, staged_lines
from rentscope.session import input_key, work_dir
from rentscope.sources.curated_store import read_curated, write_curated
from rentscope.sources.export import export_csv, read_export
from rentscope.sources.staged_text import read_staged, write_staged
from rentscope.sources.tables import table_path


def _store(spark: SparkSession, folder: str, name: str) -> str:
    return work_dir(spark, name, input_key(spark, table_path(folder, "listings_raw")))


def staged_text_rows(staged: DataFrame) -> DataFrame:
    """Staged lines as text rows: landing columns replaced by zone, dataset and file name."""
    keyed = C.with_snapshot_keys(staged)
    cols = [c for c in staged.columns if c not in ("source_file", "landed_at")]
    return keyed.select(*cols, F.lit("staging").alias("zone"), "dataset",
                        F.concat(F.date_format("snapshot_date", "yyyy-MM-dd"),
                                 F.lit(".csv")).alias("file_name"))


def write_staged_text(spark: SparkSession, folder: str) -> DataFrame:
    """Write every snapshot's staged lines as text and read them back by header."""
    root = f"{_store(spark, folder, 'staged_text')}/text"
    write_staged(staged_text_rows(staged_lines(spark, folder)), root)
    return read_staged(spark, root).drop("zone")


def curate_listings(spark: SparkSession, folder: str, run_date: str | None = None) -> DataFrame:
    """Curate every landed line into the partitioned curated store and return what it holds."""
    return curated_listings(spark, folder, run_date)


def write_curated_parquet(spark: SparkSession, folder: str, run_date: str | None = None
                          ) -> DataFrame:
    """Write curated rows partitioned by snapshot without their all-NULL columns, rewrite one
    snapshot, and read everything back with the declared schema."""
    root = f"{_store(spark, folder, 'curated_roundtrip')}/curated"
    rows = curated_listings(spark, folder, run_date)
    write_curated(rows, root, drop_null_columns=True)
    one = C.current_rows(rows).select("dataset", "snapshot_date").distinct().orderBy(
        "dataset").first()
    if one is not None:
        again = rows.where((F.col("dataset") == one["dataset"])
                           & (F.col("snapshot_date") == one["snapshot_date"]))
        write_curated(again, root)
    return read_curated(spark, root)


def drop_all_null_columns(spark: SparkSession, folder: str) -> DataFrame:
    return C.non_null_counts(curated_listings(spark, folder))


def resolve_mixed_types(spark: SparkSession, folder: str) -> DataFrame:
    staged = staged_lines(spark, folder).select("id", "source_file", "zipcode")
    return C.resolve_mixed_types(staged, ["zipcode"])


def export_result_csv(spark: SparkSession, folder: str) -> DataFrame:
    result = M.segment_average_price(current_listings(spark, folder))
    path = f"{_store(spark, folder, 'exports')}/segment_average_price/run={uuid.uuid4().hex}"
    export_csv(result, path)
    return read_export(spark, path, result)
