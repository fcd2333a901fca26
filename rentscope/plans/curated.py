"""The curated store of a landed table, kept current snapshot by snapshot.

The store belongs to the table, not to one state of it: a later session, or one that finds new
files, curates only the snapshots whose landed files changed. Layout below the table's folder::

    curated/generation=<g>/dataset=.../snapshot_date=.../   curated rows
    files/version=<n>/generation=<g>/input=<key>/           files behind them, one row per snapshot and file

The file list is published by one rename after the rows are written, so a run that stops in
between is simply repeated by the next one. A snapshot that vanished from the table starts a new
generation, built in full. One job at a time may update a store.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.functions.paths import dataset_from_source, snapshot_date_from_source
from rentscope.operators import curate as C
from rentscope.session import apply_job_conf, input_key, table_key, work_dir
from rentscope.sources import storage
from rentscope.sources.curated_store import write_curated
from rentscope.sources.tables import read_table, table_path

SNAPSHOT = ("dataset", "snapshot_date")
FILE_SCHEMA = ("dataset string, snapshot_date date, file_path string, file_size bigint, "
               "file_modification_time timestamp")


def landed_files(raw: DataFrame) -> DataFrame:
    """Which files hold lines of which snapshot; only the landing path column is read."""
    files = ("file_path", "file_size", "file_modification_time")
    # Landing paths are parsed once for each pair, not for each line.
    pairs = raw.select("source_file", *[f"_metadata.{c}" for c in files]).distinct()
    return pairs.select(dataset_from_source("source_file").alias("dataset"),
                        snapshot_date_from_source("source_file").alias("snapshot_date"), *files).distinct()


def changed_snapshots(now: DataFrame, before: DataFrame) -> DataFrame:
    """Snapshots with a file that only one of the two file lists has."""
    sides = now.withColumn("side", F.lit(1)).unionByName(before.withColumn("side", F.lit(-1)))
    return (sides.groupBy(*now.columns).agg(F.sum("side").alias("side")).where("side <> 0")
            .select(*SNAPSHOT).distinct())


def of_snapshots(rows: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The rows of the given snapshots; an unreadable landing path (NULL) counts as one too."""
    keys = snapshots.select(F.col("dataset").alias("_d"), F.col("snapshot_date").alias("_s"))
    return rows.join(keys, F.col("dataset").eqNullSafe(F.col("_d"))
                     & F.col("snapshot_date").eqNullSafe(F.col("_s")), "left_semi")


def _latest(spark: SparkSession, root: str) -> tuple[int, int, str | None]:
    """Version, generation and input key of the newest published file list."""
    found = [(int(p["version"]), int(p["generation"]), p["input"])
             for p in storage.list_partitions(spark, f"{root}/files", 3)]
    return max(found, default=(0, 0, None))


def _files_path(root: str, version: int, generation: int, key: str) -> str:
    return f"{root}/files/version={version}/generation={generation}/input={key}"


def _store_root(spark: SparkSession, folder: str) -> str:
    return work_dir(spark, "curated_store", table_key(spark, table_path(folder, "listings_raw")))


def curated_store(spark: SparkSession, folder: str) -> str:
    """Bring the curated store of ``folder``'s landed lines up to date; return its data folder.

    Missing scrape dates stay open in the store and are filled when it is read, so it serves
    every run date.
    """
    apply_job_conf(spark)
    root = _store_root(spark, folder)
    key = input_key(spark, table_path(folder, "listings_raw"))
    version, generation, covered = _latest(spark, root)
    if covered == key:
        return f"{root}/curated/generation={generation}"

    raw = read_table(spark, folder, "listings_raw")
    pending = f"{root}/pending/{uuid.uuid4().hex}"
    landed_files(raw).write.parquet(pending)
    now = spark.read.schema(FILE_SCHEMA).parquet(pending)
    lines, changed = raw, None
    if covered is not None:
        before = spark.read.schema(FILE_SCHEMA).parquet(_files_path(root, version, generation, covered))
        if before.select(*SNAPSHOT).subtract(now.select(*SNAPSHOT)).isEmpty():
            changed = changed_snapshots(now, before)
            paths = [r["file_path"] for r in
                     of_snapshots(now, changed).select("file_path").distinct().collect()]
            # A filter on the file path skips all other files before any is opened.
            lines = raw.where(F.col("_metadata.file_path").isin(paths))
        else:
            generation += 1
    rows = C.with_snapshot_keys(C.stage(lines))
    if changed is not None:
        rows = of_snapshots(rows, changed)
    data = f"{root}/curated/generation={generation}"
    write_curated(C.curate(rows, None), data)
    storage.publish(spark, pending, _files_path(root, version + 1, generation, key))
    return data


def latest_snapshots(spark: SparkSession, data: str) -> list[tuple[str, dt.date]]:
    """Each dataset's greatest snapshot date, from the store's folder names alone."""
    best: dict[str, dt.date] = {}
    for d, day in stored_snapshots(spark, data):
        if d not in best or day > best[d]:
            best[d] = day
    return sorted(best.items())


def stored_snapshots(spark: SparkSession, data: str) -> set[tuple[str, dt.date]]:
    """The (dataset, snapshot_date) pairs that have curated rows."""
    return {(p["dataset"], dt.date.fromisoformat(p["snapshot_date"]))
            for p in storage.list_partitions(spark, data, 2)
            if p["dataset"] is not None and p["snapshot_date"] is not None}


def current_key(spark: SparkSession, folder: str) -> str:
    """A key of the current snapshots' files: results derived from current rows live under it."""
    curated_store(spark, folder)
    root = _store_root(spark, folder)
    files = spark.read.schema(FILE_SCHEMA).parquet(_files_path(root, *_latest(spark, root)))
    latest = files.groupBy("dataset").agg(F.max("snapshot_date").alias("snapshot_date"))
    mixed = (files.join(latest, list(SNAPSHOT), "left_semi")
             .agg(F.bit_xor(F.xxhash64(*files.columns)).alias("h")).first()["h"])
    return f"{(mixed or 0) % 2**64:016x}"
