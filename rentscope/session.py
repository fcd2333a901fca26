"""Session settings and the shared work folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings the jobs are designed for; sizes are per task, not per table.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "rentscope",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or get a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def apply_job_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs rely on (session-scoped, safe to repeat)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    # The JVM only interprets methods of over 8000 bytes. Cleaning all columns of a listing at once
    # makes a longer one, unless Spark is told to split it.
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and stored results.

    This is the folder in ``spark.checkpoint.dir`` itself. Spark gives each session a new folder
    of its own below it, which a later session would not find. Where the setting is absent (tests),
    the folder given to ``setCheckpointDir`` serves. Jobs never fall back to a machine-local one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("no shared work folder: set spark.checkpoint.dir for this session")
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared work folder, e.g. ``work_dir(spark, 'store', key)``."""
    return "/".join([checkpoint_root(spark), "rentscope", *[p.strip("/") for p in parts]])


# Part of every stored table's folder; raised when code writes a store differently than before.
STORE_LAYOUT = 3


def table_key(spark: SparkSession, *paths: str) -> str:
    """A short key for landed tables by their place alone.

    State that grows with a table (curated snapshots, manifests, stream checkpoints) lives under
    it, so a later session, or one that finds more files, carries on where the last one stopped.
    """
    from rentscope.sources.storage import qualified
    text = "|".join([f"layout {STORE_LAYOUT}", *[qualified(spark, p) for p in paths]])
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def input_key(spark: SparkSession, *paths: str) -> str:
    """A short, stable key for a set of input files: their paths, sizes and change times
    (read through the cluster's file system).

    Results that are always computed in full from their input live under this key.
    """
    from rentscope.sources.storage import fingerprint
    h = hashlib.sha1()
    for p in paths:
        h.update(f"{p}|{fingerprint(spark, p)}|".encode())
    return h.hexdigest()[:16]
