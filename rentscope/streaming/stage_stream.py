"""Continuous staging: keep staged text and the staging/archive manifest current as
listing files land.

Each micro-batch is handled by ``foreachBatch``: its snapshot pairs update the manifest
(the latest date per dataset is staged, the rest archived, a late file archived on
arrival), superseded staged folders move to the archive, and the batch's lines are
appended to their snapshot's folder as ``batch=<id>`` so a snapshot spread over several
batches holds each line once. A retried batch rewrites exactly its own folder and
manifest version, so the stream is idempotent across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.operators import curate as C
from rentscope.operators import snapshots as S
from rentscope.plans.refresh import _pairs, _text_dir, commit_manifest, latest_manifest
from rentscope.plans.snapshots import manifest_table
from rentscope.schema import MANIFEST_SCHEMA
from rentscope.session import apply_job_conf, table_key, work_dir
from rentscope.sources import storage
from rentscope.sources.tables import table_path
from rentscope.streaming import table_glob


def stage_batch(spark: SparkSession, batch: DataFrame, epoch: int, prior: DataFrame, store: str
                ) -> None:
    """Stage one micro-batch of raw lines on top of the stored (or else prior) manifest."""
    staged_rows = C.stage(batch)  # fails if a free-text column is absent
    _, stored = latest_manifest(spark, store)
    base = stored if stored is not None else prior.select(*MANIFEST_SCHEMA.fieldNames())
    nxt = S.next_manifest(base, S.snapshot_pairs(batch)).cache()
    before, after = _pairs(base), _pairs(nxt)
    for d, s, z in sorted(after - before):
        other = "archive" if z == "staging" else "staging"
        if (d, s, other) in before:
            storage.move(spark, _text_dir(store, other, d, s), _text_dir(store, z, d, s))
    zones = nxt.select("dataset", "snapshot_date", "zone")
    lines = C.with_snapshot_keys(staged_rows).join(zones,
                                                   ["dataset", "snapshot_date"])
    cols = [c for c in staged_rows.columns if c not in ("source_file", "landed_at")]
    text = lines.select(*cols, "zone", "dataset",
                        F.concat(F.date_format("snapshot_date", "yyyy-MM-dd"),
                                 F.lit(".csv")).alias("file_name"),
                        F.lit(epoch).alias("batch"))
    from rentscope.sources.staged_text import CSV_OPTIONS
    (text.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .options(**{k: v for k, v in CSV_OPTIONS.items() if k not in ("multiLine", "mode")})
     .partitionBy("zone", "dataset", "file_name", "batch").csv(f"{store}/text"))
    commit_manifest(spark, nxt, store, epoch + 1)
    nxt.unpersist()


def stage_available(spark: SparkSession, source: str, schema, prior: DataFrame, store: str,
                    max_bytes_per_trigger: int = 100 << 30) -> DataFrame:
    """Stage every landed file the checkpoint has not committed; return the manifest."""
    apply_job_conf(spark)
    lines = (spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes_per_trigger)
             .parquet(source))
    q = (lines.writeStream
         .foreachBatch(lambda df, epoch: stage_batch(spark, df, epoch, prior, store))
         .option("checkpointLocation", f"{store}/checkpoint")
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()
    _, manifest = latest_manifest(spark, store)
    return manifest if manifest is not None else prior.select(*MANIFEST_SCHEMA.fieldNames())


def stage_landed_files_stream(spark: SparkSession, folder: str) -> DataFrame:
    raw_path = table_path(folder, "listings_raw")
    store = work_dir(spark, "stage_stream",
                     table_key(spark, raw_path, table_path(folder, "snapshot_manifest")))
    schema = spark.read.parquet(raw_path).schema
    return stage_available(spark, table_glob(folder, "listings_raw"), schema,
                           manifest_table(spark, folder), store)
