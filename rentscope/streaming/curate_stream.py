"""Incremental curation: landed listing lines to curated Parquet, micro-batch by micro-batch.

The curation rules are the same narrow projection as the batch job. The file sink writes
each micro-batch into the ``dataset``/``snapshot_date`` partitions and records committed
files in its metadata log, so a restart neither loses nor duplicates a line, and lines of
one snapshot that land in several batches all end up in that snapshot's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rentscope.operators.curate import curate, stage
from rentscope.plans.listings import today
from rentscope.session import apply_job_conf, table_key, work_dir
from rentscope.sources.curated_store import read_curated
from rentscope.sources.tables import table_path
from rentscope.streaming import table_glob


def start_curation(spark: SparkSession, source: str, output: str, checkpoint: str,
                   schema, max_bytes_per_trigger: int = 100 << 30) -> StreamingQuery:
    """Start the stream over landed files at ``source`` (oldest files first).

    Missing scrape dates stay open in the output; reading it fills them with a run date.
    """
    lines = (spark.readStream.schema(schema)
             .option("maxBytesPerTrigger", max_bytes_per_trigger)
             .option("latestFirst", "false")
             .parquet(source))
    return (curate(stage(lines), None).writeStream
            .format("parquet")
            .partitionBy("dataset", "snapshot_date")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start(output))


def curate_available(spark: SparkSession, source: str, output: str, checkpoint: str,
                     run_date: str, schema, max_bytes_per_trigger: int = 100 << 30) -> DataFrame:
    """Curate every file landed so far that the checkpoint has not committed; return all output."""
    apply_job_conf(spark)
    q = start_curation(spark, source, output, checkpoint, schema, max_bytes_per_trigger)
    q.awaitTermination()
    return read_curated(spark, output, run_date=run_date)


def curate_listings_incremental(spark: SparkSession, folder: str, run_date: str | None = None
                                ) -> DataFrame:
    """Curate the landed listings table as a stream (resuming from its checkpoint)."""
    raw_path = table_path(folder, "listings_raw")
    store = work_dir(spark, "curate_stream", table_key(spark, raw_path))
    schema = spark.read.parquet(raw_path).schema
    return curate_available(spark, table_glob(folder, "listings_raw"), f"{store}/curated",
                            f"{store}/checkpoint", run_date or today(), schema)
