"""Continuous quoting: answer price-quote requests as they are submitted.

The model is loaded once per run and the segment averages are computed once per run and
written to the store (a small table, one row per segment), so each micro-batch only
parses, scores and joins its own requests. A repeated submission is answered once: each
batch drops request ids already answered by earlier batches (an anti-join that reads only
the id column of the answer table, so it holds however late a repeat arrives, with no
streaming state to grow). Answers are written per batch id, so a retried batch replaces
exactly its own answers.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.operators import quotes as Q
from rentscope.operators.market import segment_average_price
from rentscope.plans.listings import current_listings
from rentscope.plans.serving import label_codes, quote_model
from rentscope.session import apply_job_conf, table_key, work_dir
from rentscope.sources import storage
from rentscope.sources.storage import exists
from rentscope.sources.tables import table_path
from rentscope.streaming import table_glob

ANSWER_SCHEMA = "request_id bigint, prediction double, avg_price double, n_comparables bigint"


def answered_ids(spark: SparkSession, output: str, before_epoch: int) -> DataFrame | None:
    """Request ids answered by batches other than ``before_epoch`` (None if there are none)."""
    if not storage.exists(spark, output):
        return None
    done = spark.read.schema(ANSWER_SCHEMA + ", batch bigint").parquet(output)
    return done.where(F.col("batch") != before_epoch).select("request_id")


def answer_batch(batch: DataFrame, epoch: int, model: PipelineModel, averages: DataFrame,
                 codes: DataFrame, output: str) -> None:
    parsed = Q.parse_requests(batch)
    done = answered_ids(batch.sparkSession, output, epoch)
    if done is not None:
        parsed = parsed.join(done, "request_id", "left_anti")
    scored = model.transform(Q.encode_labels(parsed, codes)).select(
        "request_id", "neighbourhood_group_cleansed", "property_type", "cancellation_policy",
        "bed_type", "prediction")
    answers = Q.attach_segment_average(scored, averages)
    answers.write.mode("overwrite").parquet(f"{output}/batch={epoch}")


def quote_available(spark: SparkSession, source: str, schema, model: PipelineModel,
                    averages: DataFrame, codes: DataFrame, store: str,
                    max_bytes_per_trigger: int = 100 << 30) -> DataFrame:
    """Answer every submitted request the checkpoint has not committed; return all answers."""
    apply_job_conf(spark)
    requests = (spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes_per_trigger)
                .parquet(source))
    output = f"{store}/answers"
    q = (requests.writeStream
         .foreachBatch(lambda df, epoch: answer_batch(df, epoch, model, averages, codes, output))
         .option("checkpointLocation", f"{store}/checkpoint")
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()
    if not exists(spark, output):       # no request has come yet; any other error is one
        return spark.createDataFrame([], ANSWER_SCHEMA)
    return spark.read.schema(ANSWER_SCHEMA).parquet(output).select(
        "request_id", "prediction", "avg_price", "n_comparables")


def quote_prices_stream(spark: SparkSession, folder: str) -> DataFrame:
    req_path = table_path(folder, "quote_requests")
    store = work_dir(spark, "quote_stream",
                     table_key(spark, req_path, table_path(folder, "listings_raw")))
    model = quote_model(spark, folder)
    run = f"{store}/segment_averages/run={uuid.uuid4().hex}"
    segment_average_price(current_listings(spark, folder)).write.parquet(run)
    averages = spark.read.parquet(run)
    schema = spark.read.parquet(req_path).schema
    return quote_available(spark, table_glob(folder, "quote_requests"), schema, model, averages,
                           label_codes(spark, folder), store)
