"""Streams over files that land in several groups, with stops between runs."""

import glob
import os
import shutil

from pyspark.sql import functions as F

from rentscope.operators import curate as C
from rentscope.plans.listings import today
from rentscope.streaming.curate_stream import curate_available
from tests.compare import data_dir


def land_in_groups(spark, raw, landing, scratch, groups=4):
    """Split lines by landing time into ``groups`` files and yield after landing each one."""
    bounds = raw.approxQuantile("landed_epoch", [i / groups for i in range(1, groups)], 0.0)
    edges = [float("-inf"), *bounds, float("inf")]
    os.makedirs(landing, exist_ok=True)
    for i in range(groups):
        part = raw.where((F.col("landed_epoch") > edges[i]) & (F.col("landed_epoch") <= edges[i + 1]))
        tmp = f"{scratch}/tmp{i}"
        part.drop("landed_epoch").coalesce(1).write.parquet(tmp)
        for j, f in enumerate(glob.glob(f"{tmp}/*.parquet")):
            shutil.move(f, f"{landing}/landed-{i:03d}-{j}.parquet")
        yield i


def raw_with_epoch(spark, folder):
    raw = spark.read.parquet(f"{folder}/listings_raw.parquet")
    return raw.withColumn("landed_epoch", F.unix_timestamp(F.col("landed_at").cast("timestamp"))
                          .cast("double"))


def test_incremental_curation_equals_batch_across_restarts(spark, scratch):
    folder = data_dir("sf0.001")
    raw = raw_with_epoch(spark, folder)
    schema = spark.read.parquet(f"{folder}/listings_raw.parquet").schema
    landing, out, ck = f"{scratch}/landing", f"{scratch}/curated", f"{scratch}/ck"
    run_date = today()
    for _ in land_in_groups(spark, raw, landing, scratch):
        result = curate_available(spark, landing, out, ck, run_date, schema, 1)
    again = curate_available(spark, landing, out, ck, run_date, schema, 1)
    batch = C.curate_raw(spark.read.parquet(f"{folder}/listings_raw.parquet"), run_date)
    assert result.exceptAll(batch).count() == 0 and batch.exceptAll(result).count() == 0
    assert again.count() == batch.count()


def test_quote_stream_answers_each_request_once_across_restarts(spark, scratch):
    from rentscope.operators.market import segment_average_price
    from rentscope.plans.listings import current_listings
    from rentscope.plans.serving import label_codes, quote_model
    from rentscope.streaming.quote_stream import quote_available

    folder = data_dir("sf0.001")
    reqs = spark.read.parquet(f"{folder}/quote_requests.parquet")
    schema = reqs.schema
    ids = sorted(r.request_id for r in reqs.select("request_id").distinct().collect())
    half = ids[len(ids) // 2]
    first = reqs.where(F.col("request_id") < half)
    # The second file repeats one submission of the first (a double submit landing later)
    # and carries a made-up new request stamped long before everything else.
    again = reqs.where(F.col("request_id") == ids[0])
    late = (reqs.where(F.col("request_id") == ids[0])
            .withColumn("request_id", F.lit(ids[-1] + 1).cast("bigint"))
            .withColumn("submitted_at", F.lit("2000-01-01 00:00:00").cast("timestamp_ntz")))
    second = reqs.where(F.col("request_id") >= half).unionByName(again).unionByName(late)
    landing, store = f"{scratch}/requests", f"{scratch}/store"
    os.makedirs(landing, exist_ok=True)
    model = quote_model(spark, folder)
    averages = segment_average_price(current_listings(spark, folder))
    codes = label_codes(spark, folder)
    for i, part in enumerate([first, second]):
        tmp = f"{scratch}/tmp{i}"
        part.coalesce(1).write.parquet(tmp)
        for j, f in enumerate(glob.glob(f"{tmp}/*.parquet")):
            shutil.move(f, f"{landing}/requests-{i}-{j}.parquet")
        answers = quote_available(spark, landing, schema, model, averages, codes, store)
    got = [r.request_id for r in answers.collect()]
    assert sorted(got) == ids + [ids[-1] + 1]
