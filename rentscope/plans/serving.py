"""Serving jobs: option lists are in ``listings``; here the quote model and quotes."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from rentscope.operators import quotes as Q
from rentscope.plans.curated import current_key
from rentscope.plans.listings import current_listings
from rentscope.session import input_key, work_dir
from rentscope.sources import storage
from rentscope.sources.tables import read_table, table_path


def label_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "label_codes")


def quote_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "quote_requests")


def quote_model_path(spark: SparkSession, folder: str) -> str:
    codes = input_key(spark, table_path(folder, "label_codes"))
    return work_dir(spark, "quote_models", current_key(spark, folder), codes)


def quote_model(spark: SparkSession, folder: str) -> PipelineModel:
    """Load the stored quote model once (fitting and saving it first if there is none).

    The training rows and the model are written to a private folder and published with one
    rename, so a reader never sees half a model.
    """
    path = quote_model_path(spark, folder)
    if not storage.exists(spark, f"{path}/_COMPLETE"):
        work = f"{path}.{uuid.uuid4().hex}.tmp"
        # Training rows are written once: the fit reads them several times.
        Q.quote_training_rows(current_listings(spark, folder), label_codes(spark, folder)).write \
            .parquet(f"{work}/rows")
        Q.fit_quote_model(spark.read.parquet(f"{work}/rows")).write().save(f"{work}/model")
        storage.write_marker(spark, f"{work}/_COMPLETE")
        storage.publish(spark, work, path)
    return PipelineModel.load(f"{path}/model")


def parse_quote_requests(spark: SparkSession, folder: str) -> DataFrame:
    return Q.parse_requests(quote_requests(spark, folder))


def encode_request_labels(spark: SparkSession, folder: str) -> DataFrame:
    return Q.encode_request_labels(quote_requests(spark, folder), label_codes(spark, folder))


def score_quote_requests(spark: SparkSession, folder: str) -> DataFrame:
    model = quote_model(spark, folder)
    return Q.score_requests(model, parse_quote_requests(spark, folder), label_codes(spark, folder))


def quote_prices(spark: SparkSession, folder: str) -> DataFrame:
    model = quote_model(spark, folder)
    return Q.quote(parse_quote_requests(spark, folder), model, current_listings(spark, folder),
                   label_codes(spark, folder))


def quote_comparison_series(spark: SparkSession, folder: str) -> DataFrame:
    return Q.comparison_series(quote_prices(spark, folder))


def label_dictionary_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return Q.label_dictionary_gaps(current_listings(spark, folder), label_codes(spark, folder))
