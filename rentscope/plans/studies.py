"""Studies of the price model: which columns matter, and how well it foresees new listings."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.operators import features as FE
from rentscope.operators.backtest import backtest
from rentscope.operators.selection import ROUNDS, numbered_features, select_features
from rentscope.plans.curated import curated_store
from rentscope.plans.listings import current_listings
from rentscope.schema import LABEL_COLUMN
from rentscope.session import work_dir
from rentscope.sources.curated_store import read_curated

CUTOFFS = (dt.date(2018, 12, 31), dt.date(2019, 12, 31))


def step_store(spark: SparkSession, study: str) -> Callable[[DataFrame, str], DataFrame]:
    """Writes the steps of one run to the shared work folder and reads them back."""
    run = uuid.uuid4().hex

    def store(rows: DataFrame, name: str) -> DataFrame:
        path = work_dir(spark, study, run, name)
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    return store


def select_price_features(spark: SparkSession, folder: str, rounds: int = ROUNDS, seed: int = 1) -> DataFrame:
    """Which columns of current listings truly tell something about the price."""
    rows = FE.drop_non_features(current_listings(spark, folder)).where(F.col(LABEL_COLUMN).isNotNull())
    features = [c for c in rows.columns if c not in ("id", LABEL_COLUMN)]
    coded = step_store(spark, "feature_selection")(numbered_features(rows, features, LABEL_COLUMN), "rows")
    return select_features(coded, features, rounds, seed)


def backtest_price_model(spark: SparkSession, folder: str, cutoffs: Sequence[dt.date] = CUTOFFS,
                         seed: int = 1) -> DataFrame:
    """Monthly errors on listings that appeared after the model's last training snapshot."""
    rows = backtest(read_curated(spark, curated_store(spark, folder)), list(cutoffs),
                    step_store(spark, "backtests"), seed)
    return rows if rows is not None else spark.createDataFrame(
        [], "cutoff date, month date, n_rows bigint, mae double, baseline_mae double")
