"""Training, leaderboard and serving properties (no fixed expected output exists)."""

import math
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentscope.operators import features as FE
from rentscope.plans import training
from tests.compare import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def rmse(df, a, b):
    return df.agg(F.sqrt(F.avg(F.pow(F.col(a) - F.col(b), 2)))).first()[0]


def test_split_is_stable_and_near_ratio(spark, folder):
    prepared = training.prepare_training_frame(spark, folder)
    a = {r.id: r.side for r in FE.split_sides(prepared).collect()}
    b = {r.id: r.side for r in FE.split_sides(prepared.repartition(7).orderBy(F.rand(3))).collect()}
    assert a == b
    n = len(a)
    share = sum(1 for s in a.values() if s == "train") / n
    assert abs(share - 0.8) <= 3 * math.sqrt(0.16 / n) + 0.001


def test_leaderboard_and_best_model(spark, folder):
    board = training.train_price_model(spark, folder)
    rows = board.orderBy("rank").collect()
    assert {r.family for r in rows} >= {"linear", "random_forest", "gbt", "stacked"}
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    assert len({r.n_test for r in rows}) == 1
    avp = training.actual_vs_predicted(spark, folder)
    assert avp.where(F.col("prediction").isNull()).count() == 0
    assert rmse(avp, "prediction", "price") == pytest.approx(rows[0].rmse, rel=1e-6)
    sd = avp.agg(F.stddev_pop("price")).first()[0]
    assert rows[0].rmse < sd


def test_search_and_stack(spark, folder):
    cands = training.search_price_models(spark, folder).collect()
    assert {r.family for r in cands} >= {"linear", "random_forest", "gbt"}
    stack = {r.model_id: r for r in training.stack_best_models(spark, folder).collect()}
    best = min(r.cv_rmse for m, r in stack.items() if m != "stacked")
    assert stack["stacked"].cv_rmse <= best * 1.01
    store = training.train(spark, folder)
    vec = spark.read.parquet(f"{store}/train_vectors")
    sd = vec.agg(F.stddev_pop("label")).first()[0]
    by_family = {}
    for r in cands:
        by_family[r.family] = min(by_family.get(r.family, float("inf")), r.cv_rmse)
    assert all(v < sd for v in by_family.values())


def test_saved_model_scores_identically(spark, folder):
    out = training.save_and_reload_model(spark, folder).collect()
    assert out
    for r in out:
        assert r.prediction_after == pytest.approx(r.prediction_before, rel=1e-9)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_predictions_cover_every_current_row(spark, scale):
    folder = data_dir(scale)
    current = training.current_listings(spark, folder)
    pred = training.predict_listing_prices(spark, folder)
    assert pred.count() == current.count()
    assert pred.where(F.col("prediction").isNull()).count() == 0
    # No model can foresee extreme prices it wasn't shown, so the totals are those of training rows.
    total = (FE.with_side(pred, training.DEFAULT_RATIO, training.DEFAULT_SEED)
             .where("side = 'train' and price is not null")
             .agg(F.sum("price").alias("price"), F.sum("prediction").alias("prediction")).first())
    assert total.prediction == pytest.approx(total.price, rel=0.1)
    seg = training.segment_predicted_vs_actual(spark, folder)
    assert seg.count() and seg.where(F.col("avg_prediction").isNull()).count() == 0


def test_each_family_beats_the_mean_price_on_few_rows(spark):
    folder = data_dir("sf0.001")
    best = {}
    for r in training.search_price_models(spark, folder).collect():
        best[r.family] = min(best.get(r.family, math.inf), r.cv_rmse)
    vectors = spark.read.parquet(f"{training.train(spark, folder)}/train_vectors")
    spread = vectors.agg(F.stddev_pop("label")).first()[0]
    assert len(best) == 3 and max(best.values()) < spread


class Slow:
    """An estimator whose only job takes a while."""

    def __init__(self, seconds):
        self.seconds = seconds

    def fit(self, rows):
        rows.sparkSession.range(1).selectExpr(
            f"reflect('java.lang.Thread', 'sleep', {int(self.seconds * 1000)}L)").collect()
        return self


def test_a_stack_that_ranks_first_is_saved_once(spark, folder):
    import os
    store = training.train(spark, folder)
    best = training.top_models(spark, folder, k=1).first().model_id
    assert set(os.listdir(f"{store}/models".replace("file:", ""))) == {best, "stacked"}


def test_stack_is_saved_as_one_artifact(spark, folder):
    model = training.stacked_model(spark, folder)
    rows = training.test_rows(spark, folder)
    scored = model.transform(rows)
    board = {r.model_id: r.rmse for r in training.train_price_model(spark, folder).collect()}
    assert rmse(scored, "prediction", "label") == pytest.approx(board["stacked"], rel=1e-6)


def test_top_models_head_is_the_saved_model(spark, folder):
    top = training.top_models(spark, folder, k=3).collect()
    board = training.train_price_model(spark, folder).orderBy("rmse", "model_id").collect()
    assert [r.model_id for r in top] == [r.model_id for r in board[:3]]
    store = training.train(spark, folder)
    with open(f"{store}/_COMPLETE".replace("file:", "")) as f:
        assert f.read() == top[0].model_id


def test_json_records_round_trip(spark, folder):
    import json
    frame = training.prepare_training_frame(spark, folder)
    cols = frame.columns

    def norm(d):
        return tuple(None if d[c] is None else float(d[c]) for c in cols)

    want = sorted((norm(r.asDict()) for r in frame.collect()), key=repr)
    records = [json.loads(r.json) for r in training.listings_to_json_records(spark, folder).collect()]
    assert all(set(rec) == set(cols) for rec in records)
    assert sorted((norm(rec) for rec in records), key=repr) == want
