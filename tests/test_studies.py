"""Feature selection and forward tests of the price model, on made-up listings."""

import datetime as dt
import random
import uuid

import pytest

from rentscope.operators import backtest, selection
from rentscope.operators.features import MEAN_COLUMNS
from rentscope.schema import CATEGORICAL_COLUMNS, FEATURE_COLUMNS, curated_schema


def test_shuffled_copies_use_every_row_once(spark):
    rows = spark.createDataFrame([([float(i), float(-i)], i % 7 * 1.0) for i in range(5000)],
                                 "x array<double>, label double")
    first = selection.with_shuffled_copy(rows, 1, 20_000).collect()
    assert sorted(r["copy"] for r in first) == sorted(r["x"] for r in rows.collect())
    assert sum(r["copy"] == r["x"] for r in first) < 50
    again = selection.with_shuffled_copy(rows.repartition(9), 1, 20_000).collect()
    assert {tuple(r["x"]): r["copy"] for r in again} == {tuple(r["x"]): r["copy"] for r in first}
    other = selection.with_shuffled_copy(rows, 2, 20_000).collect()
    assert {tuple(r["x"]): r["copy"] for r in other} != {tuple(r["x"]): r["copy"] for r in first}


def test_a_planted_feature_is_confirmed(spark):
    rng = random.Random(5)
    sizes = [rng.choice([1, 2, 3, 4, 5, 6, None]) for _ in range(1200)]
    rows = [(s, "same", rng.choice("abcdef"), rng.random() if rng.random() < 0.5 else None, None,
             50.0 * (s or 9)) for s in sizes]
    df = spark.createDataFrame(rows, "size int, constant string, label_x string, noise double, "
                                     "missing string, price double")
    features = df.columns[:-1]
    coded = selection.numbered_features(df, features, "price")
    assert coded.count() == len(rows)
    got = selection.select_features(coded, features).collect()
    assert {r["feature"]: r["decision"] for r in got} == {
        "size": "confirmed", "constant": "rejected", "label_x": "rejected", "noise": "rejected",
        "missing": "rejected"}
    hits = {r["feature"]: r["hits"] for r in got}
    assert hits["size"] == 20 and hits["constant"] == hits["missing"] == 0
    assert selection.select_features(coded.repartition(6), features).collect() == got
    assert {r["hits"] for r in selection.select_features(coded.limit(0), features).collect()} == {0}


@pytest.mark.parametrize(("hits", "decision"), [(0, "rejected"), (2, "rejected"), (3, "tentative"),
                                                (17, "tentative"), (18, "confirmed"), (20, "confirmed")])
def test_decisions_of_twenty_rounds(hits, decision):
    assert selection.decide(hits, 20, 0.01 / 24) == decision


def listings(days, ids, price, label="House"):
    """Curated rows that differ in size and price only."""
    names = [f.name for f in curated_schema().fields]
    base = {c: None for c in names} | {c: label for c in CATEGORICAL_COLUMNS}
    return [tuple((base | {"dataset": "harbor", "id": i, "snapshot_date": day, "accommodates": 1 + i % 6,
                           "guests_included": 1, "price": price(i)})[c] for c in names)
            for day in days for i in ids]


def test_later_rows_do_not_reach_the_model(spark, scratch):
    assert set(MEAN_COLUMNS) | set(FEATURE_COLUMNS) <= set(curated_schema().names)
    days = [dt.date(2018, 11, 4), dt.date(2018, 12, 9)]
    early = listings(days, range(120), lambda i: 40.0 * (1 + i % 6))
    january = listings([dt.date(2019, 1, 6)], range(100, 160), lambda i: 40.0 * (1 + i % 6), "Castle")
    march = listings([dt.date(2019, 3, 3)], range(100, 400), lambda i: 9000.0)
    unpriced = listings([dt.date(2018, 12, 9), dt.date(2019, 2, 3)], range(500, 510), lambda i: None)

    def store(rows, name):
        path = f"{scratch}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    def run(rows):
        df = spark.createDataFrame(rows, curated_schema())
        got = backtest.backtest(df, [dt.date(2017, 1, 1), dt.date(2018, 12, 31)], store)
        return {(r["cutoff"], r["month"]): r[2:] for r in got.collect()}

    cutoff, month = dt.date(2018, 12, 31), dt.date(2019, 1, 1)
    alone, more = run(early + january + unpriced), run(early + january + march)
    assert set(alone) == {(cutoff, month)} and set(more) == {(cutoff, month), (cutoff, dt.date(2019, 3, 1))}
    n_rows, error, baseline = alone[cutoff, month]
    assert n_rows == 40 and error < baseline / 2          # listings 120 to 159 are new
    assert more[cutoff, month] == pytest.approx(alone[cutoff, month], rel=1e-9)
    assert backtest.backtest(spark.createDataFrame([], curated_schema()), [cutoff], store) is None
