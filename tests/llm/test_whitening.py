"""Whitening against numpy's own covariance; all vectors are made up for the tests."""

import numpy as np
import pytest

from rentscope.llm import whitening

FIELDS = "vec_id bigint, v array<double>, n string"


def rows_of(vectors):
    return [(i, v, "s") for i, v in enumerate(vectors)]


@pytest.mark.parametrize("far", [1.0, 3e7])
def test_components_equal_an_eigendecomposition(spark, far):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((400, 6)) @ rng.standard_normal((6, 6)) * far + 5).tolist()
    odd = [None, [], [None] * 6, [1.0] * 5 + [None], [float("nan")] * 6, [1.0] * 5 + [float("inf")], [1.0, 2.0]]
    df = spark.createDataFrame(rows_of(vectors + vectors[:30] + odd), FIELDS).repartition(6)
    got = whitening.whiten(df, whitening.fit_whitening(df, "v"), "v", components=4).toPandas()
    x = [[int(np.floor(1024 * c)) + 100_000 for c in v] for v in vectors + vectors[:30]]
    n, sums = len(x), np.sum(np.array(x, object), axis=0)
    centred = np.array([[float(n * c - s) / n for c, s in zip(v, sums, strict=True)] for v in x])
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    want = (centred @ axes / np.sqrt(values))[:, ::-1][:, :4]
    got = got.sort_values(["vec_id", "component"])
    assert got.vec_id.tolist() == np.repeat(np.arange(n), 4).tolist() and set(got.n) == {n}
    assert np.allclose(np.abs(got.whitened.to_numpy().reshape(n, 4)), np.abs(want), atol=1e-8)
    assert np.allclose(got.explained[:4], values[::-1][:4] / values.sum())
    assert got.identity_error.max() < 1e-9
    exact = [sum((n * c - s) ** 2 for c, s in zip(v, sums, strict=True)) for v in x]
    assert [None if np.isnan(d) else d for d in got.deviation[::4]] == [
        d if d < 1 << 63 else None for d in exact]


def test_tables_without_variance(spark):
    for vectors in ([], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 5):
        df = spark.createDataFrame(rows_of(vectors), FIELDS)
        assert whitening.whiten(df, whitening.fit_whitening(df, "v"), "v").count() == 0


def test_a_constant_dimension_is_no_component(spark):
    df = spark.createDataFrame(rows_of([[float(i), 7.0] for i in range(9)]), FIELDS)
    got = whitening.whiten(df, whitening.fit_whitening(df, "v"), "v").collect()
    assert len(got) == 9 and {r["component"] for r in got} == {1}
    assert abs(sum(r["whitened"] ** 2 for r in got) / 9 - 1) < 1e-9
