"""Whitening of embeddings, with the covariance recovered from variances of sums."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.llm.common import read_table

SCALE, SHIFT = 1024, 100_000    # an entry c counts as the whole number floor(SCALE * c) + SHIFT
COMPONENTS = 8                  # components returned for each row
BLOCK = 2048                    # vectors whose products are summed at a time
LARGE = 1 << 24                 # beyond this distance from the mean, Python's integers add up
FLAT = 1e-12                    # share of the total variance that a component needs to be scaled


@dataclass
class Whitening:
    """What turns vectors into uncorrelated components of variance one."""

    n: int                      # vectors it was fitted on
    sums: list[int]             # of every dimension
    axes: np.ndarray            # a unit eigenvector in each column, by falling eigenvalue
    values: np.ndarray          # their eigenvalues
    explained: np.ndarray       # each one's share of the total variance
    identity_error: float       # largest entry of the whitened covariance minus the identity


def _vectors(column: pa.Array, size: int | None = None) -> list[tuple[np.ndarray, np.ndarray]]:
    """The usable vectors of a column as whole numbers: [(their places, a row for each)] by length.

    Left out are null vectors, empty ones and those with an entry that is null, not finite or too
    large for 64 bits.
    """
    values, length = column.flatten(), column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    entries = values.cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    start, found = np.cumsum(length) - length, []
    for d in ([size] if size else np.unique(length[length > 0]).tolist()):
        at = np.flatnonzero(length == d)
        rows = np.floor(entries[start[at][:, None] + np.arange(d)] * SCALE)
        usable = (np.abs(rows) < 2.0 ** 62).all(axis=1)
        found.append((at[usable], rows[usable].astype(np.int64) + SHIFT))
    return found


def _add(rows: np.ndarray, power: int) -> list[int]:
    """The exact sum of every column, of the entries or of their squares."""
    if not len(rows) or np.abs(rows).max() <= LARGE:
        return (rows.sum(axis=0) if power == 1 else np.einsum("ij,ij->j", rows, rows)).tolist()
    return (rows.astype(object) ** power).sum(axis=0).tolist()


def _summed(df: DataFrame, vector: str, run, fields: str) -> list:
    """Each task's exact sums, added up by name; they travel as decimals."""
    keys = [f.split()[0] for f in fields.split(", ")[:-1]]
    return df.select(vector).mapInArrow(run, fields).groupBy(*keys).agg(F.sum("total")).collect()


def _emit(names: list[str], totals: dict[tuple, int]) -> pa.RecordBatch:
    keys = list(totals)
    columns = [pa.array([k[i] for k in keys], pa.int32()) for i in range(len(names))]
    return pa.RecordBatch.from_arrays(
        [*columns, pa.array([str(totals[k]) for k in keys], pa.string()).cast(pa.decimal128(38, 0))],
        names=[*names, "total"])


def _means(df: DataFrame, vector: str) -> tuple[int, list[int]]:
    """How many usable vectors there are and the sum of each dimension."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple, int] = {}
        for batch in batches:
            for at, rows in _vectors(batch.column(0)):
                d = rows.shape[1]
                for i, total in enumerate([len(at), *_add(rows, 1)]):
                    totals[d, i] = totals.get((d, i), 0) + total
        yield _emit(["size", "place"], totals)

    found = {(r[0], r[1]): int(r[2]) for r in _summed(
        df, vector, run, "size int, place int, total decimal(38,0)")}
    counts = {d: n for (d, i), n in found.items() if i == 0 and n}
    size = max(counts, key=lambda d: (counts[d], d), default=0)
    return counts.get(size, 0), [found[size, i + 1] for i in range(size)]


def _covariance(df: DataFrame, vector: str, n: int, sums: list[int]) -> np.ndarray:
    """The covariance matrix, from variances alone: 2 cov(a, b) = var(a + b) - var(a) - var(b).

    Tasks add up the squares of every dimension and of every sum of two, measured from the whole
    number nearest the mean. These sums are exact, and so is the correction for the rest.
    """
    d, centre = len(sums), [round(Fraction(s, n)) for s in sums]
    first, second = np.triu_indices(d, 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [0] * (d + len(first))
        for batch in batches:
            for _, rows in _vectors(batch.column(0), d):
                rows = rows - np.array(centre)
                for i in range(0, len(rows), BLOCK):
                    part = np.asfortranarray(rows[i:i + BLOCK])
                    new = _add(part, 2)
                    for k in range(d - 1):
                        new += _add(part[:, k:k + 1] + part[:, k + 1:], 2)
                    totals = [a + b for a, b in zip(totals, new, strict=True)]
        yield _emit(["place"], {(i,): t for i, t in enumerate(totals)})

    squares = {r[0]: int(r[1]) for r in _summed(df, vector, run, "place int, total decimal(38,0)")}
    rest = [s - n * c for s, c in zip(sums, centre, strict=True)]
    spread = [n * squares[i] - rest[i] ** 2 for i in range(d)]          # n * n times the variance
    both = [n * squares[d + k] - (rest[i] + rest[j]) ** 2
            for k, (i, j) in enumerate(zip(first.tolist(), second.tolist(), strict=True))]
    covariance = np.diag([float(Fraction(v, n * n)) for v in spread])
    covariance[first, second] = covariance[second, first] = [
        float(Fraction(v - spread[i] - spread[j], 2 * n * n))
        for v, i, j in zip(both, first.tolist(), second.tolist(), strict=True)]
    return covariance


def fit_whitening(df: DataFrame, vector: str = "embedding") -> Whitening | None:
    """Fit on all usable vectors of a table; None if there is none.

    A vector is usable if no entry is null or not finite, and if it has the table's most frequent
    length. Only sums come to the driver, as many as there are pairs of dimensions.
    """
    n, sums = _means(df, vector)
    if not n:
        return None
    covariance = _covariance(df, vector, n, sums)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    total = float(np.trace(covariance))
    used = values > FLAT * total
    values, axes = values[used], axes[:, used]
    scaled = axes / np.sqrt(values)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(values))).max(initial=0.0)
    return Whitening(n, sums, axes, values, values / total if total else values, float(error))


def whiten(df: DataFrame, model: Whitening | None, vector: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """One row for each usable vector and component, with the other columns of its row.

    ``whitened`` is the centred vector along the component, over its standard deviation.
    ``deviation`` is the sum over dimensions of (n * x - sum of x) squared, exact; NULL beyond 64
    bits. Components without variance, as where all vectors are equal, are left out. Repeated rows
    are each returned; input columns named like new ones are replaced.
    """
    new = [("component", T.IntegerType()), ("n", T.LongType()), ("deviation", T.LongType()),
           ("whitened", T.DoubleType()), ("explained", T.DoubleType()), ("identity_error", T.DoubleType())]
    kept = [f for f in df.schema.fields if f.name != vector and f.name.lower() not in dict(new)]
    schema = T.StructType(kept + [T.StructField(*f) for f in new])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not model:
            return
        k = min(components, len(model.values))
        scaled = model.axes[:, :k] / np.sqrt(model.values[:k])
        mean = [Fraction(s, model.n) for s in model.sums]
        whole = np.array([round(m) for m in mean])
        part = np.array([float(m - round(m)) for m in mean])
        rest = np.array([s - model.n * round(m) for s, m in zip(model.sums, mean, strict=True)], object)
        for batch in batches:
            for at, rows in _vectors(batch.column(vector), len(mean)):
                centred = rows - whole
                far = np.abs(centred).max(initial=0) + 1
                if int(far) ** 2 * model.n ** 2 * len(mean) < 1 << 62:
                    deviation = ((centred * model.n - rest.astype(np.int64)) ** 2).sum(axis=1).tolist()
                else:
                    deviation = ((centred.astype(object) * model.n - rest) ** 2).sum(axis=1).tolist()
                    deviation = [x if x < 1 << 63 else None for x in deviation]
                each = np.repeat(at, k)
                yield pa.RecordBatch.from_arrays([
                    *[batch.column(f.name).take(pa.array(each)) for f in kept],
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(at))),
                    pa.array(np.full(len(each), model.n)),
                    pa.array(deviation, pa.int64()).take(pa.array(np.repeat(np.arange(len(at)), k))),
                    pa.array(((centred - part) @ scaled).ravel()),
                    pa.array(np.tile(model.explained[:k], len(at))),
                    pa.array(np.full(len(each), model.identity_error))], names=schema.names)

    return df.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first components of every embedding, fitted on all of them."""
    rows = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return whiten(rows, fit_whitening(rows))
