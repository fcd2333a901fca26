"""Which columns carry information about the price: Boruta selection with shuffled copies."""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.operators.features import category_dictionary, dictionary_labels

ROUNDS = 20             # forests, each with new copies
CONFIDENCE = 0.01       # chance that any useless column is confirmed, or any useful one rejected
TREES, DEPTH, BINS = 30, 6, 64
BUCKET_ROWS = 4096      # rows among which values are shuffled, about
TASK_ROWS = 50_000      # rows of a task, about
AT_ONCE = 4             # forests that grow side by side


def numbered_features(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """(x, label): the features as one array of numbers, text as the place of its label.

    A missing value is a value of its own, below all others, so no row is lost. The label is
    log(1 + price): some prices are far too high to learn from otherwise.
    """
    text = [f.name for f in df.schema.fields
            if f.name in features and isinstance(f.dataType, T.StringType)]
    labels = dictionary_labels(category_dictionary(df, text), text) if text else {}

    def number(name: str) -> F.Column:
        if name not in labels:
            return F.coalesce(F.nanvl(F.col(name).cast("double"), F.lit(None)), F.lit(-1.0))
        known = F.array(*[F.lit(v) for v in labels[name]]).cast("array<string>")
        return F.coalesce(F.array_position(known, F.col(name)), F.lit(0)).cast("double")

    return df.select(F.array(*[number(f) for f in features]).alias("x"),
                     F.log1p(F.greatest(F.col(label).cast("double"), F.lit(0.0))).alias("label"))


def with_shuffled_copy(rows: DataFrame, number: int, n_rows: int) -> DataFrame:
    """Add ``copy``: the features of another row, each row's being used once.

    Rows are dealt into buckets by a hash that is new in each round, and pass their features on
    within the bucket in the order of another. That is a random permutation made by one shuffle; it
    depends on the rows alone, not on how they are spread over tasks.
    """
    def mixed(salt: str) -> F.Column:
        return F.xxhash64(F.lit(f"{salt} {number}"), "x", "label")

    own = Window.partitionBy("bucket").orderBy("place")
    return (rows.withColumns({"bucket": F.pmod(mixed("bucket"), F.lit(1 + n_rows // BUCKET_ROWS)),
                              "place": mixed("place")})
            .repartition(1 + n_rows // TASK_ROWS, "bucket")
            .withColumn("copy", F.coalesce(F.lead("x").over(own), F.first("x").over(own))))


def round_hits(rows: DataFrame, n_features: int, number: int, n_rows: int, seed: int) -> list[bool]:
    """Which features a forest finds more important than every shuffled copy."""
    both = with_shuffled_copy(rows, number, n_rows).select(
        array_to_vector(F.concat("x", "copy")).alias("features"), "label")
    forest = RandomForestRegressor(numTrees=TREES, maxDepth=DEPTH, maxBins=BINS, seed=seed + number,
                                   featureSubsetStrategy="onethird").fit(both)
    weight = forest.featureImportances.toArray()
    return (weight[:n_features] > weight[n_features:].max()).tolist()


def decide(hits: int, rounds: int, level: float) -> str:
    """Two-sided binomial test of ``hits`` against half the rounds."""
    tail = sum(math.comb(rounds, k) for k in range(min(hits, rounds - hits) + 1)) / 2 ** rounds
    if min(1.0, 2 * tail) >= level:
        return "tentative"
    return "confirmed" if 2 * hits > rounds else "rejected"


def select_features(rows: DataFrame, features: Sequence[str], rounds: int = ROUNDS, seed: int = 1,
                    confidence: float = CONFIDENCE) -> DataFrame:
    """(feature, rounds, hits, decision) for the features of ``numbered_features`` rows.

    A feature scores a hit in each round in which it beats the shuffled copies of all features.
    Only importances and one count come to the driver. Without rows nothing scores.
    """
    n_rows, hits = rows.count(), [0] * len(features)
    if n_rows:
        with ThreadPoolExecutor(AT_ONCE) as pool:
            for scored in pool.map(lambda i: round_hits(rows, len(features), i, n_rows, seed), range(rounds)):
                hits = [h + s for h, s in zip(hits, scored, strict=True)]
    return rows.sparkSession.createDataFrame(
        [(f, rounds, h, decide(h, rounds, confidence / len(features)))
         for f, h in zip(features, hits, strict=True)],
        "feature string, rounds int, hits int, decision string")
