"""Model preparation: column selection, fills, category codes, split and assembly.

Statistics (means, label lists) are computed with one aggregate each and only those
few numbers or labels reach the driver, where they become model parameters. Rows never
leave the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.schema import (
    CATEGORICAL_COLUMNS, FEATURE_COLUMNS, LABEL_COLUMN, MEAN_FILL_COLUMNS, NON_FEATURE_COLUMNS,
    ONE_FILL_COLUMNS, PARTITION_COLUMNS, TRUNCATED_MEAN_FILL_COLUMNS,
)

MEAN_COLUMNS = (*MEAN_FILL_COLUMNS, *TRUNCATED_MEAN_FILL_COLUMNS)


def drop_non_features(current: DataFrame, columns: Sequence[str] = NON_FEATURE_COLUMNS,
                      also: Sequence[str] = PARTITION_COLUMNS) -> DataFrame:
    """Drop identity, host, place and date columns (and the snapshot keys); ``id`` is kept."""
    drop = set(columns) | set(also)
    return current.select(*[c for c in current.columns if c not in drop])


def columns_by_type(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """Name the text and the numeric columns of ``schema`` with their 0-based position."""
    rows = []
    for i, f in enumerate(schema.fields):
        if isinstance(f.dataType, T.StringType):
            rows.append((f.name, "string", i))
        elif isinstance(f.dataType, T.NumericType):
            rows.append((f.name, "numeric", i))
    return spark.createDataFrame(rows, "column_name string, kind string, position int")


def column_means(df: DataFrame, columns: Sequence[str] = MEAN_COLUMNS) -> DataFrame:
    """One row: the mean of each column's non-NULL, non-NaN values (NULL if none)."""
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs.append(F.avg(F.when(~F.isnan(v), v)).alias(f"mean_{c}"))
    return df.agg(*aggs)


def fitted_means(df: DataFrame, columns: Sequence[str] = MEAN_COLUMNS) -> dict[str, float | None]:
    """The means of ``column_means`` as driver-side parameters."""
    row = column_means(df, columns).first()
    return {c: row[f"mean_{c}"] for c in columns}


def truncate(value: float | None) -> float | None:
    """Drop the fraction toward zero: 2.7 -> 2.0, -1.5 -> -1.0."""
    return None if value is None else float(int(value))


def fill_values(means: dict[str, float | None]) -> dict[str, float | None]:
    """Fill value of every filled column: mean, truncated mean, or 1.0 for room counts."""
    fills: dict[str, float | None] = {}
    for c in MEAN_FILL_COLUMNS:
        fills[c] = means.get(c)
    for c in TRUNCATED_MEAN_FILL_COLUMNS:
        fills[c] = truncate(means.get(c))
    for c in ONE_FILL_COLUMNS:
        fills[c] = 1.0
    return fills


def apply_fills(df: DataFrame, fills: dict[str, float | None]) -> DataFrame:
    """Each filled column as double, NULL (or NaN) replaced by its fill value when there is one."""
    out = {}
    for c, v in fills.items():
        x = F.col(c).cast("double")
        x = F.when(~F.isnan(x), x)
        out[c] = x if v is None else F.coalesce(x, F.lit(float(v)))
    return df.withColumns(out)


def category_dictionary(df: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """(column_name, label, code): sorted distinct non-NULL labels numbered from 0.

    Sorting is Spark's string order, i.e. by Unicode code point ('Guest suite' <
    'Guesthouse' < 'Zoo' < 'apple'). The window runs after ``distinct``, so it sees one
    row per label, never the rows of a hot label.
    """
    labels = (df.select(*columns).unpivot([], list(columns), "column_name", "label")
              .where(F.col("label").isNotNull()).distinct())
    w = Window.partitionBy("column_name").orderBy("label")
    return labels.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def dictionary_labels(dictionary: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS
                      ) -> dict[str, list[str]]:
    """Labels of each column in code order (model parameters; bounded by label cardinality)."""
    rows = dictionary.select("column_name", "label", "code").collect()
    by_col: dict[str, list[tuple[int, str]]] = {c: [] for c in columns}
    for r in rows:
        if r["column_name"] in by_col:
            by_col[r["column_name"]].append((r["code"], r["label"]))
    return {c: [label for _, label in sorted(v)] for c, v in by_col.items()}


def encode_with_dictionary(df: DataFrame, labels: dict[str, list[str]]) -> DataFrame:
    """Replace each categorical label by its code; NULL or unknown gets ``len(labels)``."""
    from pyspark.ml.feature import StringIndexerModel
    cols = list(labels)
    coded = df
    for c in cols:
        coded = StringIndexerModel.from_labels(labels[c], inputCol=c, outputCol=f"{c}__code",
                                               handleInvalid="keep").transform(coded)
    return coded.withColumns({c: F.col(f"{c}__code").cast("int") for c in cols}).drop(
        *[f"{c}__code" for c in cols])


def prepare_training_frame(current: DataFrame) -> tuple[DataFrame, dict, dict]:
    """The model's frame (id, eleven features, price) with fills and codes fitted on ``current``.

    Returns the frame, the fill values and the label lists, so a model can reuse them.
    """
    fills = fill_values(fitted_means(current))
    labels = dictionary_labels(category_dictionary(current))
    filled = apply_fills(current, {c: fills[c] for c in ("bedrooms", "beds", "bathrooms",
                                                          "cleaning_fee")})
    coded = encode_with_dictionary(filled, labels)
    frame = coded.select("id", *[F.col(c) for c in FEATURE_COLUMNS],
                         F.col(LABEL_COLUMN).cast("double").alias(LABEL_COLUMN))
    return frame, fills, labels


def select_model_features(prepared: DataFrame) -> DataFrame:
    """Keep id, the eleven features and the price, in model order."""
    return prepared.select("id", *FEATURE_COLUMNS, LABEL_COLUMN)


def assemble(prepared: DataFrame, features: Sequence[str] = FEATURE_COLUMNS,
             label: str = LABEL_COLUMN) -> DataFrame:
    """One array<double> of the features per row beside the label (codes as plain numbers)."""
    arr = F.array(*[F.col(c).cast("double") for c in features])
    return prepared.select("id", arr.alias("features"), F.col(label).cast("double").alias("label"))


def to_json_records(df: DataFrame, key: str = "id") -> DataFrame:
    """Each row as one JSON object with every column present; NULL written as null."""
    return df.select(key, F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
                     .alias("json"))


# ---- repeatable split --------------------------------------------------------------------

def hash_unit(key, seed: int, salt: str = "") -> F.Column:
    """A number in [0, 1) from the first 32 bits of md5('<seed>:<salt><key>').

    It depends only on the key and the seed: the same under any partitioning, row order or
    cluster size, and adding rows never changes the value of an existing key.
    """
    text = F.concat(F.lit(f"{seed}:{salt}"), F.col(key).cast("string"))
    bits = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double")
    return bits / F.lit(float(2 ** 32))


def split_sides(prepared: DataFrame, ratio: float = 0.8, seed: int = 1, key: str = "id"
                ) -> DataFrame:
    """One row per distinct id with side 'train' (hash below ``ratio``) or 'test'."""
    ids = prepared.select(key).distinct()
    return ids.withColumn("side", F.when(hash_unit(key, seed) < ratio, "train").otherwise("test"))


def with_side(df: DataFrame, ratio: float = 0.8, seed: int = 1, key: str = "id") -> DataFrame:
    """Tag every row with its id's side; no shuffle, the side is a function of the id."""
    return df.withColumn("side", F.when(hash_unit(key, seed) < ratio, "train").otherwise("test"))


def with_fold(df: DataFrame, folds: int, seed: int = 1, key: str = "id") -> DataFrame:
    """Tag every row with a cross-validation fold in [0, folds) drawn from its id."""
    return df.withColumn("fold", F.floor(hash_unit(key, seed, "fold:") * folds).cast("int"))
