"""Testing a price model forward in time: trained up to a day, judged on listings new since then."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.operators import features as FE
from rentscope.operators import models as MO
from rentscope.operators.history import LISTING
from rentscope.schema import FEATURE_COLUMNS, LABEL_COLUMN

TASK_ROWS = 50_000      # training rows of a task, about


def in_fixed_order(rows: DataFrame, key: str = "id", task_rows: int = TASK_ROWS) -> DataFrame:
    """The same rows, spread over tasks and sorted by their values alone.

    Learners that draw rows at random draw the same ones again, whatever else the table holds.
    """
    return rows.repartition(1 + rows.count() // task_rows, key).sortWithinPartitions(*rows.columns)


def fit_until(priced: DataFrame, cutoff: dt.date, store: Callable[[DataFrame, str], DataFrame],
              seed: int = 1) -> tuple[PipelineModel, float] | None:
    """A model of the rows up to ``cutoff``, with its fills and codes, and their mean price.

    None if there are no such rows. ``store`` writes a step's rows and reads them back.
    """
    rows = (priced.where(F.col("snapshot_date") <= F.lit(cutoff))
            .select("id", *FEATURE_COLUMNS, *set(FE.MEAN_COLUMNS) - set(FEATURE_COLUMNS), "label"))
    rows = store(in_fixed_order(rows), f"until-{cutoff}")
    mean = rows.agg(F.avg("label")).first()[0]
    if mean is None:
        return None
    fills = FE.fill_values(FE.fitted_means(rows))
    labels = FE.dictionary_labels(FE.category_dictionary(rows))
    preparation = MO.preparation_stages(fills, labels)
    # Typical errors count here, not totals, so predictions stay near the middle of like prices.
    forest = replace(next(c for c in MO.default_candidates(MO.max_bins(labels), seed)
                          if c.model_id == "random_forest_2"), keep_total=False)
    fitted = forest.fit(PipelineModel(stages=preparation).transform(rows).select("features", "label"))
    return MO.single_model_pipeline(preparation, fitted), mean


def backtest(curated: DataFrame, cutoffs: list[dt.date], store: Callable[[DataFrame, str], DataFrame],
             seed: int = 1) -> DataFrame | None:
    """(cutoff, month, n_rows, mae, baseline_mae): errors on listings first seen after each cut-off.

    The baseline predicts the mean training price throughout. A cut-off without training rows gives
    no rows; None if that holds for all.
    """
    priced = curated.where(F.col(LABEL_COLUMN).isNotNull()).withColumn("label", F.col(LABEL_COLUMN).cast("double"))
    parts = []
    for cutoff in cutoffs:
        fitted = fit_until(priced, cutoff, store, seed)
        if fitted is None:
            continue
        model, mean = fitted
        known = priced.where(F.col("snapshot_date") <= F.lit(cutoff)).select(*LISTING).distinct()
        later = (priced.where(F.col("snapshot_date") > F.lit(cutoff)).join(known, list(LISTING), "left_anti"))
        error = F.abs(F.col("prediction") - F.col("label"))
        parts.append(model.transform(later)
                     .groupBy(F.lit(cutoff).alias("cutoff"),
                              F.trunc("snapshot_date", "month").alias("month"))
                     .agg(F.count(F.lit(1)).alias("n_rows"), F.avg(error).alias("mae"),
                          F.avg(F.abs(F.col("label") - F.lit(mean))).alias("baseline_mae")))
    out = parts[0] if parts else None
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
