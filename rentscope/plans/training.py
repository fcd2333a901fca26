"""The nightly training job and the queries that read its results.

``train_price_model`` fits the preparation on current listings, splits them 80/20 by a
hash of the listing id, searches candidate models of three families with cross-validation
inside a time budget, stacks the best of each family on out-of-fold predictions, ranks
all of them on the held-out rows and saves the winner as one ``PipelineModel``.

Results are stored under the session's shared work folder, keyed by the current snapshots' files, so
serving queries load the saved model instead of training again. Intermediate vectors and
out-of-fold predictions are written as Parquet there, which cuts lineage: a lost executor
recomputes from those files, not from the raw input.
"""

from __future__ import annotations

import logging
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.operators import features as FE
from rentscope.operators import models as MO
from rentscope.plans.curated import current_key
from rentscope.plans.listings import current_listings
from rentscope.schema import LABEL_COLUMN, SEGMENT_COLUMNS
from rentscope.session import work_dir
from rentscope.sources import storage

log = logging.getLogger(__name__)

DEFAULT_BUDGET_S = 60.0
DEFAULT_SEED = 1
DEFAULT_RATIO = 0.8
DEFAULT_FOLDS = 3


def model_store(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED,
                budget_s: float = DEFAULT_BUDGET_S, max_models: int | None = None) -> str:
    key = current_key(spark, folder)
    tag = f"layout3-seed{seed}-b{int(budget_s)}-m{max_models or 'all'}"
    return work_dir(spark, "models", key, tag)


def _labelled(current: DataFrame, ratio: float, seed: int) -> DataFrame:
    return (FE.with_side(current, ratio, seed)
            .where(F.col(LABEL_COLUMN).isNotNull())
            .withColumn("label", F.col(LABEL_COLUMN).cast("double")))


def train(spark: SparkSession, folder: str, budget_s: float = DEFAULT_BUDGET_S,
          seed: int = DEFAULT_SEED, ratio: float = DEFAULT_RATIO, folds: int = DEFAULT_FOLDS,
          max_models: int | None = None, run_date: str | None = None) -> str:
    """Run the whole training job (if its results are not stored yet); return the store path."""
    store = model_store(spark, folder, seed, budget_s, max_models)
    if storage.exists(spark, f"{store}/_COMPLETE"):
        return store
    # Everything is built in a private folder and published with one rename at the end.
    work = f"{store}.{uuid.uuid4().hex}.tmp"

    clock = time.monotonic()

    def phase(name: str) -> None:
        nonlocal clock
        now = time.monotonic()
        log.info("training %s: %.2fs", name, now - clock)
        clock = now

    current_listings(spark, folder, run_date).write.parquet(f"{work}/current")
    current = spark.read.parquet(f"{work}/current")
    fills = FE.fill_values(FE.fitted_means(current))
    labels = FE.dictionary_labels(FE.category_dictionary(current))
    prep = MO.preparation_stages(fills, labels)

    rows = _labelled(current, ratio, seed)
    train_rows = rows.where(F.col("side") == "train")
    test_rows = rows.where(F.col("side") == "test")

    prepared = PipelineModel(stages=prep).transform(train_rows)
    full_prep = prep + MO.linear_stages(prepared, labels)
    vectors = (PipelineModel(stages=full_prep).transform(train_rows)
               .select(F.monotonically_increasing_id().alias("row_id"), "id", "label",
                       MO.TREE_FEATURES, MO.LINEAR_FEATURES))
    vectors = FE.with_fold(vectors, folds, seed)
    vectors.write.parquet(f"{work}/train_vectors")
    train_vec = spark.read.parquet(f"{work}/train_vectors").cache()
    phase("prepare")

    candidates = MO.default_candidates(MO.max_bins(labels), seed)
    fitted = MO.search(train_vec, candidates, folds, budget_s, max_models)
    phase(f"search ({len(fitted)} candidates)")
    MO.out_of_fold(train_vec, fitted, folds).write.parquet(f"{work}/oof")
    oof = spark.read.parquet(f"{work}/oof")

    phase("out-of-fold predictions")
    scores = MO.cv_scores(oof, fitted)
    scores.write.parquet(f"{work}/candidates")
    scores = spark.read.parquet(f"{work}/candidates")
    base_ids = MO.best_per_family(scores)
    by_id = {f.candidate.model_id: f for f in fitted}
    cv = {r["model_id"]: (r["family"], r["cv_rmse"]) for r in scores.collect()}
    best_base = min(base_ids, key=lambda b: (cv[b][1], b))
    combiner, stack_cv, _ = MO.choose_combiner(oof, base_ids, best_base, folds)
    weights = list(combiner.weights)
    phase("stack")

    stack_rows = [(b, cv[b][0], w, cv[b][1]) for b, w in zip(base_ids, weights)]
    stack_rows.append(("stacked", "stacked", None, stack_cv))
    spark.createDataFrame(stack_rows, "model_id string, family string, weight double, cv_rmse double"
                          ).write.parquet(f"{work}/stack")

    # Each model goes to the executors once to score the held-out rows; the stack combines what its
    # base models said. Saving the stack is work for the driver, so it runs beside that.
    stack = MO.stacked_pipeline(full_prep, [by_id[b] for b in base_ids], combiner)
    with ThreadPoolExecutor(max_workers=1) as pool:
        saving = pool.submit(stack.write().save, f"{work}/models/stacked")
        scored = MO.predict_each(PipelineModel(stages=full_prep).transform(test_rows),
                                 {m: f.final for m, f in by_id.items()})
        scored.select(*test_rows.columns, *by_id, combiner.column(base_ids).alias("stacked")
                      ).write.parquet(f"{work}/held_out")
        families = spark.createDataFrame([*((m, cv[m][0]) for m in by_id), ("stacked", "stacked")],
                                         "model_id string, family string")
        predictions = MO.long_predictions(spark.read.parquet(f"{work}/held_out"), [*by_id, "stacked"])
        MO.rank_models(MO.regression_metrics(predictions), families).write.parquet(f"{work}/leaderboard")
        phase("leaderboard")
        saving.result()
    best = spark.read.parquet(f"{work}/leaderboard").where("rank = 1").first()["model_id"]
    if best != "stacked":
        MO.single_model_pipeline(full_prep, by_id[best].final).write().save(f"{work}/models/{best}")
    train_vec.unpersist()
    storage.write_marker(spark, f"{work}/_COMPLETE", best)
    storage.publish(spark, work, store)
    phase("save")
    return store


# ---- queries over the stored results -----------------------------------------------------

def train_price_model(spark: SparkSession, folder: str, budget_s: float = DEFAULT_BUDGET_S,
                      seed: int = DEFAULT_SEED, max_models: int | None = None) -> DataFrame:
    """The leaderboard of the training run (training first if needed)."""
    store = train(spark, folder, budget_s, seed, max_models=max_models)
    return spark.read.parquet(f"{store}/leaderboard")


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return train_price_model(spark, folder)


def top_models(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return train_price_model(spark, folder).orderBy("rmse", "model_id").limit(k)


def search_price_models(spark: SparkSession, folder: str) -> DataFrame:
    store = train(spark, folder)
    return spark.read.parquet(f"{store}/candidates")


def stack_best_models(spark: SparkSession, folder: str) -> DataFrame:
    store = train(spark, folder)
    return spark.read.parquet(f"{store}/stack")


def stacked_model(spark: SparkSession, folder: str) -> PipelineModel:
    """The saved stack: preparation, the best model of each family and the combiner."""
    return PipelineModel.load(f"{train(spark, folder)}/models/stacked")


def best_id(spark: SparkSession, store: str) -> str:
    """The model_id of rank 1, which names the folder of the saved model."""
    return storage.first_line(spark, f"{store}/_COMPLETE")


def best_model(spark: SparkSession, folder: str) -> PipelineModel:
    """The saved rank 1 model, loaded once."""
    store = train(spark, folder)
    return PipelineModel.load(f"{store}/models/{best_id(spark, store)}")


def stored_current(spark: SparkSession, folder: str) -> DataFrame:
    """The current rows the stored models were trained on."""
    return spark.read.parquet(f"{train(spark, folder)}/current")


def test_rows(spark: SparkSession, folder: str, ratio: float = DEFAULT_RATIO,
              seed: int = DEFAULT_SEED) -> DataFrame:
    """Held-out current rows with a price (repeats kept), as used by the leaderboard."""
    rows = _labelled(stored_current(spark, folder), ratio, seed)
    return rows.where(F.col("side") == "test")


def actual_vs_predicted(spark: SparkSession, folder: str) -> DataFrame:
    model = best_model(spark, folder)
    return model.transform(test_rows(spark, folder)).select(
        "id", F.col("label").alias("price"), F.col("prediction").cast("double").alias("prediction"))


def predict_listing_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Every current row (NULL prices included) scored by the saved best model."""
    model = best_model(spark, folder)
    return model.transform(stored_current(spark, folder)).select(
        "id", F.col(LABEL_COLUMN).cast("double").alias("price"),
        F.col("prediction").cast("double").alias("prediction"))


def segment_predicted_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    model = best_model(spark, folder)
    scored = model.transform(stored_current(spark, folder))
    cond = F.lit(True)
    for k in SEGMENT_COLUMNS:
        cond = cond & F.col(k).isNotNull()
    return (scored.where(cond).groupBy(*SEGMENT_COLUMNS)
            .agg(F.avg(F.col(LABEL_COLUMN).cast("double")).alias("avg_price"),
                 F.avg(F.col("prediction").cast("double")).alias("avg_prediction"),
                 F.count(F.lit(1)).alias("n_comparables")))


def save_and_reload_model(spark: SparkSession, folder: str) -> DataFrame:
    """The test rows as scored by the best model when it was fitted, and by the saved one.

    The saved model is loaded through a separate session: its folder alone must be enough to score.
    """
    store = train(spark, folder)
    best = best_id(spark, store)
    loaded = PipelineModel.read().session(spark.newSession()).load(f"{store}/models/{best}")
    return loaded.transform(spark.read.parquet(f"{store}/held_out")).select(
        "id", F.col(best).alias("prediction_before"), F.col("prediction").cast("double").alias("prediction_after"))


# ---- preparation queries -------------------------------------------------------------------

def prepare_training_frame(spark: SparkSession, folder: str) -> DataFrame:
    frame, _, _ = FE.prepare_training_frame(current_listings(spark, folder))
    return frame


def split_train_test(spark: SparkSession, folder: str, ratio: float = DEFAULT_RATIO,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    return FE.split_sides(prepare_training_frame(spark, folder), ratio, seed)


def assemble_training_frame(spark: SparkSession, folder: str) -> DataFrame:
    return FE.assemble(prepare_training_frame(spark, folder))


def select_model_features(spark: SparkSession, folder: str) -> DataFrame:
    return FE.select_model_features(prepare_training_frame(spark, folder))


def listings_to_json_records(spark: SparkSession, folder: str) -> DataFrame:
    return FE.to_json_records(prepare_training_frame(spark, folder))


def drop_non_features(spark: SparkSession, folder: str) -> DataFrame:
    return FE.drop_non_features(current_listings(spark, folder))


def select_columns_by_type(spark: SparkSession, folder: str) -> DataFrame:
    from rentscope.plans.listings import curated_listings
    return FE.columns_by_type(spark, curated_listings(spark, folder).schema)


def feature_column_means(spark: SparkSession, folder: str) -> DataFrame:
    return FE.column_means(current_listings(spark, folder))


def impute_mean_fill(spark: SparkSession, folder: str) -> DataFrame:
    current = current_listings(spark, folder)
    fills = FE.fill_values(FE.fitted_means(current))
    cols = ("square_feet", "monthly_price", "weekly_price")
    return FE.apply_fills(current, {c: fills[c] for c in cols}).select("id", "dataset", *cols)


def impute_truncated_mean_fill(spark: SparkSession, folder: str) -> DataFrame:
    current = current_listings(spark, folder)
    fills = FE.fill_values(FE.fitted_means(current))
    cols = ("host_response_rate", "security_deposit", "review_scores_value", "cleaning_fee",
            "host_total_listings_count")
    return FE.apply_fills(current, {c: fills[c] for c in cols}).select("id", "dataset", *cols)


def impute_room_counts(spark: SparkSession, folder: str) -> DataFrame:
    current = current_listings(spark, folder)
    cols = ("beds", "bedrooms", "bathrooms")
    return FE.apply_fills(current, {c: 1.0 for c in cols}).select("id", "dataset", *cols)


def build_category_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return FE.category_dictionary(current_listings(spark, folder))


def encode_categorical_features(spark: SparkSession, folder: str) -> DataFrame:
    current = current_listings(spark, folder)
    labels = FE.dictionary_labels(FE.category_dictionary(current))
    return FE.encode_with_dictionary(current, labels).select(
        "id", "dataset", "neighbourhood_group_cleansed", "property_type", "room_type", "bed_type",
        "cancellation_policy")
