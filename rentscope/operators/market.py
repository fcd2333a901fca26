"""Market views over current listings: segment averages, option lists, segment filters.

A *segment* is the combination of neighbourhood group, property type, cancellation
policy and bed type that the quote form asks for. All aggregations here are hash
aggregates with map-side partial aggregation, so a segment holding a third of all rows
costs one partial row per input partition, not a hot reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.schema import SEGMENT_COLUMNS

# The quote app's average-price statement, with bound named parameters instead of pasted text.
SEGMENT_PRICE_STATEMENT = """
SELECT avg(CAST(price AS DOUBLE)) AS avg_price, count(*) AS n_comparables
FROM {view}
WHERE neighbourhood_group_cleansed = :grp
  AND property_type = :ptype
  AND cancellation_policy = :policy
  AND bed_type = :bed
"""


def segment_average_price(current: DataFrame, keys: Sequence[str] = SEGMENT_COLUMNS) -> DataFrame:
    """Average price (NULL prices skipped) and row count for every segment without a NULL key."""
    keys = list(keys)
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return (current.where(cond)
            .groupBy(*keys)
            .agg(F.avg(F.col("price").cast("double")).alias("avg_price"),
                 F.count(F.lit(1)).alias("n_comparables")))


def segment_price_history(curated: DataFrame, keys: Sequence[str] = SEGMENT_COLUMNS) -> DataFrame:
    """Segment averages for every dataset and snapshot date (late snapshots under their own date)."""
    return segment_average_price(curated, ["dataset", "snapshot_date", *keys])


def form_option_lists(current: DataFrame, columns: Sequence[str] = SEGMENT_COLUMNS) -> DataFrame:
    """Distinct (column_name, value) pairs of the form's drop-down columns in one scan; NULL kept."""
    return (current.select(*columns)
            .unpivot([], list(columns), "column_name", "value")
            .distinct())


def filter_segment(current: DataFrame, values: dict[str, str | None],
                   columns: Sequence[str] = ("id", "dataset", "snapshot_date", "price",
                                             *SEGMENT_COLUMNS)) -> DataFrame:
    """Rows whose segment columns equal ``values`` exactly. NULL never matches, nor a NULL value.

    The equalities are plain column predicates, so they reach a Parquet scan as pushed filters.
    """
    cond = F.lit(True)
    for k in SEGMENT_COLUMNS:
        v = values.get(k)
        if v is None:
            cond = F.lit(False)
            break
        cond = cond & (F.col(k) == F.lit(v))
    return current.where(cond).select(*columns)


def most_frequent_segment(current: DataFrame) -> dict[str, str]:
    """The most frequent segment (ties by smallest labels); one small row reaches the driver."""
    row = (segment_average_price(current)
           .orderBy(F.desc("n_comparables"), *[F.asc(k) for k in SEGMENT_COLUMNS])
           .select(*SEGMENT_COLUMNS).first())
    if row is None:
        return {k: None for k in SEGMENT_COLUMNS}
    return row.asDict()


def segment_price_sql(spark: SparkSession, current: DataFrame, group: str | None, ptype: str | None,
                      policy: str | None, bed: str | None, view: str = "current_listings"
                      ) -> DataFrame:
    """Run the average-price statement over a named view with bound parameters.

    Values are never pasted into the text, so a label like "Miller's Wharf" is matched
    literally. A NULL parameter matches nothing.
    """
    current.createOrReplaceTempView(view)
    return spark.sql(SEGMENT_PRICE_STATEMENT.format(view=view),
                     args={"grp": group, "ptype": ptype, "policy": policy, "bed": bed})


def preview(current: DataFrame, n: int = 20,
            columns: Sequence[str] = ("dataset", "id", "snapshot_date", "last_scraped", "price",
                                      "property_type", "room_type")) -> DataFrame:
    """The first ``n`` rows in order of dataset, id, last_scraped and price (NULLs first).

    ``orderBy(...).limit(n)`` plans as a top-k (``TakeOrderedAndProject``); only the ``n``
    survivors are numbered.
    """
    order = [F.asc("dataset"), F.asc("id"), F.asc_nulls_first("last_scraped"),
             F.asc_nulls_first("price")]
    top = current.select(*columns).orderBy(*order).limit(n)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", *columns))


def segment_price_trend(history: DataFrame, keys: Sequence[str] = SEGMENT_COLUMNS) -> DataFrame:
    """Each segment's average price beside its previous snapshot's, per dataset.

    ``history`` is ``segment_price_history`` (one row per dataset, date and segment). The
    window is partitioned by dataset and segment over those aggregated rows, so a segment
    holding many listings is still one row per snapshot here.
    """
    w = Window.partitionBy("dataset", *keys).orderBy("snapshot_date")
    prev_price = F.lag("avg_price").over(w)
    return (history
            .withColumn("previous_snapshot_date", F.lag("snapshot_date").over(w))
            .withColumn("previous_avg_price", prev_price)
            .withColumn("change_pct", F.when(F.col("previous_avg_price") != 0,
                                             (F.col("avg_price") / F.col("previous_avg_price")
                                              - 1) * 100))
            .select("dataset", "snapshot_date", *keys, "avg_price", "n_comparables",
                    "previous_snapshot_date", "previous_avg_price", "change_pct"))
