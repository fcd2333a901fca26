"""Price history: what the monthly snapshots say about one listing after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LISTING = ("dataset", "id")


def snapshot_calendar(curated: DataFrame) -> DataFrame:
    """Each dataset's snapshot dates, numbered in order, with the date of the next one.

    Only the partition columns are read; the result has one row per snapshot.
    """
    order = Window.partitionBy("dataset").orderBy("snapshot_date")
    dates = curated.select("dataset", "snapshot_date").where(F.col("snapshot_date").isNotNull()).distinct()
    return dates.select("dataset", "snapshot_date", F.row_number().over(order).alias("number"),
                        F.lead("snapshot_date").over(order).alias("next_date"))


def price_periods(curated: DataFrame) -> DataFrame:
    """One row per listing and unbroken run of its dataset's snapshots that show it at one price.

    ``curated`` has missing scrape dates as NULL. Of several lines of a listing in one snapshot, the
    one scraped last counts, then the dearest. A NULL price is a price of its own. ``valid_to`` is
    the first snapshot after the run, NULL while the run lasts; ``ended_by`` tells whether that
    snapshot has the listing at another price (``changed``) or not at all (``gone``). A snapshot
    that lands late takes the place of its date. Lines without dataset, id or date are left out.

    Lines are shuffled once, by listing: a listing has a line or two in each snapshot, so no group
    grows with the market.
    """
    own = Window.partitionBy(*LISTING).orderBy("number")
    previous, following = F.lag("number").over(own), F.lead("number").over(own)
    same_price = F.lag("price").over(own).eqNullSafe(F.col("price"))
    seen = (curated.where(F.col("id").isNotNull()).select(*LISTING, "snapshot_date", "last_scraped", "price")
            .join(snapshot_calendar(curated), ["dataset", "snapshot_date"])
            .repartition(*LISTING)
            .groupBy(*LISTING, "number", "snapshot_date", "next_date")
            .agg(F.max(F.struct("last_scraped", "price"))["price"].alias("price")))
    runs = (seen.withColumn("starts", F.when((previous == F.col("number") - 1) & same_price, 0).otherwise(1))
            .withColumn("listed_next", F.coalesce(following == F.col("number") + 1, F.lit(False)))
            .withColumn("run", F.sum("starts").over(own)))
    last = F.max(F.struct("number", "next_date", "listed_next"))
    return (runs.groupBy(*LISTING, "run")
            .agg(F.min("snapshot_date").alias("valid_from"), last.alias("last"),
                 F.first("price").alias("price"), F.count(F.lit(1)).alias("n_snapshots"))
            .select(*LISTING, "valid_from", F.col("last.next_date").alias("valid_to"), "price", "n_snapshots",
                    F.when(F.col("last.next_date").isNotNull(),
                           F.when(F.col("last.listed_next"), "changed").otherwise("gone")).alias("ended_by")))
