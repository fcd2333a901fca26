"""Jobs over listing lines: staging rules, curation, current snapshots and market views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rentscope.operators import curate as C
from rentscope.operators import market as M
from rentscope.operators.history import price_periods
from rentscope.plans.curated import curated_store, latest_snapshots
from rentscope.schema import MONEY_COLUMNS, SEGMENT_COLUMNS
from rentscope.session import apply_job_conf
from rentscope.sources.curated_store import read_curated
from rentscope.sources.tables import read_table


def today() -> str:
    """The run date used when none is given: today's date in UTC."""
    return dt.datetime.now(dt.timezone.utc).date().isoformat()


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    apply_job_conf(spark)
    return read_table(spark, folder, "listings_raw")


def staged_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines in the staged form (text dropped, null tokens applied), landing columns kept."""
    return C.stage(raw_lines(spark, folder))


def curated_listings(spark: SparkSession, folder: str, run_date: str | None = None) -> DataFrame:
    """Every raw line cleaned and typed into the curated form (read from the store)."""
    return read_curated(spark, curated_store(spark, folder), run_date=run_date or today())


def current_listings(spark: SparkSession, folder: str, run_date: str | None = None) -> DataFrame:
    """Curated rows of each dataset's latest snapshot; the default input of serving and training.

    The latest snapshot per dataset is read from the store's partition folders (metadata
    only), and only those partitions are scanned.
    """
    data = curated_store(spark, folder)
    return read_curated(spark, data, latest_snapshots(spark, data), run_date or today())


def listing_price_periods(spark: SparkSession, folder: str) -> DataFrame:
    """The price history of every listing in all snapshots."""
    return price_periods(read_curated(spark, curated_store(spark, folder)))


# ---- the staging and cleaning steps on their own ------------------------------------

def drop_text_columns(spark: SparkSession, folder: str) -> DataFrame:
    return C.drop_text_columns(raw_lines(spark, folder))


def normalize_null_tokens(spark: SparkSession, folder: str) -> DataFrame:
    staged = staged_lines(spark, folder)
    strings = [f.name for f in staged.schema.fields
               if f.dataType.simpleString() == "string" and f.name != "source_file"]
    return staged.select("id", "source_file", *strings)


def trim_money_fields(spark: SparkSession, folder: str) -> DataFrame:
    cols = [*MONEY_COLUMNS, "host_response_rate"]
    return C.trim_money_fields(staged_lines(spark, folder)).select("id", "source_file", *cols)


def fill_missing_money(spark: SparkSession, folder: str) -> DataFrame:
    df = C.fill_missing_money(C.trim_money_fields(staged_lines(spark, folder)))
    return df.select("id", "source_file", *MONEY_COLUMNS)


def strip_money_text(spark: SparkSession, folder: str) -> DataFrame:
    df = C.strip_money_text(C.fill_missing_money(C.trim_money_fields(staged_lines(spark, folder))))
    return df.select("id", "source_file", *MONEY_COLUMNS)


def remove_na_token(spark: SparkSession, folder: str) -> DataFrame:
    return C.remove_token(strip_money_text(spark, folder), "weekly_price", "N/A").select(
        "id", "source_file", "weekly_price")


def money_to_float(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = C.remove_token(strip_money_text(spark, folder), "weekly_price", "N/A")
    return C.money_to_float(cleaned)


def parse_response_rate(spark: SparkSession, folder: str) -> DataFrame:
    return C.parse_response_rate(staged_lines(spark, folder)).select(
        "id", "source_file", "host_response_rate")


def fill_scrape_date(spark: SparkSession, folder: str, run_date: str | None = None) -> DataFrame:
    return C.fill_scrape_date(staged_lines(spark, folder), run_date or today()).select(
        "id", "source_file", "last_scraped")


def parse_review_timestamps(spark: SparkSession, folder: str, run_date: str | None = None
                            ) -> DataFrame:
    df = C.fill_scrape_date(staged_lines(spark, folder), run_date or today())
    return C.parse_review_timestamps(df).select(
        "id", "source_file", "last_scraped", "first_review", "last_review")


def apply_type_mapping(spark: SparkSession, folder: str) -> DataFrame:
    return C.apply_type_mapping(staged_lines(spark, folder))


# ---- market views ---------------------------------------------------------------------

def segment_average_price(spark: SparkSession, folder: str, run_date: str | None = None
                          ) -> DataFrame:
    return M.segment_average_price(current_listings(spark, folder, run_date))


def segment_price_history(spark: SparkSession, folder: str, run_date: str | None = None
                          ) -> DataFrame:
    return M.segment_price_history(curated_listings(spark, folder, run_date))


def form_option_lists(spark: SparkSession, folder: str) -> DataFrame:
    return M.form_option_lists(current_listings(spark, folder))


def filter_segment_listings(spark: SparkSession, folder: str,
                            values: dict[str, str] | None = None) -> DataFrame:
    """Current rows of one segment; without ``values`` the most frequent segment is used."""
    current = current_listings(spark, folder)
    return M.filter_segment(current, values or M.most_frequent_segment(current))


def segment_price_sql(spark: SparkSession, folder: str, values: dict[str, str] | None = None
                      ) -> DataFrame:
    current = current_listings(spark, folder)
    v = values or M.most_frequent_segment(current)
    return M.segment_price_sql(spark, current, *[v.get(k) for k in SEGMENT_COLUMNS])


def preview_listings(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    return M.preview(current_listings(spark, folder), n)


def segment_price_trend(spark: SparkSession, folder: str, run_date: str | None = None
                        ) -> DataFrame:
    return M.segment_price_trend(M.segment_price_history(curated_listings(spark, folder, run_date)))
