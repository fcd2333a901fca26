"""Staging and curation of raw listing lines.

Raw lines become *staged* rows (free text dropped, missing-value tokens turned into NULL)
and then *curated* rows: the fixed 42-column mapping with money, percent, date and zip
code text converted to typed values, tagged with the dataset and snapshot date parsed
from the landing path.

Everything here is a single narrow projection over the input: no shuffle, no Python
per row; Catalyst collapses the steps into one ``Project`` inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.functions.cleaning import (
    fill_text, iso_date_to_timestamp, null_tokens, plain_decimal_to_float, strip_money,
    strip_percent, trim_spaces, whole_number_to_long, SIGNED_DECIMAL,
)
from rentscope.functions.paths import dataset_from_source, snapshot_date_from_source
from rentscope.schema import (
    CURATED_MAPPING, LANDING_COLUMNS, MONEY_COLUMNS, NULL_TOKENS, TEXT_COLUMNS, spark_type,
)

# Marks curated rows whose missing scrape date is still to be filled with a run date.
OPEN_DATE = "scrape_date_open"
DATE_COLUMNS = ("last_scraped", "first_review", "last_review")


def drop_columns_strict(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop ``columns``; fail if any of them is absent (names match exactly)."""
    columns = list(columns)
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"columns to drop are absent from the input: {missing}")
    drop = set(columns)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in drop])


def drop_text_columns(raw: DataFrame, columns: Iterable[str] = TEXT_COLUMNS) -> DataFrame:
    """Remove the free-text columns from raw listing lines, keeping every other column."""
    return drop_columns_strict(raw, columns)


def normalize_null_tokens(df: DataFrame, tokens: Sequence[str] = NULL_TOKENS,
                          keep: Iterable[str] = LANDING_COLUMNS) -> DataFrame:
    """Turn whole-value missing tokens in every string column (except ``keep``) into NULL."""
    keep = set(keep)
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType) and f.name not in keep:
            c = null_tokens(c, tokens).alias(f.name)
        out.append(c)
    return df.select(*out)


def with_snapshot_keys(df: DataFrame, source_col: str = "source_file") -> DataFrame:
    """Add ``dataset`` and ``snapshot_date`` parsed from the landing path."""
    return df.withColumns({
        "dataset": dataset_from_source(source_col),
        "snapshot_date": snapshot_date_from_source(source_col),
    })


def stage(raw: DataFrame) -> DataFrame:
    """Raw lines to staged rows: text columns dropped, null tokens applied."""
    return normalize_null_tokens(drop_text_columns(raw))


# ---- individual cleaning steps (each also usable on its own) -------------------------

def trim_money_fields(df: DataFrame, columns: Iterable[str] = (*MONEY_COLUMNS, "host_response_rate")
                      ) -> DataFrame:
    """Trim U+0020 spaces around the money columns and the response rate."""
    return df.withColumns({c: trim_spaces(c) for c in columns})


def fill_missing_money(df: DataFrame, columns: Iterable[str] = MONEY_COLUMNS, value: str = "0"
                       ) -> DataFrame:
    """Missing money text becomes ``value`` before cleaning; empty strings stay."""
    return df.withColumns({c: fill_text(c, value) for c in columns})


def strip_money_text(df: DataFrame, columns: Iterable[str] = MONEY_COLUMNS) -> DataFrame:
    """Delete every character but ASCII digits, '.', '*', '?' and '+' from money text."""
    return df.withColumns({c: strip_money(c) for c in columns})


def remove_token(df: DataFrame, column: str = "weekly_price", token: str = "N/A") -> DataFrame:
    """Delete every occurrence of ``token`` from ``column``."""
    return df.withColumn(column, F.replace(F.col(column), F.lit(token), F.lit("")))


def money_to_float(df: DataFrame, columns: Iterable[str] = MONEY_COLUMNS) -> DataFrame:
    """Cleaned money text to 32-bit floats; anything but a plain decimal becomes NULL."""
    return df.withColumns({c: plain_decimal_to_float(c) for c in columns})


def parse_response_rate(df: DataFrame, column: str = "host_response_rate") -> DataFrame:
    """'95%' to 95.0 and '99.5%' to 99.5 on the 0-100 scale; no zero fill."""
    return df.withColumn(column, plain_decimal_to_float(strip_percent(trim_spaces(column))))


def fill_scrape_date(df: DataFrame, run_date: str, column: str = "last_scraped") -> DataFrame:
    """A missing scrape date becomes ``run_date`` written as yyyy-MM-dd."""
    return df.withColumn(column, fill_text(column, _iso(run_date)))


def parse_review_timestamps(df: DataFrame, columns: Iterable[str] = DATE_COLUMNS) -> DataFrame:
    """yyyy-MM-dd text to midnight timestamps without zone; other text to NULL."""
    return df.withColumns({c: iso_date_to_timestamp(c) for c in columns})


def _iso(run_date) -> str:
    import datetime as _dt
    if isinstance(run_date, (_dt.date, _dt.datetime)):
        return run_date.strftime("%Y-%m-%d")
    return _dt.date.fromisoformat(str(run_date)[:10]).isoformat()


# ---- the curated form -----------------------------------------------------------------

def curated_column(name: str, target: str, run_date: str | None) -> Column:
    """The curation rule of one mapped column."""
    c = F.col(name)
    if name in MONEY_COLUMNS:
        text = strip_money(fill_text(trim_spaces(c), "0"))
        if name == "weekly_price":
            text = F.replace(text, F.lit("N/A"), F.lit(""))
        return plain_decimal_to_float(text)
    if name == "host_response_rate":
        return plain_decimal_to_float(strip_percent(trim_spaces(c)))
    if name == "last_scraped" and run_date is not None:
        return iso_date_to_timestamp(fill_text(c, _iso(run_date)))
    if name in DATE_COLUMNS:
        return iso_date_to_timestamp(c)
    if name == "zipcode":
        return whole_number_to_long(c, signed=False)
    return c.cast(spark_type(target))


def curate(staged: DataFrame, run_date: str | None, mapping=CURATED_MAPPING) -> DataFrame:
    """Staged rows to the curated form (42 mapped columns, then dataset and snapshot_date).

    ``staged`` must carry ``source_file`` (raw lines) or ``dataset`` and ``snapshot_date``
    (rows read back from staged files). Without ``run_date`` missing scrape dates stay open:
    a further column marks them, and ``close_dates`` fills them later.
    """
    keys = staged if "dataset" in staged.columns else with_snapshot_keys(staged)
    cols = [curated_column(n, t, run_date).alias(n) for n, _, t in mapping]
    if run_date is None:
        cols.append(F.col("last_scraped").isNull().alias(OPEN_DATE))
    return keys.select(*cols, "dataset", "snapshot_date")


def close_dates(curated: DataFrame, run_date: str) -> DataFrame:
    """Fill the scrape dates that ``curate`` left open with ``run_date``."""
    day = F.lit(_iso(run_date)).cast("timestamp_ntz")
    filled = F.when(F.col(OPEN_DATE), day).otherwise(F.col("last_scraped"))
    return curated.withColumn("last_scraped", filled).drop(OPEN_DATE)


def curate_raw(raw: DataFrame, run_date: str) -> DataFrame:
    """Raw landed lines straight to curated rows (staging rules, then curation)."""
    return curate(stage(raw), run_date)


def apply_type_mapping(staged: DataFrame, mapping=CURATED_MAPPING) -> DataFrame:
    """Project onto the mapping and convert types without any cleaning.

    Money and percent text must already be a plain signed decimal (after trimming), so
    '$95.00' is NULL; dates and zip codes follow the curated rules.
    """
    cols = []
    for name, _, target in mapping:
        c = F.col(name)
        if target == "float":
            t = trim_spaces(c)
            e = F.when(t.rlike(SIGNED_DECIMAL), t.try_cast("float"))
        elif target == "timestamp":
            e = iso_date_to_timestamp(c)
        elif name == "zipcode":
            e = whole_number_to_long(c, signed=False)
        else:
            e = c.cast(spark_type(target))
        cols.append(e.alias(name))
    return staged.select(*cols)


def current_rows(curated: DataFrame) -> DataFrame:
    """Rows of each dataset's latest snapshot_date; older and late-landed snapshots are left out.

    The latest date per dataset is a grouped max (one row per dataset after map-side partial
    aggregation); a left-semi join on (dataset, snapshot_date) keeps the matching rows. AQE
    turns the join into a broadcast at run time because the per-dataset side is measured
    small; Catalyst pushes the semi-join below the curation projection so only current
    rows are cleaned.
    """
    latest = (curated.select("dataset", "snapshot_date")
              .groupBy("dataset").agg(F.max("snapshot_date").alias("snapshot_date")))
    return curated.join(latest, ["dataset", "snapshot_date"], "left_semi").select(*curated.columns)


# ---- data-dependent schemas ---------------------------------------------------------------

def non_null_counts(df: DataFrame) -> DataFrame:
    """(column_name, non_null, dropped): one aggregate pass counts non-NULL values per column.

    ``dropped`` is true when a column is NULL in every row of a non-empty input; an empty
    input drops nothing.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(df.columns)]
    counts = df.agg(*aggs)
    names = F.create_map(*[x for i, c in enumerate(df.columns)
                           for x in (F.lit(f"n{i}"), F.lit(c))])
    long = counts.unpivot(["__rows"], [f"n{i}" for i in range(len(df.columns))], "slot", "non_null")
    return long.select(
        F.element_at(names, F.col("slot")).alias("column_name"),
        F.col("non_null").cast("bigint"),
        ((F.col("non_null") == 0) & (F.col("__rows") > 0)).alias("dropped"))


def drop_null_fields(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Drop the columns that are NULL in every row (not rows); ``keep`` are never dropped."""
    keep = set(keep)
    dropped = {r["column_name"] for r in non_null_counts(df).where("dropped").collect()}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in dropped or c in keep])


def resolve_mixed_types(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Turn a text column holding both whole numbers and other text into a struct.

    One aggregate counts, per candidate column, the values that are whole numbers (digits
    after trimming) and those that are not. A column with both kinds becomes
    ``struct<long: bigint, string: string>`` with exactly one field set (NULL stays a NULL
    struct); a column of one kind, or of a non-text type, is left as it is.
    """
    cands = [f.name for f in df.schema.fields
             if isinstance(f.dataType, T.StringType) and (columns is None or f.name in columns)]
    if not cands:
        return df
    aggs = []
    for i, c in enumerate(cands):
        whole = whole_number_to_long(F.col(f"`{c}`"), signed=False)
        aggs.append(F.count(whole).alias(f"w{i}"))
        aggs.append(F.count(F.when(whole.isNull(), F.col(f"`{c}`"))).alias(f"o{i}"))
    row = df.agg(*aggs).first()
    mixed = {c for i, c in enumerate(cands) if row[f"w{i}"] > 0 and row[f"o{i}"] > 0}
    out = []
    for c in df.columns:
        if c in mixed:
            v = F.col(f"`{c}`")
            whole = whole_number_to_long(v, signed=False)
            out.append(F.when(v.isNotNull(), F.struct(
                whole.alias("long"), F.when(whole.isNull(), v).alias("string"))).alias(c))
        else:
            out.append(F.col(f"`{c}`"))
    return df.select(*out)
