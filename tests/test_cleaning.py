"""Cleaning and typing rules on small hand-built rows, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rentscope.functions import cleaning as CL
from rentscope.functions import paths as P
from rentscope.operators import curate as C


def one_col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def money(c):
    return CL.plain_decimal_to_float(CL.strip_money(CL.fill_text(CL.trim_spaces(c), "0")))


@pytest.mark.parametrize("text,expected", [
    (" $1,250.00 ", 1250.0), (None, 0.0), ("", None), ("N/A", None), ("-$5.00", 5.0),
    ("$10-$20", 1020.0), ("1e3", 13.0), ("+7", 7.0), ("$1*2", None), ("$5?", None),
    ("1.2.3", None), ("$19.99", 19.989999771118164), ("ask", None), ("\t$3.00", 3.0),
    ("٣٤", None),
])
def test_money_rule(spark, text, expected):
    assert one_col(spark, [text], money) == [expected]


@pytest.mark.parametrize("text,expected", [
    ("95%", 95.0), ("99.5%", 99.5), (None, None), ("N/A", None), (" 100% ", 100.0), ("0%", 0.0),
])
def test_percent_rule(spark, text, expected):
    def rule(c):
        return CL.plain_decimal_to_float(CL.strip_percent(CL.trim_spaces(c)))
    assert one_col(spark, [text], rule) == [expected]


def test_null_tokens_whole_value_case_sensitive(spark):
    vals = ["", "N/A", "NA", "n/a", "NaN", "nan", "NULL", "null", "None", "#N/A", " N/A", "na", "x"]
    got = one_col(spark, vals, CL.null_tokens)
    assert got == [None] * 10 + [" N/A", "na", "x"]


def test_trim_keeps_tabs(spark):
    assert one_col(spark, ["  a b  ", "\ta\t"], CL.trim_spaces) == ["a b", "\ta\t"]


def test_iso_dates(spark):
    got = one_col(spark, ["2019-12-04", "2019-02-30", "12/04/2019", None, "2019-1-5"],
                  CL.iso_date_to_timestamp)
    assert got == [dt.datetime(2019, 12, 4), None, None, None, None]


def test_zipcode_digits_only(spark):
    def rule(c):
        return CL.whole_number_to_long(c, signed=False)
    got = one_col(spark, ["30126", " 30126", "30126-4411", "HV 30126", "30126.0", None], rule)
    assert got == [30126, 30126, None, None, None, None]


def test_landing_path(spark):
    df = spark.createDataFrame([("landing/harbor-vale/2019-12-04/listings.csv.gz",),
                                ("s3://bucket/landing/x/2020-13-01/listings.csv.gz",),
                                ("elsewhere.csv",)], "s string")
    rows = df.select(P.dataset_from_source("s").alias("d"),
                     P.snapshot_date_from_source("s").alias("t")).collect()
    assert [(r.d, r.t) for r in rows] == [("harbor-vale", dt.date(2019, 12, 4)), ("x", None),
                                          (None, None)]


def test_href_date_index_six(spark):
    df = spark.createDataFrame([
        ("http://data.example.com/aldoria/hv/harbor-vale/2019-12-04/data/listings.csv.gz",),
        ("http://data.example.com/aldoria/hv/harbor-vale/latest/data/listings.csv.gz",),
        ("http://data.example.com/short",)], "h string")
    got = [r[0] for r in df.select(P.snapshot_date_from_href("h")).collect()]
    assert got == [dt.date(2019, 12, 4), None, None]


def test_drop_text_columns_fails_when_one_is_absent(spark):
    df = spark.createDataFrame([(1, "x")], "id long, summary string")
    with pytest.raises(ValueError):
        C.drop_text_columns(df)


def test_current_rows_ignores_landing_order(spark):
    # Made-up lines: the 2019-11 snapshot lands after the 2019-12 one.
    rows = [(1, "landing/a/2019-12-01/listings.csv.gz"), (2, "landing/a/2019-11-01/listings.csv.gz"),
            (3, "landing/b/2019-10-01/listings.csv.gz"), (3, "landing/b/2019-10-01/listings.csv.gz")]
    df = C.with_snapshot_keys(spark.createDataFrame(rows, "id long, source_file string"))
    got = sorted(r.id for r in C.current_rows(df).collect())
    assert got == [1, 3, 3]


def test_resolve_mixed_types(spark):
    df = spark.createDataFrame([(1, "30126", "a"), (2, "HV 1", "b"), (3, None, "c")],
                               "id long, z string, s string")
    out = C.resolve_mixed_types(df)
    assert dict(out.dtypes)["s"] == "string"
    got = [(r.id, None if r.z is None else (r.z.long, r.z.string)) for r in out.orderBy("id").collect()]
    assert got == [(1, (30126, None)), (2, (None, "HV 1")), (3, None)]


def test_non_null_counts_empty_input_drops_nothing(spark):
    df = spark.createDataFrame([], "a long, b string")
    got = {r.column_name: (r.non_null, r.dropped) for r in C.non_null_counts(df).collect()}
    assert got == {"a": (0, False), "b": (0, False)}


def test_drop_null_fields(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "a long, b string")
    assert C.drop_null_fields(df).columns == ["a"]


def test_numbers_before_a_line_break_are_not_numbers(spark):
    from pyspark.sql import functions as F

    from rentscope.functions import cleaning

    df = spark.createDataFrame([("10001\n",), ("10001",)], "v string")
    got = df.select(*[F.col("v").rlike(p).alias(f"p{i}") for i, p in enumerate(
        (cleaning.DIGITS_ONLY, cleaning.SIGNED_INTEGER, cleaning.SIGNED_DECIMAL, cleaning.UNSIGNED_DECIMAL))])
    assert [set(r) for r in got.collect()] == [{False}, {True}]
