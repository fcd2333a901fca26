"""Quote parsing, label coding and answering."""

import pytest
from pyspark.sql import functions as F

from rentscope.operators import quotes as Q
from rentscope.plans import listings, serving
from tests.compare import data_dir

FORM = ("request_id long, submitted_at timestamp_ntz, neighbourhood_group_cleansed string, "
        "bedrooms string, beds string, bathrooms string, accommodates string, cleaning_fee string, "
        "property_type string, cancellation_policy string, bed_type string, guests_included string")


def test_parse_requests_rules(spark):
    rows = [(1, None, "A", " 3 ", "two", "", "2.5", "$60", "House", "flexible", "Real Bed", "+2"),
            (1, None, "A", " 3 ", "two", "", "2.5", "$60", "House", "flexible", "Real Bed", "+2"),
            (2, None, "Miller's Wharf", "-1", "1.", None, "4", ".5", "house ", "", None, "x")]
    got = {r.request_id: r for r in Q.parse_requests(spark.createDataFrame(rows, FORM)).collect()}
    assert len(got) == 2
    a, b = got[1], got[2]
    assert (a.bedrooms, a.beds, a.bathrooms, a.accommodates, a.cleaning_fee, a.guests_included) == (
        3.0, None, None, None, None, 2)
    assert (b.bedrooms, b.beds, b.accommodates, b.cleaning_fee) == (-1.0, 1.0, 4, 0.5)
    assert b.property_type == "house " and b.neighbourhood_group_cleansed == "Miller's Wharf"


def test_label_codes_match_within_their_column_only(spark):
    codes = spark.createDataFrame([("bed_type", "Futon", 2), ("property_type", "Futon", 9),
                                   ("bed_type", "Futon", 2)], "column_name string, label string, code int")
    reqs = spark.createDataFrame([(1, "Futon", "Futon", "x", "Futon")],
                                 "request_id long, neighbourhood_group_cleansed string, "
                                 "property_type string, cancellation_policy string, bed_type string")
    r = Q.encode_request_labels(reqs, codes).first()
    assert (r.neighbourhood_group_code, r.property_type_code, r.cancellation_policy_code,
            r.bed_type_code) == (None, 9, None, 2)


def test_quotes_one_per_request_never_null(spark):
    folder = data_dir("sf0.01")
    quotes = serving.quote_prices(spark, folder)
    reqs = serving.quote_requests(spark, folder)
    assert quotes.count() == reqs.select("request_id").distinct().count()
    assert quotes.where(F.col("prediction").isNull()).count() == 0
    assert quotes.where((F.col("n_comparables") == 0) != F.col("avg_price").isNull()).count() == 0
    series = serving.quote_comparison_series(spark, folder)
    assert series.count() == 2 * quotes.count()


def test_quote_model_beats_the_mean_on_requests_built_from_current_rows(spark):
    folder = data_dir("sf0.01")
    current = listings.current_listings(spark, folder).where(F.col("price").isNotNull())
    # Requests made up from current rows: their ten fields as text.
    reqs = current.select(
        F.monotonically_increasing_id().alias("request_id"),
        *[F.col(c).cast("string").alias(c) for c in Q.FORM_COLUMNS],
        F.col("price").cast("double").alias("price"))
    model = serving.quote_model(spark, folder)
    scored = Q.score_requests(model, Q.parse_requests(reqs), serving.label_codes(spark, folder))
    j = scored.join(reqs.select("request_id", "price"), "request_id")
    err = j.agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("price"), 2)))).first()[0]
    sd = j.agg(F.stddev_pop("price")).first()[0]
    assert err < sd


def test_label_gaps_are_exact(spark):
    folder = data_dir("sf0.01")
    gaps = serving.label_dictionary_gaps(spark, folder)
    assert gaps.where((F.col("gap") == "unused") & (F.col("n_rows") != 0)).count() == 0
    assert gaps.where((F.col("gap") == "uncoded") & (F.col("n_rows") <= 0)).count() == 0


@pytest.mark.parametrize("name", ["quote_prices"])
def test_stream_equals_batch(spark, name):
    from rentscope.streaming.quote_stream import quote_prices_stream
    folder = data_dir("sf0.001")
    a = quote_prices_stream(spark, folder)
    b = serving.quote_prices(spark, folder)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
