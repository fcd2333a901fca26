"""Physical-plan properties: pruning and pushdown reach the scan, no Python in the hot path."""

from rentscope.operators import curate as C
from rentscope.operators import market as M
from rentscope.plans import listings, serving
from tests.compare import data_dir


def plan_text(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_segment_filter_prunes_partitions_and_pushes_equalities(spark):
    folder = data_dir("sf0.001")
    current = listings.current_listings(spark, folder)
    seg = {"neighbourhood_group_cleansed": "Ashgrove", "property_type": "Apartment",
           "cancellation_policy": "moderate", "bed_type": "Real Bed"}
    text = plan_text(M.filter_segment(current, seg))
    assert "PartitionFilters: [" in text and "dataset" in text.split("PartitionFilters: [")[1]
    assert "EqualTo(neighbourhood_group_cleansed,Ashgrove)" in text
    assert "EqualTo(bed_type,Real Bed)" in text


def test_scan_reads_only_needed_columns(spark):
    folder = data_dir("sf0.001")
    text = plan_text(M.segment_average_price(listings.current_listings(spark, folder)))
    schema = text.split("ReadSchema: struct<")[1].split(">")[0].strip()
    assert set(f.split(":")[0] for f in schema.split(",")) == {
        "neighbourhood_group_cleansed", "property_type", "cancellation_policy", "bed_type", "price"}


def test_curation_and_quotes_have_no_python_evaluation(spark):
    folder = data_dir("sf0.001")
    raw = spark.read.parquet(f"{folder}/listings_raw.parquet")
    for df in (C.curate_raw(raw, "2021-01-05"), serving.quote_prices(spark, folder)):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "PythonUDF" not in text


def test_partial_aggregation_before_shuffle(spark):
    folder = data_dir("sf0.001")
    text = plan_text(M.segment_average_price(listings.current_listings(spark, folder)))
    assert "partial_avg" in text and "partial_count" in text


def test_cleaning_is_split_into_methods_that_the_jvm_compiles(spark):
    listings.raw_lines(spark, data_dir("sf0.001"))
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
