"""Jobs over landed files that are still compressed: unpacking and curating them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentscope.operators import curate as C
from rentscope.plans.listings import raw_lines, today
from rentscope.sources.landing import type_landed_lines, unpack_landed_files
from rentscope.sources.tables import read_table


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of every landed file, typed like earlier listing lines, by each file's own header.

    Columns that earlier lines don't have follow as text.
    """
    lines = unpack_landed_files(read_table(spark, folder, "landed_files"))
    return type_landed_lines(lines, raw_lines(spark, folder).schema)


def curate_landed_files(spark: SparkSession, folder: str, run_date: str | None = None) -> DataFrame:
    """Every line of the landed files in the curated form, tagged with dataset and snapshot date."""
    return C.curate_raw(read_landed_files(spark, folder), run_date or today())
