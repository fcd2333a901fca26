"""Column -> Column building blocks. All are built-in Spark expressions, so they stay
inside whole-stage code generation and never leave the JVM."""

from rentscope.functions.cleaning import (
    null_tokens, trim_spaces, fill_text, strip_money, strip_percent, plain_decimal_to_float,
    decimal_to_double, whole_number_to_long, iso_date_to_timestamp,
)
from rentscope.functions.paths import (
    dataset_from_source, snapshot_date_from_source, snapshot_date_from_href, snapshot_file_name,
)
