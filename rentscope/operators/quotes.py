"""Price quotes: parse form submissions, code their labels, score them and set the
prediction beside the segment's average price.

Requests are a table, not single rows: one plan parses, codes, scores and joins a whole
batch (or micro-batch) of submissions. The label dictionary is a fixed, small table; it
is joined as its measured size suggests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.functions.cleaning import decimal_to_double, whole_number_to_long
from rentscope.operators import features as FE
from rentscope.operators.market import segment_average_price
from rentscope.schema import FORM_COLUMNS, SEGMENT_COLUMNS

# Output names of the coded form labels.
CODE_NAMES = {
    "neighbourhood_group_cleansed": "neighbourhood_group_code",
    "property_type": "property_type_code",
    "cancellation_policy": "cancellation_policy_code",
    "bed_type": "bed_type_code",
}
DOUBLE_FIELDS = ("bedrooms", "beds", "bathrooms", "cleaning_fee")
LONG_FIELDS = ("accommodates", "guests_included")
NUMERIC_FIELDS = ("bedrooms", "beds", "bathrooms", "accommodates", "cleaning_fee",
                  "guests_included")
UNKNOWN_CODE = -1


def parse_requests(requests: DataFrame) -> DataFrame:
    """One typed row per distinct request_id (repeated submissions are identical copies).

    Decimal fields become double when the trimmed text is a signed decimal, counts become
    bigint when it is a signed integer; anything else ('$60', 'two', '') is NULL. Labels
    are kept exactly as sent.
    """
    unique = requests.dropDuplicates(["request_id"])
    cols = []
    for c in FORM_COLUMNS:
        if c in DOUBLE_FIELDS:
            cols.append(decimal_to_double(c).alias(c))
        elif c in LONG_FIELDS:
            cols.append(whole_number_to_long(c).alias(c))
        else:
            cols.append(F.col(c))
    return unique.select("request_id", *cols)


def requests_from_json(records: DataFrame, column: str = "json") -> DataFrame:
    """Quote requests sent as JSON objects (one per row) to the form's text columns.

    Every field is read as text, whatever its JSON type, so the usual parsing rules apply.
    """
    fields = ["request_id", *FORM_COLUMNS]
    schema = ", ".join(f"`{c}` string" for c in fields)
    parsed = records.select(F.from_json(F.col(column), schema).alias("r")).select("r.*")
    return parsed.withColumn("request_id", F.col("request_id").cast("bigint"))


def dictionary(label_codes: DataFrame) -> DataFrame:
    """Distinct (column_name, label, code) rows of the frozen label dictionary."""
    return label_codes.select("column_name", "label", F.col("code").cast("int")).dropDuplicates(
        ["column_name", "label"])


def encode_labels(df: DataFrame, label_codes: DataFrame, columns: Sequence[str] = SEGMENT_COLUMNS,
                  names: dict[str, str] | None = None) -> DataFrame:
    """Add the dictionary code of each label column (exact match within the same column).

    A label known only under another column, an unknown, empty or NULL label gives NULL.
    """
    names = names or CODE_NAMES
    small = dictionary(label_codes)
    out = df
    for c in columns:
        d = (small.where(F.col("column_name") == c)
             .select(F.col("label").alias(f"__label_{c}"), F.col("code").alias(names[c])))
        out = out.join(d, out[c] == d[f"__label_{c}"], "left").drop(f"__label_{c}")
    return out


def encode_request_labels(requests: DataFrame, label_codes: DataFrame) -> DataFrame:
    parsed = requests.dropDuplicates(["request_id"]).select("request_id", *SEGMENT_COLUMNS)
    return encode_labels(parsed, label_codes).select("request_id", *CODE_NAMES.values())


# ---- the quote model -------------------------------------------------------------------------

def quote_fill_statement(fills: dict[str, float | None]) -> str:
    exprs = []
    for c in NUMERIC_FIELDS:
        x = f"CAST(`{c}` AS DOUBLE)"
        v = fills.get(c)
        v = 0.0 if v is None else float(v)
        exprs.append(f"coalesce(CASE WHEN isnan({x}) THEN NULL ELSE {x} END, "
                     f"CAST({v!r} AS DOUBLE)) AS `q_{c}`")
    for name in CODE_NAMES.values():
        exprs.append(f"CAST(coalesce(`{name}`, {UNKNOWN_CODE}) AS DOUBLE) AS `q_{name}`")
    return "SELECT *, " + ", ".join(exprs) + " FROM __THIS__"


def quote_features() -> list[str]:
    """Model inputs in form order (codes in place of the four labels)."""
    out = []
    for c in FORM_COLUMNS:
        out.append(f"q_{CODE_NAMES[c]}" if c in CODE_NAMES else f"q_{c}")
    return out


def quote_training_rows(current: DataFrame, label_codes: DataFrame) -> DataFrame:
    """Current rows with a price: the ten form fields, their label codes and the label."""
    cols = [*FORM_COLUMNS, *CODE_NAMES.values(), "label"]
    return (encode_labels(current.where(F.col("price").isNotNull()), label_codes)
            .withColumn("label", F.col("price").cast("double")).select(*cols))


def fit_quote_model(rows: DataFrame, seed: int = 1, num_trees: int = 40, max_depth: int = 10
                    ) -> PipelineModel:
    """A random forest on the ten form fields of ``quote_training_rows``.

    Fills are fitted on those rows (room counts 1.0; fee and counts their mean, cut to a
    whole number); labels are coded through the frozen dictionary, and a label it lacks
    gets a code of its own. The returned pipeline takes coded request rows.
    """
    means = FE.fitted_means(rows, ("cleaning_fee", "accommodates", "guests_included"))
    fills = {"bedrooms": 1.0, "beds": 1.0, "bathrooms": 1.0,
             **{c: FE.truncate(v) for c, v in means.items()}}
    prep = [SQLTransformer(statement=quote_fill_statement(fills)),
            VectorAssembler(inputCols=quote_features(), outputCol="q_features")]
    prepared = PipelineModel(stages=prep).transform(rows)
    rf = RandomForestRegressor(featuresCol="q_features", labelCol="label", numTrees=num_trees,
                               maxDepth=max_depth, seed=seed).fit(prepared)
    return PipelineModel(stages=[*prep, rf])


def score_requests(model: PipelineModel, parsed: DataFrame, label_codes: DataFrame) -> DataFrame:
    """(request_id, prediction) for parsed requests; never NULL thanks to the fill stage."""
    coded = encode_labels(parsed, label_codes)
    return model.transform(coded).select("request_id", F.col("prediction").cast("double"))


def quote(parsed: DataFrame, model: PipelineModel, current: DataFrame, label_codes: DataFrame
          ) -> DataFrame:
    """Prediction beside the average price and count of comparable current listings.

    Segment averages are computed once per run (one row per segment) and left-joined on
    the four label texts; an empty label never matches, and no match gives a NULL average
    and a count of 0.
    """
    scored = model.transform(encode_labels(parsed, label_codes)).select(
        "request_id", *SEGMENT_COLUMNS, F.col("prediction").cast("double"))
    return attach_segment_average(scored, segment_average_price(current))


def attach_segment_average(scored: DataFrame, averages: DataFrame) -> DataFrame:
    a = averages.select(*[F.col(k).alias(f"__s_{k}") for k in SEGMENT_COLUMNS],
                        "avg_price", "n_comparables")
    cond = F.lit(True)
    for k in SEGMENT_COLUMNS:
        cond = cond & (F.col(k) == F.col(f"__s_{k}")) & (F.col(k) != "")
    j = scored.join(a, cond, "left")
    return j.select("request_id", "prediction", "avg_price",
                    F.coalesce(F.col("n_comparables"), F.lit(0)).cast("bigint").alias("n_comparables"))


def comparison_series(quotes: DataFrame) -> DataFrame:
    """Two rows per request: series 'Prediction' and 'Mean' with their values."""
    return (quotes.select("request_id", F.col("prediction").alias("Prediction"),
                          F.col("avg_price").alias("Mean"))
            .unpivot(["request_id"], ["Prediction", "Mean"], "series", "value"))


def label_dictionary_gaps(current: DataFrame, label_codes: DataFrame,
                          columns: Sequence[str] = SEGMENT_COLUMNS) -> DataFrame:
    """Labels current rows use that the dictionary lacks ('uncoded', with their row count)
    and dictionary labels no current row uses ('unused', count 0)."""
    used = (current.select(*columns).unpivot([], list(columns), "column_name", "label")
            .where(F.col("label").isNotNull())
            .groupBy("column_name", "label").agg(F.count(F.lit(1)).alias("n_rows")))
    known = (dictionary(label_codes).where(F.col("column_name").isin(*columns))
             .select("column_name", "label", F.lit(True).alias("coded")))
    j = used.join(known, ["column_name", "label"], "full")
    return (j.where(F.col("n_rows").isNull() | F.col("coded").isNull())
            .select("column_name", "label",
                    F.when(F.col("coded").isNull(), "uncoded").otherwise("unused").alias("gap"),
                    F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")))
