"""Column groups and declared schemas of the listing tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 free-text columns removed from raw listing lines before staging.
TEXT_COLUMNS = (
    "summary", "name", "space", "description", "neighborhood_overview", "notes",
    "transit", "access", "interaction", "house_rules", "host_about", "host_location",
    "host_verifications", "street", "smart_location", "amenities",
)

# Landing metadata carried beside each raw line; the staged files encode it in their path.
LANDING_COLUMNS = ("source_file", "landed_at")

# Tokens that the raw file reader treats as a missing value (whole value, case-sensitive).
NULL_TOKENS = ("", "N/A", "NA", "n/a", "NaN", "nan", "NULL", "null", "None", "#N/A")

# Money columns, cleaned from text like "$1,250.00" into 32-bit floats.
MONEY_COLUMNS = (
    "price", "weekly_price", "monthly_price", "security_deposit", "cleaning_fee", "extra_people",
)

# Market segment: the four labels a quote request names.
SEGMENT_COLUMNS = ("neighbourhood_group_cleansed", "property_type", "cancellation_policy", "bed_type")

# Categorical model features: the segment labels and the room type.
CATEGORICAL_COLUMNS = (
    "neighbourhood_group_cleansed", "property_type", "room_type", "bed_type", "cancellation_policy",
)

# The eleven model features, in model order.
FEATURE_COLUMNS = (
    "neighbourhood_group_cleansed", "bedrooms", "beds", "bathrooms", "accommodates", "cleaning_fee",
    "property_type", "room_type", "cancellation_policy", "bed_type", "guests_included",
)
LABEL_COLUMN = "price"

# The ten quote-form fields, in form order (the form has no room type).
FORM_COLUMNS = (
    "neighbourhood_group_cleansed", "bedrooms", "beds", "bathrooms", "accommodates", "cleaning_fee",
    "property_type", "cancellation_policy", "bed_type", "guests_included",
)

# Columns dropped before model preparation (identity, host, place and date columns).
NON_FEATURE_COLUMNS = (
    "host_id", "host_name", "host_since", "host_response_time", "host_neighbourhood",
    "host_identity_verified", "city", "state", "country_code", "country", "first_review",
    "last_review", "last_scraped", "zipcode", "latitude", "longitude",
)

# Fill rules of model preparation.
MEAN_FILL_COLUMNS = ("square_feet", "monthly_price", "weekly_price")
TRUNCATED_MEAN_FILL_COLUMNS = (
    "host_response_rate", "security_deposit", "review_scores_value", "cleaning_fee",
    "host_total_listings_count",
)
ONE_FILL_COLUMNS = ("beds", "bedrooms", "bathrooms")

_TYPES = {
    "long": T.LongType(), "double": T.DoubleType(), "float": T.FloatType(),
    "string": T.StringType(), "timestamp": T.TimestampNTZType(), "date": T.DateType(),
}

# The curated mapping: (column, staged type, curated type), in mapping order.
CURATED_MAPPING = (
    ("id", "long", "long"),
    ("last_scraped", "string", "timestamp"),
    ("host_id", "long", "long"),
    ("host_name", "string", "string"),
    ("host_since", "string", "string"),
    ("host_response_time", "string", "string"),
    ("host_response_rate", "string", "float"),
    ("host_acceptance_rate", "string", "string"),
    ("host_neighbourhood", "string", "string"),
    ("host_total_listings_count", "double", "double"),
    ("host_identity_verified", "string", "string"),
    ("neighbourhood_group_cleansed", "string", "string"),
    ("city", "string", "string"),
    ("state", "string", "string"),
    ("zipcode", "string", "long"),
    ("country_code", "string", "string"),
    ("country", "string", "string"),
    ("latitude", "double", "double"),
    ("longitude", "double", "double"),
    ("property_type", "string", "string"),
    ("room_type", "string", "string"),
    ("accommodates", "long", "long"),
    ("bathrooms", "double", "double"),
    ("bedrooms", "double", "double"),
    ("beds", "double", "double"),
    ("bed_type", "string", "string"),
    ("square_feet", "double", "double"),
    ("price", "string", "float"),
    ("weekly_price", "string", "float"),
    ("monthly_price", "string", "float"),
    ("security_deposit", "string", "float"),
    ("cleaning_fee", "string", "float"),
    ("guests_included", "long", "long"),
    ("extra_people", "string", "float"),
    ("calendar_last_scraped", "string", "string"),
    ("number_of_reviews", "long", "long"),
    ("first_review", "string", "timestamp"),
    ("last_review", "string", "timestamp"),
    ("review_scores_value", "double", "double"),
    ("instant_bookable", "string", "string"),
    ("is_business_travel_ready", "string", "string"),
    ("cancellation_policy", "string", "string"),
)
CURATED_COLUMNS = tuple(name for name, _, _ in CURATED_MAPPING)
PARTITION_COLUMNS = ("dataset", "snapshot_date")

# Columns of a staged snapshot file, in upstream order.
STAGED_FIELDS = (
    ("id", "long"), ("listing_url", "string"), ("scrape_id", "long"), ("last_scraped", "string"),
    ("host_id", "long"), ("host_name", "string"), ("host_since", "string"),
    ("host_response_time", "string"), ("host_response_rate", "string"),
    ("host_acceptance_rate", "string"), ("host_neighbourhood", "string"),
    ("host_total_listings_count", "double"), ("host_identity_verified", "string"),
    ("neighbourhood_cleansed", "string"), ("neighbourhood_group_cleansed", "string"),
    ("city", "string"), ("state", "string"), ("zipcode", "string"), ("country_code", "string"),
    ("country", "string"), ("latitude", "double"), ("longitude", "double"),
    ("property_type", "string"), ("room_type", "string"), ("accommodates", "long"),
    ("bathrooms", "double"), ("bedrooms", "double"), ("beds", "double"), ("bed_type", "string"),
    ("square_feet", "double"), ("price", "string"), ("weekly_price", "string"),
    ("monthly_price", "string"), ("security_deposit", "string"), ("cleaning_fee", "string"),
    ("guests_included", "long"), ("extra_people", "string"), ("minimum_nights", "long"),
    ("calendar_last_scraped", "string"), ("number_of_reviews", "long"), ("first_review", "string"),
    ("last_review", "string"), ("review_scores_value", "double"), ("instant_bookable", "string"),
    ("is_business_travel_ready", "string"), ("cancellation_policy", "string"),
)
STAGED_COLUMNS = tuple(name for name, _ in STAGED_FIELDS)


def spark_type(name: str) -> T.DataType:
    """The Spark type for a short type name of the mappings above."""
    return _TYPES[name]


def staged_schema() -> T.StructType:
    """Schema of a staged snapshot file, typed as in the raw listings table."""
    return T.StructType([T.StructField(n, spark_type(t), True) for n, t in STAGED_FIELDS])


def curated_schema(with_partitions: bool = True) -> T.StructType:
    """The declared schema of curated listings (42 columns, then dataset and snapshot_date)."""
    fields = [T.StructField(n, spark_type(t), True) for n, _, t in CURATED_MAPPING]
    if with_partitions:
        fields += [T.StructField("dataset", T.StringType(), True),
                   T.StructField("snapshot_date", T.DateType(), True)]
    return T.StructType(fields)


MANIFEST_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType(), True),
    T.StructField("snapshot_date", T.DateType(), True),
    T.StructField("file_name", T.StringType(), True),
    T.StructField("zone", T.StringType(), True),
])
