"""Staged text, curated Parquet and CSV export round trips with awkward values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rentscope.schema import curated_schema
from rentscope.sources.curated_store import read_curated, write_curated
from rentscope.sources.export import export_csv, read_export

# Made-up listing text with the characters the staged format must survive.
AWKWARD = ["  padded  ", "pipe | inside", 'say "hi"', "two\nlines", "Søndervik ålborg", "a,b", None]


def staged_frame(spark, n=len(AWKWARD)):
    from rentscope.schema import STAGED_FIELDS, spark_type
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField(c, spark_type(t), True) for c, t in STAGED_FIELDS])
    rows = []
    for i in range(n):
        row = []
        for c, t in STAGED_FIELDS:
            if c == "id":
                row.append(i)
            elif t == "string":
                row.append(AWKWARD[i % len(AWKWARD)])
            elif t == "double":
                row.append(None if i == 3 else 0.1 * i)
            else:
                row.append(None if i == 5 else 10 ** 12 + i)
        rows.append(row)
    df = spark.createDataFrame(rows, schema)
    return df.withColumns({"zone": F.lit("staging"), "dataset": F.lit("city-a"),
                           "file_name": F.lit("2019-12-04.csv")})


def test_curated_partition_overwrite_and_missing_columns(spark, scratch):
    schema = curated_schema()
    from rentscope.schema import CURATED_COLUMNS
    base = {c: None for c in CURATED_COLUMNS}
    rows = []
    for i, (d, day) in enumerate([("a", dt.date(2020, 1, 1)), ("a", dt.date(2020, 2, 1)),
                                  ("b", dt.date(2020, 1, 1))]):
        r = dict(base, id=i, price=19.99, last_scraped=dt.datetime(2020, 1, 1), dataset=d,
                 snapshot_date=day)
        rows.append(tuple(r[f.name] for f in schema.fields))
    df = spark.createDataFrame(rows, schema)
    root = f"{scratch}/curated"
    write_curated(df, root, drop_null_columns=True)
    write_curated(df.where(F.col("dataset") == "a"), root)
    back = read_curated(spark, root)
    assert back.count() == 3
    assert back.schema == schema
    assert {r.price for r in back.collect()} == {19.989999771118164}
    only = read_curated(spark, root, [("a", dt.date(2020, 2, 1))]).collect()
    assert [r.id for r in only] == [1]


def test_export_keeps_types_and_nulls(spark, scratch):
    df = spark.createDataFrame([("Miller's Wharf", 1.0 / 3, 2), ("Søndervik", None, 0)],
                               "name string, avg_price double, n long")
    export_csv(df, f"{scratch}/out")
    back = read_export(spark, f"{scratch}/out", df)
    assert sorted(back.collect()) == sorted(df.collect())
