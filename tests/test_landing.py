"""Reading landed gzip CSV files, and requests sent as JSON."""

import csv
import datetime as dt
import gzip
import io
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rentscope.operators import curate as C
from rentscope.operators import quotes as Q
from rentscope.plans import landed
from rentscope.sources.landing import read_landed_csv, type_landed_lines, unpack_landed_files
from rentscope.schema import TEXT_COLUMNS

# A made-up landed file: a quoted newline, a doubled quote, a comma inside money, a '|'
# inside a kept column, the token N/A, non-ASCII text and one column nobody knows.
HEADER = ["id", *TEXT_COLUMNS, "host_name", "price", "weekly_price", "city", "brand_new_column"]


def write_landed(path):
    rows = [
        ["1"] + ['"line one\nline two"'] + ["x"] * (len(TEXT_COLUMNS) - 1)
        + ['"Bo | Rosa"', '"$1,250.00"', "N/A", "Søndervik", "z"],
        ["2"] + ['"say ""hi"""'] + [""] * (len(TEXT_COLUMNS) - 1)
        + ["Ann", "$95.00", "", "Ålborg", ""],
    ]
    text = ",".join(HEADER) + "\n" + "\n".join(",".join(r) for r in rows) + "\n"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write(text)


def test_landed_csv_round_trip(spark, scratch):
    path = f"{scratch}/landing/harbor-vale/2019-12-04/listings.csv.gz"
    write_landed(path)
    df = read_landed_csv(spark, f"{scratch}/landing/*/*/listings.csv.gz")
    rows = {r["id"]: r for r in df.collect()}
    assert rows["1"]["summary"] == "line one\nline two"
    assert rows["2"]["summary"] == 'say "hi"'
    assert rows["1"]["host_name"] == "Bo | Rosa" and rows["1"]["price"] == "$1,250.00"
    assert rows["1"]["city"] == "Søndervik" and rows["2"]["weekly_price"] is None
    staged = C.with_snapshot_keys(C.stage(df))
    assert "brand_new_column" in staged.columns and "summary" not in staged.columns
    keys = {(r.dataset, str(r.snapshot_date)) for r in staged.collect()}
    assert keys == {("harbor-vale", "2019-12-04")}
    assert df.where(F.col("landed_at").isNull()).count() == 0


# Made-up files as they land: columns in another order, one more, one fewer, none at all.
FILES = {
    "a": 'id,summary,beds,price\n1,"two\nlines, ""quoted""",2.0,$95.00\n2,,,\n',
    "b": 'price,jurisdiction,id,beds\n"$1,250.00",north,3.0,x\n"",,4,1\n',
    "c": "id,price\r\n5, 7 \r\n",
    "d": "id,price\n",
    "e": "",
}
LANDED = dt.datetime(2021, 2, 3, 4, 5)


def files_of(spark, contents):
    return spark.createDataFrame([(bytearray(c), name, LANDED) for name, c in contents.items()],
                                 "content binary, source_file string, landed_at timestamp_ntz")


def test_each_file_is_read_by_its_own_header(spark):
    files = files_of(spark, {k: gzip.compress(v.encode()) for k, v in FILES.items()})
    lines = type_landed_lines(unpack_landed_files(files), spark.createDataFrame(
        [], "id bigint, beds double, summary string, square_feet double, price string, "
            "source_file string, landed_at timestamp_ntz").schema)
    assert lines.columns[:7] == ["id", "beds", "summary", "square_feet", "price", "source_file", "landed_at"]
    assert lines.columns[7:] == ["jurisdiction"]
    assert sorted(map(tuple, lines.collect())) == [
        (1, 2.0, 'two\nlines, "quoted"', None, "$95.00", "a", LANDED, None),
        (2, None, None, None, None, "a", LANDED, None),
        (3, None, None, None, "$1,250.00", "b", LANDED, "north"),
        (4, 1.0, None, None, "", "b", LANDED, None),
        (5, None, None, None, " 7 ", "c", LANDED, None)]


def test_a_damaged_file_fails_by_name(spark):
    whole = gzip.compress(FILES["a"].encode() * 50)
    for content in (whole[:60], b"no archive", gzip.compress(b"id,price\n1,2,3\n")):
        with pytest.raises(Exception, match="landed file half can't be read"):
            unpack_landed_files(files_of(spark, {"half": content}), ["id"]).collect()


def test_landed_files_equal_a_plain_reader(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = landed.read_landed_files(spark, folder)
    texts = ["source_file", "id", "summary", "price", "zipcode", "requires_license"]
    want = []
    for row in pq.read_table(os.path.join(folder, "landed_files.parquet")).to_pylist():
        for line in csv.DictReader(io.StringIO(gzip.decompress(row["content"]).decode(), newline="")):
            line |= {"source_file": row["source_file"]}
            want.append(tuple(line.get(c) or None for c in texts))
    rows = got.select("source_file", F.col("id").cast("string"), *texts[2:]).collect()
    assert sorted(map(repr, map(tuple, rows))) == sorted(map(repr, want)) and want
    curated = landed.curate_landed_files(spark, folder, "2022-10-01")
    assert curated.where("dataset is null or snapshot_date is null or id is null").count() == 0
    assert curated.count() == len(want)


def test_requests_from_json(spark):
    recs = spark.createDataFrame(
        [('{"request_id": 7, "neighbourhood_group_cleansed": "Miller\'s Wharf", "bedrooms": 2, '
          '"beds": "2", "bathrooms": null, "accommodates": "4", "cleaning_fee": "$60", '
          '"property_type": "House", "cancellation_policy": "flexible", "bed_type": "Real Bed", '
          '"guests_included": 1}',)], "json string")
    r = Q.parse_requests(Q.requests_from_json(recs)).first()
    assert (r.request_id, r.bedrooms, r.beds, r.bathrooms, r.accommodates, r.cleaning_fee) == (
        7, 2.0, 2.0, None, 4, None)
    assert r.neighbourhood_group_cleansed == "Miller's Wharf"
