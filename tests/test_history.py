"""Price periods on made-up listings with gaps, late snapshots, repeats and NULL prices."""

import datetime as dt

from rentscope.operators.history import price_periods


def day(text):
    return dt.date.fromisoformat(text) if text else None


def test_periods_of_odd_listings(spark):
    dates = ["2020-01-05", "2020-02-09", "2020-02-27", "2020-04-01"]
    seen = {
        1: [50.0, 50.0, 60.0, 60.0],          # one change
        2: [50.0, "-", 50.0, "-"],            # away for a snapshot, then gone
        3: [None, None, 7.0, None],           # a NULL price is a price
        4: ["-", "-", "-", 9.0],              # new
    }
    rows = [("harbor", i, day(d), dt.datetime(2020, 1, 1), p)
            for i, prices in seen.items() for d, p in zip(dates, prices, strict=True) if p != "-"]
    rows += [("harbor", 1, day(dates[0]), None, 99.0),                       # scraped at no known time
             ("harbor", 1, day(dates[1]), dt.datetime(2020, 1, 1), 20.0),    # the dearer line counts
             ("other", 1, day("2020-03-01"), None, 50.0), (None, 1, None, None, 1.0)]
    df = spark.createDataFrame(rows + rows, "dataset string, id bigint, snapshot_date date, "
                                            "last_scraped timestamp_ntz, price float")
    want = [
        ("harbor", 1, dates[0], dates[2], 50.0, 2, "changed"), ("harbor", 1, dates[2], None, 60.0, 2, None),
        ("harbor", 2, dates[0], dates[1], 50.0, 1, "gone"), ("harbor", 2, dates[2], dates[3], 50.0, 1, "gone"),
        ("harbor", 3, dates[0], dates[2], None, 2, "changed"), ("harbor", 3, dates[2], dates[3], 7.0, 1, "changed"),
        ("harbor", 3, dates[3], None, None, 1, None), ("harbor", 4, dates[3], None, 9.0, 1, None),
        ("other", 1, "2020-03-01", None, 50.0, 1, None)]
    got = price_periods(df.repartition(5))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:3]) == [
        (a, b, day(c), day(d), *rest) for a, b, c, d, *rest in want]
    assert price_periods(df.limit(0)).count() == 0
