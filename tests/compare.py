"""Helpers that compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("listings_raw", "index_pages", "quote_requests", "label_codes", "snapshot_manifest")


def data_dir(scale: str) -> str:
    """Folder of one scale factor under TEST_DATA_DIR (required, no default)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql: str, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in res.fetchall()]


def assert_same(df, con, sql: str, digits: int = 9) -> None:
    """The Spark DataFrame and the SQL answer hold the same rows (as multisets)."""
    cols = df.columns
    a = normalized(spark_rows(df, cols), digits)
    b = normalized(duck_rows(con, sql, cols), digits)
    if a != b:
        sa, sb = set(a), set(b)
        only_a = [r for r in a if r not in sb][:3]
        only_b = [r for r in b if r not in sa][:3]
        raise AssertionError(f"{len(a)} spark rows vs {len(b)} sql rows;\n"
                             f" only spark: {only_a}\n only sql: {only_b}")
