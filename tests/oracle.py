"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("occurrence_staging", "image_staging", "hocr_results", "hocr_docs",
          "image_files", "collector_catalog", "collector_texts")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}") if v else 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def rows_of_spark(df, columns, digits=10):
    return Counter(tuple(_norm(r[c], digits) for c in columns) for r in df.collect())


def rows_of_duck(con, sql, columns, digits=10):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i], digits) for i in idx) for row in cur.fetchall())


def assert_same(df, con, sql, columns=None, digits=10):
    columns = list(columns or df.columns)
    got = rows_of_spark(df, columns, digits)
    want = rows_of_duck(con, sql, columns, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
    return sum(got.values())
