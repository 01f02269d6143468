"""Comparison helpers: a Spark result against a DuckDB statement over the same files."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["crawl_pages", "raw_grids", "staged_standings", "staged_results", "staged_positions",
          "staged_scorers"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for r in rel.fetchall():
        d = dict(zip(names, r))
        out.append(tuple(_norm(d[c]) for c in columns))
    return out


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same_rows(spark_df, con, sql, float_tol=1e-9):
    cols = spark_df.columns
    got = sorted(rows_of_spark(spark_df), key=_key)
    want = sorted(rows_of_duck(con, sql, cols), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            if isinstance(a, float) and isinstance(b, (float, int)):
                assert abs(a - b) <= float_tol * max(1.0, abs(b)), (c, g, w)
            else:
                assert a == b, (c, g, w)
