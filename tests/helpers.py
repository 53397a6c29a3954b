"""Comparison helpers: a Spark result against DuckDB SQL over a folder of tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb


def duck(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    rel = con.execute(sql)
    return [d[0] for d in rel.description], rel.fetchall()


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def assert_matches_sql(df, sql: str, tables_dir: str):
    cols, expected = duck(sql, tables_dir)
    assert list(df.columns) == cols
    got = Counter(rows(df))
    exp = Counter(tuple(norm(x) for x in r) for r in expected)
    assert got == exp, (list((got - exp).elements())[:3], list((exp - got).elements())[:3])
