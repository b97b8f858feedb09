"""Helpers to compare Spark results with DuckDB statements or with expected rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

INPUT_TABLES = ("feature_events", "app_users", "product_events", "product_users", "feature_catalog")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [tuple(_norm(x) for x in r) for r in cur.fetchall()]
    con.close()
    return cols, rows


def _key(r):
    return tuple((0, "") if x is None else (1, str(x)) for x in r)


def assert_same_rows(actual: list[tuple], expected: list[tuple], tol: float = 1e-6):
    """Order-insensitive multiset comparison with a float tolerance."""
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    if Counter(a) == Counter(e):
        return
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= tol, f"{ra} != {re_}"
            else:
                assert x == y, f"{ra} != {re_}"
