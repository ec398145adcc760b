"""Compare a Spark result with rows DuckDB computes from the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["match_results", "stat_polls", "catalog_pages", "stat_messages", "result_messages"]


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(type(x).__name__), x if x is not None else 0) for x in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same_rows(df, root: str, sql: str, rel_tol: float = 1e-9) -> None:
    """The Spark DataFrame and the SQL return the same multiset of rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(root, sql)
    d_rows = [tuple(_norm(x) for x in r) for r in d_rows]
    assert s_cols == list(d_cols), (s_cols, d_cols)
    s_sorted = sorted(s_rows, key=_key)
    d_sorted = sorted(d_rows, key=_key)
    assert len(s_sorted) == len(d_sorted), (len(s_sorted), len(d_sorted))
    for a, b in zip(s_sorted, d_sorted):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)
