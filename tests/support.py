"""Helpers for comparing Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["hit_log", "hit_messages", "visitor_lines", "catalog_lines"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("d", value.isoformat())
    if isinstance(value, dict):
        value = tuple(value.values())
    if isinstance(value, (list, tuple)):
        return ("l", tuple(_norm(v) for v in value))
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return ("n", float(value))
    if value is None:
        return ("", "")
    return ("s", value)


def _close(a, b, rel):
    if a[0] == "n" and b[0] == "n":
        x, y = a[1], b[1]
        if math.isnan(x) and math.isnan(y):
            return True
        return abs(x - y) <= rel * max(1.0, abs(x), abs(y))
    return a == b


def assert_same_rows(spark_df, tables_dir: str, sql: str, rel: float = 1e-9) -> int:
    """Assert the Spark result equals the DuckDB result as a multiset of rows."""
    cols, expected = duckdb_rows(tables_dir, sql)
    got = spark_df.select(*cols).collect()
    left = sorted((tuple(_norm(v) for v in row) for row in got), key=repr)
    right = sorted((tuple(_norm(v) for v in row) for row in expected), key=repr)
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    for a, b in zip(left, right):
        assert all(_close(x, y, rel) for x, y in zip(a, b)), f"{a} != {b}"
    return len(left)
