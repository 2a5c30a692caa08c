"""Comparison helpers for the tests."""

from __future__ import annotations

import math
from collections import Counter

import duckdb


def normalise(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, list):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    return value


def bag(rows) -> Counter:
    """Rows as a multiset, floats rounded to 6 places."""
    return Counter(tuple(normalise(v) for v in row) for row in rows)


def duckdb_rows(sql: str, root: str, tables: list[str]):
    con = duckdb.connect()
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con.sql(sql).fetchall()
