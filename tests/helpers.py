"""Comparison helpers: rows of Spark and DuckDB results as sorted, normalised tuples."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(t):
    return tuple((x is None, str(x)) for x in t)


def sorted_rows(rows) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=_key)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con
