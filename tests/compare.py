"""Helpers to compare a Spark result with a DuckDB result as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = ("pharmacies", "claims", "reverts", "landing_files")


def _norm(v):
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return v + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _coarse(v):
    if isinstance(v, float):
        return round(v, 3)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _key(row):
    return repr(_coarse(row))


def sorted_rows(rows) -> list:
    """Python rows (tuples) normalised and sorted like :func:`spark_rows`."""
    return sorted((_norm(tuple(r)) for r in rows), key=_key)


def spark_rows(df: DataFrame) -> list:
    return sorted((_norm(r) for r in df.collect()), key=_key)


def duckdb_rows(tables_dir: str, sql: str) -> list:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.isdir(p):
            p = os.path.join(p, "*.parquet")
        elif not os.path.exists(p):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return sorted((_norm(r) for r in rows), key=_key)


def close(a, b, cents: bool = False) -> bool:
    """Equal, floats within 1e-9 relative. With ``cents``, two-decimal values
    may also differ by one cent: a mean or sum within rounding noise of a
    half-cent may round either way, and summation order differs by engine."""
    if isinstance(a, float) and isinstance(b, float):
        if math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9):
            return True
        return cents and abs(a - b) <= 0.0100001 and round(a, 2) == a and round(b, 2) == b
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, cents) for x, y in zip(a, b))
    return a == b


def diff(left: list, right: list, limit: int = 5, cents: bool = False) -> list:
    """Rows that differ (after sorting both); empty when the multisets match."""
    out = []
    if len(left) != len(right):
        out.append(("row count", len(left), len(right)))
    for a, b in zip(left, right):
        if not close(a, b, cents):
            out.append((a, b))
            if len(out) >= limit:
                break
    return out
