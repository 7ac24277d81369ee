"""Helpers to compare a Spark result with a DuckDB statement of it.

Used by the test suite; kept in the package so any user can check a job
against its reference SQL on their own data.
"""

from __future__ import annotations

import datetime as _dt
import decimal
import math
from collections import Counter

TABLES = ("event_export", "export_shards", "load_requests", "other_stream_export", "product_prices")


def duckdb_rows(sql: str, source_dir: str, tables=TABLES) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir.rstrip('/')}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return list(df.columns), [tuple(r) for r in rows]


def diff_rows(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    """Empty when both multisets of rows are equal; otherwise a short description."""
    ca = Counter(tuple(_norm(v) for v in r) for r in a)
    cb = Counter(tuple(_norm(v) for v in r) for r in b)
    if ca == cb:
        return ""
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"{sum(ca.values())} vs {sum(cb.values())} rows; only left: {only_a}; only right: {only_b}"
