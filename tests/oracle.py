"""Comparing a Spark result with the same query stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["metric_catalog", "fault_windows", "metric_samples", "range_responses", "kpi_points", "detections",
          "bench_points", "request_log", "ui_timings", "products", "exchange_rates", "shop_events", "embeddings",
          "node_samples", "catalog_rows", "kpi_long", "trace_spans"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and all(isinstance(x, tuple) and len(x) == 2 for x in v) and not isinstance(v, tuple):
            pass
        return tuple(_norm(x, digits) for x in v)
    return v


def spark_rows(df, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in df.collect())


def duck_rows(con, sql: str, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in con.sql(sql).fetchall())


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 3) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= rel * max(abs(a), abs(b), 1e-300)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(df, con, sql: str, digits: int = 9, rel: float = 1e-9) -> None:
    """Same rows as multisets. Floats are first compared at ``digits`` significant
    digits; if that fails, rows are sorted and compared pairwise within ``rel``, which
    absorbs differences in summation order."""
    got, want = spark_rows(df, 15), duck_rows(con, sql, 15)
    if got == want:
        return
    g = sorted(got.elements(), key=_sort_key)
    w = sorted(want.elements(), key=_sort_key)
    bad = [(a, b) for a, b in zip(g, w) if not _close(a, b, rel)]
    assert len(g) == len(w) and not bad, (
        f"{len(g)} rows against {len(w)}; {len(bad)} differ, e.g. {bad[:2]}")
