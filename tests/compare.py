"""Comparing a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["click_feed", "weather_feed", "count_changelog", "count_snapshot", "click_log", "count_lookups", "click_requests"]


def duckdb_result(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _cell(v):
    """One canonical form per value: None, float, int, str, bool or UTC-naive datetime."""
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if v is pd.NA:
        return None
    return v


def _rows(rows, cols: list[str], order: list[str]) -> list[tuple]:
    at = [cols.index(c) for c in order]
    return [tuple(_cell(r[i]) for i in at) for r in rows]


def _key(row):
    def part(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, "nan" if math.isnan(v) else f"{v:.6g}")
        return (2, repr(v))

    return tuple(part(v) for v in row)


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, expected: tuple[list[str], list[tuple]], rel: float = 1e-9) -> None:
    """Equal as multisets of rows, columns matched by name; null and NaN are told apart."""
    cols = list(spark_df.columns)
    want_cols, want_rows = expected
    assert sorted(want_cols) == sorted(cols), (want_cols, cols)
    got = sorted(_rows(spark_df.collect(), cols, cols), key=_key)
    want = sorted(_rows(want_rows, want_cols, cols), key=_key)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    bad = [(x, y) for x, y in zip(got, want) if not all(_same(a, b, rel) for a, b in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
