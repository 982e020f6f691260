"""Comparing a Spark result with an expected table, as multisets of rows.

Floating-point columns are compared with a relative tolerance: Spark and
DuckDB may sum in a different order and differ in the last bits.
"""

from __future__ import annotations

import datetime as dt
import math

import os

import pandas as pd

RAW_TABLES = [
    "daily_bars",
    "trade_ticks",
    "instruments",
    "venues",
    "compare_requests",
    "watchlist_entries",
]


def data_dir(scale: str) -> str:
    """A generated warehouse folder under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v + 0.0
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NaT:
        return None
    return v


def rows(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple)) and pd.isna(x)) else x) for x in rec))
    return out


def _sort_key(row):
    return tuple(
        (0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, v)
        for v in row
    )


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, rel=1e-7, abs_=1e-9):
    """Same columns, same number of rows, and equal rows after sorting."""
    assert list(actual.columns) == list(expected.columns) or set(actual.columns) == set(
        expected.columns
    ), f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"
    cols = list(actual.columns)
    a = sorted(rows(actual, cols), key=_sort_key)
    e = sorted(rows(expected, cols), key=_sort_key)
    assert len(a) == len(e), f"row count {len(a)} != expected {len(e)}"
    for ra, re_ in zip(a, e):
        for c, x, y in zip(cols, ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, f"{c}: {ra} vs {re_}"
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_), f"{c}: {ra} vs {re_}"
            else:
                assert x == y, f"{c}: {ra} vs {re_}"
