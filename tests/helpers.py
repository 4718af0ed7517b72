"""Order-insensitive comparison of Spark results with DuckDB or pandas."""

from __future__ import annotations

import datetime
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        v = datetime.datetime(v.year, v.month, v.day)
    return v


def _close(a, b) -> bool:
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((x is None, round(x, 4) if isinstance(x, float) else x) for x in row)


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, columns=None):
    cols = list(columns or got.columns)
    a = sorted((tuple(_norm(x) for x in r) for r in got[cols].itertuples(index=False)), key=lambda r: repr(_key(r)))
    b = sorted((tuple(_norm(x) for x in r) for r in want[cols].itertuples(index=False)), key=lambda r: repr(_key(r)))
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} differing rows, first {bad[:3]}"
