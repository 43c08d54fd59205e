"""Comparing job output with expected rows, order-insensitive, floats with a tolerance."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes, dt.date)):
        return tuple(_norm(x) for x in v.tolist())
    return v


def rows_of(df, cols=None) -> list[tuple]:
    cols = cols or df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(got, expected) -> None:
    g, e = normalise(got), normalise(expected)
    g_set, e_set = set(g), set(e)
    missing = [r for r in e if r not in g_set][:5]
    extra = [r for r in g if r not in e_set][:5]
    assert len(g) == len(e) and not missing and not extra, (
        f"got {len(g)} rows, expected {len(e)}; missing {missing}; extra {extra}"
    )
