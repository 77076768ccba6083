"""Comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(folder: str, sql: str, tables=("invoice_lines", "fold_predictions", "attributions",
                                        "trials", "fold_fits", "tree_nodes", "new_customers")):
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    """Plain Python value: structs and dicts become tuples of their values,
    arrays tuples, NaN and NA None."""
    if v is None:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if type(v) is dt.date:
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, tuple):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, np.ndarray)):
        return tuple(_norm(x) for x in list(v))
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _key(row):
    def k(x):
        if isinstance(x, float):
            return (x is None, round(x, 6))
        if isinstance(x, tuple):
            return (False, str(tuple(k(y) for y in x)))
        return (x is None, str(x))
    return tuple(k(x) for x in row)


def _close(x, y, rel, abs_) -> bool:
    if x is None or y is None:
        return x is None and y is None
    if isinstance(x, tuple) or isinstance(y, tuple):
        return (isinstance(x, tuple) and isinstance(y, tuple) and len(x) == len(y)
                and all(_close(a, b, rel, abs_) for a, b in zip(x, y)))
    if isinstance(x, float) or isinstance(y, float):
        return math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_)
    return x == y


def assert_frames_match(got: pd.DataFrame, expected: pd.DataFrame, rel=1e-9, abs_=1e-9):
    """Same columns and the same multiset of rows; doubles compare within
    a tolerance."""
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    g = sorted((tuple(_norm(v) for v in r) for r in got.itertuples(index=False)), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected.itertuples(index=False)), key=_key)
    for a, b in zip(g, e):
        assert _close(a, b, rel, abs_), (a, b)


def spark_rows(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([tuple(r) for r in rows], columns=df.columns)
