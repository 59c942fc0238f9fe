"""Comparison helpers: DuckDB reference results against Spark results."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every stored table of ``root`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(root):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{root}/{name}'")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is None:
            v = v.tz_localize("UTC")
        return v.tz_convert("UTC").isoformat()
    if hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        return _norm(ts)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _sort_key(row: tuple):
    return repr(tuple(round(v, 4) if isinstance(v, float) else v for v in row))


def rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in frame[columns].itertuples(index=False, name=None)]
    return sorted(out, key=_sort_key)


def same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df, sql: str, root: str, columns: list[str] | None = None):
    """The Spark result equals the DuckDB result of ``sql`` row for row."""
    got = df.toPandas()
    exp = duck(root).execute(sql).df()
    columns = columns or list(got.columns)
    assert list(exp.columns) == list(got.columns), (list(exp.columns), list(got.columns))
    g, e = rows(got, columns), rows(exp, columns)
    assert len(g) == len(e), (len(g), len(e))
    for a, b in zip(g, e):
        assert same_value(a, b), (a, b)
