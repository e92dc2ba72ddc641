"""Compare a Spark result with a DuckDB statement over the same landed tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        return v.date() if v.time() == dt.time(0) else v
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if hasattr(v, "item"):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], rel, abs_) for k in a)
    return a == b


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def assert_same(spark_df, con, sql: str, keys=None, rel: float = 1e-9, abs_: float = 1e-12):
    columns = spark_df.columns
    got = rows_of([r.asDict(recursive=True) for r in spark_df.collect()], columns)
    exp_df = con.execute(sql).fetchdf()
    assert list(exp_df.columns) == columns, (list(exp_df.columns), columns)
    exp = rows_of(exp_df.to_dict("records"), columns)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    key_idx = [columns.index(k) for k in keys] if keys else list(range(len(columns)))

    def sort_key(row):
        return tuple((x is None, str(x)) for x in (row[i] for i in key_idx))

    got.sort(key=sort_key)
    exp.sort(key=sort_key)
    for g, e in zip(got, exp):
        assert all(_close(a, b, rel, abs_) for a, b in zip(g, e)), f"spark {g} != duckdb {e}"
