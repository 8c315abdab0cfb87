"""Multiset comparison of a Spark result with a DuckDB result."""

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records, columns):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c]) for c in columns))
    return out


def _key(t):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in t)


def assert_same_rows(spark_df, duck_rel, check_columns=True):
    """Compare as multisets; floats to 6 decimals; column names must match in order."""
    s_cols = spark_df.columns
    d_cols = [d[0] for d in duck_rel.description]
    if check_columns:
        assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    s_rows = sorted(rows_of([r.asDict() for r in spark_df.collect()], s_cols), key=_key)
    d_raw = duck_rel.fetchall()
    d_rows = sorted([tuple(_norm(v) for v in r) for r in d_raw], key=_key)
    assert len(s_rows) == len(d_rows), f"row counts differ: spark {len(s_rows)} duckdb {len(d_rows)}"
    for a, b in zip(s_rows, d_rows):
        assert a == b, f"first difference:\nspark  {a}\nduckdb {b}"
