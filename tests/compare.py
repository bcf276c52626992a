"""Compare a Spark result with a DuckDB reference result, ignoring row order."""

from __future__ import annotations

import datetime
import math

import pandas as pd


def _norm(v, digits):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(records, columns, digits):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c], digits) for c in columns))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _close(a, b, digits):
    """Equal, with floats allowed to differ by a unit in the last compared decimal."""
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1.5 * 10 ** (-digits)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, digits) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, duck_con, sql, digits=6, columns=None):
    """Rows of ``spark_df`` equal rows of ``sql`` on DuckDB, compared as multisets."""
    cols = columns or spark_df.columns
    got = rows_of([r.asDict(recursive=True) for r in spark_df.collect()], cols, digits)
    ref_df = duck_con.execute(sql).fetchdf()
    assert list(ref_df.columns)[: len(cols)] == list(cols) or set(cols) <= set(ref_df.columns), (
        f"columns differ: {list(ref_df.columns)} vs {cols}")
    ref = rows_of(ref_df.to_dict("records"), cols, digits)
    got_sorted, ref_sorted = sorted(got, key=_key), sorted(ref, key=_key)
    if len(got_sorted) == len(ref_sorted) and all(
            _close(a, b, digits) for a, b in zip(got_sorted, ref_sorted)):
        return
    if got_sorted != ref_sorted:
        missing = [r for r in ref_sorted if r not in got_sorted][:5]
        extra = [r for r in got_sorted if r not in ref_sorted][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(ref)} reference rows\nmissing: {missing}\nextra: {extra}")
