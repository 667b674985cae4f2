"""Row-multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, digits) if abs(v) < 1e15 else float(f"{v:.12e}")
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows, digits: int = 6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    try:
        return sorted(out, key=_key)
    except TypeError:
        return sorted(out, key=repr)


def assert_same_rows(spark_df, duck_rows, digits: int = 6, columns=None):
    """Assert the Spark DataFrame holds the same rows as ``duck_rows`` (order ignored)."""
    df = spark_df.select(*columns) if columns else spark_df
    got = normalise([tuple(r) for r in df.collect()], digits)
    want = normalise(duck_rows, digits)
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs duckdb {len(want)}; missing {missing}; extra {extra}"
        )
