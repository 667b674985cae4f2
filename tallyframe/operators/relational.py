"""General table operators used across the workloads: unions, filters, flag joins and lookups.

All are lazy DataFrame functions built from equi-joins, grouped aggregates and filters, so
Spark plans them with its usual join strategies and partial aggregation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.periods import month_code, month_start, shift_months_col


def union_distinct(*frames: DataFrame) -> DataFrame:
    """Union of tables by column name, without duplicate rows."""
    if not frames:
        raise ValueError("union_distinct needs at least one table")
    for f in frames:
        if not isinstance(f, DataFrame):
            raise TypeError(f"union_distinct takes DataFrames, not {type(f).__name__}")
    return reduce(lambda a, b: a.unionByName(b), frames).distinct()


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The distinct values of ``columns``."""
    return df.select(*columns).distinct()


def filter_excluding(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Rows whose ``column`` is not one of ``values``; as with SQL NOT IN, nulls are dropped too."""
    return df.filter(~F.col(column).isin(*values))


def audit_columns(
    df: DataFrame,
    run_date: dt.date,
    loaded_at: Column | None = None,
    reject_type: str = "KEY",
) -> DataFrame:
    """Add the run date, the load time (default: the query's current timestamp) and a reject tag."""
    return df.withColumns(
        {
            "run_date": F.lit(run_date),
            "loaded_at": loaded_at if loaded_at is not None else F.current_timestamp(),
            "reject_type": F.lit(reject_type),
        }
    )


def join_exists_flag(
    df: DataFrame, other: DataFrame, on: Sequence[str], name: str, yes="S", no="N"
) -> DataFrame:
    """Label each row by whether ``other`` has a row with the same keys.

    ``other`` is reduced to its distinct keys first, so the join never multiplies rows.
    """
    keys = other.select(*on).distinct().withColumn("_exists", F.lit(True))
    joined = df.join(keys, list(on), "left")
    return joined.withColumn(name, F.when(F.col("_exists"), F.lit(yes)).otherwise(F.lit(no))).drop("_exists")


def join_alternate_key(
    df: DataFrame, lookup: DataFrame, key: str, primary: str, alternate: str, value: str
) -> DataFrame:
    """Look ``key`` up by ``primary``, otherwise by ``alternate``; two equi-joins, no OR condition.

    Adds ``value`` from the primary match when there is one, else from the alternate match.
    """
    by_primary = lookup.select(F.col(primary).alias("_pk"), F.col(value).alias("_pv")).filter(F.col("_pk").isNotNull())
    by_alternate = lookup.select(F.col(alternate).alias("_ak"), F.col(value).alias("_av")).filter(F.col("_ak").isNotNull())
    j = df.join(by_primary, df[key] == F.col("_pk"), "left").join(by_alternate, df[key] == F.col("_ak"), "left")
    return j.withColumn(value, F.coalesce(F.col("_pv"), F.col("_av"))).drop("_pk", "_pv", "_ak", "_av")


def join_month_fallback(
    df: DataFrame, series: DataFrame, key: str, date_col: str, day_col: str, value: str, name: str
) -> DataFrame:
    """Add the last ``value`` of ``series`` in the month of ``date_col``, else in the next month.

    The daily series is reduced to one row per key and month (its last day's value) before
    the two equi-joins, so no daily rows are multiplied.
    """
    monthly = (
        series.filter(F.col(value).isNotNull())
        .groupBy(key, month_code(day_col).alias("_m"))
        .agg(F.max_by(value, F.col(day_col)).alias("_v"))
    )
    this = monthly.select(F.col(key).alias("_k1"), F.col("_m").alias("_m1"), F.col("_v").alias("_v1"))
    nxt = monthly.select(F.col(key).alias("_k2"), F.col("_m").alias("_m2"), F.col("_v").alias("_v2"))
    m = month_code(date_col)
    j = df.join(this, (df[key] == F.col("_k1")) & (m == F.col("_m1")), "left").join(
        nxt, (df[key] == F.col("_k2")) & (shift_months_col(m, 1) == F.col("_m2")), "left"
    )
    return j.withColumn(name, F.coalesce(F.col("_v1"), F.col("_v2"))).drop("_k1", "_m1", "_v1", "_k2", "_m2", "_v2")


def first_match(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The first row of each key in ``order``, as a grouped aggregate (no window partition)."""
    rest = [c for c in df.columns if c not in keys]
    first = F.min_by(F.struct(*rest), F.struct(*order))
    return df.groupBy(*keys).agg(first.alias("_r")).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest])


def month_bounds(df: DataFrame, start: str, end: str) -> DataFrame:
    """Add the first day of month code ``start`` and the last day of month code ``end``."""
    return df.withColumns({"first_day": month_start(F.col(start)), "last_day": F.last_day(month_start(F.col(end)))})


def snapshot_latest(df: DataFrame, date_col: str, columns: Sequence[str], as_of: dt.date | None = None) -> DataFrame:
    """Distinct ``columns`` of the rows dated on the table's latest day (one day for all keys).

    With ``as_of``, the latest day on or before it. The latest day is a scalar subquery, so
    the plan stays lazy.
    """
    src = df if as_of is None else df.filter(F.col(date_col) <= F.lit(as_of))
    latest = src.select(F.max(date_col)).scalar()
    return src.filter(F.col(date_col) == latest).select(*columns).distinct()


def snapshot_month_end(df: DataFrame, date_col: str, month: int) -> DataFrame:
    """Rows dated on the last calendar day of month code ``month``; no fallback to other days."""
    return df.filter(F.col(date_col) == F.last_day(month_start(F.lit(month))))


def filter_month_window(df: DataFrame, date_col: str, month: int, months: int) -> DataFrame:
    """Rows dated in the ``months`` calendar months ending with ``month``, as a range on the raw column."""
    first = month_start(shift_months_col(F.lit(month), -(months - 1)))
    after = month_start(shift_months_col(F.lit(month), 1))
    return df.filter((F.col(date_col) >= first) & (F.col(date_col) < after))


def convert_currency(df: DataFrame, amount: str, currency: str, rates: dict[str, object], name: str) -> DataFrame:
    """Add ``name`` = ``amount`` times the rate of its currency; other and null currencies are unchanged."""
    out = F.col(amount)
    for code, rate in rates.items():
        out = F.when(F.col(currency) == F.lit(code), F.col(amount) * F.lit(rate)).otherwise(out)
    return df.withColumn(name, out)


def balance_ratio(closing: Column, opening: Column) -> Column:
    """Closing over opening balance; null when the opening balance is zero or null."""
    return F.try_divide(closing, opening)


def agg_qualifying_months(
    df: DataFrame, keys: Sequence[str], flag: Column, month: str, months: int
) -> DataFrame:
    """Keys whose flagged distinct months number exactly ``months`` (a HAVING on a count)."""
    counted = df.groupBy(*keys).agg(F.count_distinct(F.when(flag, F.col(month))).alias("qualifying_months"))
    return counted.filter(F.col("qualifying_months") == months)
