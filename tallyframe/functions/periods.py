"""Month codes (yyyyMM integers) and calendar bounds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_code(date: Column | str) -> Column:
    """Date or timestamp to a yyyyMM integer."""
    d = F.col(date) if isinstance(date, str) else date
    return (F.year(d) * 100 + F.month(d)).cast("int")


def month_start(code: Column) -> Column:
    """First day of a yyyyMM month code."""
    return F.make_date((code / 100).cast("int"), (code % 100).cast("int"), F.lit(1))


def shift_months_col(code: Column, months: int | Column) -> Column:
    """Shift a yyyyMM month code by a number of calendar months."""
    return month_code(F.add_months(month_start(code), months))


def shift_month(code: int, months: int) -> int:
    """Shift a yyyyMM month code by a number of calendar months (plain integers)."""
    index = (code // 100) * 12 + (code % 100 - 1) + months
    return (index // 12) * 100 + index % 12 + 1


def first_day(code: int) -> dt.date:
    """First calendar day of a yyyyMM month."""
    return dt.date(code // 100, code % 100, 1)


def last_day(code: int) -> dt.date:
    """Last calendar day of a yyyyMM month."""
    return first_day(shift_month(code, 1)) - dt.timedelta(days=1)


def check_month(code: int) -> int:
    """Validate a yyyyMM month code and return it."""
    if not isinstance(code, int) or not 1 <= code % 100 <= 12 or code < 100:
        raise ValueError(f"not a yyyyMM month code: {code!r}")
    return code


def in_months(date: Column | str, start: int, end: int) -> Column:
    """Half-open day range covering months ``start`` to ``end``, on the raw column.

    Comparing the raw date lets Parquet skip row groups; wrapping it in a function would not.
    """
    d = F.col(date) if isinstance(date, str) else date
    return (d >= F.lit(first_day(start))) & (d < F.lit(first_day(shift_month(end, 1))))


def month_spine(start: Column, end: Column) -> Column:
    """Array of the month codes from ``start`` to ``end`` inclusive; empty when reversed or null."""
    seq = F.sequence(month_start(start), month_start(end), F.expr("INTERVAL 1 MONTH"))
    months = F.transform(seq, lambda d: month_code(d))
    return F.when(start.isNotNull() & end.isNotNull() & (start <= end), months).otherwise(
        F.array().cast("array<int>")
    )


def process_months(start: int | None, end: int | None) -> list[int]:
    """The month codes from ``start`` to ``end`` inclusive; empty when reversed or missing."""
    if start is None or end is None:
        return []
    check_month(start)
    check_month(end)
    out, m = [], start
    while m <= end:
        out.append(m)
        m = shift_month(m, 1)
    return out
