"""Posting period text -> (year, month), semester and reference date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = r"^[+-]?[0-9]+\z"


def _piece(parts: Column, i: int) -> Column:
    p = F.get(parts, i)
    return F.when(p.rlike(_WHOLE), p.try_cast("int"))


def period_year(text: Column) -> Column:
    """First '/'-separated piece of the period as int, NULL unless whole digits."""
    return _piece(F.split(text, "/", -1), 0)


def period_month(text: Column) -> Column:
    """Second '/'-separated piece of the period as int; no range check."""
    return _piece(F.split(text, "/", -1), 1)


def semester(month: Column) -> Column:
    """2 for months after June, 1 otherwise, NULL for a NULL month."""
    return F.when(month > 6, F.lit(2)).when(month <= 6, F.lit(1))


def reference_date(year: Column, month: Column | None = None) -> Column:
    """1 January of the year (NULL outside the calendar's years 1 to 9999);
    with ``month``, the first day of that month (NULL unless it is 1 to 12)."""
    if month is None:
        return F.when(year.between(1, 9999), F.make_date(year, F.lit(1), F.lit(1)))
    return F.when(year.between(1, 9999) & month.between(1, 12), F.make_date(year, month, F.lit(1)))


def valid_month(month: Column) -> Column:
    return month.between(1, 12)


def month_index(year: Column, month: Column) -> Column:
    """Months since year 0, so consecutive calendar months differ by one. A
    bigint: a malformed year near the integer limit must not overflow."""
    return year.cast("bigint") * 12 + month - 1
