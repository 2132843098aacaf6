"""Month arithmetic used by the calendar, the fact and the retention reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_floor(c: Column | str) -> Column:
    """First day of the value's month, as DATE."""
    return F.trunc(_col(c), "month")


def shift_months(c: Column | str, n: int) -> Column:
    """The same first-of-month date ``n`` months later (earlier when negative)."""
    return F.add_months(_col(c), n)


def month_parts(c: Column | str) -> list[Column]:
    """Year, month number and quarter of a date, each an INT."""
    d = _col(c)
    return [
        F.year(d).cast("int").alias("year"),
        F.month(d).cast("int").alias("month_number"),
        F.quarter(d).cast("int").alias("quarter"),
    ]


def months_between_whole(later: Column | str, earlier: Column | str) -> Column:
    """Whole months between two first-of-month dates."""
    a, b = _col(later), _col(earlier)
    return ((F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)).cast("int")
