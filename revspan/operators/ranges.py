"""Range expansion: the months an interval touches.

A range join of terms to calendar months would plan as a nested loop. The
months of each term are generated from its own bounds instead, so work is
proportional to the output, and the calendar is applied as a broadcast
semi-join (its size is bounded by the months in the data's date span).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revspan.functions.calendar import month_floor


# Spine grains and the interval between consecutive periods.
GRAINS = {"day": "INTERVAL 1 DAY", "week": "INTERVAL 7 DAYS", "month": "INTERVAL 1 MONTH",
          "quarter": "INTERVAL 3 MONTHS", "year": "INTERVAL 1 YEAR"}


def date_spine(bounds: DataFrame, lo: str, hi: str, grain: str = "month", include_end: bool = False,
               out: str = "period_start") -> DataFrame:
    """Every period from ``lo`` up to ``hi`` of a one-row bounds frame.

    ``hi`` is excluded unless ``include_end``; equal or NULL bounds give no
    rows. Bounds are truncated to the grain first. The bounds stay inside the
    plan, so nothing passes through the driver.
    """
    step = F.expr(GRAINS[grain])
    unit = {"day": "day", "week": "week", "month": "month", "quarter": "quarter", "year": "year"}[grain]
    a = F.date_trunc(unit, F.col(lo)).cast("date")
    b = F.date_trunc(unit, F.col(hi)).cast("date")
    end = b if include_end else b - step
    periods = F.when(a <= end, F.sequence(a, end, step)).otherwise(F.array().cast("array<date>"))
    return bounds.select(F.explode(periods).alias(out))


def month_series(lo: Column, hi: Column) -> Column:
    """Array of first-of-month dates from ``lo`` to ``hi``, both included.

    Empty when either bound is NULL or ``hi`` precedes ``lo``.
    """
    return F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).otherwise(
        F.array().cast("array<date>")
    )


def expand_months(df: DataFrame, key: str, start: str, end: str, calendar: DataFrame | None = None,
                  out: str = "month_date") -> DataFrame:
    """One row per ``key`` and calendar month touched by ``[start, end]``.

    A mid-month bound still covers its whole month. Pairs are distinct when
    each key has one interval. ``calendar``, if given, keeps only months it
    lists. The rows come dealt by ``key`` over as many tasks as the session has
    shuffle partitions.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    terms = (
        df.where(F.col(key).isNotNull())
        .select(key, month_floor(start).alias("_lo"), month_floor(end).alias("_hi"))
        .repartition(tasks, key)
        .distinct()
    )
    months = terms.select(key, F.explode(month_series(F.col("_lo"), F.col("_hi"))).alias(out))
    if calendar is not None:
        months = months.join(F.broadcast(calendar.select(F.col("month_date").alias(out))), out, "left_semi")
    return months.select(key, out)
