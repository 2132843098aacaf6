"""Data-quality assertions as DataFrames of violations.

Each check returns the violating values or groups; an empty result passes.
Row-level checks on one table are folded into a single conditional
aggregation so the table is scanned once however many rules apply to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Append frames by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def as_text(c: Column | str) -> Column:
    """A value as text; dates come out as YYYY-MM-DD and booleans as true/false."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("string")


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """NULL rows per listed column, in one scan: (table_name, column_name, null_rows)."""
    agg = df.agg(*[
        F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"_n{i}") for i, c in enumerate(columns)
    ])
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_rows"))
             for i, c in enumerate(columns)]
    return agg.select(F.inline(F.array(*pairs))).select(
        F.lit(table).alias("table_name"), "column_name", F.col("null_rows").cast("bigint")
    )


def duplicate_values(df: DataFrame, table: str, column: str) -> DataFrame:
    """Non-NULL values held by two or more rows, with their row counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(as_text(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "occurrences")
    )


def invalid_values(df: DataFrame, table: str, column: str, allowed: list) -> DataFrame:
    """Non-NULL values outside ``allowed`` (exact match), with their row counts."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(allowed))
        .groupBy(as_text(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "occurrences")
    )


def orphan_values(child: DataFrame, table: str, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-NULL child values with no exactly equal parent value.

    Child rows are counted per value first, so the join sees each value once. It
    is an outer join, since an anti join would be moved before the counting.
    """
    keys = parent.select(F.col(parent_column).alias("_parent")).where(F.col("_parent").isNotNull()).distinct()
    return (
        child.select(F.col(column).alias("_child"))
        .where(F.col("_child").isNotNull())
        .groupBy("_child").agg(F.count(F.lit(1)).alias("occurrences"))
        .join(keys, F.col("_child") == F.col("_parent"), "left").where(F.col("_parent").isNull())
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                as_text("_child").alias("value"), "occurrences")
    )


def out_of_range(df: DataFrame, table: str, column: str, lo=None, hi=None) -> DataFrame:
    """Non-NULL values outside the inclusive bounds, as doubles, with row counts."""
    c = F.col(column)
    bad = F.lit(False)
    if lo is not None:
        bad = bad | (c < F.lit(lo))
    if hi is not None:
        bad = bad | (c > F.lit(hi))
    return (
        df.where(c.isNotNull() & bad)
        .groupBy(c.cast("double").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "occurrences")
    )


def duplicate_groups(df: DataFrame, columns: list[str]) -> DataFrame:
    """Combinations of ``columns`` held by two or more rows; NULLs group together."""
    return (
        df.groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def failing_ranges(df: DataFrame, partition: str, lo: str, hi: str) -> DataFrame:
    """Rows whose ``[lo, hi)`` range is empty, lacks a bound, or runs past the next.

    Within each partition rows are ordered by ``lo`` then ``hi``. A gap, or
    an end equal to the next start, passes.
    """
    from revspan.operators.ordered import with_next_start

    x = with_next_start(df.select(partition, lo, hi), partition, lo, hi)
    fails = (
        F.col(lo).isNull() | F.col(hi).isNull() | (F.col(lo) >= F.col(hi))
        | (F.col("_has_next") & F.coalesce(F.col(hi) > F.col("_next_lo"), F.lit(False)))
    )
    return x.select(partition, lo, hi, fails.alias("_fails")).where("_fails").drop("_fails")


def missing_months(calendar: DataFrame, column: str = "month_date") -> DataFrame:
    """First-of-month dates between the calendar's own ends that it lacks."""
    from revspan.operators.ranges import month_series

    bounds = calendar.agg(F.min(column).alias("_lo"), F.max(column).alias("_hi"))
    expected = bounds.select(F.explode(month_series(F.col("_lo"), F.col("_hi"))).alias(column))
    return expected.join(calendar.select(column), column, "left_anti")


__all__ = [
    "null_counts", "duplicate_values", "invalid_values", "orphan_values", "out_of_range",
    "duplicate_groups", "failing_ranges", "missing_months", "as_text", "union_all",
]
