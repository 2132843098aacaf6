"""Column profiles of stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_profile(name: str, table: DataFrame) -> DataFrame:
    """Rows, NULLs and exact distinct values of every column of ``table``; zeros if it is empty."""
    counts = table.agg(F.count("*").alias("row_count"), *[
        F.struct(F.count_if(F.col(c).isNull()).alias("nulls"), F.count_distinct(c).alias("distinct")).alias(f"c{i}")
        for i, c in enumerate(table.columns)])
    rows = F.array(*[
        F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.col("row_count"),
                 F.col(f"c{i}.nulls").alias("null_count"), F.col(f"c{i}.distinct").alias("distinct_count"))
        for i, c in enumerate(table.columns)])
    return counts.select(F.inline(rows))


def profile_stored(store, names: tuple[str, ...]) -> DataFrame:
    """Profile stored tables, each opened by its name."""
    return reduce(DataFrame.unionByName, [column_profile(name, store.read(name)) for name in names])
