"""De-duplication of re-delivered rows and latest-version selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows identical in every column, NULLs equal to NULLs, kept once."""
    return df.distinct()


def latest_by_key(df: DataFrame, key: str, version: str) -> DataFrame:
    """For each non-NULL ``key``, the row with the greatest ``version``.

    Runs as one aggregation with map-side partial aggregation, so a key
    with many versions never needs its rows gathered and sorted in one task.
    Rows tied on ``version`` must be identical; any one of them is kept.
    The key comes out as it was grouped, so a join on it needn't shuffle the rows again.
    """
    cols = df.columns
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*cols), F.col(version)).alias("_latest"))
        .select(*[F.col(c if c == key else f"_latest.{c}").alias(c) for c in cols])
    )
