"""The following row within a group, without gathering a whole group in one task.

A plain window partitioned by the group puts every row of a group in one
task, so one very large group becomes a straggler. Here the rows are first
range-partitioned in the order wanted, which cuts a large group into pieces as
even as its values allow; rows equal in every column are counted before, so that
copies can't fill a piece. Each piece is then windowed by itself, and its last row
takes its successor from the first row of the group's next piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revspan.sources.tables import storage_root


def in_pieces(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Distinct rows with their number of copies, ``_copies``, and the piece of the order they lie in, ``_piece``.

    Pieces are stored before they are used, as another run might cut them elsewhere.
    """
    storage_root(df.sparkSession)
    rows = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    # Range partitioning puts equal keys together, so all columns take part in the order.
    columns = [group, *order, *(c for c in df.columns if c not in (group, *order))]
    return rows.repartitionByRange(*columns).withColumn("_piece", F.spark_partition_id()).checkpoint()


def with_next_start(df: DataFrame, group: str, lo: str, hi: str) -> DataFrame:
    """Add ``_next_lo`` (``lo`` of the following row) and ``_has_next``.

    Rows of a group are ordered by ``lo`` then ``hi``, NULLs first; among rows
    tied on both, which one is last is open, as with any window.
    """
    order = list(dict.fromkeys([lo, hi]))
    rest = [c for c in df.columns if c not in (group, *order)]
    rows = in_pieces(df, group, order)
    within = Window.partitionBy(group, "_piece").orderBy(*order, *rest)
    rows = rows.withColumn("_next", F.lead(F.struct(F.col(lo).alias("lo"))).over(within))
    pieces = rows.groupBy(group, "_piece").agg(F.min(F.struct(F.col(lo).alias("lo"))).alias("_first")).select(
        F.col(group).alias("_group"), F.col("_piece").alias("_own"),
        F.lead("_first").over(Window.partitionBy(group).orderBy("_piece")).alias("_next_piece"))
    # Only the last row of a piece has to look further.
    ends = rows.where("_next IS NULL").drop("_next").join(
        pieces, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_piece") == F.col("_own"))).withColumn(
        "_next", F.col("_next_piece")).drop("_group", "_own", "_next_piece")
    found = rows.where("_next IS NOT NULL").unionByName(ends)
    # Each copy but the last is followed by another one.
    copy = found.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies")))
    followed = F.col("_copy") < F.col("_copies")
    return copy.select(
        *df.columns, F.when(followed, F.col(lo)).otherwise(F.col("_next.lo")).alias("_next_lo"),
        (followed | F.col("_next").isNotNull()).alias("_has_next"))
