"""Connected components by alternating star contractions.

Every round points nodes at the smallest neighbour they know, first for larger
neighbours, then for smaller ones. The number of edges never grows, no group
is gathered in one place, and the rounds needed grow with the logarithm of the
longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Point each node's larger (or else smaller) neighbours at its smallest one."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    pointed = both.join(least, "a")
    if larger:
        pointed = pointed.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        pointed = pointed.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
    return pointed.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node reachable from it, for edges with long columns ``a`` and ``b``.

    Loops and repeated edges do no harm; nodes that are the smallest of their
    component, or that have no edge, are not listed.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    edges = edges.distinct().checkpoint()
    seen = None
    while True:
        edges = _stars(_stars(edges, larger=True), larger=False).checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
