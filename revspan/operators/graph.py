"""Graph walks over id links, as iterated joins.

Each round is one distributed join; the driver only sees a row count per
round to decide when to stop. Every round's result is checkpointed to the
shared checkpoint folder, so lineage stays short and a lost executor costs
one round, not the whole walk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revspan.sources.tables import storage_root


def _checkpointed(df: DataFrame) -> DataFrame:
    storage_root(df.sparkSession)
    return df.checkpoint(eager=True)


def resolve_survivors(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Follow links from every node to the ids it reaches that have no link onward.

    ``nodes(node)`` lists the ids to resolve, ``edges(src, dst)`` the links.
    Returns ``(node, survivor, hops)``: the single survivor and the fewest
    links to it, or NULLs when there are several survivors or a cycle is
    reachable. A node without links is its own survivor at 0 hops.

    Ids without a link settle first; then, round by round, those whose targets
    have all settled. Each keeps only its smallest and largest survivor, which
    differ exactly if it has several. What never settles reaches a cycle.
    """
    links = _checkpointed(edges.select("src", "dst").distinct())
    n = nodes.select("node").distinct()
    ends = n.unionByName(links.select(F.col("dst").alias("node"))).distinct().join(
        links.select(F.col("src").alias("node")), "node", "left_anti")
    settled = _checkpointed(ends.select("node", F.col("node").alias("low"), F.col("node").alias("high"),
                                        F.lit(0).alias("hops")))
    waiting = links
    while True:
        targets = settled.select(F.col("node").alias("dst"), "low", "high", "hops")
        ready = waiting.join(targets, "dst", "left").groupBy("src").agg(
            F.min("low").alias("low"), F.max("high").alias("high"), (F.min("hops") + 1).alias("hops"),
            F.count(F.when(F.col("low").isNull(), 1)).alias("open"),
        ).where("open = 0").select(F.col("src").alias("node"), "low", "high", "hops")
        ready = _checkpointed(ready)
        if ready.isEmpty():
            break
        settled = _checkpointed(settled.unionByName(ready))
        waiting = _checkpointed(waiting.join(ready.select(F.col("node").alias("src")), "src", "left_anti"))
    one = F.col("low") == F.col("high")
    return n.join(settled, "node", "left").select(
        "node", F.when(one, F.col("low")).alias("survivor"), F.when(one, F.col("hops")).alias("hops"))


def chain_roots(links: DataFrame) -> DataFrame:
    """Root and depth of every node in a forest of single-parent links.

    ``links(node, parent)`` has one row per node; a NULL parent, or one that
    is not a node, makes the node a root. Pointer doubling halves the
    remaining distance each round, so a chain of length L takes about
    log2(L) rounds. Returns ``(node, root, depth)`` with depth 0 for a root;
    nodes on or leading into a cycle get NULLs.
    """
    ids = links.select(F.col("node").alias("_id")).distinct()
    base = links.join(ids, links["parent"] == ids["_id"], "left").select(
        "node", F.col("_id").alias("_parent"))
    roots = base.where(F.col("_parent").isNull()).select(F.col("node").alias("_root"))
    state = base.join(roots, base["_parent"] == roots["_root"], "left").select(
        "node",
        F.coalesce(F.col("_parent"), F.col("node")).alias("ptr"),
        F.when(F.col("_parent").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("dist"),
        (F.col("_parent").isNull() | F.col("_root").isNotNull()).alias("ptr_is_root"),
    )
    state = _checkpointed(state)
    previous = None
    while True:
        unresolved = state.where(~F.col("ptr_is_root")).count()
        if unresolved == 0 or unresolved == previous:
            break
        previous = unresolved
        active = state.where(~F.col("ptr_is_root"))
        lookup = state.select(F.col("node").alias("_b"), F.col("ptr").alias("_bptr"),
                              F.col("dist").alias("_bdist"), F.col("ptr_is_root").alias("_bdone"))
        advanced = active.join(lookup, active["ptr"] == lookup["_b"]).select(
            "node", F.col("_bptr").alias("ptr"), (F.col("dist") + F.col("_bdist")).alias("dist"),
            F.col("_bdone").alias("ptr_is_root"))
        state = _checkpointed(state.where(F.col("ptr_is_root")).unionByName(advanced))
    done = F.col("ptr_is_root")
    return state.select(
        "node",
        F.when(done, F.col("ptr")).alias("root"),
        F.when(done, F.col("dist")).alias("depth"),
    )
