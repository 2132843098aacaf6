"""Renewal chains and term successions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revspan.operators.graph import chain_roots
from revspan.operators.ordered import with_next_start


def renewal_chain_lineage(latest: DataFrame) -> DataFrame:
    """Each subscription's first term and position along its renewal links.

    A link runs to the subscription whose id equals ``renewed_from_subscription_id``;
    a missing, empty or unknown predecessor ends the chain. Terms on or
    leading into a cycle get NULLs. Accounts play no part.
    """
    links = latest.select(F.col("subscription_id").alias("node"),
                          F.col("renewed_from_subscription_id").alias("parent"))
    roots = chain_roots(links)
    return roots.select(
        F.col("node").alias("subscription_id"),
        F.col("root").alias("root_subscription_id"),
        (F.col("depth") + 1).cast("int").alias("chain_position"),
    )


def term_successions(sdim: DataFrame) -> DataFrame:
    """Start of the account's next term and whether this term is the account's last.

    Rows of one account are ordered by start then end date, NULLs first. An
    account with very many terms is split over its start months rather than
    sorted in one task.
    """
    x = with_next_start(sdim.select("account_id", "subscription_id", "start_date", "end_date"),
                        "account_id", "start_date", "end_date")
    return x.select(
        "account_id", "subscription_id", "start_date", "end_date",
        F.col("_next_lo").alias("next_start_date"),
        (~F.col("_has_next")).alias("is_last"),
    )
