"""Identity resolution: CRM merge history and billing account owners.

Matching is by exact id equality after staging, never by name. The one-hop
alias map mirrors how accounts are attributed in the marts; the merge
closure follows merges any number of hops and flags ambiguous ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revspan.functions import placeholder_id, strip_spaces
from revspan.operators.graph import resolve_survivors

UNMAPPED_PREFIX = "unmapped_"


def company_alias_map(companies: DataFrame) -> DataFrame:
    """Every current or merged-away id mapped to its company, one hop.

    Each company maps to itself, plus one row per element of its ``;``
    merge list, stripped; empty elements stay as ''. Nothing is de-duplicated.
    """
    merged = F.when(
        F.col("merged_object_ids").isNotNull(),
        F.transform(F.split(F.col("merged_object_ids"), ";"), lambda x: strip_spaces(x)),
    ).otherwise(F.array().cast("array<string>"))
    ids = F.concat(F.array(F.col("company_id")), merged)
    return companies.select(
        F.col("company_id").alias("canonical_company_id"),
        F.explode(ids).alias("alias_id"),
    )


def account_owner_map(accounts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each account's company via the alias map, or its own flagged placeholder.

    k matching aliases give k rows; no match, or a NULL crm_id, gives one row
    with ``unmapped_<account_id>``.
    """
    a = accounts.select("account_id", "crm_id")
    m = aliases.select(F.col("alias_id").alias("_alias"), F.col("canonical_company_id").alias("_canonical"))
    return a.join(m, a["crm_id"] == m["_alias"], "left").select(
        "account_id",
        "crm_id",
        F.coalesce(F.col("_canonical"), placeholder_id(UNMAPPED_PREFIX, F.col("account_id"))).alias(
            "canonical_company_id"),
        F.col("_alias").isNull().alias("is_unmapped"),
    )


def unresolved_accounts(owners: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts that resolve to no CRM company, with their billing name."""
    u = owners.where(F.col("is_unmapped")).select("account_id", "crm_id", "canonical_company_id")
    names = accounts.select("account_id", "company_name")
    return u.join(names, "account_id").select("account_id", "crm_id", "company_name", "canonical_company_id")


def alias_conflicts(aliases: DataFrame) -> DataFrame:
    """Ids claimed by two or more alias rows, which fan out account resolution."""
    return (
        aliases.where(F.col("alias_id").isNotNull())
        .groupBy("alias_id")
        .agg(F.count(F.lit(1)).alias("claims"), F.count_distinct("canonical_company_id").alias("companies"))
        .where(F.col("claims") > 1)
    )


def company_merge_closure(aliases: DataFrame) -> DataFrame:
    """Resolve every id through repeated merges to its single surviving company.

    Links run from an alias to its company. An id's survivors are the ids it
    reaches that have no link onward; it resolves only when there is exactly
    one and no cycle is reachable. ``hops`` is the fewest links to it.
    """
    edges = aliases.where(
        F.col("alias_id").isNotNull() & F.col("canonical_company_id").isNotNull()
        & (F.col("alias_id") != F.col("canonical_company_id"))
    ).select(F.col("alias_id").alias("src"), F.col("canonical_company_id").alias("dst"))
    nodes = aliases.where(F.col("alias_id").isNotNull()).select(F.col("alias_id").alias("node"))
    resolved = resolve_survivors(nodes, edges)
    return resolved.select(
        F.col("node").alias("alias_id"),
        F.col("survivor").alias("surviving_company_id"),
        F.col("hops").cast("int").alias("hops"),
        F.col("survivor").isNull().alias("is_ambiguous"),
    )


def transitive_account_owners(accounts: DataFrame, closure: DataFrame) -> DataFrame:
    """Each account resolved through the full merge history, or a placeholder."""
    c = closure.select(F.col("alias_id").alias("_alias"), F.col("surviving_company_id").alias("_survivor"))
    a = accounts.select("account_id", "crm_id")
    j = a.join(c, a["crm_id"] == c["_alias"], "left")
    unmapped = F.col("_survivor").isNull()
    return j.select(
        "account_id",
        "crm_id",
        F.when(unmapped, placeholder_id(UNMAPPED_PREFIX, F.col("account_id"))).otherwise(
            F.col("_survivor")).alias("canonical_company_id"),
        unmapped.alias("is_unmapped"),
    )
