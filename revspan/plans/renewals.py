"""Renewals: how terms end, what is due next, and what each deal keeps.

A term is renewed when another names it as its predecessor. State and
cancellation play no part in that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revspan.functions import month_floor
from revspan.operators.ordered import with_next_start
from revspan.plans.retention import grr_customer_detail


def subscription_version_history(subscriptions: DataFrame) -> DataFrame:
    """Every delivered version of each subscription with the time it held.

    Rows equal in ``subscription_id`` and ``updated_at`` are copies. A version
    holds from its own ``updated_at`` until that of the next one; the latest
    has no end.
    """
    versions = subscriptions.where(F.col("subscription_id").isNotNull()).dropDuplicates(
        ["subscription_id", "updated_at"])
    return with_next_start(versions, "subscription_id", "updated_at", "updated_at").select(
        "subscription_id", F.col("updated_at").alias("valid_from"), F.col("_next_lo").alias("valid_to"),
        (~F.col("_has_next")).alias("is_latest"),
        "account_id", "renewed_from_subscription_id", "subscription_state", "start_date", "end_date",
        "cancelled_date")


def renewal_rate_by_segment(sdim: DataFrame, cdim: DataFrame) -> DataFrame:
    """Ending, renewed and gaplessly renewed terms per end month and size segment.

    A term counts once under each segment its customers have, or under NULL if
    the customer dimension knows none of them.
    """
    successors = sdim.where(F.col("renewed_from_subscription_id").isNotNull()).groupBy(
        F.col("renewed_from_subscription_id").alias("subscription_id")).agg(F.min("start_date").alias("next_start"))
    segments = sdim.select("subscription_id", "canonical_company_id").join(
        cdim.select("canonical_company_id", "size_grouped").distinct(), "canonical_company_id",
    ).select("subscription_id", "size_grouped").distinct()
    terms = sdim.select("subscription_id", "end_date", "is_current").distinct()
    terms = terms.join(successors, "subscription_id", "left").join(segments, "subscription_id", "left")
    renewed = ~F.col("is_current")
    gapless = renewed & (F.col("next_start") <= F.date_add("end_date", 1))
    return terms.groupBy(month_floor("end_date").alias("end_month"), "size_grouped").agg(
        F.count("*").alias("ending_terms"), F.count_if(renewed).alias("renewed_terms"),
        F.count_if(gapless).alias("gapless_terms"),
    ).withColumn("renewal_pct", F.lit(100.0) * F.col("renewed_terms") / F.col("ending_terms"))


def upcoming_renewals(sdim: DataFrame, latest: DataFrame, invoices: DataFrame, billed: DataFrame) -> DataFrame:
    """Unrenewed terms that end within a year of the latest invoice, with the revenue at stake.

    ``billed`` is the revenue per subscription and month; the twelve months up
    to the latest invoice count. Terms that are already cancelled stay listed.
    """
    today = invoices.agg(F.max("invoice_date").alias("d")).scalar()
    due = sdim.where(F.col("is_current") & (F.col("end_date") > today) & (F.col("end_date") <= F.add_months(today, 12)))
    due = due.select("subscription_id", "canonical_company_id", "end_date").distinct()
    trailing = billed.where(
        (F.col("month_date") > F.add_months(month_floor(today), -12)) & (F.col("month_date") <= today),
    ).groupBy("subscription_id").agg(F.sum("revenue_nzd").alias("revenue"))
    return due.join(latest.select("subscription_id", "cancelled_date"), "subscription_id").join(
        trailing, "subscription_id", "left",
    ).select(
        "subscription_id", "canonical_company_id", "end_date", "cancelled_date",
        F.datediff("end_date", today).alias("days_left"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("trailing_revenue_nzd"))


def renewal_lineage_grr(billed: DataFrame, lineage: DataFrame, anchor: DataFrame) -> DataFrame:
    """Gross revenue retention of each renewal chain in the months up to the anchor.

    Revenue that goes on under a renewal's new id is retained; that of a new
    term without a link to the old one is not.
    """
    roots = lineage.where(F.col("root_subscription_id").isNotNull()).select("subscription_id", "root_subscription_id")
    revenue = billed.join(roots, "subscription_id").groupBy(
        F.col("root_subscription_id").alias("canonical_company_id"), "month_date",
    ).agg(F.sum("revenue_nzd").cast("decimal(30,2)").alias("revenue_nzd"))
    pct = F.lit(100.0) * F.col("retained_revenue_nzd").cast("double") / F.col("base_revenue_nzd").cast("double")
    return grr_customer_detail(revenue, anchor).withColumnRenamed(
        "canonical_company_id", "root_subscription_id").withColumn("grr_pct", pct)
