"""Revenue retention: customer-month revenue, cohorts and GRR / NRR reports.

For reporting month M, the cohort is every customer with positive revenue in
M-12. Retained revenue is the customer's revenue in M (0 if none) capped at
that base, after summing all of the customer's subscriptions, so a renewal
under a new id counts as retained. GRR = 100 * sum(retained) / sum(base);
NRR uses the uncapped current revenue. Reports cover the twelve months
ending at the anchor, the month of the latest invoice of any status.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revspan.functions import month_floor, months_between_whole, shift_months

CUSTOMER_REVENUE_TYPE = "decimal(30,2)"
LAG_MONTHS = 12
WINDOW_MONTHS = 12


def customer_month_revenue(fact: DataFrame) -> DataFrame:
    """Billed revenue per customer and month over all the customer's fact rows."""
    return fact.groupBy("canonical_company_id", "month_date").agg(
        F.sum("recognised_revenue_nzd").cast(CUSTOMER_REVENUE_TYPE).alias("revenue_nzd"))


def customer_month_revenue_billed(billed: DataFrame, sdim: DataFrame) -> DataFrame:
    """Customer-month revenue from billed subscription-months alone.

    Equal to ``customer_month_revenue`` of the fact on every row with
    revenue: the fact's other rows are covered months with zero revenue.
    """
    owners = sdim.select(F.col("subscription_id").alias("_sid"), "canonical_company_id")
    j = billed.join(owners, billed["subscription_id"] == owners["_sid"], "left")
    rev = F.when(F.col("subscription_id").isNull(), F.lit(0)).otherwise(F.col("revenue_nzd"))
    return j.groupBy("canonical_company_id", "month_date").agg(
        F.sum(rev).cast(CUSTOMER_REVENUE_TYPE).alias("revenue_nzd"))


def reporting_anchor(invoices: DataFrame) -> DataFrame:
    """One row: the month of the latest invoice of any status."""
    return invoices.agg(month_floor(F.max("invoice_date")).alias("anchor_month"))


def reported_invoices(invoices: DataFrame, anchor: DataFrame, lag: int = LAG_MONTHS,
                      window: int = WINDOW_MONTHS) -> DataFrame:
    """Invoices of the reported months and of the months a year before them."""
    first = F.add_months(anchor.select("anchor_month").scalar(), 1 - window - lag)
    return invoices.where(F.col("invoice_date") >= first)


def paying_cohort(cmr: DataFrame, lag: int = LAG_MONTHS) -> DataFrame:
    """Customer-months with positive revenue, labelled with the month they are measured in."""
    return cmr.where(F.col("revenue_nzd") > 0).select(
        "canonical_company_id",
        shift_months("month_date", lag).alias("reporting_month"),
        F.col("revenue_nzd").alias("base_revenue_nzd"),
    )


def _in_window(c: Column, anchor: Column, window: int) -> Column:
    return (c > F.add_months(anchor, -window)) & (c <= anchor)


def grr_customer_detail(cmr: DataFrame, anchor: DataFrame, lag: int = LAG_MONTHS,
                        window: int = WINDOW_MONTHS) -> DataFrame:
    """Base, current and capped retained revenue per cohort customer and month.

    The anchor is a scalar subquery evaluated once; both sides of the
    year-on-year join are cut to the reporting window before the shuffle.
    """
    a = anchor.select("anchor_month").scalar()
    cohort = paying_cohort(cmr, lag).where(_in_window(F.col("reporting_month"), a, window))
    current = cmr.where(_in_window(F.col("month_date"), a, window)).select(
        F.col("canonical_company_id").alias("_cid"),
        F.col("month_date").alias("_m"),
        F.col("revenue_nzd").alias("_cur"),
    )
    j = cohort.join(
        current,
        (cohort["canonical_company_id"] == current["_cid"]) & (cohort["reporting_month"] == current["_m"]),
        "left",
    )
    cur = F.coalesce(F.col("_cur"), F.lit(0)).cast(CUSTOMER_REVENUE_TYPE)
    return j.select(
        "canonical_company_id", "reporting_month", "base_revenue_nzd",
        cur.alias("current_revenue_nzd"),
        F.least(cur, F.col("base_revenue_nzd")).cast(CUSTOMER_REVENUE_TYPE).alias("retained_revenue_nzd"),
    )


def revenue_retention(detail: DataFrame, cdim: DataFrame, by: list[str], measure: str = "retained_revenue_nzd",
                      pct_name: str = "grr_pct") -> DataFrame:
    """Retention percentage and cohort size per reporting month and ``by`` columns.

    Each detail row joins every dimension row of its customer (inner), so a
    customer missing from the dimension drops out and one with k rows counts
    k times in both sums. Sums stay exact decimals; only the final ratio is
    a double.
    """
    dims = cdim.select(F.col("canonical_company_id").alias("_cid"), *by)
    j = detail.join(dims, detail["canonical_company_id"] == dims["_cid"])
    pct = F.sum(measure).cast("double") / F.sum("base_revenue_nzd").cast("double") * F.lit(100.0)
    return j.groupBy("reporting_month", *by).agg(
        pct.alias(pct_name),
        F.count_distinct("canonical_company_id").alias("cohort_customers"),
    )


def grr_by_segment(detail: DataFrame, cdim: DataFrame) -> DataFrame:
    return revenue_retention(detail, cdim, ["size_grouped"])


def grr_by_country(detail: DataFrame, cdim: DataFrame) -> DataFrame:
    return revenue_retention(detail, cdim, ["country"])


def grr_total(detail: DataFrame, cdim: DataFrame) -> DataFrame:
    return revenue_retention(detail, cdim, [])


def grr_by_industry(detail: DataFrame, cdim: DataFrame) -> DataFrame:
    return revenue_retention(detail, cdim, ["industry"])


def logo_retention_by_segment(detail: DataFrame, cdim: DataFrame) -> DataFrame:
    """Share of cohort customers still billing something positive in the reporting month.

    The count-based companion of GRR: each cohort customer counts once per
    month and segment, whatever its revenue or number of dimension rows.
    """
    dims = cdim.select(F.col("canonical_company_id").alias("_cid"), "size_grouped").distinct()
    j = detail.join(dims, detail["canonical_company_id"] == dims["_cid"])
    kept = F.count_distinct(F.when(F.col("current_revenue_nzd") > 0, F.col("canonical_company_id")))
    total = F.count_distinct("canonical_company_id")
    return j.groupBy("reporting_month", "size_grouped").agg(
        (kept.cast("double") / total.cast("double") * F.lit(100.0)).alias("logo_retention_pct"),
        kept.alias("retained_customers"),
        total.alias("cohort_customers"),
    )


def net_revenue_retention_by_segment(detail: DataFrame, cdim: DataFrame) -> DataFrame:
    return revenue_retention(detail, cdim, ["size_grouped"], measure="current_revenue_nzd", pct_name="nrr_pct")


def churned_customers(detail: DataFrame) -> DataFrame:
    """Cohort customers who billed nothing positive in the reporting month."""
    return detail.where(
        (F.col("current_revenue_nzd") <= 0) & F.col("canonical_company_id").isNotNull()
    ).select(
        "canonical_company_id", "reporting_month", "base_revenue_nzd",
        (F.col("base_revenue_nzd") - F.col("retained_revenue_nzd")).alias("lost_revenue_nzd"),
    )


def revenue_cohort_matrix(cmr: DataFrame) -> DataFrame:
    """Revenue and paying customers by first-paying month and months since.

    A customer's cohort is its earliest month with positive revenue; it is
    found with a window over the customer's own rows (one shuffle by
    customer), never by gathering a cohort in one place.
    """
    from pyspark.sql import Window

    rows = cmr.where(F.col("canonical_company_id").isNotNull())
    first_paid = F.min(F.when(F.col("revenue_nzd") > 0, F.col("month_date"))).over(
        Window.partitionBy("canonical_company_id"))
    tagged = rows.withColumn("cohort_month", first_paid).where(F.col("cohort_month").isNotNull())
    sizes = (
        tagged.select("canonical_company_id", "cohort_month").distinct()
        .groupBy("cohort_month").agg(F.count(F.lit(1)).alias("customers"))
    )
    cells = (
        tagged.where(F.col("month_date") >= F.col("cohort_month"))
        .groupBy("cohort_month", "month_date")
        .agg(
            # customer_month_revenue holds one row per customer and month
            F.count(F.when(F.col("revenue_nzd") > 0, F.lit(1))).alias("paying_customers"),
            F.sum("revenue_nzd").cast("decimal(38,2)").alias("revenue_nzd"),
        )
    )
    return cells.join(F.broadcast(sizes), "cohort_month").select(
        "cohort_month",
        months_between_whole("month_date", "cohort_month").alias("months_since"),
        "customers", "paying_customers", "revenue_nzd",
    )


def customer_lifetime_by_segment(cmr: DataFrame, anchor: DataFrame, cdim: DataFrame) -> DataFrame:
    """How long customers of each size segment keep paying (Kaplan-Meier).

    A customer's lifetime runs from its first to its last paying month. It is
    lost after a year without paying, and otherwise counts as unfinished: at
    risk up to its lifetime, but not lost.
    """
    from pyspark.sql import Window

    lost = F.col("last") <= F.add_months(anchor.select("anchor_month").scalar(), -LAG_MONTHS)
    lifetimes = cmr.where((F.col("revenue_nzd") > 0) & F.col("canonical_company_id").isNotNull()).groupBy(
        "canonical_company_id").agg(F.min("month_date").alias("first"), F.max("month_date").alias("last")).select(
        "canonical_company_id", months_between_whole("last", "first").cast("int").alias("months"), lost.alias("lost"))
    segments = cdim.select("canonical_company_id", "size_grouped").distinct()
    counts = lifetimes.join(segments, "canonical_company_id").groupBy("size_grouped", "months").agg(
        F.count("*").alias("customers"), F.count_if("lost").alias("lost_customers"))
    # From here on a segment has at most one row per month of history.
    by_length = Window.partitionBy("size_grouped").orderBy("months")
    return counts.withColumn(
        "customers_at_risk", F.sum("customers").over(by_length.rowsBetween(0, Window.unboundedFollowing)),
    ).withColumn("surviving_share", F.product(1 - F.col("lost_customers") / F.col("customers_at_risk")).over(by_length)).select(
        "size_grouped", "months", "customers_at_risk", "lost_customers", "surviving_share")
