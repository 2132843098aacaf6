"""Finance and operations reports over the marts and billable invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revspan.functions import month_floor
from revspan.plans.staging import billable_invoices, billable_rows

# Relative standard deviation asked of the distinct-count sketch; estimates
# then fall well inside a 5% error band.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most 1/accuracy.
QUANTILE_ACCURACY = 10000


def billed_revenue_by_segment(cmr: DataFrame, cdim: DataFrame) -> DataFrame:
    """Billed revenue and paying customers per month and size segment, whole history."""
    dims = cdim.select(F.col("canonical_company_id").alias("_cid"), "size_grouped")
    j = cmr.join(dims, cmr["canonical_company_id"] == dims["_cid"])
    return j.groupBy("month_date", "size_grouped").agg(
        F.sum("revenue_nzd").cast("decimal(38,2)").alias("revenue_nzd"),
        F.count_distinct(F.when(F.col("revenue_nzd") > 0, F.col("canonical_company_id"))).alias(
            "paying_customers"),
    )


def active_subscriptions_by_month(fact: DataFrame) -> DataFrame:
    """Subscriptions in term, customers holding them, and in-term revenue per month."""
    # Two distinct counts at once would double every row. A subscription counts at the first of its customers.
    nth = F.row_number().over(Window.partitionBy("month_date", "subscription_id").orderBy("canonical_company_id"))
    customers = fact.where(F.col("is_within_subscription_term")).withColumn("_nth", nth).groupBy(
        "month_date", "canonical_company_id").agg(
        F.count_if((F.col("_nth") == 1) & F.col("subscription_id").isNotNull()).alias("subscriptions"),
        F.sum("recognised_revenue_nzd").alias("revenue"))
    return customers.groupBy("month_date").agg(
        F.sum("subscriptions").alias("active_subscriptions"),
        F.count("canonical_company_id").alias("active_customers"),
        F.sum("revenue").cast("decimal(30,2)").alias("in_term_revenue_nzd"))


def subscriptions_as_of(fact: DataFrame, sdim: DataFrame, cdim: DataFrame, month: str = "2024-06-01") -> DataFrame:
    """Every term in force in ``month`` with its customer and segment."""
    f = fact.where((F.col("month_date") == F.lit(month).cast("date")) & F.col("is_within_subscription_term"))
    s = sdim.select(
        F.col("subscription_id").alias("_sid"), F.col("canonical_company_id").alias("_scid"),
        "start_date", "end_date", "subscription_state",
    )
    c = cdim.select(F.col("canonical_company_id").alias("_ccid"), "size_grouped")
    j = f.join(s, (f["subscription_id"] == s["_sid"]) & (f["canonical_company_id"] == s["_scid"]))
    j = j.join(c, j["canonical_company_id"] == c["_ccid"], "left")
    return j.select(
        "subscription_id", "canonical_company_id", "size_grouped", "start_date", "end_date",
        "subscription_state", "recognised_revenue_nzd",
    )


def out_of_term_revenue(fact: DataFrame) -> DataFrame:
    """Billed subscription-months outside the term, for finance review."""
    return fact.where(
        ~F.col("is_within_subscription_term") & (F.col("recognised_revenue_nzd") != 0)
    ).select("subscription_id", "month_date", "canonical_company_id", "recognised_revenue_nzd")


def revenue_control_totals(fact: DataFrame, billed: DataFrame) -> DataFrame:
    """Exactly one row of whole-table totals and row counts for the fact and billing."""
    f = fact.agg(
        F.sum("recognised_revenue_nzd").cast("decimal(30,2)").alias("fact_total"),
        F.count(F.lit(1)).alias("fact_rows"),
    )
    # billing's totals join as scalar subqueries, each evaluated once
    invoice_total = billed.agg(F.sum("revenue_nzd").cast("decimal(30,2)")).scalar()
    billable_months = billed.agg(F.count(F.lit(1))).scalar()
    return f.select("fact_total", invoice_total.alias("invoice_total"), "fact_rows",
                    billable_months.alias("billable_months"))


def revenue_reconciliation(totals: DataFrame) -> DataFrame:
    """No row when fact and billing totals agree (NULLs equal), else both totals."""
    return totals.where(~F.col("fact_total").eqNullSafe(F.col("invoice_total"))).select(
        "fact_total", "invoice_total")


def top_accounts_by_revenue(invoices: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` invoiced accounts with the most billable NZD revenue, ranked.

    Partial sums are combined map-side, so an account holding a large share
    of invoices costs no more than any other; the top ``n`` are taken per
    partition and merged, so only ``n`` rows ever meet in one place.
    """
    per = (
        billable_invoices(invoices).where(F.col("account_id").isNotNull())
        .groupBy("account_id").agg(F.sum("total_nzd").cast("decimal(20,2)").alias("revenue_nzd"))
    )
    order = [F.col("revenue_nzd").desc(), F.col("account_id").asc()]
    top = per.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "account_id", "revenue_nzd")


def approx_paying_accounts_by_month(invoices: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct paying accounts per invoice month (HyperLogLog++ sketch)."""
    # Copies can't change a distinct count, so they need not be removed first.
    paid = billable_rows(invoices).where((F.col("total_nzd") > 0) & F.col("account_id").isNotNull())
    return paid.groupBy(month_floor("invoice_date").alias("month_date")).agg(
        F.approx_count_distinct("account_id", rsd=rsd).cast("double").alias("paying_accounts"))


def approx_invoice_amount_quantiles(invoices: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median, 90th and 99th percentile of billable NZD amounts per currency."""
    q = F.percentile_approx(F.col("total_nzd").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = billable_invoices(invoices).groupBy("currency").agg(
        F.count(F.lit(1)).alias("invoices"), q.alias("_q"))
    return agg.select(
        "currency", "invoices",
        F.col("_q")[0].alias("p50_nzd"), F.col("_q")[1].alias("p90_nzd"), F.col("_q")[2].alias("p99_nzd"),
    )


def approx_segment_revenue_median(cmr: DataFrame, cdim: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median monthly revenue per paying customer, by month and segment.

    ``cmr`` has one row per customer and month, so customers are counted by the
    first of their dimension rows in a segment. A distinct count beside the
    sketch would need a sketch for each customer and month.
    """
    rows = cdim.groupBy(F.col("canonical_company_id").alias("_cid"), "size_grouped").agg(F.count("*").cast("int").alias("_rows"))
    dims = rows.select("_cid", "size_grouped", F.posexplode(F.array_repeat(F.lit(0), F.col("_rows"))).alias("_nth", "_"))
    paying = cmr.where(F.col("revenue_nzd") > 0)
    j = paying.join(dims, paying["canonical_company_id"] == dims["_cid"])
    return j.groupBy("month_date", "size_grouped").agg(
        F.count_if(F.col("_nth") == 0).alias("paying_customers"),
        F.percentile_approx(F.col("revenue_nzd").cast("double"), 0.5, accuracy).alias("median_revenue_nzd"),
    )


def revenue_bridge_by_segment(cmr: DataFrame, cdim: DataFrame, anchor: DataFrame) -> DataFrame:
    """Revenue a year ago, what changed it, and revenue now, per month and size segment.

    Every customer-month counts twice, as the closing amount of its own month
    and as the opening amount of the month a year later, so no join of the
    two years is needed. A customer counts once in each of its segments.
    """
    last = anchor.select("anchor_month").scalar()
    zero = F.lit(0).cast("decimal(30,2)")
    sides = F.array(
        F.struct(F.col("month_date").alias("reporting_month"), zero.alias("opening"), F.col("revenue_nzd").alias("closing")),
        F.struct(F.add_months("month_date", 12).alias("reporting_month"), F.col("revenue_nzd").alias("opening"),
                 zero.alias("closing")))
    months = cmr.where(F.col("canonical_company_id").isNotNull()).select("canonical_company_id", F.inline(sides)).where(
        (F.col("reporting_month") > F.add_months(last, -12)) & (F.col("reporting_month") <= last)
    ).groupBy("canonical_company_id", "reporting_month").agg(
        F.sum("opening").alias("opening"), F.sum("closing").alias("closing"),
    ).where("opening <> 0 OR closing <> 0")
    before, now = F.col("opening") > 0, F.col("closing") > 0
    kinds = {
        "new": ~before & now,
        "expansion": before & now & (F.col("closing") > F.col("opening")),
        "contraction": before & now & (F.col("closing") < F.col("opening")),
        "churned": before & ~now,
        "other": ~before & ~now,
    }
    total = lambda amount, name: F.sum(amount).cast("decimal(38,2)").alias(f"{name}_nzd")
    change = F.col("closing") - F.col("opening")
    segments = cdim.select("canonical_company_id", "size_grouped").distinct()
    return months.join(segments, "canonical_company_id").groupBy("reporting_month", "size_grouped").agg(
        total("opening", "opening"), *[total(F.when(is_kind, change).otherwise(0), name) for name, is_kind in kinds.items()],
        total("closing", "closing"))


def cross_account_invoices(invoices: DataFrame, latest: DataFrame, owners: DataFrame) -> DataFrame:
    """Billable invoices on another account than their subscription's.

    ``crosses_customers`` tells whether the two accounts share no customer, so
    that a report credits one customer with revenue billed to another.
    """
    subscriptions = latest.select("subscription_id", F.col("account_id").alias("subscription_account_id"))
    found = billable_invoices(invoices).withColumnRenamed("account_id", "invoice_account_id").join(
        subscriptions, "subscription_id").where("invoice_account_id <> subscription_account_id")
    accounts = ["invoice_account_id", "subscription_account_id"]
    customer = lambda account: owners.select(F.col("account_id").alias(account), "canonical_company_id").distinct()
    shared = found.select(*accounts).distinct().join(customer(accounts[0]), accounts[0]).join(
        customer(accounts[1]), [accounts[1], "canonical_company_id"],
    ).select(*accounts, F.lit(True).alias("shared")).distinct()
    return found.join(shared, accounts, "left").select(
        "invoice_id", "subscription_id", *accounts, "invoice_date", "total_nzd",
        F.col("shared").isNull().alias("crosses_customers"))
