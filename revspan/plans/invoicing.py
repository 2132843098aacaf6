"""Reports on invoices: those to look at, what exchange rates do to revenue, and when revenue is earned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revspan.functions import month_floor
from revspan.operators.ranges import date_spine, month_series
from revspan.plans import staging
from revspan.plans.retention import LAG_MONTHS, WINDOW_MONTHS

# Columns of a subscription that decide what an invoice should say.
BILLING_TERMS = ("account_id", "start_date", "end_date", "cancelled_date")
# An amount is unusual beyond this many spreads; a spread is at least one part in so many of the typical amount.
FAR, LEAST_SPREAD_PART, LEAST_ROWS = 5, 100, 5


def billed_on_old_terms(invoices: DataFrame, versions: DataFrame) -> DataFrame:
    """Billable invoices whose subscription was changed since in its account, dates or cancellation.

    ``versions`` is the version history; the version that held at the end of the
    invoice's day counts. Only versions that differ from the latest one take
    part in the join, and as their times don't overlap it gives a row once.
    """
    latest = versions.where("is_latest").select("subscription_id", *[F.col(c).alias(f"_{c}") for c in BILLING_TERMS])
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"_{c}")), F.lit(c)) for c in BILLING_TERMS]
    old = versions.where("NOT is_latest").join(latest, "subscription_id").select(
        "subscription_id", F.col("valid_from").alias("billed_valid_from"), "valid_to",
        F.array_compact(F.array(*differs)).alias("changed_columns")).where(F.size("changed_columns") > 0)
    held = (F.col("billed_valid_from").cast("date") <= F.col("invoice_date")) & (
        F.col("valid_to").cast("date") > F.col("invoice_date"))
    return staging.billable_invoices(invoices).join(old, "subscription_id").where(held).select(
        "invoice_id", "subscription_id", "invoice_date", "total_nzd", "billed_valid_from", "changed_columns")


def unusual_invoices(invoices: DataFrame) -> DataFrame:
    """Billable invoices far from the typical amount of their own subscription and currency.

    The typical amount is the median, the spread the median distance from it.
    Both come from counts of equal amounts, in halves of a cent so that all
    values are exact. A subscription with very many invoices costs no more than
    its distinct amounts.
    """
    # As fields of one column, NULL currencies are equal in joins too.
    rows = staging.billable_invoices(invoices).where("total > 0 AND subscription_id IS NOT NULL").select(
        "*", F.struct("subscription_id", "currency").alias("deal"), (F.col("total") * 200).cast("long").alias("amount"))
    amounts = rows.groupBy("deal", "amount").agg(F.count("*").alias("n"))
    typical = amounts.groupBy("deal").agg(
        F.percentile("amount", 0.5, F.col("n")).cast("long").alias("typical"), F.sum("n").alias("rows")).where(
        F.col("rows") >= LEAST_ROWS)
    far = amounts.join(typical, "deal").withColumn("distance", F.abs(F.col("amount") - F.col("typical")))
    spread = far.groupBy("deal").agg(F.percentile("distance", 0.5, F.col("n")).alias("spread"))
    unusual = far.join(spread, "deal").where(
        (F.col("distance") > FAR * F.col("spread")) & (F.col("distance") * LEAST_SPREAD_PART > FAR * F.col("typical")),
    ).select("deal", "amount", "typical")
    return rows.join(unusual, ["deal", "amount"]).select(
        "invoice_id", "subscription_id", "currency", "invoice_date", "total",
        (F.col("typical").cast("decimal(20,0)") / 200).cast("decimal(12,3)").alias("typical_total"))


def exchange_rate_effect(invoices: DataFrame, anchor: DataFrame) -> DataFrame:
    """Monthly NZD revenue by currency, beside what it would be at the exchange rate of a year earlier.

    Each month's sums count twice, for the month itself and for the one a year
    later, so no join is needed.
    """
    charged = F.col("total") > 0
    sums = staging.billable_invoices(invoices).groupBy(month_floor("invoice_date").alias("month"), "currency").agg(
        F.sum("total").alias("total"), F.sum("total_nzd").alias("nzd"),
        (F.sum(F.when(charged, F.col("total_nzd"))).cast("double") / F.sum(F.when(charged, F.col("total"))).cast("double"))
        .alias("rate"))
    counted = sums.withColumn("later", F.explode(F.array(F.lit(0), F.lit(LAG_MONTHS))))
    now = lambda c: F.max(F.when(F.col("later") == 0, F.col(c)))
    before = lambda c: F.max(F.when(F.col("later") > 0, F.col(c)))
    last = anchor.select("anchor_month").scalar()
    month = F.col("reporting_month")
    return counted.groupBy(F.add_months("month", F.col("later")).alias("reporting_month"), "currency").agg(
        now("nzd").cast("decimal(38,2)").alias("revenue_nzd"),
        F.coalesce(before("nzd"), F.lit(0)).cast("decimal(38,2)").alias("year_ago_revenue_nzd"),
        (now("total").cast("double") * before("rate")).alias("constant_rate_revenue_nzd"),
    ).where(F.col("revenue_nzd").isNotNull() & (month > F.add_months(last, -WINDOW_MONTHS)) & (month <= last))


def billing_spans(amounts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """The last day that each subscription's invoices of a day pay for: (subscription_id, invoice_date, until).

    Each day with a positive invoice opens a period that lasts until the next
    one. The last period is as long as the one before; an only one lasts until
    the end of the term. There is at most one row for a subscription and day.
    """
    days = amounts.groupBy("subscription_id", "invoice_date").agg(
        F.max(F.when(F.col("total_nzd") > 0, F.col("invoice_date"))).alias("opens")).join(
        subscriptions.select("subscription_id", "end_date"), "subscription_id")
    order = "OVER (PARTITION BY subscription_id ORDER BY invoice_date)"
    near = days.selectExpr("*", f"lead(opens) IGNORE NULLS {order} AS following", f"lag(opens) IGNORE NULLS {order} AS earlier")
    begun = F.last(F.when(F.col("opens").isNotNull(), F.struct("opens", "earlier")), ignorenulls=True).over(
        Window.partitionBy("subscription_id").orderBy("invoice_date"))
    opens, earlier = F.col("begun.opens"), F.col("begun.earlier")
    end = F.coalesce(F.date_sub("following", 1), F.date_add(opens, F.datediff(opens, earlier) - 1), F.col("end_date"))
    return near.withColumn("begun", begun).where(opens.isNotNull()).select(
        "subscription_id", "invoice_date", end.alias("until"))


def deferred_revenue_by_month(invoices: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Revenue billed, earned and still deferred at the end of each month.

    An invoice is earned evenly over the days from its date to the end of the
    period it falls in, or at once if it falls in none. What it has earned by the end of
    a month is rounded to cents, so in the end all of it is. Equal
    amounts of a subscription and day are worked out once.
    """
    amounts = staging.billable_invoices(invoices).groupBy("subscription_id", "invoice_date", "total_nzd").agg(
        F.count("*").cast("decimal(18,0)").alias("n"))
    day, month = F.col("invoice_date"), F.col("month_date")
    spread = amounts.join(billing_spans(amounts, subscriptions), ["subscription_id", "invoice_date"], "left").select(
        "n", "invoice_date", (F.col("total_nzd") * 100).cast("long").alias("cents"), F.greatest("until", day).alias("until"))
    rows = spread.withColumn("days", F.datediff("until", day) + 1).withColumn(
        "month_date", F.explode(month_series(month_floor("invoice_date"), month_floor("until"))))

    def earned(gone: Column) -> Column:
        """Cents earned after so many days, half a cent away from zero."""
        part = F.call_function("div", F.abs("cents") * 2 * gone + F.col("days"), F.col("days") * 2)
        return F.when(F.col("cents") < 0, -part).otherwise(part)

    by_end = earned(F.least(F.datediff(F.last_day(month), day) + 1, F.col("days")))
    by_start = earned(F.greatest(F.datediff(month, day), F.lit(0)))
    sums = rows.groupBy("month_date").agg(
        F.sum(F.when(month == month_floor("invoice_date"), F.col("n") * F.col("cents"))).alias("billed"),
        F.sum(F.col("n") * (by_end - by_start)).alias("earned"))
    months = date_spine(sums.agg(F.min("month_date").alias("lo"), F.max("month_date").alias("hi")), "lo", "hi",
                        include_end=True, out="month_date")
    nzd = lambda cents: (cents.cast("decimal(36,0)") / 100).cast("decimal(38,2)")
    whole = months.join(sums, "month_date", "left").na.fill(0)
    # One row for each month of the calendar, so one task can add them up.
    deferred = F.sum(F.col("billed") - F.col("earned")).over(Window.orderBy("month_date"))
    return whole.select("month_date", nzd(F.col("billed")).alias("billed_nzd"), nzd(F.col("earned")).alias("earned_nzd"),
                        nzd(deferred).alias("deferred_nzd"))
