"""The star schema: customer, subscription and month dimensions and the fact.

``build_marts`` wires the whole chain from the four raw tables as lazy
DataFrames; ``store_marts`` writes the dimensions and the fact as stored
tables (the fact laid out by month) and returns readers over them.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revspan.functions import month_floor, month_parts
from revspan.operators.dedup import latest_by_key
from revspan.operators.ranges import date_spine, expand_months
from revspan.plans import identity, staging
from revspan.sources.raw import RawTables

REVENUE_TYPE = "decimal(20,2)"


def subscription_upsert(subscriptions: DataFrame) -> DataFrame:
    """Latest delivered version of each subscription (greatest ``updated_at``)."""
    return latest_by_key(subscriptions, "subscription_id", "updated_at")


def customer_dim(companies: DataFrame, accounts: DataFrame, owners: DataFrame) -> DataFrame:
    """CRM companies with their billing fields, plus one Unknown member per unresolved account.

    Every match multiplies rows: a company with two accounts has two rows.
    """
    acct = accounts.select(
        "account_id",
        F.col("company_name").alias("_account_name"),
        F.col("currency").alias("billing_currency"),
        F.col("created_at").alias("account_created_at"),
    )
    mapped = (
        owners.where(~F.col("is_unmapped"))
        .select(F.col("canonical_company_id").alias("_owner"), "account_id")
        .join(acct, "account_id")
    )
    known = companies.join(mapped, companies["company_id"] == mapped["_owner"], "left").select(
        F.col("company_id").alias("canonical_company_id"),
        "company_name", "size_grouped", "industry", "country", "created_at",
        F.lit(False).alias("is_unknown_company"),
        "account_id", "billing_currency", "account_created_at",
        F.lit(False).alias("is_unmapped"),
    )
    unknown = (
        owners.where(F.col("is_unmapped")).select("canonical_company_id", "account_id")
        .join(acct, "account_id")
        .select(
            "canonical_company_id",
            F.col("_account_name").alias("company_name"),
            F.lit("Unknown").alias("size_grouped"),
            F.lit("Unknown").alias("industry"),
            F.lit("Unknown").alias("country"),
            F.lit(None).cast("date").alias("created_at"),
            F.lit(True).alias("is_unknown_company"),
            "account_id", "billing_currency", "account_created_at",
            F.lit(True).alias("is_unmapped"),
        )
    )
    return known.unionByName(unknown)


def subscription_dim(latest: DataFrame, owners: DataFrame) -> DataFrame:
    """One row per latest term version with customer, lineage, current and renewal flags.

    ``is_current`` is true when no term names this one as its predecessor
    (state and cancellation are ignored). The lineage id is the account id.
    """
    preds = (
        latest.where(F.col("renewed_from_subscription_id").isNotNull())
        .select(F.col("renewed_from_subscription_id").alias("_pred")).distinct()
    )
    flagged = latest.join(preds, latest["subscription_id"] == preds["_pred"], "left").withColumn(
        "is_current",
        F.when(F.col("subscription_id").isNull(), F.lit(None).cast("boolean")).otherwise(F.col("_pred").isNull()),
    )
    own = owners.select(F.col("account_id").alias("_acct"), "canonical_company_id")
    joined = flagged.join(own, flagged["account_id"] == own["_acct"], "left")
    return joined.select(
        "subscription_id", "account_id", "canonical_company_id",
        F.col("account_id").alias("subscription_lineage_id"),
        "is_current", "start_date", "end_date", "subscription_state", "renewed_from_subscription_id",
        F.col("renewed_from_subscription_id").isNotNull().alias("is_renewal"),
    )


def activity_bounds(subscriptions: DataFrame, invoices: DataFrame) -> DataFrame:
    """First and last month of any start, end or invoice date (any status).

    One aggregate over the union of the date columns, so the bounds come out
    of a single partial-aggregation pass with no join.
    """
    dates = subscriptions.select(
        F.least("start_date", "end_date").alias("_lo"), F.greatest("start_date", "end_date").alias("_hi")
    ).unionByName(invoices.select(F.col("invoice_date").alias("_lo"), F.col("invoice_date").alias("_hi")))
    return dates.agg(month_floor(F.min("_lo")).alias("min_month"), month_floor(F.max("_hi")).alias("max_month"))


def month_dim(subscriptions: DataFrame, invoices: DataFrame, include_end: bool = False) -> DataFrame:
    """Calendar of months from the first activity month up to the last.

    By default the last month is left out (the spine's end is exclusive);
    ``include_end=True`` keeps it. The bounds stay inside the plan as a
    one-row frame, so no value passes through the driver.
    """
    return month_dim_from_bounds(activity_bounds(subscriptions, invoices), include_end)


def month_dim_from_bounds(bounds: DataFrame, include_end: bool = False) -> DataFrame:
    """Calendar from a one-row ``(min_month, max_month)`` frame."""
    months = date_spine(bounds, "min_month", "max_month", "month", include_end, out="month_date")
    return months.select("month_date", *month_parts("month_date"))


def widen_bounds(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two one-row activity bounds into the bounds of both."""
    both = a.select("min_month", "max_month").unionByName(b.select("min_month", "max_month"))
    return both.agg(F.min("min_month").alias("min_month"), F.max("max_month").alias("max_month"))


def term_month_expansion(subdim: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every calendar month each term touches, both end months included."""
    return expand_months(subdim, "subscription_id", "start_date", "end_date", calendar)


def _billable_amounts(invoices: DataFrame) -> DataFrame:
    """What billed revenue needs of each billable row, and a digest of the rest that tells copies from other rows."""
    summed = ["subscription_id", "invoice_date", "total_nzd"]
    rest = [F.col(c) for c in invoices.columns if c not in summed]
    # Hashes pass over NULLs, so their places are hashed as well.
    digest = F.xxhash64(*rest, *map(F.isnull, rest)).alias("_digest")
    return staging.billable_rows(invoices).select(*summed, digest)


def monthly_billed_revenue(invoices: DataFrame) -> DataFrame:
    """Billable NZD revenue per subscription and invoice month.

    Billable rows are distinct staged rows with a status other than VOIDED.
    Both steps combine map-side: copies of a row collapse before the first
    shuffle (which hashes whole rows, so a hot subscription-month is spread
    out), and partial sums collapse each subscription-month before the second.
    No key, however large its share of invoices, is gathered in one task.
    """
    return revenue_by_month(_billable_amounts(invoices).distinct())


# Most rows that ``billed_parts`` gives for one subscription and month.
BILLED_PARTS = 64


def billed_parts(invoices: DataFrame) -> DataFrame:
    """The revenue of ``monthly_billed_revenue`` in up to ``BILLED_PARTS`` rows per subscription and month.

    For plans that deal revenue by subscription afterwards: they add the parts up
    there, so that invoices are shuffled once less. Copies of an invoice lie in the
    same part, and the invoices of a hot subscription are spread over all parts.
    """
    tasks = int(invoices.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = _billable_amounts(invoices).withColumn("_part", F.pmod("_digest", F.lit(BILLED_PARTS)))
    once = rows.repartition(tasks, "subscription_id", "_part").distinct()
    return once.groupBy("subscription_id", "_part", month_floor("invoice_date").alias("month_date")).agg(
        F.sum("total_nzd").cast(REVENUE_TYPE).alias("revenue_nzd")).drop("_part")


def revenue_by_month(billable: DataFrame) -> DataFrame:
    """Revenue per subscription and month of billable rows without copies."""
    return billable.groupBy("subscription_id", month_floor("invoice_date").alias("month_date")).agg(
        F.sum("total_nzd").cast(REVENUE_TYPE).alias("revenue_nzd"))


def subscription_month_fact(subdim: DataFrame, term_months: DataFrame, billed: DataFrame,
                            dealt: bool = False) -> DataFrame:
    """One row per covered or billed subscription-month with customer, flag and revenue.

    The grain is the union of term months and billed months; a NULL
    subscription id matches nothing, so its row carries 0 revenue and no
    customer. Each subscription dimension row for the id gives one row.
    ``billed`` may hold the revenue of a subscription-month in several parts.
    ``dealt`` says that ``term_months`` comes straight from ``term_month_expansion``,
    which has dealt the terms by subscription, so that their months needn't be shuffled.
    """
    t = term_months.select("subscription_id", "month_date", F.lit(True).alias("_in_term"),
                           F.lit(None).cast(REVENUE_TYPE).alias("revenue_nzd"))
    b = billed.select("subscription_id", "month_date", F.lit(False).alias("_in_term"), "revenue_nzd")
    # A subscription has no more rows than months. Kept together they shuffle in little space,
    # and once for both the grain and the dimension. The number of tasks is given, as adaptive
    # execution would go by that space and put too many rows into one task.
    tasks = int(term_months.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if dealt:
        both = t.unionByName(b.repartition(tasks, "subscription_id"))
    else:
        both = t.unionByName(b).repartition(tasks, "subscription_id")
    grain = both.groupBy("subscription_id", "month_date").agg(
        F.max("_in_term").alias("_in_term"), F.sum("revenue_nzd").alias("revenue_nzd"))
    revenue = F.when(F.col("subscription_id").isNull(), F.lit(0)).otherwise(
        F.coalesce(F.col("revenue_nzd"), F.lit(0))).cast(REVENUE_TYPE)
    g = grain.select(
        "subscription_id", "month_date",
        F.col("_in_term").alias("is_within_subscription_term"),
        revenue.alias("recognised_revenue_nzd"),
    )
    owners = subdim.select(F.col("subscription_id").alias("_sid"), "canonical_company_id")
    return g.join(owners, g["subscription_id"] == owners["_sid"], "left").select(
        "subscription_id", "month_date", "canonical_company_id",
        "is_within_subscription_term", "recognised_revenue_nzd",
    )


@dataclass(frozen=True)
class Marts:
    """Every staged table, bridge, dimension and the fact, built from one read."""

    companies: DataFrame
    accounts: DataFrame
    subscriptions: DataFrame
    invoices: DataFrame
    aliases: DataFrame
    owners: DataFrame
    latest_subscriptions: DataFrame
    customer_dim: DataFrame
    subscription_dim: DataFrame
    month_dim: DataFrame
    term_months: DataFrame
    billed: DataFrame
    fact: DataFrame


def build_marts(raw: RawTables, include_end: bool = False) -> Marts:
    companies = staging.clean_companies(raw.companies)
    accounts = staging.clean_accounts(raw.accounts)
    subscriptions = staging.clean_subscriptions(raw.subscriptions)
    invoices = staging.clean_invoices(raw.invoices)
    aliases = identity.company_alias_map(companies)
    owners = identity.account_owner_map(accounts, aliases)
    latest = subscription_upsert(subscriptions)
    cdim = customer_dim(companies, accounts, owners)
    sdim = subscription_dim(latest, owners)
    mdim = month_dim(subscriptions, invoices, include_end=include_end)
    terms = term_month_expansion(sdim, mdim)
    billed = monthly_billed_revenue(invoices)
    fact = subscription_month_fact(sdim, terms, billed_parts(invoices), dealt=True)
    return Marts(companies, accounts, subscriptions, invoices, aliases, owners, latest,
                 cdim, sdim, mdim, terms, billed, fact)


# Stored tables of the mart build, in write order.
MART_TABLES = ("customer_dim", "subscription_dim", "month_dim", "subscription_month_fact")


def store_marts(marts: Marts, store, stage: bool = True, by_month: bool = True) -> Marts:
    """Store the dimensions and the fact, replacing earlier builds.

    With ``stage``, the four staged tables and the billed revenue are stored
    first, so every later table and check reads them instead of parsing the raw
    text or adding up the invoices again; the small bridges are recomputed. The fact is laid
    out by month unless ``by_month`` is false: then the months of a subscription stay side by
    side, which takes less room but can't be refreshed month by month. Returns the same
    bundle reading from the stored tables; with ``stage``, its billed revenue is in parts.
    """
    m, parts = marts, billed_parts(marts.invoices)
    if stage:
        companies = store.write("clean_companies", m.companies)
        accounts = store.write("clean_accounts", m.accounts)
        subscriptions = store.write("clean_subscriptions", m.subscriptions)
        invoices = store.write("clean_invoices", m.invoices)
        aliases = identity.company_alias_map(companies)
        owners = identity.account_owner_map(accounts, aliases)
        latest = subscription_upsert(subscriptions)
        parts = store.write("billed_revenue_parts", billed_parts(invoices))
        m = replace(
            m, companies=companies, accounts=accounts, subscriptions=subscriptions, invoices=invoices,
            aliases=aliases, owners=owners, latest_subscriptions=latest,
            billed=parts,
            customer_dim=customer_dim(companies, accounts, owners),
            subscription_dim=subscription_dim(latest, owners),
            month_dim=month_dim(subscriptions, invoices),
        )
    cdim = store.write("customer_dim", m.customer_dim)
    sdim = store.write("subscription_dim", m.subscription_dim)
    mdim = store.write("month_dim", m.month_dim)
    terms = term_month_expansion(sdim, mdim)
    fact = store.write("subscription_month_fact", subscription_month_fact(sdim, terms, parts, dealt=True),
                       partition_by="month_date" if by_month else None)
    return replace(m, customer_dim=cdim, subscription_dim=sdim, month_dim=mdim, term_months=terms, fact=fact)


def mart_row_counts(store) -> DataFrame:
    """Rows read back from each stored mart table."""
    from revspan.sources.raw import load_audit

    return load_audit({name: store.read(name) for name in MART_TABLES})
