"""The project's 81 data assertions over staged tables, bridges, marts and the report.

Each family of rules has a query listing its violations, and
``quality_report`` gives one row per assertion, passing ones included, so
failed checks are data and publishing stays the caller's decision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revspan.operators import checks
from revspan.operators.checks import union_all
from revspan.plans.marts import Marts
from revspan.plans.reports import revenue_control_totals, revenue_reconciliation

SIZES = ["Enterprise", "Mid-Market", "SMB", "Startup"]
CURRENCIES = ["NZD", "USD", "GBP", "AUD"]
STATUSES = ["PAID", "POSTED", "VOIDED"]
STATES = ["ACTIVE", "EXPIRED", "CANCELED"]
BOOLEANS = [True, False]

# Columns that must never be NULL (39 rules).
NOT_NULL: dict[str, list[str]] = {
    "clean_companies": ["company_id"],
    "clean_accounts": ["account_id", "crm_id"],
    "clean_invoices": ["invoice_id", "account_id", "subscription_id", "invoice_date"],
    "clean_subscriptions": ["subscription_id", "account_id", "start_date", "end_date"],
    "company_alias_map": ["alias_id", "canonical_company_id"],
    "account_owner_map": ["account_id", "crm_id", "canonical_company_id", "is_unmapped"],
    "customer_dim": ["canonical_company_id", "is_unknown_company", "is_unmapped"],
    "subscription_dim": ["subscription_id", "account_id", "canonical_company_id", "subscription_lineage_id",
                         "is_current", "is_renewal"],
    "month_dim": ["month_date", "year", "month_number", "quarter"],
    "subscription_month_fact": ["subscription_id", "month_date", "canonical_company_id",
                                "is_within_subscription_term", "recognised_revenue_nzd"],
    "grr_by_segment": ["reporting_month", "size_grouped", "grr_pct", "cohort_customers"],
}

# Columns whose non-NULL values must be unique (10 rules).
UNIQUE: list[tuple[str, str]] = [
    ("clean_companies", "company_id"),
    ("clean_accounts", "account_id"),
    ("clean_invoices", "invoice_id"),
    ("clean_subscriptions", "subscription_id"),
    ("company_alias_map", "alias_id"),
    ("account_owner_map", "account_id"),
    ("customer_dim", "canonical_company_id"),
    ("customer_dim", "account_id"),
    ("subscription_dim", "subscription_id"),
    ("month_dim", "month_date"),
]

# Allowed values (15 rules); NULL passes.
ACCEPTED: list[tuple[str, str, list]] = [
    ("clean_companies", "size_grouped", SIZES),
    ("clean_accounts", "currency", CURRENCIES),
    ("clean_invoices", "status", STATUSES),
    ("clean_subscriptions", "subscription_state", STATES),
    ("customer_dim", "size_grouped", SIZES + ["Unknown"]),
    ("customer_dim", "billing_currency", CURRENCIES),
    ("subscription_dim", "subscription_state", STATES),
    ("month_dim", "month_number", list(range(1, 13))),
    ("month_dim", "quarter", [1, 2, 3, 4]),
    ("account_owner_map", "is_unmapped", BOOLEANS),
    ("customer_dim", "is_unknown_company", BOOLEANS),
    ("customer_dim", "is_unmapped", BOOLEANS),
    ("subscription_dim", "is_current", BOOLEANS),
    ("subscription_dim", "is_renewal", BOOLEANS),
    ("subscription_month_fact", "is_within_subscription_term", BOOLEANS),
]

# Child table.column -> parent table.column (9 rules); a filter limits the children.
RELATIONSHIPS: list[tuple[str, str, str, str, str | None]] = [
    ("clean_subscriptions", "renewed_from_subscription_id", "clean_subscriptions", "subscription_id", None),
    ("company_alias_map", "canonical_company_id", "clean_companies", "company_id", None),
    ("account_owner_map", "canonical_company_id", "clean_companies", "company_id", "NOT is_unmapped"),
    ("subscription_dim", "account_id", "customer_dim", "account_id", None),
    ("subscription_dim", "canonical_company_id", "customer_dim", "canonical_company_id", None),
    ("subscription_dim", "renewed_from_subscription_id", "subscription_dim", "subscription_id", None),
    ("subscription_month_fact", "subscription_id", "subscription_dim", "subscription_id", None),
    ("subscription_month_fact", "month_date", "month_dim", "month_date", None),
    ("subscription_month_fact", "canonical_company_id", "customer_dim", "canonical_company_id", None),
]

# Inclusive bounds (3 rules); NULL passes.
RANGES: list[tuple[str, str, float | None, float | None]] = [
    ("subscription_month_fact", "recognised_revenue_nzd", 0, None),
    ("grr_by_segment", "grr_pct", 0, 100),
    ("grr_by_segment", "cohort_customers", 1, None),
]


def checked_tables(m: Marts, grr: DataFrame) -> dict[str, DataFrame]:
    """The outputs the assertions run on, by query name."""
    return {
        "clean_companies": m.companies,
        "clean_accounts": m.accounts,
        "clean_invoices": m.invoices,
        "clean_subscriptions": m.subscriptions,
        "company_alias_map": m.aliases,
        "account_owner_map": m.owners,
        "customer_dim": m.customer_dim,
        "subscription_dim": m.subscription_dim,
        "month_dim": m.month_dim,
        "subscription_month_fact": m.fact,
        "grr_by_segment": grr,
    }


def null_counts(t: dict[str, DataFrame]) -> DataFrame:
    """NULL rows for all 39 required columns, zero counts included."""
    return union_all([checks.null_counts(t[name], name, cols) for name, cols in NOT_NULL.items()])


def null_required_fields(t: dict[str, DataFrame]) -> DataFrame:
    return null_counts(t).where(F.col("null_rows") > 0)


def duplicate_ids(t: dict[str, DataFrame]) -> DataFrame:
    return union_all([checks.duplicate_values(t[name], name, col) for name, col in UNIQUE])


def invalid_enum_values(t: dict[str, DataFrame]) -> DataFrame:
    return union_all([checks.invalid_values(t[name], name, col, allowed) for name, col, allowed in ACCEPTED])


def orphan_references(t: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for child, col, parent, pcol, where in RELATIONSHIPS:
        c = t[child] if where is None else t[child].where(where)
        frames.append(checks.orphan_values(c, child, col, t[parent], pcol))
    return union_all(frames)


def out_of_range_values(t: dict[str, DataFrame]) -> DataFrame:
    return union_all([checks.out_of_range(t[name], name, col, lo, hi) for name, col, lo, hi in RANGES])


def multiple_current_terms(sdim: DataFrame) -> DataFrame:
    return (
        sdim.where(F.col("is_current") & F.col("subscription_lineage_id").isNotNull())
        .groupBy("subscription_lineage_id").agg(F.count(F.lit(1)).alias("current_terms"))
        .where(F.col("current_terms") > 1)
    )


def fact_grain_duplicates(fact: DataFrame) -> DataFrame:
    return checks.duplicate_groups(fact, ["subscription_id", "month_date"])


def fact_subscriptions(fact: DataFrame) -> DataFrame:
    """Rows of each subscription in the fact and how many of its months are repeated.

    Two rules need these, and one shuffle by subscription serves both.
    """
    tasks = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    months = (
        fact.select("subscription_id", "month_date").repartition(tasks, "subscription_id")
        .groupBy("subscription_id", "month_date").agg(F.count(F.lit(1)).alias("_rows"))
    )
    return months.groupBy("subscription_id").agg(
        F.sum("_rows").alias("occurrences"), F.count_if(F.col("_rows") > 1).alias("repeated_months"))


def _orphan_rows(subscriptions: DataFrame, sdim: DataFrame) -> DataFrame:
    """Fact rows of subscriptions that the dimension lacks."""
    keys = sdim.select(F.col("subscription_id").alias("_parent")).distinct()
    # The condition stands in the sum: as a filter it would keep the shuffle from being shared.
    orphan = F.col("subscription_id").isNotNull() & F.col("_parent").isNull()
    return subscriptions.join(keys, F.col("subscription_id") == F.col("_parent"), "left").agg(
        F.sum(F.when(orphan, F.col("occurrences"))).alias("failures"))


def overlapping_terms(sdim: DataFrame) -> DataFrame:
    return (
        checks.failing_ranges(sdim, "account_id", "start_date", "end_date")
        .groupBy("account_id").agg(F.count(F.lit(1)).alias("failing_terms"))
    )


def calendar_gaps(mdim: DataFrame) -> DataFrame:
    return checks.missing_months(mdim, "month_date")


def _rule_rows(name: str, check: str, column: str, failures: DataFrame) -> DataFrame:
    """Wrap a one-row ``failures`` aggregate as a report row."""
    return failures.select(
        F.lit(name).alias("table_name"), F.lit(check).alias("check_name"), F.lit(column).alias("column_name"),
        F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"),
    )


def _sum_of(df: DataFrame, column: str) -> DataFrame:
    return df.agg(F.sum(column).alias("failures"))


def _count_of(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failures"))


def row_rule_counts(t: dict[str, DataFrame]) -> DataFrame:
    """Failures of every not-null, accepted-values and range rule, one scan per table.

    Each table gets a single conditional aggregation counting the violating
    rows of all its row-level rules, then the counts are unpivoted to rows.
    """
    rules: dict[str, list[tuple[str, str, object]]] = {}
    for name, cols in NOT_NULL.items():
        for c in cols:
            rules.setdefault(name, []).append(("not_null", c, F.col(c).isNull()))
    for name, c, allowed in ACCEPTED:
        rules.setdefault(name, []).append(("accepted_values", c, F.col(c).isNotNull() & ~F.col(c).isin(allowed)))
    for name, c, lo, hi in RANGES:
        bad = F.lit(False)
        if lo is not None:
            bad = bad | (F.col(c) < F.lit(lo))
        if hi is not None:
            bad = bad | (F.col(c) > F.lit(hi))
        rules.setdefault(name, []).append(("range", c, F.col(c).isNotNull() & bad))
    frames = []
    for name, rs in rules.items():
        counts = t[name].agg(*[F.count(F.when(cond, F.lit(1))).alias(f"_r{i}") for i, (_, _, cond) in enumerate(rs)])
        pairs = [F.struct(F.lit(check).alias("check_name"), F.lit(c).alias("column_name"),
                          F.col(f"_r{i}").alias("failures")) for i, (check, c, _) in enumerate(rs)]
        frames.append(counts.select(F.inline(F.array(*pairs))).select(
            F.lit(name).alias("table_name"), "check_name", "column_name", F.col("failures").cast("bigint")))
    return union_all(frames)


def unique_rule_counts(t: dict[str, DataFrame]) -> DataFrame:
    """Failures of the unique rules: rows holding a repeated non-NULL value, one shuffle per table."""
    by_table: dict[str, list[str]] = {}
    for name, c in UNIQUE:
        by_table.setdefault(name, []).append(c)
    frames = []
    for name, cols in by_table.items():
        values = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), checks.as_text(c).alias("value")) for c in cols]))
        dup = (
            t[name].select(values.alias("_v")).where(F.col("_v.value").isNotNull())
            .groupBy("_v.column_name", "_v.value").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("column_name").agg(F.sum(F.when(F.col("n") > 1, F.col("n"))).alias("failures"))
        )
        expected = t[name].sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
        frames.append(expected.join(dup, "column_name", "left").select(
            F.lit(name).alias("table_name"), F.lit("unique").alias("check_name"), "column_name",
            F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures")))
    return union_all(frames)


def materialize(m: Marts, grr: DataFrame) -> tuple[Marts, DataFrame]:
    """Checkpoint every checked table so each assertion reads data, not lineage."""
    from dataclasses import replace

    from revspan.sources.tables import storage_root

    storage_root(grr.sparkSession)
    names = ["companies", "accounts", "subscriptions", "invoices", "aliases", "owners", "customer_dim",
             "subscription_dim", "month_dim", "billed", "fact"]
    return replace(m, **{n: getattr(m, n).checkpoint(eager=True) for n in names}), grr.checkpoint(eager=True)


def quality_report(m: Marts, grr: DataFrame, stored: bool = False) -> DataFrame:
    """One row per assertion (81): table_name, check_name, column_name, failures.

    ``stored`` says the inputs are already stored tables; otherwise they are
    checkpointed first so the assertions do not re-run the whole build.
    """
    if not stored:
        m, grr = materialize(m, grr)
    t = checked_tables(m, grr)
    rows = [row_rule_counts(t), unique_rule_counts(t)]
    subscriptions = fact_subscriptions(m.fact)
    for child, col, parent, pcol, where in RELATIONSHIPS:
        if (child, col) == ("subscription_month_fact", "subscription_id"):
            failures = _orphan_rows(subscriptions, m.subscription_dim)
        else:
            c = t[child] if where is None else t[child].where(where)
            failures = _sum_of(checks.orphan_values(c, child, col, t[parent], pcol), "occurrences")
        rows.append(_rule_rows(child, "relationship", col, failures))
    rows.append(_rule_rows("subscription_dim", "current_unique", "subscription_lineage_id",
                           _count_of(multiple_current_terms(m.subscription_dim))))
    rows.append(_rule_rows("subscription_month_fact", "unique_grain", "subscription_id,month_date",
                           _sum_of(subscriptions, "repeated_months")))
    rows.append(_rule_rows("subscription_dim", "no_overlap", "start_date,end_date",
                           _sum_of(overlapping_terms(m.subscription_dim), "failing_terms")))
    recon = revenue_reconciliation(revenue_control_totals(m.fact, m.billed))
    rows.append(_rule_rows("subscription_month_fact", "reconciliation", "recognised_revenue_nzd",
                           _count_of(recon)))
    rows.append(_rule_rows("month_dim", "no_gaps", "month_date", _count_of(calendar_gaps(m.month_dim))))
    return union_all(rows).select("table_name", "check_name", "column_name", F.col("failures").cast("bigint"))
