"""Runnable jobs: each takes a Spark session and the folder of raw extracts.

Every job reads the four raw tables from ``tables_dir`` (one Parquet file
per table, named as the extract), builds what it needs with the plans in
``revspan.plans`` and returns a DataFrame. Jobs that store tables write
them under the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspan.operators.dedup import distinct_rows
from revspan.plans import (
    identity, invoicing, lineage, marts as mart_plans, name_matches, profile, quality, quarantine, renewals, reports,
    retention, staging, validation,
)
from revspan.plans.marts import Marts, build_marts, store_marts
from revspan.sources import raw as raw_io
from revspan.sources.tables import TableStore, open_store, storage_root
from revspan.sources.views import publish_staging_views, publish_views, table_preview as preview


def _raw(spark: SparkSession, tables_dir: str) -> raw_io.RawTables:
    return raw_io.read_raw_tables(spark, tables_dir)


def _marts(spark: SparkSession, tables_dir: str) -> Marts:
    return build_marts(_raw(spark, tables_dir))


def mart_store(spark: SparkSession, tables_dir: str) -> TableStore:
    """The store that holds the marts built from ``tables_dir``; ``read(name)`` opens one of them again."""
    return open_store(spark, "marts", tables_dir)


def csv_report_store(spark: SparkSession) -> TableStore:
    """The store that ``csv_retention_report`` fills."""
    return TableStore(spark, f"{storage_root(spark)}/revspan/csv_report")


def _stored_marts(spark: SparkSession, tables_dir: str, stage: bool = True):
    store = mart_store(spark, tables_dir)
    return store, store_marts(_marts(spark, tables_dir), store, stage=stage)


def _detail(m: Marts) -> DataFrame:
    cmr = retention.customer_month_revenue(m.fact)
    return retention.grr_customer_detail(cmr, retention.reporting_anchor(m.invoices))


def _recent_billed(m: Marts) -> tuple[DataFrame, DataFrame]:
    """Monthly billed revenue of the reported months and those a year before them, and the reporting anchor."""
    anchor = retention.reporting_anchor(m.invoices)
    return mart_plans.monthly_billed_revenue(retention.reported_invoices(m.invoices, anchor)), anchor


def _recent_detail(m: Marts) -> DataFrame:
    """The report's detail from the invoices of its own two years alone."""
    billed, anchor = _recent_billed(m)
    return retention.grr_customer_detail(retention.customer_month_revenue_billed(billed, m.subscription_dim), anchor)


def _checked(spark: SparkSession, tables_dir: str) -> tuple[Marts, dict[str, DataFrame]]:
    """The tables to check, stored apart from the marts, as checks read them several times."""
    m = store_marts(_marts(spark, tables_dir), open_store(spark, "checks", tables_dir), by_month=False)
    grr = retention.grr_by_segment(_detail(m), m.customer_dim)
    return m, quality.checked_tables(m, grr)


# Staging ---------------------------------------------------------------------

def clean_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.clean_companies(_raw(spark, tables_dir).companies)


def clean_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.clean_accounts(_raw(spark, tables_dir).accounts)


def clean_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.clean_subscriptions(_raw(spark, tables_dir).subscriptions)


def clean_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.clean_invoices(_raw(spark, tables_dir).invoices)


def raw_value_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.invalid_raw_values(_raw(spark, tables_dir).by_name())


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_io.load_audit(_raw(spark, tables_dir).by_name())


def staging_view_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_staging_views(spark, tables_dir)


def table_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preview(staging.clean_invoices(_raw(spark, tables_dir).invoices), "invoice_id", 10)


def invoice_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_rows(staging.clean_invoices(_raw(spark, tables_dir).invoices))


def quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = raw_io.read_raw_table(spark, tables_dir, raw_io.INVOICE_FEED)
    return quarantine.quarantine_report(feed, open_store(spark, "quarantine_report", tables_dir))


def csv_retention_report(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Land ``<csv_dir>/<table>.csv`` (files or folders), build the marts and publish GRR by segment.

    All tables lie in ``csv_report_store``; a run over another folder replaces them.
    """
    from revspan.plans.build import report_from_csv

    extracts = {table: f"{csv_dir.rstrip('/')}/{table}.csv" for table in raw_io.RAW_COLUMNS}
    return report_from_csv(extracts, csv_report_store(spark))


# Identity --------------------------------------------------------------------

def company_alias_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _marts(spark, tables_dir).aliases


def account_owner_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _marts(spark, tables_dir).owners


def unresolved_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _marts(spark, tables_dir)
    return identity.unresolved_accounts(m.owners, m.accounts)


def unresolved_account_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _marts(spark, tables_dir)
    unresolved = identity.unresolved_accounts(m.owners, m.accounts)
    return name_matches.unresolved_account_matches(unresolved, m.companies, m.owners)


def alias_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity.alias_conflicts(_marts(spark, tables_dir).aliases)


def company_merge_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity.company_merge_closure(_marts(spark, tables_dir).aliases)


def transitive_account_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _marts(spark, tables_dir)
    return identity.transitive_account_owners(m.accounts, identity.company_merge_closure(m.aliases))


# Marts -----------------------------------------------------------------------

def subscription_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the latest version of each delivered subscription; a replaced table replaces what was stored."""
    from revspan.streaming.subscriptions import SubscriptionState

    state = SubscriptionState(open_store(spark, "subscription_upsert", tables_dir))
    return state.restart(staging.clean_subscriptions(_raw(spark, tables_dir).subscriptions))


def customer_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart_store(spark, tables_dir).write("customer_dim", _marts(spark, tables_dir).customer_dim)


def subscription_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart_store(spark, tables_dir).write("subscription_dim", _marts(spark, tables_dir).subscription_dim)


def month_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart_store(spark, tables_dir).write("month_dim", _marts(spark, tables_dir).month_dim)


def activity_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _marts(spark, tables_dir)
    return mart_plans.activity_bounds(m.subscriptions, m.invoices)


def term_month_expansion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _marts(spark, tables_dir).term_months


def monthly_billed_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _marts(spark, tables_dir).billed


def subscription_month_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, m = _stored_marts(spark, tables_dir, stage=False)
    return m.fact


def mart_table_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, _ = _stored_marts(spark, tables_dir, stage=False)
    return mart_plans.mart_row_counts(store)


def stored_mart_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the stored marts; they are built only if no earlier run left them."""
    store = mart_store(spark, tables_dir)
    if not all(store.exists(name) for name in mart_plans.MART_TABLES):
        _stored_marts(spark, tables_dir, stage=False)
    return profile.profile_stored(store, mart_plans.MART_TABLES)


def subscription_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return renewals.subscription_version_history(clean_subscriptions(spark, tables_dir))


def term_successions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lineage.term_successions(_marts(spark, tables_dir).subscription_dim)


def renewal_chain_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lineage.renewal_chain_lineage(_marts(spark, tables_dir).latest_subscriptions)


# Retention -------------------------------------------------------------------

def customer_month_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.customer_month_revenue(_marts(spark, tables_dir).fact)


def reporting_anchor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.reporting_anchor(_marts(spark, tables_dir).invoices)


def paying_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.paying_cohort(retention.customer_month_revenue(_marts(spark, tables_dir).fact))


def grr_customer_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _recent_detail(_marts(spark, tables_dir))


def grr_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: store the marts from the raw tables, then publish GRR by segment."""
    _, m = _stored_marts(spark, tables_dir, stage=False)
    report = retention.grr_by_segment(_detail(m), m.customer_dim)
    publish_views(spark, {"grr_by_segment": report})
    return report


def grr_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _marts(spark, tables_dir)
    return retention.grr_by_country(_recent_detail(m), m.customer_dim)


def grr_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _marts(spark, tables_dir)
    return retention.grr_total(_recent_detail(m), m.customer_dim)


def grr_by_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _marts(spark, tables_dir)
    return retention.grr_by_industry(_recent_detail(m), m.customer_dim)


def logo_retention_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _marts(spark, tables_dir)
    return retention.logo_retention_by_segment(_recent_detail(m), m.customer_dim)


def net_revenue_retention_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _marts(spark, tables_dir)
    return retention.net_revenue_retention_by_segment(_recent_detail(m), m.customer_dim)


def churned_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.churned_customers(_recent_detail(_marts(spark, tables_dir)))


def renewal_lineage_grr(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _marts(spark, tables_dir)
    billed, anchor = _recent_billed(m)
    return renewals.renewal_lineage_grr(billed, lineage.renewal_chain_lineage(m.latest_subscriptions), anchor)


def customer_lifetime_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _marts(spark, tables_dir)
    revenue = retention.customer_month_revenue_billed(m.billed, m.subscription_dim)
    return retention.customer_lifetime_by_segment(revenue, retention.reporting_anchor(m.invoices), m.customer_dim)


def revenue_cohort_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.revenue_cohort_matrix(retention.customer_month_revenue(_marts(spark, tables_dir).fact))


# Reports ---------------------------------------------------------------------

def billed_revenue_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _marts(spark, tables_dir)
    return reports.billed_revenue_by_segment(retention.customer_month_revenue(m.fact), m.customer_dim)


def revenue_bridge_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _marts(spark, tables_dir)
    billed, anchor = _recent_billed(m)
    revenue = retention.customer_month_revenue_billed(billed, m.subscription_dim)
    return reports.revenue_bridge_by_segment(revenue, m.customer_dim, anchor)


def renewal_rate_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _marts(spark, tables_dir)
    return renewals.renewal_rate_by_segment(m.subscription_dim, m.customer_dim)


def upcoming_renewals(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _marts(spark, tables_dir)
    billed, _ = _recent_billed(m)
    return renewals.upcoming_renewals(m.subscription_dim, m.latest_subscriptions, m.invoices, billed)


def cross_account_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _marts(spark, tables_dir)
    return reports.cross_account_invoices(m.invoices, m.latest_subscriptions, m.owners)


def billed_on_old_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoicing.billed_on_old_terms(clean_invoices(spark, tables_dir), subscription_version_history(spark, tables_dir))


def unusual_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoicing.unusual_invoices(clean_invoices(spark, tables_dir))


def deferred_revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _marts(spark, tables_dir)
    return invoicing.deferred_revenue_by_month(m.invoices, m.latest_subscriptions)


def exchange_rate_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    invoices = clean_invoices(spark, tables_dir)
    anchor = retention.reporting_anchor(invoices)
    return invoicing.exchange_rate_effect(retention.reported_invoices(invoices, anchor), anchor)


def active_subscriptions_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.active_subscriptions_by_month(_marts(spark, tables_dir).fact)


def subscriptions_as_of(spark: SparkSession, tables_dir: str, month: str = "2024-06-01") -> DataFrame:
    m = _marts(spark, tables_dir)
    return reports.subscriptions_as_of(m.fact, m.subscription_dim, m.customer_dim, month)


def out_of_term_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.out_of_term_revenue(_marts(spark, tables_dir).fact)


def revenue_control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _marts(spark, tables_dir)
    return reports.revenue_control_totals(m.fact, m.billed)


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _marts(spark, tables_dir)
    return reports.revenue_reconciliation(reports.revenue_control_totals(m.fact, m.billed))


def top_accounts_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_accounts_by_revenue(staging.clean_invoices(_raw(spark, tables_dir).invoices))


def approx_paying_accounts_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_paying_accounts_by_month(staging.clean_invoices(_raw(spark, tables_dir).invoices))


def approx_invoice_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_invoice_amount_quantiles(staging.clean_invoices(_raw(spark, tables_dir).invoices))


def approx_segment_revenue_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _marts(spark, tables_dir)
    return reports.approx_segment_revenue_median(retention.customer_month_revenue(m.fact), m.customer_dim)


# Quality ---------------------------------------------------------------------

def null_required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_required_fields(_checked(spark, tables_dir)[1])


def duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_ids(_checked(spark, tables_dir)[1])


def invalid_enum_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.invalid_enum_values(_checked(spark, tables_dir)[1])


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_references(_checked(spark, tables_dir)[1])


def out_of_range_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _marts(spark, tables_dir)
    grr = retention.grr_by_segment(_recent_detail(m), m.customer_dim)
    return quality.out_of_range_values(quality.checked_tables(m, grr))


def multiple_current_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.multiple_current_terms(_marts(spark, tables_dir).subscription_dim)


def fact_grain_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.fact_grain_duplicates(_marts(spark, tables_dir).fact)


def overlapping_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.overlapping_terms(_marts(spark, tables_dir).subscription_dim)


def calendar_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.calendar_gaps(_marts(spark, tables_dir).month_dim)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    m, t = _checked(spark, tables_dir)
    return quality.quality_report(m, t["grr_by_segment"], stored=True)


def retention_mart_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage, store the marts, store the assertion results and publish GRR by segment."""
    from revspan.plans.build import retention_mart_build as build

    return build(_raw(spark, tables_dir), mart_store(spark, tables_dir))


# Streaming -------------------------------------------------------------------
# Each job streams one extract of ``tables_dir`` into a lasting store, takes up
# where its last run stopped, and returns the stored table once everything
# available is done. If a file it has read was replaced or removed, it reads the
# whole extract again into a new store.

def _stream_store(spark: SparkSession, tables_dir: str, name: str, table: str):
    from revspan.streaming.sources import input_replaced, table_source

    first = store = open_store(spark, name, tables_dir)
    source, file_glob = table_source(spark, tables_dir, table)
    if first.exists("restarts"):
        store = TableStore(spark, first.read("restarts").first()["root"])
    if input_replaced(spark, f"{store.root}/_checkpoints", source, file_glob):
        store = TableStore(spark, f"{first.root}/restarted/{uuid.uuid4().hex}")
        first.write("restarts", spark.range(1).select(F.lit(store.root).alias("root")))
    return store, f"{store.root}/_checkpoints", source, file_glob


def streaming_invoice_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    from revspan.streaming.invoices import stream_invoice_landing

    store, ck, source, glob = _stream_store(spark, tables_dir, "streaming_invoice_landing", "billing_invoices")
    return stream_invoice_landing(spark, source, f"{store.root}/landed", f"{store.root}/quarantine", ck, glob)


def streaming_invoice_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    from revspan.streaming.invoices import stream_invoice_dedup

    store, ck, source, glob = _stream_store(spark, tables_dir, "streaming_invoice_dedup", "billing_invoices")
    return stream_invoice_dedup(spark, source, f"{store.root}/distinct", ck, glob)


def streaming_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    from revspan.streaming.invoices import stream_monthly_revenue

    store, ck, source, glob = _stream_store(spark, tables_dir, "streaming_monthly_revenue", "billing_invoices")
    return stream_monthly_revenue(spark, source, store, ck, glob)


def streaming_subscription_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    from revspan.streaming.subscriptions import stream_subscription_upsert

    store, ck, source, glob = _stream_store(
        spark, tables_dir, "subscription_stream", "billing_subscriptions")
    return stream_subscription_upsert(spark, source, store, ck, glob)


def streaming_grr_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    from revspan.streaming.grr import stream_grr_refresh

    store, ck, source, glob = _stream_store(spark, tables_dir, "streaming_grr_refresh", "billing_invoices")
    return stream_grr_refresh(spark, _raw(spark, tables_dir), source, store, ck, glob)


def streaming_month_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    from revspan.streaming.month_close import stream_month_close

    store, ck, source, glob = _stream_store(spark, tables_dir, "streaming_month_close", raw_io.INVOICE_FEED)
    return stream_month_close(spark, source, store, ck, glob)


def late_first_invoice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms that began but weren't billed within 45 days, from streams of both tables."""
    from revspan.streaming.first_invoice import late_first_invoices, stream_first_invoices
    from revspan.streaming.subscriptions import stream_subscription_upsert

    store, ck, source, glob = _stream_store(spark, tables_dir, "late_first_invoice_terms", "billing_subscriptions")
    subscriptions = stream_subscription_upsert(spark, source, store, ck, glob)
    store, ck, source, glob = _stream_store(spark, tables_dir, "late_first_invoice", "billing_invoices")
    found = stream_first_invoices(spark, source, store, ck, glob)
    return late_first_invoices(subscriptions, found.first(), found.latest_day())


# Models ----------------------------------------------------------------------

def churn_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    from revspan.plans import models

    m = _marts(spark, tables_dir)
    months = models.customer_months(m.fact, m.subscription_dim)
    return models.churn_propensity(months, m.customer_dim, retention.reporting_anchor(m.invoices))


def segment_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    from revspan.plans import models

    m = _marts(spark, tables_dir)
    cmr = retention.customer_month_revenue(m.fact)
    return models.segment_imputation(cmr, m.subscription_dim, m.customer_dim)
