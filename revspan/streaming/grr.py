"""Gross revenue retention kept current while invoices stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revspan.plans import identity, retention, staging
from revspan.plans.marts import customer_dim, subscription_dim, subscription_upsert
from revspan.sources.raw import RawTables
from revspan.sources.views import publish_views
from revspan.streaming.invoices import MonthlyRevenueLog, stream_monthly_revenue


def stream_grr_refresh(spark: SparkSession, raw: RawTables, source_dir: str, store, checkpoint: str,
                       file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Republish GRR by segment after every batch of arriving invoices.

    The companies, accounts and subscriptions are read whole and their
    dimensions stored once. Each batch adds its partial revenue sums and
    latest invoice date to the log; the report is rebuilt from the running
    sums (subscription-months, far fewer than invoices) and the running
    anchor, stored and published as the ``grr_by_segment`` view. Covered
    months without billing only add zero revenue, which can neither enter a
    cohort nor change a current amount, so the report equals the batch one.
    A run that finds no new invoices republishes the report as well, since
    the other three tables may have changed.
    """
    companies = staging.clean_companies(raw.companies)
    accounts = staging.clean_accounts(raw.accounts)
    owners = identity.account_owner_map(accounts, identity.company_alias_map(companies))
    cdim = store.write("customer_dim", customer_dim(companies, accounts, owners))
    sdim = store.write("subscription_dim", subscription_dim(
        subscription_upsert(staging.clean_subscriptions(raw.subscriptions)), owners))

    published = []

    def publish(log: MonthlyRevenueLog) -> None:
        cmr = retention.customer_month_revenue_billed(log.billed(), sdim)
        report = retention.grr_by_segment(retention.grr_customer_detail(cmr, log.anchor()), cdim)
        published.append(store.write("grr_by_segment", report))
        publish_views(spark, {"grr_by_segment": published[-1]})

    stream_monthly_revenue(spark, source_dir, store, checkpoint, file_glob, max_files_per_trigger, on_batch=publish)
    if not published:
        publish(MonthlyRevenueLog(store))
    return published[-1]
