"""The end-to-end build: raw extracts to stored marts, checks and the GRR report."""

from __future__ import annotations

from pyspark.sql import DataFrame

from revspan.plans import quality, retention
from revspan.plans.marts import build_marts, store_marts
from revspan.sources.raw import RawTables, land_raw_extracts, read_landed_tables
from revspan.sources.views import publish_views


def retention_mart_build(raw: RawTables, store) -> DataFrame:
    """Stage the raw tables, store the dimensions and fact, store the quality
    report and publish GRR by segment as a SQL view.

    Everything derives from one read of each raw table: the staged tables are
    stored first and every later table, check and the report read them, so
    the anchor month and the revenue come from the same invoices. Failed
    assertions are stored, not raised. Returns the published report.
    """
    m = store_marts(build_marts(raw), store, stage=True)
    cmr = retention.customer_month_revenue(m.fact)
    detail = retention.grr_customer_detail(cmr, retention.reporting_anchor(m.invoices))
    report = store.write("grr_by_segment", retention.grr_by_segment(detail, m.customer_dim))
    store.write("quality_report", quality.quality_report(m, report, stored=True))
    publish_views(m.invoices.sparkSession, {"grr_by_segment": report})
    return report


def report_from_csv(extracts: dict[str, str], store) -> DataFrame:
    """From headed CSV extracts, given by table name, to the published GRR report.

    The landed tables, the marts built from them and the report lie in
    ``store`` under their names. Each replaces what an earlier run left, so a
    rerun after a stop ends with the same tables.
    """
    spark = store.spark
    land_raw_extracts(spark, extracts, store)
    m = store_marts(build_marts(read_landed_tables(store)), store, stage=False)
    detail = retention.grr_customer_detail(
        retention.customer_month_revenue(m.fact), retention.reporting_anchor(m.invoices))
    report = store.write("grr_by_segment", retention.grr_by_segment(detail, m.customer_dim))
    publish_views(spark, {"grr_by_segment": report})
    return report
