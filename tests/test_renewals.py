"""Renewal, bridge and cross-account reports on the hand-checked case."""

from datetime import date, datetime

import pytest

from revspan.plans import lineage, renewals, reports, retention
from revspan.plans.marts import build_marts
from revspan.plans.quarantine import quarantine_report
from revspan.sources.raw import INVOICE_FEED, raw_schema
from revspan.sources.tables import TableStore
from tests.golden import golden
from tests.test_state import fresh

JANUARY, FEBRUARY = date(2024, 1, 1), date(2024, 2, 1)


@pytest.fixture(scope="module")
def marts(spark):
    return build_marts(golden(spark))


def by(df, *keys):
    """Rows by their key columns; amounts as floats."""
    return {tuple(r[k] for k in keys): tuple(float(v) if hasattr(v, "quantize") else v
                                             for c, v in r.asDict().items() if c not in keys)
            for r in df.collect()}


def test_bridge_explains_each_change(marts):
    m = marts
    got = by(reports.revenue_bridge_by_segment(
        retention.customer_month_revenue(m.fact), m.customer_dim, retention.reporting_anchor(m.invoices)),
        "reporting_month", "size_grouped")
    # opening, new, expansion, contraction, churned, other, closing
    assert got == {
        (JANUARY, "SMB"): (300, 999, 50, -150, 0, 0, 1199),
        (JANUARY, "Unknown"): (120, 0, 40, 0, -80, 0, 80),
        (FEBRUARY, "Enterprise"): (500, 0, 0, 0, -500, 0, 0),
    }


def test_renewal_rate(marts):
    got = by(renewals.renewal_rate_by_segment(marts.subscription_dim, marts.customer_dim), "end_month", "size_grouped")
    assert got[(JANUARY, "SMB")] == (2, 1, 1, 50.0)
    assert got[(date(2024, 3, 1), "Unknown")] == (2, 0, 0, 0.0)
    assert sum(v[0] for v in got.values()) == 7


def test_a_late_renewal_is_not_gapless(spark):
    def edit(t):
        next(r for r in t["billing_subscriptions"] if r["subscription_id"] == "s2")["start_date"] = "2024-01-16"

    m = build_marts(golden(spark, edit))
    got = by(renewals.renewal_rate_by_segment(m.subscription_dim, m.customer_dim), "end_month", "size_grouped")
    assert got[(JANUARY, "SMB")] == (2, 1, 0, 50.0)


def test_upcoming_renewals(marts):
    m = marts
    got = by(renewals.upcoming_renewals(m.subscription_dim, m.latest_subscriptions, m.invoices, m.billed),
             "subscription_id")
    assert {k[0]: v[3:] for k, v in got.items()} == {"s2": (120, 120), "s5": (45, 80), "s6": (45, 0), "s7": (45, 999)}


def test_lineage_keeps_revenue_under_a_new_id(marts):
    m = marts
    got = by(renewals.renewal_lineage_grr(m.billed, lineage.renewal_chain_lineage(m.latest_subscriptions),
                                          retention.reporting_anchor(m.invoices)), "root_subscription_id")
    # month, base, current, retained, percentage
    assert {k[0]: v for k, v in got.items()} == {
        "s1": (JANUARY, 100, 150, 100, 100), "s3": (JANUARY, 200, 50, 50, 25), "s5": (JANUARY, 40, 80, 40, 100),
        "s6": (JANUARY, 80, 0, 0, 0), "s4": (FEBRUARY, 500, 0, 0, 0)}


def test_cross_account_invoices(spark, marts):
    assert reports.cross_account_invoices(marts.invoices, marts.latest_subscriptions, marts.owners).isEmpty()

    def edit(t):
        next(r for r in t["billing_invoices"] if r["invoice_id"] == "i5")["account_id"] = "a1"

    m = build_marts(golden(spark, edit))
    got = reports.cross_account_invoices(m.invoices, m.latest_subscriptions, m.owners).collect()
    assert [(r.invoice_id, r.invoice_account_id, r.subscription_account_id, r.crosses_customers) for r in got] == [
        ("i5", "a1", "a2", True)]


def test_versions_follow_each_other(spark):
    at = lambda day: datetime(2024, 1, day)
    # made-up versions: one delivered twice, the oldest last
    rows = [("s1", at(9)), ("s1", at(9)), ("s2", at(5)), ("s1", at(2)), (None, at(1))]
    versions = spark.createDataFrame(rows, "subscription_id string, updated_at timestamp_ntz").selectExpr(
        "*", "'a' AS account_id", "'' AS renewed_from_subscription_id", "'' AS subscription_state",
        *[f"date'2024-01-01' AS {c}" for c in ("start_date", "end_date", "cancelled_date")])
    got = renewals.subscription_version_history(versions).collect()
    assert sorted((r.subscription_id, r.valid_from, r.valid_to, r.is_latest) for r in got) == [
        ("s1", at(2), at(9), False), ("s1", at(9), None, True), ("s2", at(5), None, True)]


def test_quarantined_rows_are_stored_as_they_came(spark):
    # deliberately faulty values, made up for the test
    rows = [("d1", "2024-01-02 00:00:00", "i1", "a", "s", "2024-01-01", "1.005", " 2 ", "NZD", "PAID"),
            ("d2", "2024-01-02 00:00:00", " ", "a", "s", "2024-02-30", "$1", "100000000", "NZD", "PAID"),
            ("d3", "2024-01-02 00:00:00", "i3", "a", "s", "1/2/2024", None, "1\n", "NZD", "PAID")]
    store = TableStore(spark, fresh(spark, "quarantine"))
    got = quarantine_report(spark.createDataFrame(rows, raw_schema(INVOICE_FEED)), store)
    assert sorted(map(tuple, got.collect())) == [
        ("invoice_date", "malformed", 1), ("invoice_date", "out_of_range", 1), ("invoice_id", "missing", 1),
        ("total", "malformed", 1), ("total_nzd", "malformed", 1), ("total_nzd", "out_of_range", 1)]
    assert sorted(map(tuple, store.read("quarantine").collect())) == sorted(rows[1:])
