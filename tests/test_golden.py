"""The hand-checked golden case and its one-change edge cases."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from revspan.plans import quality, retention
from revspan.plans.marts import build_marts
from tests.golden import golden


def report(m):
    cmr = retention.customer_month_revenue(m.fact)
    detail = retention.grr_customer_detail(cmr, retention.reporting_anchor(m.invoices))
    return retention.grr_by_segment(detail, m.customer_dim)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def grr(m):
    return {(r.reporting_month, r.size_grouped): (r.grr_pct, r.cohort_customers) for r in report(m).collect()}


def test_golden_bridges_and_dimensions(spark):
    m = build_marts(golden(spark))
    assert m.aliases.count() == 7
    assert rows(m.aliases.where("canonical_company_id = 'c1'"), "alias_id") == [("c1",), ("o1",), ("o2",)]
    owners = {r.account_id: (r.canonical_company_id, r.is_unmapped) for r in m.owners.collect()}
    assert len(owners) == 6
    assert owners["a1"] == ("c1", False)
    assert owners["a2"] == ("c2", False)
    assert owners["a4"] == ("unmapped_a4", True) and owners["a5"] == ("unmapped_a5", True)
    cdim = m.customer_dim.collect()
    assert len(cdim) == 7
    assert [r.account_id for r in cdim if r.canonical_company_id == "c4"] == [None]
    assert sorted(r.company_name for r in cdim if r.size_grouped == "Unknown") == ["Orphan One", "Orphan Two"]
    sdim = {r.subscription_id: r for r in m.subscription_dim.collect()}
    assert len(sdim) == 7
    assert [k for k, r in sdim.items() if not r.is_current] == ["s1"]
    assert [k for k, r in sdim.items() if r.is_renewal] == ["s2"]
    assert all(r.subscription_lineage_id == r.account_id for r in sdim.values())


def test_golden_calendar_and_fact(spark):
    m = build_marts(golden(spark))
    months = [r.month_date for r in m.month_dim.orderBy("month_date").collect()]
    assert len(months) == 17 and months[0] == date(2023, 1, 1) and months[-1] == date(2024, 5, 1)
    fact = m.fact
    assert fact.count() == 76
    per_sub = dict(fact.groupBy("subscription_id").count().collect())
    assert per_sub == {"s1": 13, "s2": 5, "s3": 13, "s4": 12, "s5": 15, "s6": 15, "s7": 3}
    out = rows(fact.where(~F.col("is_within_subscription_term")), "subscription_id", "month_date")
    assert out == [("s3", date(2023, 1, 1))]
    assert fact.agg(F.sum("recognised_revenue_nzd")).first()[0] == Decimal("2199.00")


def test_golden_calendar_with_end_month(spark):
    from revspan.plans import marts

    m = build_marts(golden(spark), include_end=True)
    assert m.month_dim.count() == 18
    assert m.fact.count() == 77
    assert marts.MART_TABLES[-1] == "subscription_month_fact"


def test_golden_report(spark):
    got = grr(build_marts(golden(spark)))
    assert got[(date(2024, 1, 1), "SMB")] == (50.0, 2)
    pct, n = got[(date(2024, 1, 1), "Unknown")]
    assert n == 2 and pct == pytest.approx(100 * 40 / 120)
    assert got[(date(2024, 2, 1), "Enterprise")] == (0.0, 1)
    assert len(got) == 3


def test_golden_quality_report_passes(spark):
    m = build_marts(golden(spark))
    q = quality.quality_report(m, report(m)).collect()
    assert len(q) == 81
    assert len({(r.table_name, r.check_name, r.column_name) for r in q}) == 81
    assert [r for r in q if r.failures] == []


def set_field(t, table, key, value, column, new):
    first = {"crm_companies": "company_id", "billing_accounts": "account_id",
             "billing_subscriptions": "subscription_id", "billing_invoices": "invoice_id"}[table]
    for r in t[table]:
        if r[first] == value:
            r[column] = new


def failures(m):
    return {(r.table_name, r.check_name, r.column_name): r.failures
            for r in quality.quality_report(m, report(m)).collect() if r.failures}


def test_null_status_is_not_billable(spark):
    m = build_marts(golden(spark, lambda t: set_field(t, "billing_invoices", "i5", "i5", "status", None)))
    assert grr(m)[(date(2024, 1, 1), "SMB")][0] == pytest.approx(100 * 100 / 300)
    assert failures(m) == {}


def test_voided_invoice_sets_the_anchor(spark):
    def drop_i11(t):
        t["billing_invoices"] = [r for r in t["billing_invoices"] if r["invoice_id"] != "i11"]

    assert (date(2024, 2, 1), "Enterprise") not in grr(build_marts(golden(spark, drop_i11)))


def test_credit_note_makes_retention_negative(spark):
    m = build_marts(golden(spark, lambda t: set_field(t, "billing_invoices", "i5", "i5", "total_nzd", "-250.00")))
    assert grr(m)[(date(2024, 1, 1), "SMB")][0] == pytest.approx(-50.0)
    f = failures(m)
    assert f[("subscription_month_fact", "range", "recognised_revenue_nzd")] == 1
    assert f[("grr_by_segment", "range", "grr_pct")] == 1


def test_shared_alias_fans_out(spark):
    m = build_marts(golden(spark, lambda t: set_field(t, "crm_companies", "c2", "c2", "merged_object_ids", "o2")))
    assert m.owners.where("account_id = 'a1'").count() == 2
    assert failures(m)[("company_alias_map", "unique", "alias_id")] == 2


def test_trailing_separator_gives_empty_alias(spark):
    m = build_marts(golden(spark, lambda t: set_field(t, "crm_companies", "c1", "c1", "merged_object_ids", "o1; o2;")))
    assert m.aliases.where("alias_id = ''").count() == 1
    assert m.aliases.count() == 8


def test_second_account_doubles_the_customer(spark):
    def add_account(t):
        t["billing_accounts"].append({"account_id": "a7", "company_name": "Alpha Two", "crmid": "c1",
                                      "currency": "NZD", "created_at": "2022-12-15"})

    m = build_marts(golden(spark, add_account))
    assert grr(m)[(date(2024, 1, 1), "SMB")] == (pytest.approx(100 * 250 / 400), 2)
    assert failures(m)[("customer_dim", "unique", "canonical_company_id")] == 2


def test_unknown_subscription_has_no_customer(spark):
    def add_invoice(t):
        t["billing_invoices"].append({"invoice_id": "i12", "account_id": "a1", "subscription_id": "s9",
                                      "invoice_date": "2023-01-10", "total": "10.00", "total_nzd": "10.00",
                                      "currency": "NZD", "status": "PAID"})

    base = grr(build_marts(golden(spark)))
    m = build_marts(golden(spark, add_invoice))
    assert rows(m.fact.where("subscription_id = 's9'"), "canonical_company_id") == [(None,)]
    assert grr(m) == base
    f = failures(m)
    assert f[("subscription_month_fact", "not_null", "canonical_company_id")] == 1
    assert f[("subscription_month_fact", "relationship", "subscription_id")] == 1


def test_lost_predecessor_gives_two_current_terms(spark):
    m = build_marts(golden(spark, lambda t: set_field(
        t, "billing_subscriptions", "s2", "s2", "renewed_from_subscription_id", None)))
    assert failures(m)[("subscription_dim", "current_unique", "subscription_lineage_id")] == 1


def test_blank_predecessor_is_a_renewal(spark):
    m = build_marts(golden(spark, lambda t: set_field(
        t, "billing_subscriptions", "s3", "s3", "renewed_from_subscription_id", " ")))
    s3 = m.subscription_dim.where("subscription_id = 's3'").first()
    assert s3.is_renewal and s3.renewed_from_subscription_id == ""
    f = failures(m)
    assert f[("clean_subscriptions", "relationship", "renewed_from_subscription_id")] == 1
    assert f[("subscription_dim", "relationship", "renewed_from_subscription_id")] == 1


def test_late_invoice_outside_calendar(spark):
    def add_invoice(t):
        t["billing_invoices"].append({"invoice_id": "i12", "account_id": "a1", "subscription_id": "s2",
                                      "invoice_date": "2024-06-01", "total": "5.00", "total_nzd": "5.00",
                                      "currency": "NZD", "status": "PAID"})

    m = build_marts(golden(spark, add_invoice))
    r = m.fact.where("subscription_id = 's2' AND month_date = DATE'2024-06-01'").first()
    assert r.is_within_subscription_term is False
    assert failures(m)[("subscription_month_fact", "relationship", "month_date")] == 1
    m2 = build_marts(golden(spark, add_invoice), include_end=True)
    r2 = m2.fact.where("subscription_id = 's2' AND month_date = DATE'2024-06-01'").first()
    assert r2.is_within_subscription_term is True


@pytest.mark.parametrize("start, fails", [("2024-01-10", 1), ("2024-01-14", 0)])
def test_overlap_check(spark, start, fails):
    m = build_marts(golden(spark, lambda t: set_field(t, "billing_subscriptions", "s2", "s2", "start_date", start)))
    assert failures(m).get(("subscription_dim", "no_overlap", "start_date,end_date"), 0) == fails


def test_swapped_bounds_cover_nothing(spark):
    def swap(t):
        set_field(t, "billing_subscriptions", "s4", "s4", "start_date", "2023-12-31")
        set_field(t, "billing_subscriptions", "s4", "s4", "end_date", "2023-01-01")

    m = build_marts(golden(spark, swap))
    s4 = m.fact.where("subscription_id = 's4'").collect()
    assert [(r.month_date, r.is_within_subscription_term) for r in s4] == [(date(2023, 2, 1), False)]
    assert m.term_months.where("subscription_id = 's4'").count() == 0


@pytest.mark.parametrize("table, key, column, value", [
    ("billing_invoices", "i1", "invoice_date", "2024-02-30"),
    ("billing_invoices", "i1", "total", "100000000"),
    ("billing_invoices", "i1", "total_nzd", "12,5"),
    ("billing_subscriptions", "s1", "updated_at", "2024-01-15T09:00:00"),
    ("crm_companies", "c1", "created_at", "2022/12/01"),
])
def test_invalid_values_fail_the_job(spark, table, key, column, value):
    from revspan.plans import staging, validation

    raw = golden(spark, lambda t: set_field(t, table, key, key, column, value))
    df = raw.by_name()[table]
    clean = {"billing_invoices": staging.clean_invoices, "billing_subscriptions": staging.clean_subscriptions,
             "crm_companies": staging.clean_companies}[table]
    with pytest.raises(Exception):
        clean(df).collect()
    bad = validation.invalid_raw_values({table: df}).collect()
    assert [(r.column_name, r.row_id, r.raw_value) for r in bad] == [(column, key, value)]


@pytest.mark.parametrize("grain, include_end, expected", [
    ("month", False, 3), ("month", True, 4), ("quarter", True, 2),
    ("day", False, (date(2024, 4, 2) - date(2024, 1, 15)).days), ("year", True, 1),
])
def test_date_spine_grains(spark, grain, include_end, expected):
    from revspan.operators.ranges import date_spine

    bounds = spark.createDataFrame([(date(2024, 1, 15), date(2024, 4, 2))], "lo date, hi date")
    got = [r.period_start for r in date_spine(bounds, "lo", "hi", grain, include_end).collect()]
    assert len(got) == expected and got == sorted(got)
    empty = spark.createDataFrame([(date(2024, 1, 15), date(2024, 1, 20))], "lo date, hi date")
    assert date_spine(empty, "lo", "hi", "month").count() == 0
