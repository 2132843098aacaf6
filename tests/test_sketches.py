"""Approximate aggregates stay inside their stated error bounds on whole tables."""

import math

import pytest

from revspan import jobs
from revspan.plans import reports, retention, staging
from revspan.plans.marts import build_marts
from revspan.sources.raw import read_raw_tables


def exact_quantile(values, p):
    v = sorted(values)
    k = max(1, math.ceil(p * len(v)))
    return v[k - 1]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_paying_accounts_within_five_percent(spark, data_root, dataset):
    d = str(data_root / dataset)
    est = {r.month_date: r.paying_accounts for r in jobs.approx_paying_accounts_by_month(spark, d).collect()}
    inv = staging.billable_invoices(staging.clean_invoices(read_raw_tables(spark, d).invoices))
    exact = {}
    for r in inv.where("total_nzd > 0 AND account_id IS NOT NULL").select("invoice_date", "account_id").collect():
        exact.setdefault(r.invoice_date.replace(day=1), set()).add(r.account_id)
    assert set(est) == set(exact)
    for m, ids in exact.items():
        assert abs(est[m] - len(ids)) <= 0.05 * len(ids)


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_invoice_quantiles_within_rank_error(spark, data_root, dataset):
    d = str(data_root / dataset)
    got = {r.currency: r for r in jobs.approx_invoice_amount_quantiles(spark, d).collect()}
    inv = staging.billable_invoices(staging.clean_invoices(read_raw_tables(spark, d).invoices))
    groups = {}
    for r in inv.select("currency", "total_nzd").collect():
        groups.setdefault(r.currency, []).append(float(r.total_nzd))
    assert set(got) == set(groups)
    for cur, vals in groups.items():
        assert got[cur].invoices == len(vals)
        for q, col in [(0.5, "p50_nzd"), (0.9, "p90_nzd"), (0.99, "p99_nzd")]:
            lo, hi = exact_quantile(vals, q - 0.01), exact_quantile(vals, min(1.0, q + 0.01))
            assert lo - 1e-6 <= got[cur][col] <= hi + 1e-6


def test_segment_median_within_rank_error(spark, data_root):
    d = str(data_root / "odd")
    got = {(r.month_date, r.size_grouped): r for r in jobs.approx_segment_revenue_median(spark, d).collect()}
    m = build_marts(read_raw_tables(spark, d))
    cmr = retention.customer_month_revenue(m.fact).where("revenue_nzd > 0")
    j = cmr.join(m.customer_dim.select("canonical_company_id", "size_grouped"), "canonical_company_id")
    groups = {}
    for r in j.collect():
        groups.setdefault((r.month_date, r.size_grouped), []).append((r.canonical_company_id, float(r.revenue_nzd)))
    assert set(got) == set(groups)
    for k, vals in groups.items():
        assert got[k].paying_customers == len({c for c, _ in vals})
        v = [x for _, x in vals]
        assert exact_quantile(v, 0.49) - 1e-6 <= got[k].median_revenue_nzd <= exact_quantile(v, 0.51) + 1e-6


def test_segment_median_counts_customers_without_a_sketch_for_each(spark, capsys):
    revenue = spark.createDataFrame([("a", "2024-01-01", 10), ("b", "2024-01-01", 30), ("c", "2024-01-01", 0)],
                                    "canonical_company_id string, month_date string, revenue_nzd int")
    # Customer b has three accounts.
    customers = spark.createDataFrame([("a", "SMB"), ("b", "SMB"), ("b", "SMB"), ("b", "SMB"), ("b", None), ("c", "SMB")],
                                      "canonical_company_id string, size_grouped string")
    found = reports.approx_segment_revenue_median(revenue, customers)
    assert {tuple(r) for r in found.collect()} == {("2024-01-01", "SMB", 2, 30.0), ("2024-01-01", None, 1, 30.0)}
    found.explain()
    plan = capsys.readouterr().out
    assert "partial_percentile_approx" in plan and "merge_percentile_approx" not in plan
