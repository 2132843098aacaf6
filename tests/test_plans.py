"""Physical plans stay JVM-side and free of cartesian products."""

import pytest

from revspan import jobs

PLANNED = ["grr_by_segment", "subscription_month_fact", "monthly_billed_revenue", "revenue_cohort_matrix",
           "billed_revenue_by_segment", "customer_dim", "subscription_dim", "active_subscriptions_by_month",
           "top_accounts_by_revenue", "grr_customer_detail", "term_month_expansion"]


def plan_of(df) -> str:
    """The executed plan; after a run, only the final adaptive plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_and_no_cartesian(spark, data_root, name):
    plan = plan_of(getattr(jobs, name)(spark, str(data_root / "sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_billed_revenue_combines_before_each_shuffle(spark, data_root):
    df = jobs.monthly_billed_revenue(spark, str(data_root / "sf0.001"))
    df.collect()
    plan = plan_of(df)
    # map-side partial aggregation: copies collapse, then partial sums per subscription-month
    assert "partial_sum" in plan
    assert plan.count("Exchange") == 2


def test_fact_has_no_range_join(spark, data_root):
    plan = plan_of(jobs.subscription_month_fact(spark, str(data_root / "sf0.001")))
    term_plan = plan_of(jobs.term_month_expansion(spark, str(data_root / "sf0.001")))
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BroadcastNestedLoopJoin" not in term_plan


def test_command_line_lists_every_job():
    from revspan.__main__ import job_names

    names = job_names()
    assert "grr_by_segment" in names and "quality_report" in names
    assert len(names) >= 60
