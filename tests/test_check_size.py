"""Assertions and billed revenue shuffle and store little more than they need."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from revspan.operators import checks
from revspan.plans import marts, quality
from revspan.sources.tables import TableStore
from tests.golden import golden

JAN, FEB = date(2024, 1, 1), date(2024, 2, 1)
INVOICE = ("invoice_id string, account_id string, subscription_id string, invoice_date date, total_nzd decimal(10,2), "
           "status string")


def test_orphans_are_counted_before_the_join(spark):
    child = spark.createDataFrame([("a",), ("b",), ("b",), ("",), (None,)], "ref string")
    parent = spark.createDataFrame([("a",), ("a",), (None,)], "id string")
    found = checks.orphan_values(child, "t", "ref", parent, "id")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate")
    assert sorted(map(tuple, found.collect())) == [("t", "ref", "", 1), ("t", "ref", "b", 2)]


def test_parts_of_billed_revenue_take_one_shuffle_and_spread_a_hot_subscription(spark):
    many = spark.range(500).select(
        F.concat(F.lit("i"), "id").alias("invoice_id"), F.lit("a").alias("account_id"), F.lit("s").alias("subscription_id"),
        F.lit(JAN).alias("invoice_date"), F.lit(Decimal("2.00")).cast("decimal(10,2)").alias("total_nzd"), F.lit("PAID").alias("status"))
    more = spark.createDataFrame([("x", None, None, JAN, Decimal(3), "PAID"), (None, "x", None, JAN, Decimal(3), "PAID"),
                                  ("v", "a", "s", JAN, Decimal(9), "VOIDED")], INVOICE)
    invoices = many.unionByName(many).unionByName(more)
    parts = marts.billed_parts(invoices)
    assert parts._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    hot = parts.where("subscription_id = 's'").withColumn("task", F.spark_partition_id()).collect()
    assert len({r.task for r in hot}) > 1 and len(hot) <= marts.BILLED_PARTS
    total = parts.groupBy("subscription_id", "month_date").agg(F.sum("revenue_nzd").alias("revenue_nzd"))
    expected = {("s", JAN, Decimal(1000)), (None, JAN, Decimal(6))}
    assert set(map(tuple, total.collect())) == expected == set(map(tuple, marts.monthly_billed_revenue(invoices).collect()))


def test_the_fact_adds_up_parts_of_revenue(spark):
    terms = spark.createDataFrame([("s", "c", JAN, JAN)], "subscription_id string, canonical_company_id string, start_date date, end_date date")
    months = marts.term_month_expansion(terms, spark.createDataFrame([(JAN,), (FEB,)], "month_date date"))
    billed = spark.createDataFrame([("s", JAN, Decimal(3)), ("s", JAN, Decimal(4)), ("s", FEB, Decimal(-5)), ("s", FEB, Decimal(1))],
                                   "subscription_id string, month_date date, revenue_nzd decimal(20,2)")
    fact = marts.subscription_month_fact(terms, months, billed, dealt=True)
    assert set(map(tuple, fact.collect())) == {("s", JAN, "c", True, Decimal(7)), ("s", FEB, "c", False, Decimal(-4))}


def test_two_rules_on_the_subscriptions_of_the_fact_share_their_shuffle(spark):
    fact = spark.createDataFrame([("s", JAN), ("s", JAN), ("s", FEB), ("t", JAN), (None, JAN), (None, JAN)],
                                 "subscription_id string, month_date date")
    subscriptions = quality.fact_subscriptions(fact)
    assert set(map(tuple, subscriptions.collect())) == {("s", 3, 1), ("t", 1, 0), (None, 2, 1)}
    sdim = spark.createDataFrame([("t",), (None,)], "subscription_id string")
    both = quality._orphan_rows(subscriptions, sdim).unionByName(quality._sum_of(subscriptions, "repeated_months"))
    assert [r.failures for r in both.collect()] == [3, 2]
    assert "ReusedExchange" in both._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_a_fact_that_is_only_checked_is_not_laid_out_by_month(spark, tmp_path):
    m = marts.store_marts(marts.build_marts(golden(spark)), TableStore(spark, str(tmp_path / "a")), by_month=False)
    by_month = marts.store_marts(marts.build_marts(golden(spark)), TableStore(spark, str(tmp_path / "b")), stage=False)
    assert not list((tmp_path / "a").rglob("month_date=*")) and list((tmp_path / "b").rglob("month_date=*"))
    assert sorted(map(str, m.fact.collect())) == sorted(map(str, by_month.fact.collect()))
