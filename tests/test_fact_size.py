"""The monthly fact and its reports keep their rows while they take less room."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from revspan.plans import marts, reports
from revspan.sources.tables import TableStore

FACT = ("subscription_id string, month_date date, canonical_company_id string, is_within_subscription_term boolean, "
        "recognised_revenue_nzd decimal(20,2)")
JAN, FEB = date(2024, 1, 1), date(2024, 2, 1)


def test_a_fact_of_repeated_ids_is_not_gathered_in_one_task(spark):
    customers = spark.range(300).select(F.concat(F.lit("s"), "id").alias("subscription_id"), F.lit("c").alias("canonical_company_id"))
    terms = customers.select("subscription_id", F.explode(F.array(F.lit(JAN), F.lit(FEB))).alias("month_date"))
    billed = spark.createDataFrame([("s1", JAN, Decimal(5)), ("s1", date(2024, 3, 1), Decimal(6)), (None, JAN, Decimal(7))],
                                   "subscription_id string, month_date date, revenue_nzd decimal(20,2)")
    fact = marts.subscription_month_fact(customers, terms, billed)
    rows = fact.withColumn("task", F.spark_partition_id()).collect()
    assert len(rows) == 602 and len({r.task for r in rows}) > 4
    assert {tuple(r)[1:5] for r in rows if r.subscription_id in (None, "s1")} == {
        (JAN, "c", True, Decimal(5)), (FEB, "c", True, Decimal(0)), (date(2024, 3, 1), "c", False, Decimal(6)),
        (JAN, None, False, Decimal(0))}


def test_subscriptions_and_customers_are_counted_without_doubling_the_fact(spark, capsys):
    # Subscription s belongs to two customers.
    fact = spark.createDataFrame([("s", JAN, "a", True, Decimal(1)), ("s", JAN, "b", True, Decimal(1)),
                                  ("t", JAN, "b", True, Decimal(2)), (None, JAN, None, True, Decimal(4)),
                                  ("u", JAN, "c", False, Decimal(8))], FACT)
    found = reports.active_subscriptions_by_month(fact)
    assert [tuple(r) for r in found.collect()] == [(JAN, 2, 2, Decimal(8))]
    found.explain()
    assert "Expand" not in capsys.readouterr().out


def test_invoices_that_differ_only_in_where_a_null_is_are_no_copies(spark):
    row = lambda account, invoice: (invoice, account, "s", JAN, Decimal(3), "PAID")
    invoices = spark.createDataFrame([row("x", None), row("x", None), row(None, "x")],
                                     "invoice_id string, account_id string, subscription_id string, invoice_date date, "
                                     "total_nzd decimal(10,2), status string")
    assert [tuple(r) for r in marts.monthly_billed_revenue(invoices).collect()] == [("s", JAN, Decimal(6))]


def test_stored_ids_take_little_more_than_half_their_length(spark, tmp_path):
    ids = spark.range(0, 20000, 1, 1).select(F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 16).alias("id"))
    TableStore(spark, str(tmp_path)).write("ids", ids)
    assert sum(f.stat().st_size for f in (tmp_path / "ids").rglob("*.parquet")) < 20000 * 16 * 0.7
