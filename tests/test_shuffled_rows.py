"""Rows of the monthly fact are shuffled no more often than needed."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from revspan.operators.dedup import latest_by_key
from revspan.plans import marts
from revspan.sources.tables import TableStore

REVENUE = "subscription_id string, month_date date, revenue_nzd decimal(20,2)"
MONTHS = [date(2023 + m // 12, m % 12 + 1, 1) for m in range(36)]


def exchanges(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_months_of_a_term_are_not_shuffled(spark):
    terms = spark.createDataFrame([("s", "c", date(2024, 1, 5), date(2024, 2, 3))],
                                  "subscription_id string, canonical_company_id string, start_date date, end_date date")
    calendar = spark.createDataFrame([(m,) for m in MONTHS], "month_date date")
    billed = spark.createDataFrame([("s", MONTHS[13], Decimal(3)), ("s", MONTHS[14], Decimal(4)), (None, MONTHS[0], Decimal(5))],
                                   REVENUE)
    months = marts.term_month_expansion(terms, calendar)
    fact = marts.subscription_month_fact(terms, months, billed, dealt=True)
    # One exchange for the terms, one for the revenue and at most one for the customers.
    assert exchanges(months) == 1 and exchanges(fact) <= 3
    found = {(r.subscription_id, r.month_date): tuple(r)[2:] for r in fact.collect()}
    assert found == {("s", MONTHS[12]): ("c", True, Decimal(0)), ("s", MONTHS[13]): ("c", True, Decimal(3)),
                     ("s", MONTHS[14]): ("c", False, Decimal(4)), (None, MONTHS[0]): (None, False, Decimal(0))}


def test_a_table_by_month_is_dealt_by_year(spark, tmp_path):
    rows = spark.range(50).select(F.col("id"), F.explode(F.array(*map(F.lit, MONTHS))).alias("month_date"))
    plan = TableStore._writer(rows, "month_date")._df._jdf.queryExecution().optimizedPlan().toString()
    assert "RebalancePartitions [_year" in plan
    stored = TableStore(spark, str(tmp_path)).write("t", rows, partition_by="month_date")
    assert stored.columns == ["id", "month_date"]
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, rows.collect()))
    assert len(list((tmp_path / "t").rglob("month_date=*"))) == len(MONTHS)


def test_latest_versions_are_joined_on_their_key_without_another_shuffle(spark):
    versions = spark.createDataFrame([("s", 1, "old"), ("s", 2, "new"), ("t", 1, "only"), (None, 3, "none")],
                                     "id string, version int, state string")
    others = spark.createDataFrame([("s",), ("u",)], "other string")
    latest = latest_by_key(versions, "id", "version")
    joined = latest.join(others.hint("merge"), F.col("id") == F.col("other"), "left")
    assert exchanges(joined) == 2
    assert set(map(tuple, joined.collect())) == {("s", 2, "new", "s"), ("t", 1, "only", None)}
