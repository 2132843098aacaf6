"""Landed invoices are laid out by month and lose their copies in the same shuffle."""

from datetime import date

from revspan.plans import incremental


def test_landed_invoices_lose_their_copies_in_one_shuffle(spark):
    jan = date(2024, 1, 1)
    rows = spark.createDataFrame([("i", "s", jan, 1), ("i", "s", jan, 1), ("i", "s", jan, 2),
                                  (None, None, None, None), (None, None, None, None)],
                                 "invoice_id string, subscription_id string, month_date date, total int")
    landed = incremental._landed(rows)
    assert landed._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(map(str, landed.collect())) == sorted(map(str, rows.distinct().collect()))
