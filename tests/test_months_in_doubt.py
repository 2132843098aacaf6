from datetime import date

from revspan.plans import refresh
from revspan.sources.tables import storage_root

JAN, FEB, MAR = (date(2024, m, 1) for m in (1, 2, 3))


class Stored(dict):
    read = dict.__getitem__
    exists = dict.__contains__


def test_former_rows_are_searched_only_in_months_not_yet_in_doubt(spark):
    term = "subscription_id string, canonical_company_id string, start_date date, end_date date"
    old, new = (spark.createDataFrame([("s", "c", m, m)], term) for m in (JAN, FEB))
    months = spark.createDataFrame([(m,) for m in (JAN, FEB, MAR)], "month_date date")
    # Reading an id of February, which the new term puts in doubt, fails.
    fact = months.selectExpr("if(month(month_date) = 2, string(1 div (month(month_date) - 2)), 's') AS subscription_id", "month_date")
    store = Stored({refresh.FACT: fact, "month_dim": months, refresh.INVOICE_MONTHS: months, "subscription_dim": old})
    storage_root(spark)  # names the folder for checkpoints
    assert refresh._months_in_doubt(store, new, months, months) == ["2024-01-01", "2024-02-01", "2024-03-01"]
