"""Order-free comparison of query results from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

RAW_TABLES = ["crm_companies", "billing_accounts", "billing_subscriptions", "billing_invoices",
              "billing_invoice_feed"]


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, Decimal):
        return Decimal(v).quantize(Decimal("0.01")) if v == v.quantize(Decimal("0.01")) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (int, str, bool, dt.date)):
        return v
    return v


def rows_of(values, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in values)


def assert_same_rows(spark_rows, duck_rows, digits: int = 9) -> None:
    a = rows_of([tuple(r) for r in spark_rows], digits)
    b = rows_of(duck_rows, digits)
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        raise AssertionError(
            f"{sum(a.values())} Spark rows vs {sum(b.values())} DuckDB rows; "
            f"only in Spark: {only_a}; only in DuckDB: {only_b}")
