"""Raw values that staging would reject, listed so a load can quarantine them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revspan.functions import is_valid_amount, is_valid_date, is_valid_timestamp, strip_spaces
from revspan.sources.raw import RAW_COLUMNS

# Typed raw columns and the parser each must satisfy.
TYPED_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "crm_companies": [("created_at", "date")],
    "billing_accounts": [("created_at", "date")],
    "billing_subscriptions": [
        ("start_date", "date"), ("end_date", "date"), ("cancelled_date", "date"),
        ("creation_time", "timestamp"), ("updated_at", "timestamp"),
    ],
    "billing_invoices": [("invoice_date", "date"), ("total", "amount"), ("total_nzd", "amount")],
}

_VALIDATORS = {"date": is_valid_date, "timestamp": is_valid_timestamp, "amount": is_valid_amount}


def value_is_valid(column: str, kind: str) -> Column:
    return _VALIDATORS[kind](column)


def row_is_valid(table: str) -> Column:
    """True when every typed column of the raw row would parse."""
    ok = F.lit(True)
    for column, kind in TYPED_COLUMNS[table]:
        ok = ok & value_is_valid(column, kind)
    return ok


def invalid_raw_values(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per raw value that would fail its cast, repeats kept.

    Columns: table_name, column_name, row_id (the stripped first column of the
    row) and raw_value (the stored text). Each table is scanned once.
    """
    frames = []
    for table, df in tables.items():
        first = RAW_COLUMNS[table][0]
        checks = [
            F.struct(F.lit(col).alias("column_name"), F.col(col).alias("raw_value"),
                     (~value_is_valid(col, kind)).alias("_bad"))
            for col, kind in TYPED_COLUMNS[table]
        ]
        bad = (
            df.select(strip_spaces(first).alias("row_id"), F.explode(F.array(*checks)).alias("_c"))
            .where(F.col("_c._bad"))
            .select(F.lit(table).alias("table_name"), F.col("_c.column_name").alias("column_name"),
                    "row_id", F.col("_c.raw_value").alias("raw_value"))
        )
        frames.append(bad)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
