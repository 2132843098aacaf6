"""Why delivered invoice rows can't be landed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revspan.functions import is_valid_amount, is_valid_date, strip_spaces
from revspan.functions.parse import AMOUNT_PATTERN, DATE_PATTERN

MISSING, MALFORMED, OUT_OF_RANGE = "missing", "malformed", "out_of_range"


def _typed_fault(column: str, pattern: str, valid: Column) -> Column:
    return F.when(~valid, F.when(strip_spaces(column).rlike(pattern), OUT_OF_RANGE).otherwise(MALFORMED))


def invoice_faults() -> Column:
    """The faulty columns of a raw invoice row, each with the reason; empty if the row can land."""
    reasons = {
        "invoice_id": F.when(F.coalesce(strip_spaces("invoice_id"), F.lit("")) == "", MISSING),
        "invoice_date": _typed_fault("invoice_date", DATE_PATTERN, is_valid_date("invoice_date")),
        "total": _typed_fault("total", AMOUNT_PATTERN, is_valid_amount("total")),
        "total_nzd": _typed_fault("total_nzd", AMOUNT_PATTERN, is_valid_amount("total_nzd")),
    }
    found = F.array(*[F.struct(F.lit(c).alias("column_name"), r.alias("reason")) for c, r in reasons.items()])
    return F.filter(found, lambda f: f["reason"].isNotNull())


def quarantine_report(feed: DataFrame, store) -> DataFrame:
    """Store the faulty rows of a feed as they came, and count them per column and reason."""
    rejected = store.write("quarantine", feed.where(F.size(invoice_faults()) > 0))
    return rejected.select(F.inline(invoice_faults())).groupBy("column_name", "reason").agg(
        F.count("*").alias("rejected_rows"))
