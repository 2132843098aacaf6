"""Stored marts brought up to date without a rebuild.

Renewals, corrected terms, merged companies, new accounts and new invoices each
touch a few months of the fact. The months that may differ are found by
comparing the dimensions with the stored ones and the invoices, month by month,
with checksums left by the last refresh. Only these months are computed again,
and of them only those whose rows did change are written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revspan.functions import month_floor
from revspan.plans import marts as m
from revspan.sources.raw import RawTables

FACT = "subscription_month_fact"
INVOICE_MONTHS = "invoice_month_checksums"
# What the fact takes from a subscription.
TERM = ("subscription_id", "canonical_company_id", "start_date", "end_date")


def checksum(columns: list[str]) -> list[Column]:
    """Aggregates that agree for two sets of rows only if they hold the same rows equally often, in any order."""
    # Hashes pass over NULLs, so their places are hashed as well.
    values = [F.col(c) for c in columns] + [F.isnull(c) for c in columns]
    return [F.count("*").alias("rows"),
            *(F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)")).alias(f"sum_{seed}") for seed in (1, 2))]


def write_if_changed(store, name: str, rows: DataFrame) -> DataFrame:
    """Store ``rows`` unless the table ``name`` already consists of them."""
    rows = rows.checkpoint()
    if store.exists(name):
        stored = store.read(name)
        if stored.columns == rows.columns and stored.agg(*checksum(rows.columns)).first() == rows.agg(
                *checksum(rows.columns)).first():
            return stored
    return store.write(name, rows)


def _changed(old: DataFrame, new: DataFrame, by: list[str]) -> DataFrame:
    """The values of ``by`` whose rows differ between two tables with the same columns."""
    both = old.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
    sums = both.groupBy(*by, "_new").agg(F.struct(*checksum(old.columns)).alias("_sum"))
    return sums.groupBy(*by).agg(F.count("*").alias("_sides"), F.min("_sum").alias("_a"), F.max("_sum").alias("_b")).where(
        "_sides = 1 OR _a <> _b").select(*by)


def _listed(rows: DataFrame) -> set[str]:
    """The months of ``rows``, no more than the calendar has."""
    found = rows.select(F.col("month_date").cast("string").alias("month")).distinct().collect()
    return {r.month for r in found if r.month}


def _months_in_doubt(store, sdim: DataFrame, calendar: DataFrame, invoice_months: DataFrame) -> list[str]:
    """Months of the fact that may differ from the stored ones."""
    fact, old_calendar = store.read(FACT), store.read("month_dim").select("month_date")
    found = [_changed(old_calendar, calendar.select("month_date"), ["month_date"])]
    if store.exists(INVOICE_MONTHS):
        found.append(_changed(store.read(INVOICE_MONTHS), invoice_months, ["month_date"]))
    else:
        found += [invoice_months.select("month_date"), fact.select("month_date")]
    terms = _changed(store.read("subscription_dim").select(*TERM), sdim.select(*TERM), ["subscription_id"]).checkpoint()
    found.append(m.term_month_expansion(sdim.join(terms, "subscription_id", "left_semi"), calendar).select("month_date"))
    months = _listed(reduce(DataFrame.unionByName, found))
    # Former rows of these subscriptions matter only in months that aren't in doubt already.
    rest = fact.where(~F.col("month_date").cast("string").isin(sorted(months)))
    return sorted(months | _listed(rest.join(terms, "subscription_id", "left_semi")))


def refresh_marts(raw: RawTables, store) -> DataFrame:
    """Bring the marts that ``store_marts`` left in ``store`` up to the raw tables; returns the fact.

    Afterwards each stored table equals a new build. Months of the fact and
    dimensions that stay the same are not written, so a second refresh from the
    same tables writes nothing. The fact is stored before what it is compared
    by: a refresh that was stopped finds the same months in doubt again.
    """
    b = m.build_marts(raw)
    sdim = b.subscription_dim.checkpoint()
    calendar = b.month_dim.checkpoint()
    dated = b.invoices.withColumn("month_date", month_floor("invoice_date"))
    invoice_months = dated.groupBy("month_date").agg(*checksum(b.invoices.columns)).checkpoint()

    months = _months_in_doubt(store, sdim, calendar, invoice_months)
    if months:
        in_doubt = F.col("month_date").cast("string").isin(months)
        terms = m.term_month_expansion(sdim, calendar.where(in_doubt))
        billed = m.billed_parts(dated.where(in_doubt).drop("month_date"))
        rows = m.subscription_month_fact(sdim, terms, billed, dealt=True).checkpoint()
        stored = store.read(FACT)
        changed = [str(r.month_date) for r in _changed(stored.where(in_doubt), rows, ["month_date"]).collect()]
        if changed:
            left = {str(r.month_date) for r in rows.select("month_date").distinct().collect()}
            store.replace_partitions(FACT, rows.where(F.col("month_date").cast("string").isin(changed)),
                                     [month for month in changed if month in left],
                                     drop=[month for month in changed if month not in left])
    write_if_changed(store, "customer_dim", b.customer_dim)
    write_if_changed(store, "subscription_dim", sdim)
    write_if_changed(store, "month_dim", calendar)
    write_if_changed(store, INVOICE_MONTHS, invoice_months)
    return store.read(FACT)
