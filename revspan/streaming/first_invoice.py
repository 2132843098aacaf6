"""Terms that weren't billed in time, while subscriptions and invoices stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revspan.plans.staging import billable_rows, clean_invoices
from revspan.streaming.sources import raw_stream, run_to_end

DUE_DAYS = 45


class FirstInvoices:
    """The first billed day of each subscription, and the latest day of any invoice.

    Each batch adds the smallest dates of its own rows under its number, so a
    batch that runs again writes the same part; the smallest over all parts
    counts, in whatever order they came.
    """

    def __init__(self, store, name: str = "first_invoice_parts"):
        self.store, self.name = store, name

    def add(self, invoices: DataFrame, batch_id: int) -> None:
        billed = billable_rows(invoices).where("total_nzd > 0 AND subscription_id IS NOT NULL").groupBy("subscription_id").agg(
            F.min("invoice_date").alias("first_invoice_date"))
        # The row without a subscription holds the latest day of all.
        latest = invoices.agg(F.max("invoice_date").alias("first_invoice_date")).select(
            F.lit(None).cast("string").alias("subscription_id"), "first_invoice_date")
        part = f"b{batch_id:012d}"
        self.store.replace_partitions(self.name, billed.unionByName(latest).withColumn("part", F.lit(part)), [part],
                                      partition_by="part")

    def first(self) -> DataFrame:
        return self.store.read(self.name).where("subscription_id IS NOT NULL").groupBy("subscription_id").agg(
            F.min("first_invoice_date").alias("first_invoice_date"))

    def latest_day(self) -> DataFrame:
        return self.store.read(self.name).where("subscription_id IS NULL").agg(F.max("first_invoice_date").alias("day"))


def late_first_invoices(subscriptions: DataFrame, first: DataFrame, latest_day: DataFrame, due_days: int = DUE_DAYS) -> DataFrame:
    """Subscriptions whose first invoice is missing or late, as far as it is due by now."""
    due = F.date_add("start_date", due_days)
    return subscriptions.join(first, "subscription_id", "left").where(
        (due < latest_day.scalar()) & (F.col("first_invoice_date").isNull() | (F.col("first_invoice_date") > due))).select(
        "subscription_id", "account_id", "start_date", "cancelled_date", due.alias("due_date"), "first_invoice_date")


def stream_first_invoices(spark, source_dir: str, store, checkpoint: str, file_glob: str | None = None,
                          max_files_per_trigger: int | None = None) -> FirstInvoices:
    """Take in the invoices that have arrived since the last run."""
    found = FirstInvoices(store)
    rows = clean_invoices(raw_stream(spark, source_dir, "billing_invoices", file_glob, max_files_per_trigger))
    run_to_end(rows.writeStream.foreachBatch(found.add).option("checkpointLocation", checkpoint))
    return found
