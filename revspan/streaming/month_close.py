"""Invoice months closed at a fixed deadline while deliveries stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspan.functions import month_floor, parse_timestamp
from revspan.plans.staging import billable_rows, clean_invoices
from revspan.sources.raw import INVOICE_FEED, RAW_COLUMNS
from revspan.streaming.invoices import invoice_is_valid
from revspan.streaming.sources import raw_stream, run_to_end

# A month closes at the start of this day of the next month.
CLOSING_DAY = 11


def first_arrivals(deliveries: DataFrame) -> DataFrame:
    """Distinct invoice rows with the time each arrived first."""
    return deliveries.groupBy(*RAW_COLUMNS["billing_invoices"]).agg(F.min("arrived_at").alias("arrived_at"))


def late_rows(deliveries: DataFrame, closing_day: int = CLOSING_DAY) -> DataFrame:
    """First arrivals with their month and whether they came after its close."""
    close = F.date_add(F.add_months("month_date", 1), closing_day - 1).cast("timestamp_ntz")
    return first_arrivals(deliveries).withColumn("month_date", month_floor("invoice_date")).withColumn(
        "is_late", F.col("arrived_at") >= close)


def month_close(arrivals: DataFrame) -> DataFrame:
    """Revenue per month that was there at the close, and what came after it."""
    amount = lambda wanted: F.coalesce(F.sum(F.when(wanted, F.col("total_nzd"))), F.lit(0)).cast("decimal(38,2)")
    return arrivals.groupBy("month_date").agg(
        amount(~F.col("is_late")).alias("closed_revenue_nzd"), amount(F.col("is_late")).alias("late_revenue_nzd"),
        F.count_if("is_late").alias("late_rows"))


def stream_month_close(spark: SparkSession, source_dir: str, store, checkpoint: str, file_glob: str | None = None,
                       max_files_per_trigger: int | None = None, closing_day: int = CLOSING_DAY) -> DataFrame:
    """Land billable deliveries, then store the late rows and return the months.

    Landing is an append that survives stops without losing or repeating a
    row. A copy of an invoice may reach the stream before the delivery that
    came first, so the first arrival is settled over all landed rows.
    """
    feed = raw_stream(spark, source_dir, INVOICE_FEED, file_glob, max_files_per_trigger).where(invoice_is_valid())
    # Staging keeps the invoice columns; the arrival time is typed beside them.
    rows = billable_rows(clean_invoices(feed, parse_timestamp("arrived_at").alias("arrived_at"))).where(
        "invoice_date IS NOT NULL")
    landed = f"{store.root}/deliveries"
    run_to_end(rows.writeStream.format("parquet").option("path", landed).option("checkpointLocation", checkpoint))
    arrivals = store.write("arrivals", late_rows(spark.read.schema(rows.schema).parquet(landed), closing_day),
                           partition_by="is_late")
    store.write("late_invoices", arrivals.where("is_late").drop("is_late"))
    return month_close(arrivals)
