"""Invoice streams: validated landing, de-duplication and monthly revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspan.functions import month_floor, strip_spaces
from revspan.plans.marts import REVENUE_TYPE
from revspan.plans.staging import clean_invoices
from revspan.plans.validation import row_is_valid
from revspan.sources.raw import raw_schema
from revspan.streaming.sources import raw_stream, run_to_end


def invoice_is_valid():
    """A raw invoice lands when every typed value parses and it has an invoice id."""
    iid = strip_spaces("invoice_id")
    return row_is_valid("billing_invoices") & iid.isNotNull() & (iid != F.lit(""))


def stream_invoice_landing(spark: SparkSession, source_dir: str, landed_dir: str, quarantine_dir: str,
                           checkpoint: str, file_glob: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Land valid invoices typed as in staging; quarantine the rest as raw text.

    Two queries read the same source, each with its own checkpoint and file
    sink, so every input row lands in exactly one table, once, across stops
    and restarts.
    """
    src = raw_stream(spark, source_dir, "billing_invoices", file_glob, max_files_per_trigger)
    good = clean_invoices(src.where(invoice_is_valid()))
    bad = src.where(~invoice_is_valid())
    run_to_end(good.writeStream.format("parquet").option("path", landed_dir)
               .option("checkpointLocation", f"{checkpoint}/landed"))
    run_to_end(bad.writeStream.format("parquet").option("path", quarantine_dir)
               .option("checkpointLocation", f"{checkpoint}/quarantine"))
    return spark.read.schema(good.schema).parquet(landed_dir)


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    return spark.read.schema(raw_schema("billing_invoices")).parquet(quarantine_dir)


def stream_invoice_dedup(spark: SparkSession, source_dir: str, output_dir: str, checkpoint: str,
                         file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Emit each distinct staged invoice row once, at its first arrival.

    Seen rows are kept in the checkpointed state store, partitioned by row
    hash across executors; a copy arriving any time later is dropped.
    """
    rows = clean_invoices(raw_stream(spark, source_dir, "billing_invoices", file_glob, max_files_per_trigger))
    run_to_end(rows.dropDuplicates().writeStream.format("parquet").option("path", output_dir)
               .option("checkpointLocation", checkpoint))
    return spark.read.schema(rows.schema).parquet(output_dir)


class MonthlyRevenueLog:
    """Per-batch partial sums of billable revenue by subscription and month.

    Each micro-batch stores only the partial sums of its own new distinct
    rows, as one partition keyed by batch id: a replayed batch rewrites its
    own partition with the same rows. The running total is the sum over all
    partials, so a late invoice simply adds to its own month. Once more than
    ``compact_after`` partitions exist, all batches before the current one
    (which Spark never replays) are folded into a single partition.
    """

    def __init__(self, store, name: str = "monthly_revenue_partials", compact_after: int = 32):
        self.store = store
        self.name = name
        self.compact_after = compact_after

    @staticmethod
    def _batch_part(batch_id: int) -> str:
        return f"b{int(batch_id):012d}"

    def add(self, batch_rows: DataFrame, batch_id: int) -> None:
        st = F.col("status")
        billable = st.isNotNull() & (st != F.lit("VOIDED"))
        part = self._batch_part(batch_id)
        partial = (
            batch_rows.groupBy("subscription_id", month_floor("invoice_date").alias("month_date"))
            .agg(
                F.sum(F.when(billable, F.col("total_nzd"))).cast(REVENUE_TYPE).alias("revenue_nzd"),
                F.count(F.when(billable, F.lit(1))).alias("billable_rows"),
                F.max("invoice_date").alias("latest_invoice_date"),
            )
            .withColumn("part", F.lit(part))
        )
        self.store.replace_partitions(self.name, partial, [part], partition_by="part")
        parts = self.store.partition_values(self.name)
        if len(parts) > self.compact_after:
            self._compact([p for p in parts if p != part], batch_id)

    def _compact(self, older: list[str], batch_id: int) -> None:
        folded = self._totals(self.store.read(self.name).where(F.col("part").isin(older))).withColumn(
            "part", F.lit(f"upto{int(batch_id) - 1:012d}"))
        self.store.replace_partitions(self.name, folded, [f"upto{int(batch_id) - 1:012d}"], drop=older)

    @staticmethod
    def _totals(partials: DataFrame) -> DataFrame:
        return partials.groupBy("subscription_id", "month_date").agg(
            F.sum("revenue_nzd").cast(REVENUE_TYPE).alias("revenue_nzd"),
            F.sum("billable_rows").alias("billable_rows"),
            F.max("latest_invoice_date").alias("latest_invoice_date"),
        )

    def billed(self) -> DataFrame:
        """Billable revenue per subscription and month over everything arrived."""
        t = self._totals(self.store.read(self.name))
        return t.where(F.col("billable_rows") > 0).select("subscription_id", "month_date", "revenue_nzd")

    def anchor(self) -> DataFrame:
        """Month of the latest invoice of any status arrived so far."""
        return self.store.read(self.name).agg(month_floor(F.max("latest_invoice_date")).alias("anchor_month"))


def stream_monthly_revenue(spark: SparkSession, source_dir: str, store, checkpoint: str,
                           file_glob: str | None = None, max_files_per_trigger: int | None = None,
                           on_batch=None, compact_after: int = 32) -> DataFrame:
    """Maintain billable revenue per subscription and month as invoices arrive.

    Copies of earlier rows are dropped by streaming de-duplication; each
    batch then adds its partial sums to the log, and ``on_batch(log)`` (if
    given) runs after every batch, e.g. to republish a report.
    """
    log = MonthlyRevenueLog(store, compact_after=compact_after)
    rows = clean_invoices(raw_stream(spark, source_dir, "billing_invoices", file_glob, max_files_per_trigger))

    def apply(df: DataFrame, batch_id: int) -> None:
        log.add(df, batch_id)
        if on_batch is not None:
            on_batch(log)

    run_to_end(rows.dropDuplicates().writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))
    return log.billed()
