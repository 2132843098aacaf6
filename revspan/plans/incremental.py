"""A stored monthly fact refreshed month by month from new invoice batches.

The fact only ever changes in the months a batch bills and in months the
calendar gains, so a refresh rewrites exactly those month partitions of the
stored fact (and of the landed invoices) and leaves every other month's
files untouched. The dimensions come from the whole CRM and subscription
tables and do not change between refreshes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revspan.functions import month_floor
from revspan.plans import marts as m
from revspan.plans import staging
from revspan.sources.raw import RawTables

FACT = "subscription_month_fact"
LANDED = "landed_invoices"


def _landed(invoices: DataFrame) -> DataFrame:
    """Distinct invoices dealt by month, and within a month by a hash of the row: one
    shuffle brings copies together and lays the table out by month."""
    tasks = int(invoices.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.pmod(F.xxhash64("invoice_id", "subscription_id"), F.lit(max(1, tasks // 8)))
    return invoices.withColumn("_part", part).repartition(tasks, "month_date", "_part").distinct().drop("_part")


class StoredFact:
    """The monthly subscription fact kept in a table store, laid out by month.

    Each refresh adds one build folder holding the months it rewrote. A month
    lives in one build, so the fact never reads from more builds than months.
    """

    def __init__(self, store):
        self.store = store

    def build(self, raw: RawTables) -> DataFrame:
        """Store the fact from the raw tables as they are now."""
        b = m.build_marts(raw)
        st = self.store
        subs = st.write("clean_subscriptions", b.subscriptions)
        inv = st.write(LANDED, _landed(b.invoices.withColumn("month_date", month_floor("invoice_date"))),
                       partition_by="month_date", dealt=True)
        sdim = st.write("subscription_dim", b.subscription_dim)
        bounds = st.write("activity_bounds", m.activity_bounds(subs, inv))
        cal = st.write("month_dim", m.month_dim_from_bounds(bounds))
        billed = m.revenue_by_month(staging.billable_rows(inv.drop("month_date")))
        fact = m.subscription_month_fact(sdim, m.term_month_expansion(sdim, cal), billed, dealt=True)
        return st.write(FACT, fact, partition_by="month_date")

    def refresh(self, raw_invoices: DataFrame) -> DataFrame:
        """Apply a batch of raw invoice rows, rewriting only the months it affects.

        Landed invoices are kept as distinct rows and bounds only widen, so
        repeating or resuming a refresh with the same batch leaves the same
        fact; it equals a full rebuild over every invoice delivered so far.
        """
        st = self.store
        batch = staging.clean_invoices(raw_invoices).withColumn("month_date", month_floor("invoice_date"))
        batch = st.write("invoice_batch", batch)
        touched = [r["v"] for r in batch.select(F.col("month_date").cast("string").alias("v"))
                   .where(F.col("v").isNotNull()).distinct().collect()]
        old_cal = st.read("month_dim")
        batch_bounds = batch.agg(month_floor(F.min("invoice_date")).alias("min_month"),
                                 month_floor(F.max("invoice_date")).alias("max_month"))
        bounds = m.widen_bounds(st.read("activity_bounds"), batch_bounds)
        cal = m.month_dim_from_bounds(bounds)
        gained = [r["v"] for r in cal.join(old_cal, "month_date", "left_anti")
                  .select(F.col("month_date").cast("string").alias("v")).collect()]
        landed = _landed(st.read(LANDED).where(F.col("month_date").cast("string").isin(touched)).unionByName(batch))
        st.replace_partitions(LANDED, landed, touched, dealt=True)
        months = sorted(set(touched) | set(gained))
        in_months = F.col("month_date").cast("string").isin(months)
        inv = st.read(LANDED).where(in_months).drop("month_date")
        sdim = st.read("subscription_dim")
        terms = m.term_month_expansion(sdim, cal.where(in_months))
        rows = m.subscription_month_fact(sdim, terms, m.revenue_by_month(staging.billable_rows(inv)), dealt=True)
        fact = st.replace_partitions(FACT, rows, months)
        # Stored last: until the fact has the new months, a rerun must still see them as gained.
        st.write("month_dim", cal)
        st.write("activity_bounds", bounds)
        return fact
