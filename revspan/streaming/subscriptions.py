"""Current-state subscription table kept up to date from delivered versions."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revspan.operators.dedup import latest_by_key
from revspan.plans.staging import clean_subscriptions
from revspan.streaming.sources import raw_stream, run_to_end


class SubscriptionState:
    """Stored table with the latest version of each subscription id.

    A merge only adds its batch as one more part; reading takes the latest
    ``updated_at`` over all parts, so replaying a batch, or merging batches
    out of order, gives the same rows. ``fold`` rewrites the parts as one.
    """

    def __init__(self, store, name: str = "subscription_parts"):
        self.store = store
        self.name = name

    def _add(self, versions: DataFrame, drop: list[str] | None = None) -> None:
        part = uuid.uuid4().hex
        latest = latest_by_key(versions, "subscription_id", "updated_at").withColumn("part", F.lit(part))
        self.store.replace_partitions(self.name, latest, [part], partition_by="part", drop=drop)

    def merge(self, batch: DataFrame) -> DataFrame:
        self._add(batch)
        return self.read()

    def restart(self, versions: DataFrame) -> DataFrame:
        """Hold the versions of a whole table and nothing of what was there before."""
        self._add(versions, drop=self.store.partition_values(self.name) if self.store.exists(self.name) else None)
        return self.read()

    def fold(self) -> None:
        """Keep only the latest versions, in a single part."""
        parts = self.store.partition_values(self.name)
        if len(parts) > 1:
            self._add(self.store.read(self.name).drop("part"), drop=parts)

    def read(self) -> DataFrame:
        return latest_by_key(self.store.read(self.name).drop("part"), "subscription_id", "updated_at")


def stream_subscription_upsert(spark, source_dir: str, store, checkpoint: str, file_glob: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert streamed subscription versions into the stored current-state table."""
    state = SubscriptionState(store)
    rows = clean_subscriptions(raw_stream(spark, source_dir, "billing_subscriptions", file_glob,
                                          max_files_per_trigger))
    run_to_end(rows.writeStream.foreachBatch(lambda df, _id: state.merge(df))
               .option("checkpointLocation", checkpoint))
    state.fold()
    return state.read()
