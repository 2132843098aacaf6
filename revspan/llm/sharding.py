"""Sharding through fixed virtual slots.

Records hash into a few thousand slots that never change. A small table maps
each slot to a shard; rebalancing edits that table, moving only the slots an
overfull shard must give up, and stores the result as a new version. Shards
end up nearly equal in bytes.
"""

from __future__ import annotations

import heapq
import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revspan.sources.tables import storage_root

SLOTS = 4096
# Rows of a slot are numbered in this many independent parts, so that a slot
# holding a very common record is not numbered by one task.
PARTS = 8


def record_size(text: Column) -> Column:
    """Bytes a record takes: its UTF-8 text and eight bytes for the id."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def rebalance(slot_bytes: list[int], shard_of: list[int], shards: int) -> list[int]:
    """Edit a slot map so that shards hold nearly equal bytes.

    Every shard keeps its slots, largest first, as long as they fit under the
    mean; what does not fit moves, largest first, to the emptiest shard.
    """
    target = sum(slot_bytes) / shards
    load, moved, out = [0] * shards, [], list(shard_of)
    for slot in sorted(range(len(slot_bytes)), key=lambda s: (-slot_bytes[s], s)):
        shard = shard_of[slot]
        if shard < shards and (load[shard] == 0 or load[shard] + slot_bytes[slot] <= target):
            load[shard] += slot_bytes[slot]
        else:
            moved.append(slot)
    heap = [(size, shard) for shard, size in enumerate(load)]
    heapq.heapify(heap)
    for slot in moved:
        size, out[slot] = heap[0]
        heapq.heapreplace(heap, (size + slot_bytes[slot], out[slot]))
    return out


class SlotMap:
    """Versions of the slot-to-shard table, stored as Parquet under ``path``."""

    def __init__(self, spark: SparkSession, path: str, slots: int = SLOTS):
        self.spark, self.path, self.slots = spark, path, slots

    def save(self, version: int, shard_of: list[int]) -> None:
        (self.spark.range(1)
         .select(F.posexplode(F.from_json(F.lit(json.dumps(shard_of)), "array<int>")).alias("slot", "shard"))
         .coalesce(1).write.mode("errorifexists").parquet(f"{self.path}/version={version}"))

    def read(self, version: int) -> DataFrame:
        return self.spark.read.schema("slot int, shard int").parquet(f"{self.path}/version={version}")


def assign_shards(docs: DataFrame, slot_map: SlotMap, shards: int, version: int = 0,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per record: ``key``, size, text_crc32, shard, place and virtual_slot.

    ``version`` is the stored map to start from; if it is 0 a first map deals
    the slots out in turn. The edited map is stored as the next version.
    ``place`` numbers the records of a shard from 0 without gaps. Null texts
    have no bytes and checksum 0; null or repeated keys are spread by their
    text. An empty table gives no rows, and other columns are ignored.
    """
    crc = F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary"))
    rows = docs.select(F.col(key), record_size(F.col(text)).alias("size"), crc.alias("text_crc32"))
    rows = rows.withColumns({
        "virtual_slot": F.pmod(F.xxhash64(key, "text_crc32"), F.lit(slot_map.slots)).cast("int"),
        "part": F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(PARTS)).cast("int"),
    }).checkpoint()
    counts = rows.groupBy("virtual_slot", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    counts = counts.checkpoint()
    sizes = [0] * slot_map.slots
    # At most one row per slot reaches the driver.
    for r in counts.groupBy("virtual_slot").agg(F.sum("bytes").alias("bytes")).collect():
        sizes[r["virtual_slot"]] = r["bytes"]
    if version == 0:
        slot_map.save(version := 1, [s % shards for s in range(slot_map.slots)])
    shard_of = [r["shard"] for r in slot_map.read(version).orderBy("slot").collect()]
    slot_map.save(version + 1, rebalance(sizes, shard_of, shards))
    before = Window.partitionBy("shard").orderBy("virtual_slot", "part").rowsBetween(Window.unboundedPreceding, -1)
    placed = counts.join(F.broadcast(slot_map.read(version + 1)), F.col("virtual_slot") == F.col("slot")).select(
        "virtual_slot", "part", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    order = Window.partitionBy("virtual_slot", "part").orderBy(key, "text_crc32")
    # Bounded by slots times parts, whatever the number of records.
    return rows.withColumn("nth", F.row_number().over(order)).join(
        F.broadcast(placed), ["virtual_slot", "part"],
    ).select(key, "size", "text_crc32", "shard", (F.col("offset") + F.col("nth") - 1).alias("place"), "virtual_slot")


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Put all documents into shards of nearly equal bytes."""
    slot_map = SlotMap(spark, f"{storage_root(spark)}/slot-map-{uuid.uuid4().hex}")
    placed = assign_shards(spark.read.parquet(f"{tables_dir}/documents.parquet"), slot_map, shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )
