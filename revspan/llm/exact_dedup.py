"""Exact de-duplication against a persistent digest index.

The index is a Parquet table of text digests, bucketed and sorted by digest.
A new batch is reduced to one row per digest, the digests already known are
removed by a sort-merge anti-join, and the rest is appended, so each batch
costs work in proportion to itself plus one pass over the index, which isn't
shuffled.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revspan.sources.tables import storage_root

SPACE_RUN = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with each run of white space as one space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_RUN, " "), 256))


class DigestIndex:
    """Digests seen so far and the document kept for each, stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT, batch STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def append_new(self, groups: DataFrame, batch: str) -> None:
        """Append the groups whose digest the index lacks; ``groups`` has one row per digest."""
        new = groups.join(self.read().hint("merge"), "digest", "left_anti")
        (new.select("digest", "keep_id", F.lit(batch).alias("batch")).repartition(self.buckets, "digest")
         .write.insertInto(self.table))


def find_copies(docs: DataFrame, index: DigestIndex, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, keep_id, group_size, kept and text_sha256.

    Of equal texts in a batch the row with the smallest key stays, unless an
    earlier batch already holds the text: then its document is the one kept
    and every copy in this batch goes. Rows without a key stay only if no copy
    has one; of fully repeated rows one stays. ``group_size`` counts the batch.
    An empty table gives no rows, and other columns are ignored.
    """
    rows = docs.select(
        F.col(key).cast("long").alias("id"), text_digest(F.col(text)).alias("digest"),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint()
    groups = rows.groupBy("digest").agg(
        F.min(F.struct(F.isnull("id").alias("no_id"), "id", "row")).alias("first"), F.count("*").alias("group_size"),
    ).select("digest", "group_size", F.col("first.id").alias("keep_id"), F.col("first.row").alias("first_row"))
    groups = groups.checkpoint()
    batch = uuid.uuid4().hex
    index.append_new(groups, batch)
    known = groups.drop("keep_id").join(index.read(), "digest")
    return rows.join(known, "digest").select(
        F.col("id").alias(key), "keep_id", "group_size",
        ((F.col("batch") == batch) & (F.col("row") == F.col("first_row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, index: DigestIndex, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    def mark(sha256: Column) -> Column:
        return F.concat_ws(":", F.col(key).cast("long"), sha256).alias("mark")

    kept = find_copies(docs, index, key, text).where("kept").select(mark(F.col("text_sha256")))
    # As one column, the rows can't clash with the names used here.
    rows = docs.select(F.struct("*").alias("row"), mark(F.lower(F.hex(text_digest(F.col(text))))))
    # Both steps need the rows by the same single key, so the texts are shuffled once.
    return rows.join(kept, "mark", "left_semi").dropDuplicates(["mark"]).select("row.*")


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index in a folder of its own under the shared storage root."""
    return DigestIndex(spark, f"{storage_root(spark)}/digest-index-{uuid.uuid4().hex}")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat the text of another, and which one of each group stays."""
    return find_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"), new_index(spark))
