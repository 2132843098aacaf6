"""Stored tables that are replaced as a whole or month by month.

A table lives under ``<root>/<name>``. Every write lands in a fresh build
folder, and only after the data is complete is a small commit record
appended to ``<root>/<name>/_commits`` naming the build (and, for a table
refreshed partition by partition, which build holds each partition). Readers
take the newest commit, so they always see one whole build and never a mix;
a rerun after a stop just commits a new build. Nothing is ever deleted:
retention of old builds is left to the operator of the shared folder.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections import defaultdict

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType([
    T.StructField("seq", T.StringType()),
    T.StructField("build", T.StringType()),
    T.StructField("schema", T.StringType()),
    T.StructField("partition_column", T.StringType()),
    T.StructField("layout", T.MapType(T.StringType(), T.StringType())),
])


def storage_root(spark: SparkSession) -> str:
    """The folder shared by the whole cluster where jobs keep tables and checkpoints.

    It is named by ``spark.checkpoint.dir``; without that setting it lies in
    the warehouse, which is shared too.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    root = root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_revspan"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def open_store(spark: SparkSession, name: str, tables_dir: str) -> "TableStore":
    """The lasting store ``name`` of the tables built from one input folder.

    Every run over the same folder gets the same store, so a new build
    replaces the one before and a stream goes on where it stopped.
    """
    source = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return TableStore(spark, f"{storage_root(spark)}/revspan/{name}-{source}")


class TableStore:
    """Named tables stored as Parquet builds with atomic replacement."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self, name: str) -> str:
        return f"{self.root}/{name}/_commits"

    def _new_build(self, name: str) -> tuple[str, str]:
        seq = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        return seq, f"{self.root}/{name}/builds/{seq}"

    @staticmethod
    def _writer(df: DataFrame, partition_by: str | None, dealt: bool = False):
        """Writer for a build; partitioned output is first rebalanced on the
        partition column so each partition is written by few tasks, while
        adaptive execution still splits an oversized partition. Dates are dealt
        by year: the rows of one id then stay side by side in the shuffle, which
        packs their ids into little more than the room of one. Ids are random
        digits, which zstd makes about half as long and the default codec doesn't.
        ``dealt`` rows already lie as they are to be written."""
        if dealt:
            rows = df
        elif partition_by and isinstance(df.schema[partition_by].dataType, T.DateType):
            rows = df.withColumn("_year", F.year(partition_by)).hint("rebalance", "_year").drop("_year")
        else:
            rows = df.hint("rebalance", partition_by) if partition_by else df
        writer = rows.write.mode("errorifexists").option("compression", "zstd")
        return writer.partitionBy(partition_by) if partition_by else writer

    def _commit(self, name: str, seq: str, build: str, schema: T.StructType,
                partition_column: str | None, layout: dict[str, str] | None) -> DataFrame:
        """Make a build visible; returns its rows."""
        # The record is built from literals, so no row is shipped from Python.
        if layout is None:
            layout_col = F.lit(None).cast("map<string,string>")
        else:
            pairs = [F.lit(x) for kv in sorted(layout.items()) for x in kv]
            layout_col = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,string>")
        record = self.spark.range(1).select(
            F.lit(seq).alias("seq"), F.lit(build).alias("build"), F.lit(schema.json()).alias("schema"),
            F.lit(partition_column).cast("string").alias("partition_column"), layout_col.alias("layout"),
        )
        record.write.mode("append").json(self._commits(name))
        return self._rows({"build": build, "schema": schema.json(), "partition_column": partition_column,
                           "layout": layout})

    def _find_latest(self, name: str):
        """The newest commit record, or None if the table was never stored.

        Only a missing folder counts as that. Any other failure is raised, as
        taking it for an empty table would make the next write drop all rows.
        """
        try:
            commits = self.spark.read.schema(_COMMIT_SCHEMA).json(self._commits(name))
            rows = commits.orderBy(F.col("seq").desc()).limit(1).collect()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return rows[0] if rows else None

    def _latest(self, name: str):
        found = self._find_latest(name)
        if found is None:
            raise KeyError(f"no stored table named {name!r} under {self.root}")
        return found

    def exists(self, name: str) -> bool:
        return self._find_latest(name) is not None

    def write(self, name: str, df: DataFrame, partition_by: str | None = None, dealt: bool = False) -> DataFrame:
        """Store ``df`` as the new build of ``name``; returns the stored rows.

        ``dealt`` says that few tasks hold rows of each partition, so that they needn't be shuffled again.
        """
        seq, build = self._new_build(name)
        self._writer(df, partition_by, dealt).parquet(build)
        return self._commit(name, seq, build, df.schema, partition_by, None)

    def read(self, name: str) -> DataFrame:
        """The rows of the newest committed build of ``name``."""
        return self._rows(self._latest(name))

    def _rows(self, rec) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(rec["schema"]))
        columns = schema.fieldNames()
        if rec["layout"] is None:
            return self.spark.read.schema(schema).parquet(rec["build"]).select(*columns)
        by_build: dict[str, list[str]] = defaultdict(list)
        for value, build in sorted(rec["layout"].items()):
            by_build[build].append(value)
        part = rec["partition_column"]
        frames = [
            self.spark.read.schema(schema).parquet(build)
            .where(F.col(part).cast("string").isin(values)).select(*columns)
            for build, values in sorted(by_build.items())
        ]
        out = self.spark.createDataFrame([], schema)
        for f in frames:
            out = out.unionByName(f)
        return out

    def partition_values(self, name: str) -> list[str]:
        """Partition values present in the newest build of a partitioned table."""
        rec = self._latest(name)
        if rec["layout"] is not None:
            return sorted(rec["layout"].keys())
        part = rec["partition_column"]
        rows = self.read(name).select(F.col(part).cast("string").alias("v")).distinct().collect()
        return sorted(r["v"] for r in rows if r["v"] is not None)

    def replace_partitions(self, name: str, df: DataFrame, values: list[str],
                           partition_by: str | None = None, drop: list[str] | None = None,
                           dealt: bool = False) -> DataFrame:
        """Rewrite only the listed partitions of ``name`` with the rows of ``df``.

        ``df`` must hold exactly the new rows of those partitions. Partitions
        not listed keep the files of the build that already holds them.
        Replaying the same rewrite gives the same table. A table that does not
        exist yet is created, partitioned by ``partition_by``. Partitions in
        ``drop`` leave the table (their rows are expected to be in ``df``).
        """
        if not self.exists(name):
            seq, build = self._new_build(name)
            self._writer(df, partition_by).parquet(build)
            return self._commit(name, seq, build, df.schema, partition_by, {v: build for v in values})
        rec = self._latest(name)
        part = rec["partition_column"]
        if not part:
            raise ValueError(f"{name!r} is not partitioned")
        if rec["layout"] is not None:
            layout = dict(rec["layout"])
        else:
            layout = {v: rec["build"] for v in self.partition_values(name)}
        seq, build = self._new_build(name)
        self._writer(df, part, dealt).parquet(build)
        for v in drop or []:
            layout.pop(v, None)
        for v in values:
            layout[v] = build
        schema = T.StructType.fromJson(json.loads(rec["schema"]))
        return self._commit(name, seq, build, schema, part, layout)
