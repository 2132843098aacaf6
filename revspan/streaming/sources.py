"""File-stream sources of raw extracts."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspan.sources.raw import raw_schema

# Keeps the rows seen so far on disk instead of in executor memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_source(spark: SparkSession, tables_dir: str, table: str) -> tuple[str, str | None]:
    """Folder and file name filter to stream ``<table>.parquet``, be it one file or a folder of part files."""
    path = f"{tables_dir.rstrip('/')}/{table}.parquet"
    files = spark.read.schema(raw_schema(table)).parquet(path).inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith(f"/{table}.parquet")
    return (tables_dir, f"{table}.parquet") if single else (path, None)


def raw_stream(spark: SparkSession, source_dir: str, table: str, file_glob: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the raw Parquet files of ``table`` arriving in ``source_dir``.

    Files are taken oldest first, including files in sub-folders (one per
    delivery); ``file_glob`` picks the table's files when the folder holds
    other tables too.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    reader = spark.readStream.schema(raw_schema(table)).option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def input_replaced(spark: SparkSession, checkpoint: str, source_dir: str, file_glob: str | None = None) -> bool:
    """Whether a file that the streams under ``checkpoint`` have read was replaced or removed since.

    Spark's file source never reads a path again, whatever it holds by then.
    The log in each checkpoint names the files read and their modification
    times, which are compared with those in the folder now.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    there = reader.load(source_dir).select("path", F.unix_millis("modificationTime").alias("timestamp"))
    for log in (f"{checkpoint}/sources/0", f"{checkpoint}/*/sources/0"):
        try:
            lines = spark.read.text(log)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            continue
        entry = F.from_json("value", "path string, timestamp long")
        # The log has paths as URIs: file:///a%20b for file:/a b.
        path = F.url_decode(F.replace(F.regexp_replace("e.path", "^([^:/]+):///", "$1:/"), F.lit("+"), F.lit("%2B")))
        read = lines.where(F.col("value").startswith("{")).select(entry.alias("e")).select(
            path.alias("path"), "e.timestamp")
        if not read.join(there, ["path", "timestamp"], "left_anti").isEmpty():
            return True
    return False


def run_to_end(writer) -> None:
    """Process everything available now, then stop (a restartable catch-up run)."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
