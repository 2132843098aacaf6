"""Raw CRM and billing extracts: layouts, Parquet and CSV readers, landing.

Every raw column is nullable text; typing happens in staging so that a bad
value can be reported instead of silently becoming NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column layout of each raw extract, in file order.
RAW_COLUMNS: dict[str, list[str]] = {
    "crm_companies": [
        "company_id", "company_name", "size_grouped", "industry", "country",
        "merged_object_ids", "created_at",
    ],
    "billing_accounts": ["account_id", "company_name", "crmid", "currency", "created_at"],
    "billing_subscriptions": [
        "subscription_id", "account_id", "subscription_state", "start_date", "end_date",
        "cancelled_date", "renewed_from_subscription_id", "creation_time", "updated_at",
    ],
    "billing_invoices": [
        "invoice_id", "account_id", "subscription_id", "invoice_date", "total", "total_nzd",
        "currency", "status",
    ],
}


# Invoices as they are delivered: each with the id and the time of its delivery.
INVOICE_FEED = "billing_invoice_feed"
FEED_COLUMNS = ["delivery_id", "arrived_at", *RAW_COLUMNS["billing_invoices"]]


def raw_columns(table: str) -> list[str]:
    return FEED_COLUMNS if table == INVOICE_FEED else RAW_COLUMNS[table]


def raw_schema(table: str) -> T.StructType:
    """All-text, all-nullable schema of one raw extract."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in raw_columns(table)])


@dataclass(frozen=True)
class RawTables:
    """The four raw extracts as DataFrames."""

    companies: DataFrame
    accounts: DataFrame
    subscriptions: DataFrame
    invoices: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "crm_companies": self.companies,
            "billing_accounts": self.accounts,
            "billing_subscriptions": self.subscriptions,
            "billing_invoices": self.invoices,
        }

    def with_invoices(self, invoices: DataFrame) -> "RawTables":
        return RawTables(self.companies, self.accounts, self.subscriptions, invoices)


def _as_text(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[F.col(c).cast("string").alias(c) for c in raw_columns(table)])


def read_raw_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Read one raw extract stored as ``<tables_dir>/<table>.parquet``."""
    return _as_text(spark.read.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet"), table)


def read_raw_tables(spark: SparkSession, tables_dir: str) -> RawTables:
    """Read the four raw extracts from one folder of Parquet files."""
    return RawTables(
        companies=read_raw_table(spark, tables_dir, "crm_companies"),
        accounts=read_raw_table(spark, tables_dir, "billing_accounts"),
        subscriptions=read_raw_table(spark, tables_dir, "billing_subscriptions"),
        invoices=read_raw_table(spark, tables_dir, "billing_invoices"),
    )


def read_landed_tables(store) -> RawTables:
    """The four raw tables as ``land_raw_extracts`` left them in ``store``."""
    return RawTables(*[store.read(table) for table in RAW_COLUMNS])


# CSV options that keep every value exactly as written: no whitespace
# trimming in either direction, empty field means NULL, header names checked
# against the expected layout, and a malformed line fails the read.
_CSV_READ = {
    "header": "true",
    "inferSchema": "false",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "quote": '"',
    "escape": '"',
}
_CSV_WRITE = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
}


def read_raw_csv(spark: SparkSession, path: str, table: str, multiline: bool = False) -> DataFrame:
    """Read a headed CSV extract with every column as nullable text.

    Values keep their surrounding spaces and tabs; an empty field, quoted or
    not, reads as NULL. ``multiline`` is needed only when quoted values span
    lines, and makes each file a single task.
    """
    df = (
        spark.read.options(**_CSV_READ)
        .option("multiLine", "true" if multiline else "false")
        .schema(raw_schema(table))
        .csv(path)
    )
    return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in RAW_COLUMNS[table]])


# Most rows in one compressed file of a CSV extract.
COMPRESSED_FILE_ROWS = 500_000


def write_raw_csv(df: DataFrame, path: str, single_file: bool = False, compression: str = "none") -> None:
    """Write raw text rows as a headed CSV extract that reads back unchanged.

    Files compressed with ``gzip`` take less than half the room, but one task reads each as a whole.
    So a task that writes more than ``COMPRESSED_FILE_ROWS`` rows starts further files, unless
    ``single_file`` asks for one.
    """
    writer = (df.coalesce(1) if single_file else df).write.options(**_CSV_WRITE)
    if compression != "none" and not single_file:
        writer = writer.option("maxRecordsPerFile", COMPRESSED_FILE_ROWS)
    writer.mode("errorifexists").csv(path, compression=compression)


def load_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each landed table, every repeated or all-NULL row counted."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def land_raw_extracts(spark: SparkSession, extracts: dict[str, str], store, multiline: bool = False) -> DataFrame:
    """Land headed CSV extracts as all-text raw tables and audit the load.

    Each extract replaces the previous content of its table in ``store`` as a
    whole; a rerun, or a run after a stop part-way, leaves the same tables.
    Returns one row per landed table with the rows read back from it.
    """
    landed = {}
    for table, path in extracts.items():
        store.write(table, read_raw_csv(spark, path, table, multiline=multiline))
        landed[table] = store.read(table)
    return load_audit(landed)
