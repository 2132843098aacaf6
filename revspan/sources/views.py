"""SQL views over staged data and a repeatable table preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspan.functions.parse import AMOUNT_PATTERN, AMOUNT_TYPE, DATE_FORMAT, DATE_PATTERN, TIMESTAMP_PATTERN
from revspan.functions.text import UNICODE_SPACES


def publish_views(spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
    """Register each frame as a temporary view and count it through SQL.

    Views are not stored: every SQL query over them re-reads their inputs.
    """
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return _count_views(spark, list(frames))


def _count_views(spark: SparkSession, names: list[str]) -> DataFrame:
    return spark.sql(" UNION ALL ".join(
        f"SELECT '{name}' AS view_name, count(*) AS row_count FROM `{name}`" for name in names))


# SQL functions that type raw text as staging does: NULL stays NULL, and a
# value that can't be typed fails the query.
_STRIPPED = f"btrim(raw, '{UNICODE_SPACES}')"
_DAY = f"try_to_date(substr({_STRIPPED}, 1, 10), '{DATE_FORMAT}')"
_TYPED = {
    "staged_date": ("DATE", DATE_PATTERN, _DAY),
    "staged_time": ("TIMESTAMP_NTZ", TIMESTAMP_PATTERN,
                    f"CASE WHEN {_DAY} IS NOT NULL THEN CAST({_STRIPPED} AS TIMESTAMP_NTZ) END"),
    "staged_amount": (AMOUNT_TYPE, AMOUNT_PATTERN, f"try_cast({_STRIPPED} AS {AMOUNT_TYPE})"),
}

# Each view: its raw table and its columns.
STAGING_VIEWS = {
    "companies": ("crm_companies", """
        staged_text(company_id) AS company_id, staged_text(company_name) AS company_name, size_grouped, industry,
        country, nullif(staged_text(merged_object_ids), '') AS merged_object_ids, staged_date(created_at) AS created_at"""),
    "accounts": ("billing_accounts", """
        staged_text(account_id) AS account_id, staged_text(company_name) AS company_name,
        staged_text(crmid) AS crm_id, currency, staged_date(created_at) AS created_at"""),
    "subscriptions": ("billing_subscriptions", """
        staged_text(subscription_id) AS subscription_id, staged_text(account_id) AS account_id,
        staged_text(renewed_from_subscription_id) AS renewed_from_subscription_id, subscription_state,
        staged_date(start_date) AS start_date, staged_date(end_date) AS end_date,
        staged_date(cancelled_date) AS cancelled_date, staged_time(creation_time) AS created_at,
        staged_time(updated_at) AS updated_at"""),
    "invoices": ("billing_invoices", """
        staged_text(invoice_id) AS invoice_id, staged_text(account_id) AS account_id,
        staged_text(subscription_id) AS subscription_id, staged_date(invoice_date) AS invoice_date,
        staged_amount(total) AS total, staged_amount(total_nzd) AS total_nzd, currency, status"""),
}


def publish_staging_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expose the four staged tables as views companies, accounts, subscriptions, invoices.

    The views are SQL text over the folder, so every query lists the raw
    files anew and sees what was added since.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION staged_text(raw STRING) RETURNS STRING RETURN {_STRIPPED}")
    for name, (kind, pattern, typed) in _TYPED.items():
        spark.sql(f"""
            CREATE OR REPLACE TEMPORARY FUNCTION {name}(raw STRING) RETURNS {kind} RETURN
            CASE WHEN raw IS NOT NULL THEN coalesce(
                CASE WHEN {_STRIPPED} RLIKE r'{pattern}' THEN {typed} END,
                raise_error(concat('invalid value: ', raw))) END""")
    for view, (table, columns) in STAGING_VIEWS.items():
        path = f"{tables_dir.rstrip('/')}/{table}.parquet".replace("`", "``")
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS SELECT {columns} FROM parquet.`{path}`")
    return _count_views(spark, list(STAGING_VIEWS))


def table_preview(df: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The ``n`` rows with the smallest ``key`` in byte order, NULL keys last."""
    return df.orderBy(F.col(key).asc_nulls_last()).limit(n)
