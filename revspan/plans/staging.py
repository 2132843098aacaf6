"""Staging: one cleaned, typed row per raw row.

Ids and names are stripped of surrounding Unicode spaces; segment, country,
currency, state and status keep their stored text exactly. Dates,
timestamps and amounts are parsed strictly, so a bad value fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revspan.functions import (
    blank_to_null, parse_amount, parse_date, parse_timestamp, strip_spaces,
)


def clean_companies(raw: DataFrame) -> DataFrame:
    return raw.select(
        strip_spaces("company_id").alias("company_id"),
        strip_spaces("company_name").alias("company_name"),
        F.col("size_grouped"),
        F.col("industry"),
        F.col("country"),
        blank_to_null("merged_object_ids").alias("merged_object_ids"),
        parse_date("created_at").alias("created_at"),
    )


def clean_accounts(raw: DataFrame) -> DataFrame:
    return raw.select(
        strip_spaces("account_id").alias("account_id"),
        strip_spaces("company_name").alias("company_name"),
        strip_spaces("crmid").alias("crm_id"),
        F.col("currency"),
        parse_date("created_at").alias("created_at"),
    )


def clean_subscriptions(raw: DataFrame) -> DataFrame:
    return raw.select(
        strip_spaces("subscription_id").alias("subscription_id"),
        strip_spaces("account_id").alias("account_id"),
        strip_spaces("renewed_from_subscription_id").alias("renewed_from_subscription_id"),
        F.col("subscription_state"),
        parse_date("start_date").alias("start_date"),
        parse_date("end_date").alias("end_date"),
        parse_date("cancelled_date").alias("cancelled_date"),
        parse_timestamp("creation_time").alias("created_at"),
        parse_timestamp("updated_at").alias("updated_at"),
    )


def clean_invoices(raw: DataFrame, *more: Column) -> DataFrame:
    """Staged invoices, with any further columns behind their own."""
    return raw.select(
        strip_spaces("invoice_id").alias("invoice_id"),
        strip_spaces("account_id").alias("account_id"),
        strip_spaces("subscription_id").alias("subscription_id"),
        parse_date("invoice_date").alias("invoice_date"),
        parse_amount("total").alias("total"),
        parse_amount("total_nzd").alias("total_nzd"),
        F.col("currency"),
        F.col("status"),
        *more,
    )


def billable_rows(invoices: DataFrame) -> DataFrame:
    """Staged invoice rows whose status is set and is not exactly VOIDED, re-delivered copies included."""
    st = F.col("status")
    return invoices.where(st.isNotNull() & (st != F.lit("VOIDED")))


def billable_invoices(invoices: DataFrame) -> DataFrame:
    """Distinct billable rows."""
    return billable_rows(invoices).distinct()
