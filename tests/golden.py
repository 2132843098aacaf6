"""A small hand-checked case: five companies, six accounts, seven terms, eleven invoices.

All rows are made up for the tests.
"""

from __future__ import annotations

import csv
import io

from revspan.sources.raw import RAW_COLUMNS, RawTables

COMPANIES = """company_id,company_name,size_grouped,industry,country,merged_object_ids,created_at
c1,Alpha,SMB,Retail,NZ,o1; o2,2022-12-01
c2,Beta,SMB,Media,AU,,2022-12-01
c3,Gamma,Enterprise,Media,NZ,,2022-12-01
c4,Delta,Startup,Retail,GB, ,2022-12-01
c5,Epsilon,SMB,Retail,NZ,,2023-12-01
"""

ACCOUNTS = """account_id,company_name,crmid,currency,created_at
a1,Alpha Ltd,o2,NZD,2022-12-15
a2,Beta, c2 ,AUD,2022-12-15
a3,Gamma,c3,NZD,2022-12-15
a4,Orphan One,x1,NZD,2022-12-15
a5,Orphan Two,x2,NZD,2022-12-15
a6,Epsilon,c5,NZD,2023-12-15
"""

SUBSCRIPTIONS = """subscription_id,account_id,subscription_state,start_date,end_date,cancelled_date,renewed_from_subscription_id,creation_time,updated_at
s1,a1,EXPIRED,2023-01-15,2024-01-14,,,2023-01-01 09:00:00,2024-01-15 09:00:00
s2,a1,ACTIVE,2024-01-15,2024-06-14,,s1,2024-01-01 09:00:00,2024-01-15 09:00:00
s3,a2,EXPIRED,2023-02-01,2024-01-31,,,2023-01-01 09:00:00,2024-02-01 09:00:00
s4,a3,CANCELED,2023-01-01,2023-12-31,2023-03-10,,2023-01-01 09:00:00,2023-03-10 09:00:00
s5,a4,ACTIVE,2023-01-01,2024-03-31,,,2023-01-01 09:00:00,2023-01-01 09:00:00
s6,a5,ACTIVE,2023-01-01,2024-03-31,,,2023-01-01 09:00:00,2023-01-01 09:00:00
s7,a6,ACTIVE,2024-01-01,2024-03-31,,,2024-01-01 09:00:00,2024-01-01 09:00:00
"""

INVOICES = """invoice_id,account_id,subscription_id,invoice_date,total,total_nzd,currency,status
i1,a1,s1,2023-01-15,100.00,100.00,NZD,PAID
i2,a1,s1,2024-01-05,30.00,30.00,NZD,PAID
i3,a1,s2,2024-01-15,120.00,120.00,NZD,POSTED
i4,a2,s3,2023-01-20,180.00,200.00,AUD,PAID
i5,a2,s3,2024-01-20,45.00,50.00,AUD,PAID
i6,a3,s4,2023-02-01,500.00,500.00,NZD,PAID
i7,a4,s5,2023-01-01,40.00,40.00,NZD,PAID
i8,a4,s5,2024-01-01,80.00,80.00,NZD,PAID
i9,a5,s6,2023-01-01,80.00,80.00,NZD,PAID
i10,a6,s7,2024-01-01,999.00,999.00,NZD,PAID
i11,a1,s2,2024-02-15,120.00,120.00,NZD,VOIDED
"""

TEXT = {
    "crm_companies": COMPANIES,
    "billing_accounts": ACCOUNTS,
    "billing_subscriptions": SUBSCRIPTIONS,
    "billing_invoices": INVOICES,
}


def rows_of(text: str) -> list[dict]:
    """CSV rows as dicts; an empty field is NULL, anything else (spaces too) is kept."""
    return [{k: (v if v != "" else None) for k, v in r.items()} for r in csv.DictReader(io.StringIO(text))]


def frame(spark, table: str, rows: list[dict]):
    from revspan.sources.raw import raw_schema

    cols = RAW_COLUMNS[table]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], raw_schema(table))


def golden(spark, edit=None) -> RawTables:
    """The golden tables; ``edit(table_rows)`` may change the row dicts first."""
    t = {name: rows_of(text) for name, text in TEXT.items()}
    if edit is not None:
        edit(t)
    return RawTables(*(frame(spark, name, t[name]) for name in TEXT))


def row(t: dict, table: str, key: str, value: str) -> dict:
    first = RAW_COLUMNS[table][0]
    return next(r for r in t[table] if r[first] == value) if key == first else None
