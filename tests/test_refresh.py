"""Stored marts after changes of every kind, against a new build."""

import uuid

import pytest

from revspan.plans.marts import MART_TABLES, build_marts, store_marts
from revspan.plans.refresh import refresh_marts
from revspan.sources.tables import TableStore, storage_root
from tests.compare import assert_same_rows
from tests.golden import golden


def new_store(spark):
    return TableStore(spark, f"{storage_root(spark)}/revspan-tests/refresh-{uuid.uuid4().hex[:8]}")


def find(tables, table, key, value):
    return next(r for r in tables[table] if r[key] == value)


def renewal(t):
    t["billing_subscriptions"].append(
        {**find(t, "billing_subscriptions", "subscription_id", "s3"), "subscription_id": "s8", "start_date": "2024-02-01",
         "end_date": "2024-04-30", "renewed_from_subscription_id": "s3"})


def corrected_term(t):
    find(t, "billing_subscriptions", "subscription_id", "s5")["start_date"] = "2023-03-01"


def merged_company(t):
    find(t, "crm_companies", "company_id", "c2")["merged_object_ids"] = "x1;"


def new_account(t):
    t["billing_accounts"].append({**find(t, "billing_accounts", "account_id", "a2"), "account_id": "a7"})


def late_invoice(t):
    t["billing_invoices"].append({**find(t, "billing_invoices", "invoice_id", "i6"), "invoice_id": "i12"})


def withdrawn_invoice(t):
    t["billing_invoices"].remove(find(t, "billing_invoices", "invoice_id", "i10"))


def later_calendar(t):
    find(t, "billing_subscriptions", "subscription_id", "s7")["end_date"] = "2024-09-30"


def everything(t):
    for change in (renewal, corrected_term, merged_company, new_account, late_invoice, withdrawn_invoice, later_calendar):
        change(t)


def months(fact):
    out = {}
    for row in fact.collect():
        out.setdefault(str(row.month_date), []).append(tuple(row))
    return {month: sorted(rows, key=str) for month, rows in out.items()}


def written(store):
    return {name: store._latest(name)["seq"] for name in MART_TABLES}


@pytest.mark.parametrize("change, backwards", [(renewal, False), (everything, False), (everything, True)])
def test_refresh_equals_a_new_build(spark, change, backwards):
    old, new = (golden(spark, change), golden(spark)) if backwards else (golden(spark), golden(spark, change))
    store = new_store(spark)
    store_marts(build_marts(old), store, stage=False)
    refresh_marts(old, store)  # leaves the checksums of the invoices
    before, rows_before = store._latest("subscription_month_fact"), months(store.read("subscription_month_fact"))
    refresh_marts(new, store)
    built = build_marts(new)
    for name, rows in zip(MART_TABLES, (built.customer_dim, built.subscription_dim, built.month_dim, built.fact)):
        assert_same_rows(store.read(name).collect(), [tuple(r) for r in rows.collect()])
    after, rows_after = store._latest("subscription_month_fact")["layout"] or {}, months(store.read("subscription_month_fact"))
    home = before["layout"] or dict.fromkeys(rows_before, before["build"])
    for month, rows in rows_after.items():
        if after:
            assert (after[month] == home.get(month)) == (rows == rows_before.get(month)), month
    state = written(store)
    refresh_marts(new, store)
    assert written(store) == state


def test_stopped_refresh_is_taken_up(spark, monkeypatch):
    store, new = new_store(spark), golden(spark, everything)
    store_marts(build_marts(golden(spark)), store, stage=False)
    for stopped_at in ("subscription_month_fact", "subscription_dim"):
        commit = TableStore._commit

        def stop(self, name, *more):
            if name == stopped_at:
                raise InterruptedError(name)
            return commit(self, name, *more)

        with monkeypatch.context() as patched:
            patched.setattr(TableStore, "_commit", stop)
            with pytest.raises(InterruptedError):
                refresh_marts(new, store)
    fact = refresh_marts(new, store)
    assert months(fact) == months(build_marts(new).fact)
