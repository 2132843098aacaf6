"""Deferred revenue worked out by hand, and name matches against a comparison of all pairs."""

import random
import re
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from revspan.plans import invoicing, name_matches

INVOICE = "invoice_id string, subscription_id string, invoice_date date, total_nzd decimal(10,2), status string"


def deferred(spark, invoices, terms):
    rows = [(f"i{n}", sub, date.fromisoformat(day), Decimal(total), "PAID") for n, (sub, day, total) in enumerate(invoices)]
    subscriptions = spark.createDataFrame(
        [(sub, date.fromisoformat(end)) for sub, end in terms], "subscription_id string, end_date date")
    found = invoicing.deferred_revenue_by_month(spark.createDataFrame(rows, INVOICE), subscriptions)
    return [(str(r.month_date)[:7], *(str(v) for v in r[1:])) for r in found.orderBy("month_date").collect()]


def test_an_only_period_lasts_until_the_term_ends(spark):
    got = deferred(spark, [("s", "2024-01-31", "30.00"), ("s", "2024-02-29", "-0.01"), ("gone", "2023-11-30", "5.00"),
                           (None, "2023-11-30", "1.00")], [("s", "2024-02-29")])
    assert got == [("2023-11", "6.00", "6.00", "0.00"), ("2023-12", "0.00", "0.00", "0.00"),
                   ("2024-01", "30.00", "1.00", "29.00"), ("2024-02", "-0.01", "28.99", "0.00")]


def test_the_last_period_is_as_long_as_the_one_before(spark):
    # The credit note comes before any period, so it counts at once.
    got = deferred(spark, [("s", "2024-03-01", "31.00"), ("s", "2024-04-01", "31.00"), ("s", "2024-02-10", "-7.00"),
                           ("s", "2024-04-30", "-0.03")], [("s", "2030-01-01")])
    assert got == [("2024-02", "-7.00", "-7.00", "0.00"), ("2024-03", "31.00", "31.00", "0.00"),
                   ("2024-04", "30.97", "29.98", "0.99"), ("2024-05", "0.00", "0.99", "0.00")]


def test_no_invoices(spark):
    assert deferred(spark, [], [("s", "2030-01-01")]) == []


def parts(name):
    words = " ".join(re.findall(r"[^\W_]+", (name or "").lower()))
    return {f" {words} "[i:i + 3] for i in range(len(words))} if words else set()


def test_name_matches_equal_a_comparison_of_all_pairs(spark):
    # made-up names of few syllables, so that many are alike
    rng = random.Random(4)
    syllables = ["ka", "ri", "tong", "a", "mo", "Ärz", "東京", "7"]

    def name():
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(1, 3))]
        return rng.choice([" ", "-", " & ", "..."]).join(words) + rng.choice(["", " Ltd", " LTD.", " Group"])

    companies = [(f"c{rng.randrange(350)}", name()) for _ in range(400)] + [("c_null", None), ("c_blank", " - ")]
    companies += [(f"same{i}", "Tongariro Ltd") for i in range(20)]
    # Half of the accounts have a company's name with a letter missing.
    accounts = [(f"a{rng.randrange(90)}", name()) for _ in range(60)] + [
        (f"a{rng.randrange(90)}", company[1][1:]) for company in companies[:60]] + [
        ("a_same", "TONGARIRO, ltd"), ("a_null", None), ("a_blank", "?")]
    owned = {c for c, _ in companies if letter_sum(c) % 2}
    owners = [(c, False) for c in owned] + [("same1", True)]
    got = name_matches.unresolved_account_matches(
        spark.createDataFrame(accounts, "account_id string, company_name string"),
        spark.createDataFrame(companies, "company_id string, company_name string"),
        spark.createDataFrame(owners, "canonical_company_id string, is_unmapped boolean")).collect()

    best = {}
    for account, account_name in accounts:
        for company, company_name in companies:
            a, c = parts(account_name), parts(company_name)
            if a and c and 10 * len(a & c) >= 7 * len(a | c):
                row = (-len(a & c) / len(a | c), account_name, company_name)
                best.setdefault(account, {})
                best[account][company] = min(best[account].get(company, row), row)
    expected = set()
    for account, found in best.items():
        ranked = sorted(found, key=lambda c: (found[c][0], c in owned, c))[:3]
        expected |= {(account, n, c, *found[c][1:], -found[c][0], c in owned) for n, c in enumerate(ranked, 1)}
    assert len(expected) > 60
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def letter_sum(text):
    """A number that stays the same between runs."""
    return sum(text.encode())


def test_names_of_any_length_match_as_in_a_comparison_of_all_pairs(spark):
    # made-up names of 1 to 100 letters, each with some that differ from it by a few letters
    rng = random.Random(5)
    names = set("ab")
    for length in [2, 3, 5, 12, 25, 27, 30, 38, 39, 40, 41, 45, 60, 100]:
        name = "".join(rng.choices("abcdefghij", k=length))
        names |= {name, name[: length * 3 // 4], name[: length - 1], name[1:] + "k", name + "kl"}
    rows = spark.createDataFrame([(f" {name} ",) for name in sorted(names)], "name string")
    got = [(r.name.strip(), r.other.strip()) for r in name_matches.similar_names(rows, rows).collect()]
    expected = {(a, b) for a in names for b in names if 10 * len(parts(a) & parts(b)) >= 7 * len(parts(a) | parts(b))}
    assert set(got) == expected and len(got) == len(expected) > len(names)


def test_names_are_joined_by_two_sequences_in_common(spark):
    # made-up names that share their beginning or their end, and little else
    names = [" aqz bcdefghi ", " aqz jklmnopr ", " stuvwxy bcz "]
    rows = spark.createDataFrame([(name,) for name in names], "name string")
    counts = rows.sparkSession.createDataFrame([], "bucket long, n long")
    keys = [{(r.first_part, r.second) for r in name_matches._keyed(rows.where(F.col("name") == name), counts).select(
        F.col("first").alias("first_part"), "second").collect()} for name in names]
    assert all(second >= 0 for found in keys for _, second in found)
    assert not keys[0] & keys[2] and not keys[1] & keys[2]
