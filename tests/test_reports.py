"""Reports whose exact rows are open under ties, checked on what is fixed."""

from collections import Counter

from revspan import jobs
from revspan.plans import staging
from revspan.sources.raw import read_raw_tables


def test_term_successions_multiset(spark, data_root):
    d = str(data_root / "odd")
    got = Counter((r.account_id, r.start_date, r.end_date, r.next_start_date, r.is_last)
                  for r in jobs.term_successions(spark, d).collect())
    by_account = {}
    for r in jobs.subscription_dim(spark, d).collect():
        by_account.setdefault(r.account_id, []).append((r.start_date, r.end_date))
    expected = Counter()
    key = lambda t: tuple((v is not None, v) for v in t)  # NULL dates first
    for acct, terms in by_account.items():
        terms.sort(key=key)
        for i, (s, e) in enumerate(terms):
            nxt = terms[i + 1][0] if i + 1 < len(terms) else None
            expected[(acct, s, e, nxt, i + 1 == len(terms))] += 1
    assert got == expected


def test_table_preview_takes_the_smallest_ids(spark, data_root):
    d = str(data_root / "odd")
    got = jobs.table_preview(spark, d).collect()
    ids = sorted((r.invoice_id for r in staging.clean_invoices(read_raw_tables(spark, d).invoices).collect()),
                 key=lambda v: (v is None, (v or "").encode()))
    assert len(got) == 10
    assert sorted(r.invoice_id.encode() for r in got) == sorted(i.encode() for i in ids[:10])


def test_next_start_splits_a_large_group_consistently(spark):
    import random
    from datetime import date, timedelta

    from revspan.operators.ordered import with_next_start

    # made-up terms: one account holding most rows, ties, NULL bounds and a NULL account
    rng = random.Random(9)
    rows = []
    for i in range(600):
        acct = "hot" if i % 3 else rng.choice(["a", "b", None])
        s = date(2019, 1, 1) + timedelta(days=rng.randrange(0, 2000))
        e = s + timedelta(days=rng.choice([0, 30, 365]))
        if i % 97 == 0:
            s = None
        rows.append((acct, s, e))
    rows += [("hot", date(2020, 5, 5), date(2021, 5, 5))] * 3
    df = spark.createDataFrame(rows, "account_id string, start_date date, end_date date")
    got = Counter((r.account_id, r.start_date, r.end_date, r._next_lo, r._has_next)
                  for r in with_next_start(df, "account_id", "start_date", "end_date").collect())
    expected = Counter()
    key = lambda t: tuple((v is not None, v) for v in t)
    groups = {}
    for a, s, e in rows:
        groups.setdefault(a, []).append((s, e))
    for a, terms in groups.items():
        terms.sort(key=key)
        for i, (s, e) in enumerate(terms):
            nxt = terms[i + 1][0] if i + 1 < len(terms) else None
            expected[(a, s, e, nxt, i + 1 < len(terms))] += 1
    assert got == expected


def test_one_account_and_month_is_cut_into_many_pieces(spark):
    from pyspark.sql import functions as F

    from revspan.operators.ordered import in_pieces, with_next_start

    # made-up terms: all of one account, most of them alike in both dates, many of them copies
    df = spark.range(40_000).select(
        F.lit("hot").alias("account"), F.lit("2024-05-05").cast("date").alias("start"),
        F.when(F.col("id") % 50 == 0, "2025-05-05").otherwise("2025-01-01").cast("date").alias("end"),
        F.least("id", F.lit(20_000)).alias("term"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in in_pieces(df, "account", ["start", "end"]).groupBy("_piece").count().collect()]
        found = with_next_start(df, "account", "start", "end").agg(
            F.count("*"), F.count_if(~F.col("_has_next")), F.count_if(F.col("_next_lo") == F.col("start"))).first()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(sizes) >= 6 and max(sizes) < 2 * sum(sizes) / len(sizes)
    assert tuple(found) == (40_000, 1, 39_999)
