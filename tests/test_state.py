"""Stored tables, upserts, CSV round trips and streaming restarts."""

import shutil
import tempfile
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from revspan import jobs
from revspan.operators.dedup import latest_by_key
from revspan.plans import staging
from revspan.sources.raw import RAW_COLUMNS, raw_schema, read_raw_csv, read_raw_tables, write_raw_csv
from revspan.sources.tables import TableStore, storage_root
from tests.compare import assert_same_rows


def fresh(spark, label):
    return f"{storage_root(spark)}/revspan-tests/{label}-{uuid.uuid4().hex[:8]}"


def test_store_replaces_whole_builds(spark):
    store = TableStore(spark, fresh(spark, "store"))
    store.write("t", spark.range(5))
    assert store.read("t").count() == 5
    store.write("t", spark.range(3))
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2]
    # a second reader of the same folder sees the committed build
    assert TableStore(spark, store.root).read("t").count() == 3


def test_store_replaces_single_partitions(spark):
    store = TableStore(spark, fresh(spark, "parts"))
    df = spark.range(12).select((F.col("id") % 3).cast("string").alias("p"), F.col("id"))
    store.write("t", df, partition_by="p")
    new = spark.createDataFrame([("1", 100)], "p string, id long")
    store.replace_partitions("t", new, ["1"])
    store.replace_partitions("t", new, ["1"])
    got = sorted((r.p, r.id) for r in store.read("t").collect())
    assert got == sorted([(str(i % 3), i) for i in range(12) if i % 3 != 1] + [("1", 100)])


def test_upsert_in_batches_any_order(spark, data_root):
    from revspan.streaming.subscriptions import SubscriptionState

    subs = staging.clean_subscriptions(read_raw_tables(spark, str(data_root / "odd")).subscriptions)
    expected = latest_by_key(subs, "subscription_id", "updated_at").collect()
    parts = subs.randomSplit([1.0, 1.0, 1.0], seed=11)
    state = SubscriptionState(TableStore(spark, fresh(spark, "upsert")))
    for p in [parts[2], parts[0], parts[1], parts[0]]:       # out of order, one batch replayed
        state.merge(p)
    assert_same_rows(state.read().collect(), [tuple(r) for r in expected])
    state.fold()
    assert len(state.store.partition_values(state.name)) == 1
    assert_same_rows(state.read().collect(), [tuple(r) for r in expected])


def test_csv_round_trip_keeps_values_exactly(spark):
    # made-up values exercising padding, tabs, quotes, commas and empty fields
    rows = [(" in_1 ", " ba_1", "sb_1\t", "2024-01-01", "1.5", "-2", 'a "q", b', None),
            ("in_2", None, "  ", "2024-02-30", "x", "", "　NZD", "PAID")]
    df = spark.createDataFrame(rows, raw_schema("billing_invoices"))
    path = fresh(spark, "csv")
    write_raw_csv(df, path)
    back = read_raw_csv(spark, path, "billing_invoices").collect()
    expected = [tuple(None if v == "" else v for v in r) for r in rows]
    assert_same_rows(back, expected)


def split_files(spark, tables_dir, table, n):
    """Write the table as n files in table order into a new folder (made-up delivery)."""
    folder = fresh(spark, f"src-{table}")
    df = spark.read.parquet(f"{tables_dir}/{table}.parquet").select(*RAW_COLUMNS[table])
    pos = df.withColumn("_pos", F.monotonically_increasing_id())
    bounds = [r[0] for r in pos.selectExpr(f"percentile_approx(_pos, array({','.join(str((i + 1) / n) for i in range(n - 1))}))").collect()][0]
    cuts = [-1] + list(bounds) + [None]
    paths = []
    for i in range(n):
        part = pos.where(F.col("_pos") > cuts[i])
        if cuts[i + 1] is not None:
            part = part.where(F.col("_pos") <= cuts[i + 1])
        p = f"{folder}/part{i}"
        part.drop("_pos").coalesce(1).write.parquet(p)
        paths.append(p)
    return folder, paths


@pytest.mark.parametrize("job", ["monthly_revenue", "dedup", "landing", "upsert"])
def test_stream_resumes_after_stop(spark, data_root, job):
    from revspan.streaming import invoices as si
    from revspan.streaming.subscriptions import stream_subscription_upsert

    d = str(data_root / "odd")
    table = "billing_subscriptions" if job == "upsert" else "billing_invoices"
    _, paths = split_files(spark, d, table, 3)
    root = fresh(spark, f"stream-{job}")
    src, ck, store = f"{root}/source", f"{root}/ck", TableStore(spark, f"{root}/store")
    results = []
    for upto in (1, 3, 3):          # a first run, a resumed run with more files, a rerun with nothing new
        for i in range(upto):
            target = f"{src}/batch{i}"
            try:
                spark.read.parquet(target)
            except Exception:
                spark.read.parquet(paths[i]).coalesce(1).write.parquet(target)
        if job == "monthly_revenue":
            out = si.stream_monthly_revenue(spark, src, store, ck, max_files_per_trigger=1)
        elif job == "dedup":
            out = si.stream_invoice_dedup(spark, src, f"{root}/out", ck, max_files_per_trigger=1)
        elif job == "landing":
            out = si.stream_invoice_landing(spark, src, f"{root}/landed", f"{root}/quarantine", ck,
                                            max_files_per_trigger=1)
        else:
            out = stream_subscription_upsert(spark, src, store, ck, max_files_per_trigger=1)
        results.append(out.collect())
    batch = {"monthly_revenue": jobs.monthly_billed_revenue, "dedup": jobs.invoice_dedup,
             "landing": jobs.clean_invoices, "upsert": jobs.subscription_upsert}[job](spark, d)
    assert_same_rows(results[1], [tuple(r) for r in batch.collect()])
    assert_same_rows(results[2], [tuple(r) for r in results[1]])


def test_landing_quarantines_invalid_rows(spark):
    from revspan.streaming import invoices as si

    # made-up rows: one valid, one with an impossible date, one without an id
    rows = [("in_1", "ba_1", "sb_1", "2024-01-01", "1.00", "1.00", "NZD", "PAID"),
            ("in_2", "ba_1", "sb_1", "2024-02-30", "1.00", "1.00", "NZD", "PAID"),
            ("  ", "ba_1", "sb_1", "2024-01-02", "1.00", "1.00", "NZD", "PAID")]
    root = fresh(spark, "quarantine")
    spark.createDataFrame(rows, raw_schema("billing_invoices")).coalesce(1).write.parquet(f"{root}/src/b0")
    landed = si.stream_invoice_landing(spark, f"{root}/src", f"{root}/landed", f"{root}/q", f"{root}/ck")
    assert [r.invoice_id for r in landed.collect()] == ["in_1"]
    q = sorted((r.invoice_id, r.invoice_date) for r in si.read_quarantine(spark, f"{root}/q").collect())
    assert q == [("  ", "2024-01-02"), ("in_2", "2024-02-30")]


def test_grr_refresh_equals_batch_report(spark, data_root):
    d = str(data_root / "odd")
    assert_same_rows(jobs.streaming_grr_refresh(spark, d).collect(),
                     [tuple(r) for r in jobs.grr_by_segment(spark, d).collect()])


def test_revenue_log_compaction_keeps_totals(spark, data_root):
    from revspan.streaming import invoices as si

    d = str(data_root / "odd")
    _, paths = split_files(spark, d, "billing_invoices", 5)
    root = fresh(spark, "compact")
    for i, p in enumerate(paths):
        spark.read.parquet(p).coalesce(1).write.parquet(f"{root}/src/b{i}")
    store = TableStore(spark, f"{root}/store")
    out = si.stream_monthly_revenue(spark, f"{root}/src", store, f"{root}/ck", max_files_per_trigger=1,
                                    compact_after=2)
    assert len(store.partition_values("monthly_revenue_partials")) <= 3
    assert_same_rows(out.collect(), [tuple(r) for r in jobs.monthly_billed_revenue(spark, d).collect()])


def test_incremental_refreshes_equal_a_rebuild(spark, data_root):
    from revspan.plans.incremental import StoredFact
    from revspan.plans.marts import build_marts

    d = str(data_root / "odd")
    raw = read_raw_tables(spark, d)
    pos = raw.invoices.withColumn("_pos", F.monotonically_increasing_id())
    cuts = pos.agg(F.percentile_approx("_pos", [0.5, 0.7, 0.9], 100000)).first()[0]
    first = pos.where(F.col("_pos") <= cuts[0]).drop("_pos")
    batches = [pos.where((F.col("_pos") > lo) & (F.col("_pos") <= hi)).drop("_pos")
               for lo, hi in zip(cuts, cuts[1:] + [2 ** 62])]
    fact = StoredFact(TableStore(spark, fresh(spark, "refresh")))
    fact.build(raw.with_invoices(first))
    for b in batches + batches[-1:]:            # the last batch is applied twice
        out = fact.refresh(b)
    assert_same_rows(out.collect(), [tuple(r) for r in build_marts(raw).fact.collect()])


def test_failed_read_is_not_taken_for_an_empty_table(spark, monkeypatch):
    store = TableStore(spark, fresh(spark, "outage"))
    assert not store.exists("t")
    store.write("t", spark.createDataFrame([("a", 1), ("b", 2)], "part string, n int"), partition_by="part")

    class Outage:
        def __getattr__(self, name):
            raise OSError("made-up storage timeout")

    monkeypatch.setattr(TableStore, "_commits", lambda self, name: Outage().path)
    new = spark.createDataFrame([("a", 9)], "part string, n int")
    with pytest.raises(OSError):
        store.replace_partitions("t", new, ["a"], partition_by="part")
    monkeypatch.undo()
    assert {tuple(r) for r in store.read("t").collect()} == {("a", 1), ("b", 2)}


def test_commit_of_another_writer_is_seen(spark):
    one = TableStore(spark, fresh(spark, "writers"))
    two = TableStore(spark, one.root)
    one.write("t", spark.range(3))
    two.write("t", spark.range(5))
    assert one.read("t").count() == 5


@pytest.mark.parametrize("stop_after", range(5))
def test_stopped_refresh_resumes_to_the_same_fact(spark, data_root, monkeypatch, stop_after):
    from revspan.plans.incremental import StoredFact
    from revspan.plans.marts import build_marts

    raw = read_raw_tables(spark, str(data_root / "sf0.001"))
    # The batch holds all invoices of the last months, so the calendar grows with it.
    late = F.col("invoice_date") >= "2024-06-01"
    subs = raw.subscriptions.where("end_date < '2024-06-01'")
    raw = type(raw)(raw.companies, raw.accounts, subs, raw.invoices)
    fact = StoredFact(TableStore(spark, fresh(spark, "stopped")))
    fact.build(raw.with_invoices(raw.invoices.where(~late)))
    commit, done = TableStore._commit, []

    def stopping(self, *args):
        if len(done) == stop_after:
            raise KeyboardInterrupt
        done.append(args[0])
        return commit(self, *args)

    monkeypatch.setattr(TableStore, "_commit", stopping)
    with pytest.raises(KeyboardInterrupt):
        fact.refresh(raw.invoices.where(late))
    monkeypatch.undo()
    out = fact.refresh(raw.invoices.where(late))
    assert_same_rows(out.collect(), [tuple(r) for r in build_marts(raw).fact.collect()])


@pytest.mark.parametrize("job", ["streaming_invoice_landing", "streaming_invoice_dedup", "streaming_monthly_revenue",
                                 "streaming_subscription_upsert", "streaming_grr_refresh"])
def test_streams_read_tables_of_many_files_and_go_on_after_a_stop(spark, data_root, job):
    from revspan import jobs

    whole = str(data_root / "sf0.001")
    expected = [tuple(r) for r in getattr(jobs, job)(spark, whole).collect()]
    parts = fresh(spark, "folders")
    for table in ("crm_companies", "billing_accounts", "billing_subscriptions", "billing_invoices"):
        rows = spark.read.parquet(f"{whole}/{table}.parquet")
        rows.repartition(3).write.parquet(f"{parts}/{table}.parquet")
    assert len(expected) > 0
    for _ in range(2):  # the second run finds nothing new and returns the same table
        assert_same_rows(getattr(jobs, job)(spark, parts).collect(), expected)


def one_file_tables(spark, tables_dir):
    """A new folder with the tables, each a single file that a test can replace."""
    folder = tempfile.mkdtemp(prefix="tables with space+")
    for table in RAW_COLUMNS:
        shutil.copyfile(f"{tables_dir}/{table}.parquet", f"{folder}/{table}.parquet")
    return folder


@pytest.mark.parametrize("job", ["streaming_invoice_landing", "streaming_invoice_dedup", "streaming_monthly_revenue",
                                 "streaming_subscription_upsert", "streaming_grr_refresh", "streaming_month_close"])
def test_streams_read_a_replaced_table_again(spark, data_root, job):
    whole = str(data_root / "sf0.001")
    table = {"streaming_subscription_upsert": "billing_subscriptions",
             "streaming_month_close": "billing_invoice_feed"}.get(job, "billing_invoices")
    folder = one_file_tables(spark, whole)
    rows = pq.read_table(f"{whole}/{table}.parquet")
    pq.write_table(rows.slice(0, len(rows) // 2), f"{folder}/{table}.parquet")
    before = getattr(jobs, job)(spark, folder).collect()
    shutil.copyfile(f"{whole}/{table}.parquet", f"{folder}/{table}.parquet")
    expected = [tuple(r) for r in getattr(jobs, job)(spark, whole).collect()]
    assert sorted(map(str, before)) != sorted(map(str, expected))
    stores = []
    for _ in range(2):  # the second run goes on in the store of the first
        assert_same_rows(getattr(jobs, job)(spark, folder).collect(), expected)
        name = {"streaming_subscription_upsert": "subscription_stream"}.get(job, job)
        stores.append(jobs._stream_store(spark, folder, name, table)[0].root)
    assert stores[0] == stores[1]


def test_grr_refresh_sees_changed_companies_without_new_invoices(spark, data_root):
    folder = one_file_tables(spark, str(data_root / "sf0.001"))
    before = jobs.streaming_grr_refresh(spark, folder).collect()
    companies = pq.read_table(f"{folder}/crm_companies.parquet")
    pq.write_table(companies.slice(0, len(companies) // 2), f"{folder}/crm_companies.parquet")
    after = jobs.streaming_grr_refresh(spark, folder).collect()
    assert sorted(map(str, after)) != sorted(map(str, before))
    assert_same_rows(after, [tuple(r) for r in jobs.grr_by_segment(spark, folder).collect()])


def test_month_close_goes_on_after_a_stop(spark):
    from revspan.sources.raw import INVOICE_FEED
    from revspan.streaming.month_close import stream_month_close

    # made-up deliveries
    row = lambda n, arrived, invoice, nzd, status="PAID": (
        f"d{n}", arrived, invoice, "a", "s", "2024-01-31", "1", nzd, "NZD", status)
    batches = [
        [row(1, "2024-02-10 23:59:59", "i1", "5"), row(2, "2024-02-11 00:00:00", "i2", "7"),
         row(3, "2024-03-01 00:00:00", "i3", "9"), row(4, "2024-02-01 00:00:00", "i4", "100", "VOIDED")],
        # an earlier delivery of i3 comes to light, and i1 is delivered again
        [row(5, "2024-02-02 00:00:00", "i3", "9"), row(6, "2024-03-02 00:00:00", "i1", "5")],
    ]
    source, store = fresh(spark, "feed"), TableStore(spark, fresh(spark, "close"))
    seen = []
    for batch in batches:
        spark.createDataFrame(batch, raw_schema(INVOICE_FEED)).coalesce(1).write.mode("append").parquet(source)
        got = stream_month_close(spark, source, store, f"{store.root}/_ck").collect()
        seen.append([(str(r.month_date), float(r.closed_revenue_nzd), float(r.late_revenue_nzd), r.late_rows) for r in got])
    assert seen == [[("2024-01-01", 5, 16, 2)], [("2024-01-01", 14, 7, 1)]]
    assert [r.invoice_id for r in store.read("late_invoices").collect()] == ["i2"]


def test_staging_views_see_added_files(spark, data_root):
    folder = fresh(spark, "views")
    for table, rows in read_raw_tables(spark, str(data_root / "odd")).by_name().items():
        rows.write.parquet(f"{folder}/{table}.parquet")
    jobs.staging_view_publish(spark, folder)
    m = {"companies": jobs.clean_companies, "accounts": jobs.clean_accounts,
         "subscriptions": jobs.clean_subscriptions, "invoices": jobs.clean_invoices}
    for view, staged in m.items():
        assert spark.table(view).schema == staged(spark, folder).schema
        assert_same_rows(spark.table(view).collect(), [tuple(r) for r in staged(spark, folder).collect()])
    before = spark.sql("SELECT count(*) FROM invoices").first()[0]
    spark.createDataFrame([("i", "a", "s", "2024-01-01", "1", "1", "NZD", "PAID")], raw_schema("billing_invoices")) \
        .write.mode("append").parquet(f"{folder}/billing_invoices.parquet")
    assert spark.sql("SELECT count(*) FROM invoices").first()[0] == before + 1


def test_a_csv_report_replaces_the_one_before(spark):
    from tests.golden import golden

    reports = []
    for edit in (None, lambda t: t["billing_invoices"].pop(4)):
        folder = fresh(spark, "csv-report")
        for table, rows in golden(spark, edit).by_name().items():
            write_raw_csv(rows, f"{folder}/{table}.csv")
        reports.append(jobs.csv_retention_report(spark, folder).collect())
    assert jobs.csv_report_store(spark).read("billing_invoices").count() == 10
    # without its invoice of January 2024, the second company keeps nothing of its 200
    pct = [{(str(r.reporting_month), r.size_grouped): r.grr_pct for r in rows}[("2024-01-01", "SMB")] for rows in reports]
    assert pct == pytest.approx([50.0, 100 / 3])


def test_upsert_follows_a_replaced_table(spark, data_root, tmp_path):
    subs = spark.read.parquet(str(data_root / "odd" / "billing_subscriptions.parquet"))
    other = {"crm_companies", "billing_accounts", "billing_invoices"}
    for table in other:
        shutil.copy(data_root / "odd" / f"{table}.parquet", tmp_path / f"{table}.parquet")
    path = str(tmp_path / "billing_subscriptions.parquet")
    for rows in (subs, subs.limit(20)):
        rows.write.mode("overwrite").parquet(path)
        spark.catalog.refreshByPath(path)
        got = jobs.subscription_upsert(spark, str(tmp_path)).collect()
        expected = latest_by_key(staging.clean_subscriptions(spark.read.parquet(path)), "subscription_id", "updated_at")
        assert_same_rows(got, [tuple(r) for r in expected.collect()])
