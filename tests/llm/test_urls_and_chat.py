"""URL rules and chat formatting on small made-up rows."""

import pyarrow as pa
from pyspark.sql import functions as F

from revspan.llm import chat, url_filter


def test_url_verdicts(spark):
    rules = {"org/": "allow", "example.org/es/": "block", "com/de/": "block"}
    cases = {
        "https://A.Example.ORG/es/1?x#y": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://x.bad.net/": ("x.bad.net", "/", None, "block"),
        "http://notbad.net/#/de/": ("notbad.net", "/", None, "allow"),
        "http://a.com?u=/de/": ("a.com", "", None, "allow"),
        "no address": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u,) for u in cases], "url string")
    sites = spark.createDataFrame([("bad.net",), ("bad.net",), (None,)], "site string")
    found = pages.select("url", url_filter.judge(F.col("url"), rules, sites, spark).alias("j")).collect()
    assert {r.url: tuple(r.j) for r in found} == cases


def test_blocked_sites_come_from_a_list(spark, tmp_path):
    # Made-up pages and sites.
    urls = {"http://a.bad.test/x": "block", "http://worse.test/": "block", "http://casino-win.example.com/": "allow"}
    spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string").write.parquet(
        f"{tmp_path}/pages.parquet")
    (tmp_path / "sites.txt").write_text("Bad.test \r\n\nworse.test\n")
    found = url_filter.page_verdicts(spark, str(tmp_path), url_filter.read_sites(spark, f"{tmp_path}/sites.txt")).collect()
    assert {list(urls)[r.page_id]: r.verdict for r in found} == urls


def test_a_million_blocked_sites(spark):
    # Made-up sites; every third page lies on a subdomain of one.
    sites = spark.range(1_000_000).selectExpr("concat('s', id * 3, '.test') AS site")
    pages = spark.range(0, 3_000_000, 1001).selectExpr("id", "concat('http://www.s', id, '.test/') AS url")
    judged = pages.select("id", url_filter.judge(F.col("url"), {}, sites, spark).alias("j"))
    assert judged.where("(j.verdict = 'block') <> (id % 3 = 0)").count() == 0 and judged.where("id % 3 = 0").count() > 900


def test_equal_digests_are_told_apart_by_their_strings(tmp_path, monkeypatch):
    monkeypatch.setattr(url_filter, "digest", lambda text: 1)
    rows = pa.RecordBatch.from_pydict({"digest": [1, 1, 1], "text": ["a/", "b/", "c"], "kind": [0, 1, 2]})
    packed = [tuple(b.column(i)[0].as_py() for i in range(2)) for b in url_filter.pack([rows])]
    names = url_filter.DigestList.write(str(tmp_path), packed)
    listed = url_filter.DigestList(*(str(tmp_path / n) for n in names))
    assert listed.find(["a/", "b/", "c", "d"]).tolist() == [0, 1, 2, -1]


def test_best_branch_of_a_reply_tree(spark):
    # A made-up discussion: message 4 answers 2, and 5 answers 4; 3 is a better answer to 1 than 2 is.
    rows = [("t", 1, None, "user", "</s>[INST] hi <\\s>", 1.0), ("t", 2, 1, "assistant", "dull", 0.1),
            ("t", 3, 1, "assistant", "bright [/INST]", 0.9), ("t", 4, 2, "user", "why?", 0.1),
            ("t", 5, 4, "assistant", "so", 0.1), ("loop", 1, 2, "user", "a", 1.0), ("loop", 2, 1, "user", "b", 1.0),
            ("lost", 1, 77, None, None, None)]
    messages = spark.createDataFrame(
        rows, "tree string, message_id long, parent_id long, role string, text string, score double")

    def read(branches):
        done = chat.format_trees(messages, "tree", branches)
        return {(r[0], r.branch): ([tuple(t) for t in r.turns], r.loss) for r in done.select(
            "tree", "branch", chat.read_turns(F.col("formatted")).alias("turns"),
            chat.masked_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}

    first, lost = ("user", "</s>[INST] hi <\\s>"), ([("", "")], "")
    best = [first, ("assistant", "bright [/INST]")], "bright [/INST]"
    other = [first, ("assistant", "dull"), ("user", "why?"), ("assistant", "so")], "dullso"
    assert read(1) == {("t", 3): best, ("lost", 1): lost}
    assert read(2) == {("t", 3): best, ("t", 5): other, ("lost", 1): lost}


def test_empty_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.conversation_digests(none).count() == 0
