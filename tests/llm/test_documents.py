"""Operators on documents against brute force, on small and on awkward rows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from revspan.llm import byte_bpe, credentials, decontaminate, exact_dedup, language_id, repeats, sharding, simhash
from revspan.sources.tables import storage_root


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# Exact copies ----------------------------------------------------------------

def test_exact_copies(spark, odd_documents, no_documents):
    rows = exact_dedup.find_copies(odd_documents, exact_dedup.new_index(spark)).collect()
    plain = [(r.doc_id, sha(re.sub(r"[\x20\x09-\x0D]+", " ", r.text or ""))) for r in odd_documents.collect()]
    sizes = Counter(digest for _, digest in plain)
    least = {d: min((i for i, x in plain if x == d and i is not None), default=None) for d in sizes}
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows) == Counter(
        (i, least[d], sizes[d], d) for i, d in plain)
    assert Counter(r.text_sha256 for r in rows if r.kept) == Counter(sizes.keys())
    assert all(r.doc_id == r.keep_id for r in rows if r.kept)
    assert exact_dedup.find_copies(no_documents, exact_dedup.new_index(spark)).count() == 0


def test_later_batches_lose_to_the_index(spark):
    index = exact_dedup.new_index(spark)
    batch = lambda *rows: spark.createDataFrame(rows, "doc_id long, text string")
    exact_dedup.find_copies(batch((5, "a"), (6, "b")), index)
    again = exact_dedup.DigestIndex(spark, index.path)
    rows = exact_dedup.find_copies(batch((1, "a"), (2, "c")), again).collect()
    assert {(r.doc_id, r.keep_id, r.kept) for r in rows} == {(1, 5, False), (2, 2, True)}


def test_dropping_copies_keeps_columns(spark, odd_documents):
    kept = exact_dedup.drop_copies(odd_documents, exact_dedup.new_index(spark))
    assert kept.columns == odd_documents.columns
    digests = [re.sub(r"\s+", " ", r.text or "") for r in kept.collect()]
    assert sorted(digests) == sorted({re.sub(r"\s+", " ", r.text or "") for r in odd_documents.collect()})


# Sharding --------------------------------------------------------------------

def test_shards(spark, odd_documents, no_documents):
    slots = sharding.SlotMap(spark, f"{storage_root(spark)}/slots-{random.random()}", slots=64)
    rows = sharding.assign_shards(odd_documents, slots, 3).collect()
    assert len(rows) == odd_documents.count()
    places = {}
    for r in rows:
        places.setdefault(r.shard, []).append(r.place)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert sharding.assign_shards(no_documents, slots, 3, version=2).count() == 0


def test_rebalancing_evens_bytes_and_moves_little():
    rng = random.Random(3)
    sizes = [rng.randint(50, 150) for _ in range(4096)]
    before = [s % 24 for s in range(4096)]
    after = sharding.rebalance(sizes, before, 24)
    load = Counter()
    for size, shard in zip(sizes, after):
        load[shard] += size
    assert max(load.values()) - min(load.values()) <= 150
    assert sum(a != b for a, b in zip(before, after)) < 200
    assert set(sharding.rebalance(sizes, after, 25)) == set(range(25))


# Recurring passages ----------------------------------------------------------

@pytest.mark.parametrize("window", [6, 35])
def test_repeats(spark, window):
    rng = random.Random(window)
    vocabulary = [f"w{i}" for i in range(40)]
    passage = [" ".join(rng.choices(vocabulary, k=window + rng.randint(-2, 9))) for _ in range(6)]
    texts = ["  ".join(rng.choices(passage, k=rng.randint(0, 3)) + rng.choices(vocabulary, k=rng.randint(0, 30)))
             for _ in range(60)] + [None, "", " \n", texts_with_loop(window)]
    rows = list(enumerate(texts)) + [(3, texts[3]), (None, texts[4])]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), window)
    starts = Counter(tuple(w[i: i + window]) for _, t in rows for w in [words(t)] for i in range(len(w) - window + 1))
    expected = Counter()
    for key, text in rows:
        w = words(text)
        gone = {j for i in range(len(w) - window + 1) if starts[tuple(w[i: i + window])] > 1
                for j in range(i, i + window)}
        expected[key, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)] += 1
    assert Counter(map(tuple, found.collect())) == expected


def texts_with_loop(window):
    """A text that repeats within itself only."""
    return " ".join(f"own{i % (window + 3)}" for i in range(3 * window))


def test_repeats_on_awkward_rows(odd_documents, no_documents):
    assert repeats.remove_repeats(odd_documents).count() == odd_documents.count()
    assert repeats.remove_repeats(no_documents).count() == 0


# Near copies -----------------------------------------------------------------

def _components(prints, bits):
    root = {p: p for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in prints:
        for b in prints:
            if a < b and (a ^ b).bit_count() <= bits:
                root[find(b)] = find(a)
    return {p: find(p) for p in prints}


@pytest.mark.parametrize("limit", [2048, 2])
def test_close_fingerprints_connect_what_brute_force_connects(spark, limit):
    """With a tiny limit every group takes the way meant for very large ones."""
    rng = random.Random(1)
    prints = {rng.getrandbits(64) for _ in range(30)}
    for p in list(prints):
        for _ in range(rng.randint(0, 6)):
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                p ^= 1 << bit
            prints.add(p)
    frame = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)),) for p in prints], "f long")
    links = simhash.close_fingerprints(frame, 4, limit).collect()
    expected = _components(sorted(prints), 4)
    unsigned = lambda x: x % (1 << 64)
    assert all((unsigned(a) ^ unsigned(b)).bit_count() <= 4 for a, b in links) or limit == 2
    root = {p: p for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        root[find(unsigned(a))] = find(unsigned(b))
    groups = lambda of: {frozenset(p for p in prints if of(p) == r) for r in map(of, prints)}
    assert groups(find) == groups(expected.get)


def test_near_copies_on_awkward_rows(odd_documents, no_documents):
    rows = {(r.doc_id, r.fingerprint): r.component_id for r in simhash.near_copies(odd_documents).collect()}
    assert rows[1, f"{simhash.fingerprint('one two three four five six seven eight nine ten.'):016x}"] == 1
    assert rows[4, "0" * 16] == rows[5, "0" * 16] == rows[6, "0" * 16] == 4
    assert simhash.near_copies(no_documents).count() == 0
    assert simhash.drop_near_copies(odd_documents).columns == odd_documents.columns


# Language --------------------------------------------------------------------

def test_language(spark, odd_documents, no_documents):
    rng = random.Random(5)
    syllables = {"aa": ["ka", "to", "mi", "ru"], "bb": ["schl", "ung", "eit", "ver"], "cc": ["ção", "nho", "que", "lh"]}
    text = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(30))
    rows = [(i, text(lang), lang) for i, lang in enumerate(rng.choices(list(syllables), k=400))]
    model = language_id.train(spark.createDataFrame(rows[:300], "doc_id long, text string, lang string"))
    new = spark.createDataFrame(rows[300:], "doc_id long, text string, lang string")
    found = new.select("lang", language_id.detect(F.col("text"), model).alias("f")).select("lang", "f.*").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found)
    odd = odd_documents.select("text", language_id.detect(F.col("text"), model).alias("f")).collect()
    assert all((r.f.lang_pred == "und") == (not any(map(str.isalpha, r.text or ""))) for r in odd)
    assert all(0 <= r.f.score <= 1 for r in odd)
    assert language_id.train(no_documents.withColumn("lang", F.lit("aa"))) is None
    assert {r.f.lang_pred for r in odd_documents.select(
        language_id.detect(F.col("text"), None).alias("f")).collect()} == {"und"}


def test_documents_without_labels_stay_if_they_have_letters(spark, odd_documents):
    import corpus_pipeline

    docs = odd_documents.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter(r.text for r in kept.collect()) == Counter(
        r.text for r in docs.collect() if any(map(str.isalpha, r.text or "")))


# Tokens ----------------------------------------------------------------------

def test_tokens_equal_the_reference_library(odd_documents, no_documents, monkeypatch):
    import tiktoken

    path = byte_bpe.default_rank_file()
    with open(path, "rb") as file:
        codec = byte_bpe.codec(file.read())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=codec.transducer.ranks,
                                special_tokens={})
    rng = random.Random(2)
    parts = ["a", "the", " ", "  ", "\n", "\x1c", "é", "ß", "'s", "'ll", "123", "½", "Ⅷ", "!", "日本", "😀", "\t",
             "ing", "tion", "xxxxxxxxx", "<|endoftext|>", "\r\n", "é", "٣", "\u3000", "\xa0", " '", "…"]
    texts = [None, *("".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(3000))]
    for alone in (256, 5):  # with 5, most pieces take the way meant for very long ones
        monkeypatch.setattr(byte_bpe, "SIDE_BY_SIDE", alone)
        for text, ids in zip(texts, codec.encode(pa.array(texts)), strict=True):
            assert ids.tolist() == library.encode_ordinary(text or "")
            assert "".join(codec.decode(ids, portion=2)) == (text or "")
    rows = odd_documents.select("text", byte_bpe.token_ids(F.col("text"), path).alias("ids"),
                                byte_bpe.round_trip(F.col("text"), path).alias("t")).collect()
    for r in rows:
        ids = library.encode_ordinary(r.text or "")
        assert r.ids == ids
        assert tuple(r.t) == (len(ids), hashlib.sha256(np.array(ids, "<u4")).hexdigest(), sha(r.text or ""))
    assert no_documents.select(byte_bpe.round_trip(F.col("text"), path)).count() == 0


# Credentials -----------------------------------------------------------------

def test_credentials(spark, odd_documents):
    # All keys, passwords and addresses here are made up.
    access, blob = "AKIA" + "B2" * 8, "aB3" * 8
    texts = [f"password: short1 token==x secret=token:abcdefg {access}", f"é {'0af' * 8} {'0af' * 7}",
             f"user=ann {blob} https://db.example.com/x", f"user=ann {blob}", f"{blob} https://db.example.com",
             f"user=ann {blob} {'z ' * 150} https://db.example.com"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start: s.end]) for s in r.spans]
             for r in credentials.find_credentials(rows).collect()}
    assert found == {
        0: [("assign", "password: short1"), ("access", access)], 1: [("hex", "0af" * 8)],
        2: [("login", "user=ann"), ("random", blob), ("endpoint", "https://db.example.com/x")], 3: [], 4: [], 5: [],
    }
    assert credentials.find_credentials(odd_documents).count() == odd_documents.count()


@pytest.mark.parametrize("order", ["secret login endpoint", "login secret endpoint", "endpoint login secret"])
def test_a_credential_is_reported_whole(spark, order):
    # Made-up parts; only the middle one has both others in its scope.
    part = {"login": "user=ann", "secret": "aB3" * 8, "endpoint": "https://db.example.com"}
    texts = [(" " + "z " * 75).join(part[name] for name in order.split()), (" " + "z " * 101).join(part.values()),
             f"{part['login']} {part['secret']} {part['endpoint']} {'z ' * 150}{part['endpoint']} {part['secret']}x user=bob"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(texts[r.doc_id][s.start: s.end], s.credential) for s in r.spans]
             for r in credentials.find_credentials(rows).collect()}
    assert found[0] == [(part[name], 1) for name in order.split()]
    assert found[1] == []
    assert [n for _, n in found[2]] == [1, 1, 1, 2, 2, 2]


def test_certain_secrets_equal_plain_patterns(spark):
    # Made-up names and values, in any order and often cut short.
    rng = random.Random(6)
    bits = ["password", "Passwd", "API_KEY", "apikey", "token", '"', "'", " ", ":", "=", "abc", "x/9.-=", "AKIA", "B2C3D4E5",
            "0af3", "deadbeef", "é", "\n", "ſ"]
    texts = ["".join(rng.choices(bits, k=rng.randint(1, 60))) for _ in range(800)]
    word = "[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY]"
    plain = [("assign", rf"""({word})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
             ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in credentials.find_credentials(rows).collect():
        expected = sorted((m.start(), rank, m.end(), kind) for rank, (kind, pattern, group, least) in enumerate(plain)
                          for m in re.finditer(pattern, texts[r.doc_id]) if len(m[group]) >= least)
        assert [tuple(s)[:4] for s in r.spans if s.kind in ("assign", "access", "hex")] == expected


def test_one_string_is_one_part_of_a_credential(spark):
    # All keys, passwords and addresses here are made up.
    access, blob, url = "AKIA" + "B2" * 8, "aB3" * 8, "https://db.example.com/Api/v1/users/list"
    expected = {
        f"{access} {url}": [access],
        f"aws-{access} {url}": [access],
        f"user=ann {url}": [],
        "user=ann 10.0.0.1/Api/v1/users/list/all": [],
        f"user={blob} {url}": [],
        f"{access} {blob} {url}": [access, blob, url],
        f"{access}/{blob} {url}": [access, f"/{blob}", url],
        f"user=ann ftp://ann:{blob}@db.example.com/Api/v1/users/list":
            ["user=ann", f"ftp://ann:{blob}@db.example.com/Api/v1/users/list", blob],
        f"ftp://ann:pw@db.example.com/Api/v1/users/list {access}": [access],
    }
    rows = spark.createDataFrame([(text,) for text in expected], "doc_id string").selectExpr("doc_id", "doc_id AS text")
    found = {r.doc_id: [r.doc_id[s.start: s.end] for s in r.spans]
             for r in credentials.find_credentials(rows).collect()}
    assert found == expected


def test_a_token_may_have_its_first_digit_and_capital_late(spark):
    # Made-up tokens; the last two lack a capital and a digit.
    tokens = ["a" * 60 + "B3", "A" * 60 + "3", "1" * 60 + "B", "z" * 200_000 + "Z9", "z" * 60 + "9", "z" * 60 + "Z"]
    rows = spark.createDataFrame([(i, f"user=ann {t} ftp://db") for i, t in enumerate(tokens)], "doc_id long, text string")
    found = {r.doc_id: [s.end - s.start for s in r.spans if s.kind == "random"]
             for r in credentials.find_credentials(rows, scope=300_000).collect()}
    assert found == {0: [62], 1: [61], 2: [61], 3: [200_002], 4: [], 5: []}


# Benchmark leaks -------------------------------------------------------------

def test_leaks_are_found_in_any_order_of_passages(spark, odd_documents, no_documents):
    item = [f"q{i}" for i in range(40)]
    turned = item[20:] + ["filler"] * 30 + item[:20]
    docs = [(1, " ".join(item).upper()), (2, ", ".join(turned)), (3, " ".join(item[:25])), (4, " ".join(item[::-1])),
            (5, None), (6, "tiny one"), (9, " ".join(item[:6] * 40))]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, ""), (10, "Tiny one!")],
                                      "item_id long, text string")
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    found = decontaminate.contaminated(docs, benchmark).collect()
    assert {tuple(r) for r in found} == {(1, 7, 1.0), (2, 7, 1.0), (6, 10, 1.0)}
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).collect()} == {3, 4, 5, 9}
    assert decontaminate.contaminated(docs, benchmark.where("false")).count() == 0
    assert decontaminate.contaminated(no_documents, benchmark).count() == 0
    assert decontaminate.drop_contaminated(odd_documents, benchmark).count() == odd_documents.count()


def plain_tiling(item, text):
    """Words of ``item`` covered when the longest common unmarked run is marked again and again."""
    item, text, covered = list(item), list(text), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] is not None:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < 5:
            return covered
        item[i: i + n] = text[j: j + n] = [None] * n
        covered += n


def test_leaks_match_a_plain_tiling(spark):
    # Items share passages with each other; documents hold passages of several items in any order.
    rng = random.Random(5)
    passages = [[f"w{p}x{i}" for i in range(rng.randint(3, 12))] for p in range(12)]
    items = {i: [w for p in rng.sample(passages, 4) for w in p] for i in range(15)}
    docs = {d: [w for p in rng.sample(passages, rng.randint(1, 10)) for w in p + ["and"] * rng.randint(0, 1)]
            for d in range(40)}
    shares = {(d, i): plain_tiling(item, doc) / len(item) for d, doc in docs.items() for i, item in items.items()}
    found = decontaminate.contaminated(
        spark.createDataFrame([(d, " ".join(w)) for d, w in docs.items()], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")).collect()
    expected = {pair: share for pair, share in shares.items() if share >= 0.8}
    assert len(expected) > 20 and len(found) == len(expected)
    assert {(r.doc_id, r.item_id): r.coverage for r in found} == pytest.approx(expected)
