"""Near-duplicate detection on SimHash fingerprints with pivot distance tables.

Equal fingerprints are merged first. Fingerprints that differ in at most four
of 64 bits agree on at least three of seven parts, so each is filed under its
35 triples of parts and compared only within a triple. There a table of
Hamming distances to fixed reference fingerprints (pivots) is computed; two
fingerprints whose distances to any pivot differ by more than the limit cannot
be close and are discarded, and the others are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revspan.llm.components import components

PIVOTS = 24
# Groups up to this size are compared in one task; larger ones meet through
# shared neighbouring fingerprints, which takes work in proportion to the group.
PAIRWISE_LIMIT = 2048


def fingerprint(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """The SimHash of a text over its word shingles; 0 if it has no words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - n + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts, ends[n - 1:].tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 50_000 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle: int = 4) -> Column:
    """Fingerprints as a column of signed 64-bit integers."""
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        values = (fingerprint(t.as_py(), shingle) for t in texts)
        return pa.array(np.fromiter(values, np.uint64, len(texts)).view(np.int64))

    return simhash(text)


def _parts(bits: int) -> tuple[list[tuple[int, int]], int]:
    """Cut 64 bits into parts so that three stay equal under ``bits`` changes; (shift, width) of each."""
    count = bits + 3
    edges = [64 * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])], 3


def _filed(prints: DataFrame, bits: int) -> DataFrame:
    """Each fingerprint under every triple of its parts."""
    parts, equal = _parts(bits)
    masks = [sum(((1 << width) - 1) << shift for shift, width in chosen) for chosen in combinations(parts, equal)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("i"), F.col("f").bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(signed)])
    return prints.select("f", F.explode(keys).alias("key"))


def _links_in_group(members: np.ndarray, bits: int, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of members within ``bits``, enough of them to connect all that are connected."""
    table = np.bitwise_count(members[:, None] ^ pivots).astype(np.int8)
    todo = np.arange(len(members))
    left, right = [], []
    # Walk from member to member; one already reached needs no second link.
    while len(todo):
        queue, todo = [todo[0]], todo[1:]
        while queue and len(todo):
            i = queue.pop()
            near = todo[np.abs(table[todo] - table[i]).max(axis=1) <= bits]
            near = near[np.bitwise_count(members[near] ^ members[i]) <= bits]
            if len(near):
                left.append(np.full(len(near), members[i]))
                right.append(members[near])
                queue.extend(near)
                todo = np.setdiff1d(todo, near, assume_unique=True)
    empty = [np.empty(0, np.uint64)]
    return np.concatenate(left or empty), np.concatenate(right or empty)


def _small_group_links(groups: DataFrame, bits: int) -> DataFrame:
    pivots = np.random.default_rng(7).integers(0, 1 << 64, PIVOTS, np.uint64)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [_links_in_group(np.array(m.as_py(), np.int64).view(np.uint64), bits, pivots)
                     for m in batch.column(0)]
            a, b = (np.concatenate(side).view(np.int64) for side in zip(*pairs)) if pairs else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return groups.mapInArrow(link, "a long, b long")


def _large_group_links(prints: DataFrame, bits: int) -> DataFrame:
    """Links through shared neighbours: two fingerprints are within ``bits`` exactly when
    changing up to half of that many bits in each can make them equal."""
    half = [sum(1 << i for i in chosen) for n in range((bits + 1) // 2 + 1) for chosen in combinations(range(64), n)]
    signed = ",".join(str(m - (1 << 64) if m >> 63 else m) for m in half)
    flips = F.from_json(F.lit(f"[{signed}]"), "array<bigint>")
    near = prints.select("f", F.explode(flips).alias("flip")).select("f", F.col("f").bitwiseXOR(F.col("flip")).alias("near"))
    return near.join(near.groupBy("near").agg(F.min("f").alias("b"), F.max("f").alias("c")).where("b < c"), "near") \
        .where("f > b").select(F.col("f").alias("a"), "b").distinct()


def close_fingerprints(prints: DataFrame, bits: int = 4, limit: int = PAIRWISE_LIMIT) -> DataFrame:
    """Links ``a``, ``b`` that connect all of the distinct values ``f`` at most ``bits`` apart."""
    if bits % 2:
        raise ValueError("the largest bit distance must be even")
    filed = _filed(prints, bits)
    sizes = filed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").checkpoint()
    small = filed.join(sizes.where(F.col("n") <= limit), "key").groupBy("key").agg(
        F.array_sort(F.collect_list("f")).alias("members")).select("members").distinct()
    links = _small_group_links(small, bits)
    large = sizes.where(F.col("n") > limit)
    if large.isEmpty():
        return links
    crowded = filed.join(large, "key").select("f").distinct()
    return links.unionByName(_large_group_links(crowded, bits))


def near_copies(docs: DataFrame, shingle: int = 4, bits: int = 4, key: str = "doc_id", text: str = "text",
                limit: int = PAIRWISE_LIMIT) -> DataFrame:
    """One row per row of ``docs``: ``key``, fingerprint (16 hex digits) and component_id.

    ``component_id`` is the smallest key among all documents reachable over
    links of at most ``bits`` differing bits. Texts without words, null ones
    too, have fingerprint zero and are linked like any other. A null key never
    names a component unless all its keys are null. An empty table gives no
    rows, and other columns are ignored.
    """
    rows = docs.select(F.col(key), fingerprints(F.col(text), shingle).alias("f")).checkpoint()
    prints = rows.groupBy("f").agg(F.min(key).alias("least")).checkpoint()
    roots = components(close_fingerprints(prints.select("f"), bits, limit))
    rooted = prints.join(roots, F.col("f") == F.col("node"), "left").select(
        "f", "least", F.coalesce("root", "f").alias("root"))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return rows.join(rooted.join(named, "root").select("f", "component_id"), "f").select(
        key, F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 4, bits: int = 4, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: of each component the one with the smallest key.

    Rows without a key stay only if no other row of their component has one.
    """
    row = F.struct(F.isnull(key).alias("no_key"), F.col(key).alias("key"), F.xxhash64(text).alias("text"))
    found = near_copies(docs.select(row.alias("id"), F.col(text).alias("text")), shingle, bits, key="id")
    kept = found.where("id = component_id").select(F.col("id").alias("kept"))
    # As one column, the rows can't clash with the names used here.
    marked = docs.select(F.struct("*").alias("row"), row.alias("id"))
    return marked.join(kept, F.col("id") == F.col("kept"), "left_semi").dropDuplicates(["id"]).select("row.*")


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
