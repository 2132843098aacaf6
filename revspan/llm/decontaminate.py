"""Benchmark decontamination by greedy string tiling.

Documents that share a run of five words with a benchmark item are tiled
against it: the longest common passage is marked in both texts, then the next
longest that overlaps nothing marked, found by Karp-Rabin hashing, until no
common run of five words is left. A document is contaminated if the tiles
cover at least 80 % of the item's words, in whatever order they stand.

Both sides' runs of five words are joined as tables, and only pairs that share
enough of them are tiled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspan.llm.arrow_text import byte_view, run_hashes, slices, span_hashes, word_bounds
from revspan.sources.tables import storage_root

SEED = 5
COVERAGE = 0.8
# Size of the filter that spares most documents the join; a benchmark too large for it only sends more seeds there.
FILTER_BITS = 1 << 26


def normalised_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words without punctuation, and the first word of each text."""
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\p{L}\p{N}]+", " ")
    data, offsets = byte_view(plain)
    starts, ends, first = word_bounds(data, offsets)
    return span_hashes(data, starts, ends), first


def _longest_tile(item: np.ndarray, text: np.ndarray, free_item: np.ndarray, free_text: np.ndarray,
                  length: int) -> tuple[int, int] | None:
    """Places in both texts of a common unmarked run of ``length`` words."""
    def runs(words: np.ndarray, free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        open_run = np.lib.stride_tricks.sliding_window_view(free, length).all(axis=1)
        at = np.flatnonzero(open_run)
        return run_hashes(words, length)[at], at

    if length > min(len(item), len(text)):
        return None
    (a, at_a), (b, at_b) = runs(item, free_item), runs(text, free_text)
    _, i, j = np.intersect1d(a, b, return_indices=True)
    return (int(at_a[i[0]]), int(at_b[j[0]])) if len(i) else None


def tiled_words(item: np.ndarray, text: np.ndarray, shortest: int = SEED) -> int:
    """Words of ``item`` covered by greedy tiles of at least ``shortest`` words."""
    free_item, free_text = np.ones(len(item), bool), np.ones(len(text), bool)
    longest = min(len(item), len(text))
    while longest >= shortest:
        # A common run of some length holds one of every shorter length, so the longest is found by bisection.
        low, high, found = shortest - 1, longest, None
        while low < high:
            middle = (low + high + 1) // 2
            tile = _longest_tile(item, text, free_item, free_text, middle)
            low, high, found = (middle, high, tile) if tile else (low, middle - 1, found)
        if not found:
            break
        free_item[found[0]: found[0] + low] = False
        free_text[found[1]: found[1] + low] = False
        longest = low
    return int((~free_item).sum())


def _runs(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each run of ``size`` words that lies within one text, and the row of that text."""
    runs = run_hashes(words, size).view(np.int64)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))[: len(runs)]
    inside = np.arange(len(runs)) + size <= first[row + 1]
    return runs[inside], row[inside]


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each place of an item at which a seed begins; an item shorter than a seed is its own seed."""
    for batch in (s for b in batches for s in slices(b)):
        words, first = normalised_words(batch.column("text"))
        n_words = np.diff(first)
        sizes = np.minimum(SEED, n_words)
        for size in np.unique(sizes[sizes > 0]):
            seeds, row = _runs(words, first, int(size))
            seeds, row = seeds[sizes[row] == size], row[sizes[row] == size]
            yield pa.RecordBatch.from_arrays(
                [batch.column("item").take(pa.array(row)), pa.array(seeds), pa.array(sizes[row], pa.int64()),
                 pa.array(n_words[row], pa.int64())], ["item", "seed", "size", "n_words"])


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """A bit for each remainder of a seed by ``FILTER_BITS``, set if some seed has it."""
    word = F.shiftright(F.col("seed").bitwiseAND(F.lit(FILTER_BITS - 1)), 6)
    bit = F.expr("shiftleft(1L, int(seed & 63))")
    found = seeds.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(FILTER_BITS // 64, np.int64)
    out[found["word"].to_numpy()] = found["bits"].to_numpy()
    return out


def _screen(sizes: list[int], bits: np.ndarray):
    """Documents that may share a seed with the benchmark, each with those seeds."""
    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b)):
            words, first = normalised_words(batch.column("text"))
            pairs = [np.empty((0, 2), np.int64)]
            for size in sizes:
                seeds, row = _runs(words, first, size)
                place = seeds & (FILTER_BITS - 1)
                known = (bits[place >> 6] >> (place & 63)) & 1 == 1
                pairs.append(np.stack([row[known], seeds[known]], 1))
            row, seeds = np.unique(np.concatenate(pairs), axis=0).T
            rows, starts = np.unique(row, return_index=True)
            found = batch.take(pa.array(rows))
            lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(row)), pa.int32()), pa.array(seeds))
            yield pa.RecordBatch.from_arrays([found.column("id"), found.column("text"), lists], ["id", "text", "seeds"])

    return screen


def _tile(coverage: float):
    """Pairs of a document and an item to those whose tiles cover enough of the item."""
    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b)):
            texts, starts = normalised_words(batch.column("text"))
            items, first = normalised_words(batch.column("item_text"))
            shares = np.zeros(len(batch))
            for i in range(len(batch)):
                text, wanted = texts[starts[i]: starts[i + 1]], items[first[i]: first[i + 1]]
                # Words that the item lacks can be in no tile; each stretch of them shrinks to one.
                known = np.isin(text, wanted)
                text = text[known | np.append(True, known[:-1])]
                shares[i] = tiled_words(wanted, text, min(SEED, len(wanted))) / len(wanted)
            enough = pa.array(np.flatnonzero(shares >= coverage))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(enough), batch.column("item_id").take(enough), pa.array(shares).take(enough)],
                ["id", "item_id", "coverage"])

    return tile


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, key: str = "doc_id",
                 text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row for each document and benchmark item it gives away: ``key``, item_id and coverage.

    Case and punctuation don't count. Items of fewer than five words must
    occur as a whole; null texts and texts without words match nothing. If
    either table is empty there are no rows. Repeated rows are reported each.
    Of equally long common passages the one with the smallest hash is marked first.
    """
    storage_root(docs.sparkSession)
    items = benchmark.where(F.col(item_text).isNotNull()).select(
        F.monotonically_increasing_id().alias("item"), F.col(item).cast("long").alias("item_id"),
        F.col(item_text).alias("text")).checkpoint()
    seeds = items.select("item", "text").mapInArrow(
        _item_seeds, "item long, seed long, size long, n_words long",
    ).groupBy("item", "seed", "size", "n_words").agg(F.count("*").alias("places")).checkpoint()
    sizes = [row.size_ for row in seeds.select(F.col("size").alias("size_")).distinct().collect()]

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    found = rows.mapInArrow(_screen(sizes, _seed_filter(seeds)), f"id {kind}, text string, seeds array<long>")
    found = found.withColumn("doc", F.monotonically_increasing_id()).checkpoint()
    # Tiles consist of seeds, so too few places of an item with a shared seed can't cover enough of it.
    pairs = found.select("doc", F.explode("seeds").alias("seed")).join(seeds, "seed").groupBy("doc", "item").agg(
        F.sum(F.col("places") * F.col("size")).alias("within"), F.first("n_words").alias("n_words"),
    ).where(F.col("within") / F.col("n_words") >= coverage).select("doc", "item")
    texts = pairs.join(found.select("doc", "id", "text"), "doc").join(
        items.withColumnRenamed("text", "item_text"), "item").select("id", "text", "item_id", "item_text")
    return texts.mapInArrow(_tile(coverage), f"id {kind}, item_id long, coverage double").withColumnRenamed("id", key)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that give no benchmark item away; rows without a key are judged by their text as well."""
    row = F.md5(F.concat_ws("\n", F.col(key).cast("string"), F.col(text)).cast("binary"))
    found = contaminated(docs.select(row.alias("id"), F.col(text).alias("text")), benchmark, key="id")
    # As one column, the rows can't clash with the names used here.
    rows = docs.select(F.struct("*").alias("row"), row.alias("id"))
    return rows.join(found.select("id").distinct(), "id", "left_anti").select("row.*")


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, and which."""
    return contaminated(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                        spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
