"""Removal of long passages that recur anywhere in a corpus.

A passage of 35 words always covers a whole block of 18 words that starts at a
multiple of 18 in its document. Those non-overlapping reference blocks are the
index, and every rolling block of every document is a probe. Both are filed
under the smallest hash of an 8-word run inside the block, so that neighbouring
probes share one entry. A hit marks the 35-word windows around it, and the hit
is extended over all of them whose full word sequence recurs.

Before anything is shuffled, a slice of documents merges the runs it repeats,
so a passage that a third of the corpus shares sends one row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revspan.llm.arrow_text import byte_view, mix, run_hashes, slices, span_hashes, word_bounds

Batches = Iterator[pa.RecordBatch]


@dataclass
class Words:
    """The words of some documents, one after the other."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # first word of each document, and the word count

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Words:
        data, offsets = byte_view(batch.column("text"))
        return cls(data, *word_bounds(data, offsets))

    def __post_init__(self):
        counts = np.diff(self.first)
        self.document = np.repeat(np.arange(len(counts)), counts)
        self.position = np.arange(len(self.starts)) - self.first[self.document]
        self.left = counts[self.document] - self.position

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def places(self, lists: pa.ListArray) -> np.ndarray:
        """Word positions listed for each document, as positions among all words."""
        counts = np.array(lists.value_lengths().fill_null(0))
        return np.array(lists.flatten()) + np.repeat(self.first[:-1], counts)


def _covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``n`` places lie in at least one of the spans."""
    steps = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(steps[:n]) > 0


def _block_entries(block: int, seed: int) -> Callable[[Batches], Batches]:
    """The runs that stand for the blocks of each document.

    A slice sends each distinct run once. Places of a run that it repeats are
    known hits; they are marked ``sure`` and travel under keys of their own.
    """
    wide = block - seed + 1

    def entries(batches: Batches) -> Batches:
        for batch in (s for b in batches for s in slices(b)):
            words = Words.of(batch)
            runs = run_hashes(words.hashes(), seed)
            if len(runs) < wide:
                continue
            blocks = np.lib.stride_tricks.sliding_window_view(runs, wide)
            least, n = blocks.min(axis=1), len(blocks)
            whole = words.left[:n] >= block
            reference = whole & (words.position[:n] % block == 0)
            probed, indexed = np.zeros(len(runs), bool), np.zeros(len(runs), bool)
            for shift in range(wide):
                stands = runs[shift: shift + n] == least
                probed[shift: shift + n] |= stands & whole
                indexed[shift: shift + n] |= stands & reference
            at = np.flatnonzero(probed)
            if not len(at):
                continue
            _, first, which, count = np.unique(runs[at], return_index=True, return_inverse=True, return_counts=True)
            in_index = np.bincount(which, indexed[at]) > 0
            sure = count[which] > 1
            keys = batch.column("row_key").to_numpy()[words.document[at]]
            position = words.position[at]
            run = mix(keys.view(np.uint64) + position.astype(np.uint64))
            run[first] = runs[at][first]
            send = sure.copy()
            send[first] = True
            reference = np.zeros(len(at), bool)
            reference[first] = in_index
            yield pa.RecordBatch.from_pydict({
                "run": run[send].view(np.int64), "row_key": keys[send], "at": position[send].astype(np.int32),
                "reference": reference[send], "sure": sure[send],
            })

    return entries


def _marked_windows(words: Words, batch: pa.RecordBatch, window: int, seed: int) -> np.ndarray:
    """Windows that hold a run which was hit."""
    hits = words.places(batch.column("hits"))
    begin = np.maximum(hits - (window - seed), words.first[words.document[hits]])
    return _covered(len(words.starts), begin, hits + 1) & (words.left >= window)


def _window_hashes(window: int, seed: int) -> Callable[[Batches], Batches]:
    """Full hashes of the marked windows, each distinct one once per slice."""
    def hashes(batches: Batches) -> Batches:
        for batch in (s for b in batches for s in slices(b)):
            words = Words.of(batch)
            at = np.flatnonzero(_marked_windows(words, batch, window, seed))
            if not len(at):
                continue
            found, first, count = np.unique(run_hashes(words.hashes(), window)[at], return_index=True,
                                            return_counts=True)
            yield pa.RecordBatch.from_pydict({
                "sequence": found.view(np.int64),
                "row_key": batch.column("row_key").to_numpy()[words.document[at[first]]],
                "at": words.position[at[first]].astype(np.int32), "again": count > 1,
            })

    return hashes


def _cut(window: int, seed: int, key: str) -> Callable[[Batches], Batches]:
    """Remove the words under recurring windows and join the others by one space."""
    def cut(batches: Batches) -> Batches:
        for batch in (s for b in batches for s in slices(b)):
            words = Words.of(batch)
            n = len(words.starts)
            recurs = _marked_windows(words, batch, window, seed)
            recurs[words.places(batch.column("lone"))] = False
            begin = np.flatnonzero(recurs)
            removed = _covered(n, begin, begin + window)
            kept = np.flatnonzero(~removed)
            # A kept word takes the byte behind it along as its space, unless it is its document's last.
            document = words.document[kept]
            spaced = np.append(document[1:] == document[:-1], False)[: len(kept)]
            data = np.append(words.data, np.uint8(32))
            data[words.ends[kept]] = np.where(spaced, np.uint8(32), data[words.ends[kept]])
            take = _covered(len(data), words.starts[kept], words.ends[kept] + spaced)
            sizes = np.bincount(document, words.ends[kept] - words.starts[kept] + spaced, len(batch)).astype(np.int64)
            offsets = np.concatenate([[0], np.cumsum(sizes)])
            text = pa.LargeStringArray.from_buffers(len(batch), pa.py_buffer(offsets), pa.py_buffer(data[take]))
            counts = np.diff(words.first)
            yield pa.RecordBatch.from_arrays([
                batch.column(key), pa.array(counts),
                pa.array(np.bincount(words.document, removed, len(batch)).astype(np.int64)), text.cast(pa.string()),
            ], [key, "n_words", "n_removed", "kept_text"])

    return cut


def remove_repeats(docs: DataFrame, window: int = 35, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, n_words, n_removed and kept_text.

    Words are runs of characters other than space and \\x09 to \\x0D. Every word
    is removed that lies in ``window`` consecutive words of its document whose
    sequence also starts anywhere else, in the same document or another. All
    copies go, the first too. Null and empty texts have no words. Repeated
    rows count as documents of their own, so they remove each other. An empty
    table gives no rows, and other columns are ignored.
    """
    block = (window + 1) // 2
    seed = min(8, block)
    rows = docs.select(F.col(key), F.col(text).alias("text"), F.xxhash64(key, text).alias("row_key"))
    entries = rows.select("row_key", "text").mapInArrow(
        _block_entries(block, seed), "run long, row_key long, at int, reference boolean, sure boolean")
    same = Window.partitionBy("run")
    references = F.sum(F.col("reference").cast("int")).over(same) - F.col("reference").cast("int")
    # Checkpointed, so that a later failure does not probe the corpus again.
    hits = entries.withColumn("others", references).where("sure or others > 0").groupBy("row_key").agg(
        F.collect_set("at").alias("hits")).checkpoint()
    # Both uses below read one shuffle of the texts.
    marked = rows.join(hits, "row_key", "left")
    sequences = marked.mapInArrow(_window_hashes(window, seed), "sequence long, row_key long, at int, again boolean")
    lone = sequences.withColumn("n", F.count("*").over(Window.partitionBy("sequence"))).where(
        "n = 1 and not again").groupBy("row_key").agg(F.collect_list("at").alias("lone"))
    kind = docs.schema[key].dataType.simpleString()
    return marked.join(lone, "row_key", "left").mapInArrow(
        _cut(window, seed, key), f"`{key}` {kind}, n_words long, n_removed long, kept_text string")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document recur elsewhere, and a digest of what stays."""
    cut = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
