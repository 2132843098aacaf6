"""Packing documents into training sequences of equal length.

Documents are dealt at random into groups, and each group is packed on its own
by first-fit decreasing. A tournament tree over the room left in all sequences
finds the first one that a piece fits into. What is longer than a sequence is cut
into full ones first; the gaps that packing leaves are filled with pieces cut
from the emptiest sequences, and the last sequence of a group is cut into
sequences as long as powers of two, which need no padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspan.llm.arrow_text import byte_view, slices

SEQUENCE = 2048
END_ID = 1
# A group takes about this many tokens.
GROUP_TOKENS = 4_000_000
# Texts of about this many bytes are worked on at once. Each distinct word is encoded once, so many at a time, and
# remembered until there are too many.
BATCH_BYTES = 8_000_000
BATCH_WORDS = 20_000
KNOWN_WORDS = 1_000_000
# Letters, and signs that always begin a word of their own behind a letter. An apostrophe may belong to the letters.
_LETTER, _SIGN = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[[*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = True
_SIGN[[*b'!"#$%&()*+,-./:;<=>?@[]^_`{|}~']] = True


class Encoder:
    """Token ids of whole texts from a tokenizer that never joins words across white space."""

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = True  # in a text, their names are ordinary text
        self._forget()

    def _forget(self) -> None:
        # The words met so far, their ids in a row, and the places at which those of each word begin and end.
        self.words = pa.array([], pa.large_string())
        self.ids, self.places = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """The place of each distinct word among those met so far; new ones are encoded and added."""
        if len(self.words) > KNOWN_WORDS:
            self._forget()
        known = pc.index_in(words, value_set=self.words)
        missing = known.is_null().to_numpy(zero_copy_only=False)
        new, sizes, ids = words.filter(pa.array(missing)), [], [self.ids]
        for some in batched(new.to_pylist(), BATCH_WORDS):
            found = [own.ids for own in self.tokenizer.encode_batch_fast(list(some), add_special_tokens=False)]
            sizes += map(len, found)
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
        numbers = np.where(missing, len(self.words) + np.cumsum(missing) - 1, known.fill_null(0).to_numpy())
        self.words, self.ids = pa.concat_arrays([self.words, new]), np.concatenate(ids)
        self.places = np.append(self.places, self.places[-1] + np.cumsum(sizes, dtype=np.int64))
        return numbers

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the places at which those of each text begin and end."""
        data, rows = byte_view(texts)
        data = np.where(data == 10, np.uint8(32), data)
        cut = np.zeros(len(data) + 1, bool)
        cut[:-1] = data == 32
        cut[1:-1] |= _LETTER[data[:-1]] & _SIGN[data[1:]] | _SIGN[data[:-1]] & _LETTER[data[1:]]
        cut[rows] = True
        cuts = np.flatnonzero(cut)
        words = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)])
        words = words.dictionary_encode()
        codes = self._numbers(words.dictionary)[words.indices.to_numpy()]
        starts = self.places[codes]
        counts = self.places[codes + 1] - starts
        ends = np.append(0, np.cumsum(counts))
        return (self.ids[np.repeat(starts - ends[:-1], counts) + np.arange(ends[-1])],
                ends[np.searchsorted(cuts, rows)])


@lru_cache(2)
def encoder(content: str) -> Encoder:
    """One encoder for each Python process, which all its tasks share."""
    return Encoder(content)


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Put pieces into as few bins as first-fit decreasing needs; each bin lists its pieces."""
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    # The room of the roomiest bin below each node; the bins are the leaves.
    room = [capacity] * (2 * leaves)
    bins: list[list[int]] = []
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[piece]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        if node - leaves == len(bins):
            bins.append([])
        bins[node - leaves].append(piece)
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins


def pack(sizes: np.ndarray, capacity: int = SEQUENCE) -> list[list[tuple[int, int, int]]]:
    """Cut and pack documents of ``sizes`` tokens; each sequence lists its pieces as document, start and length."""
    full = [[(doc, start, capacity)] for doc, size in enumerate(sizes.tolist())
            for start in range(0, size - capacity + 1, capacity)]
    rest = sizes % capacity
    some = np.flatnonzero(rest)
    packed = [[(int(some[i]), int(sizes[some[i]] - rest[some[i]]), int(rest[some[i]])) for i in pieces]
              for pieces in first_fit_decreasing(rest[some], capacity)]
    used = lambda sequence: sum(length for _, _, length in sequence)
    packed.sort(key=used, reverse=True)
    # The emptiest sequences, at the end, give their tokens to the gaps of the fullest.
    for at, sequence in enumerate(packed):
        gap = capacity - used(sequence)
        while gap and at < len(packed) - 1:
            doc, start, length = packed[-1].pop()
            taken = min(gap, length)
            sequence.append((doc, start + length - taken, taken))
            gap -= taken
            if taken < length:
                packed[-1].append((doc, start, length - taken))
            if not packed[-1]:
                packed.pop()
    last = packed.pop() if packed else []
    left = used(last)
    while left:
        target = 1 << left.bit_length() - 1
        left -= target
        packed.append([])
        while target:
            doc, start, length = last.pop()
            taken = min(target, length)
            packed[-1].append((doc, start + length - taken, taken))
            target -= taken
            if taken < length:
                last.append((doc, start, length - taken))
    return full + packed


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                   capacity: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """One row per piece: ``key``, start, length, ids, doc_tokens, sequence_id and offset.

    ``tokenizer`` is the path of a tokenizer file, which only this process
    needs to read. ``ids`` holds the piece's token ids as little-endian
    unsigned 32-bit integers. Every document ends
    with ``end_id``; null and empty texts consist of it alone. Repeated rows
    and null keys are packed each. A sequence holds at most ``capacity`` tokens,
    a power of two; shorter ones are as long as some power of two. An empty
    table gives no rows, and other columns are ignored.
    """
    kind = docs.schema[key].dataType.simpleString()
    with open(tokenizer, encoding="utf-8") as file:
        content = file.read()

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(content).encode
        for part in (part for batch in batches for part in slices(batch, size=BATCH_BYTES)):
            ids, places = encode(part.column("text"))
            ids, places = np.insert(ids, places[1:], end_id), places + np.arange(len(places))
            # Most vocabularies fit in two bytes, which halves what is shuffled.
            ids = ids.astype("<u2") if ids.max(initial=0) < 1 << 16 else ids.astype("<u4")
            size = pa.array(np.diff(places).astype(np.int64))
            data = pa.Array.from_buffers(pa.large_binary(), len(part),
                                         [None, pa.py_buffer(places * ids.itemsize), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([part.column(key), size, data.cast(pa.binary())], [key, "size", "ids"])

    def pack_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, group, tokens = TaskContext.get().partitionId() << 40, [], 0
        for batch in batches:
            for part in slices(batch, "ids", 2 * GROUP_TOKENS):
                group.append(part)
                tokens += sum(part.column("size").to_pylist())
                if tokens >= GROUP_TOKENS:
                    sequence = yield from _packed_group(group, sequence, key, capacity)
                    group, tokens = [], 0
        yield from _packed_group(group, sequence, key, capacity)

    # Rebalancing deals the rows round robin, after sorting them by their hash.
    tokens = docs.select(F.col(key), F.col(text).alias("text")).mapInArrow(tokenise, f"`{key}` {kind}, size long, ids binary")
    return tokens.hint("rebalance").mapInArrow(
        pack_groups, f"`{key}` {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def _packed_group(group: list[pa.RecordBatch], sequence: int, key: str, capacity: int):
    """Yield the pieces of a group; returns the next free sequence number."""
    if not group:
        return sequence
    table = pa.Table.from_batches(group).combine_chunks()
    sizes = table.column("size").to_numpy()
    ids = [np.frombuffer(own.as_buffer(), f"<u{own.as_buffer().size // size}")
           for own, size in zip(table.column("ids"), sizes.tolist())]
    packed = pack(sizes, capacity)
    pieces = [piece for own in packed for piece in own]
    doc, start, length = np.array(pieces, np.int64).reshape(-1, 3).T
    number = np.repeat(np.arange(len(packed)), [len(own) for own in packed])
    before = np.cumsum(length) - length
    offset = before - before[np.searchsorted(number, number)]
    for a in range(0, len(pieces), 10_000):
        part = slice(a, a + 10_000)
        cut = [ids[d][s: s + n].astype("<u4").tobytes() for d, s, n in pieces[part]]
        yield pa.RecordBatch.from_arrays(
            [table.column(key).take(pa.array(doc[part])).combine_chunks(), pa.array(start[part]), pa.array(length[part]),
             pa.array(cut, pa.binary()), pa.array(sizes[doc[part]]), pa.array(sequence + number[part]), pa.array(offset[part])],
            [key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
    return sequence + len(packed)


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences, with a checksum of each piece's ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
