"""Byte-level BPE through a lazily determinised finite-state transducer.

A token sequence is the BPE encoding of its bytes exactly when every pair of
neighbouring tokens is, so encoding needs no merging passes. A non-deterministic
transducer follows all tokens that may still be open; sets of them become states
of a deterministic one the first time they are met. As the bytes read so far
have one encoding, each step puts out the token that would end there. The tokens
that stay are those met on the way back from the end of the piece; no token waits
longer than the longest one takes.

All distinct pieces of a batch of texts go through the transducer side by side,
one byte of each at a time, so that Python works once for a step that many share.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revspan.llm.arrow_text import byte_view, slices

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The states met so far are dropped beyond this count, and found anew, which bounds the memory of each process.
STATES = 250_000
# Texts are encoded together up to this many bytes; pieces of more bytes than SIDE_BY_SIDE go on their own.
BATCH_BYTES = 2_000_000
SIDE_BY_SIDE = 256
NEVER = 1 << 60
# A step holds the next state and, in its lowest bits, the token it puts out.
TOKEN_BITS = 24
# Bytes that begin a visible character: ASCII ones, and lead bytes that no white space has.
_VISIBLE = np.zeros(256, bool)
_VISIBLE[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = True


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and ids from the content of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


class Transducer:
    """Bytes to token ids for pieces of text, each by itself.

    Every token must be what merging makes of its own bytes, as it is in any vocabulary learned by merging.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.length = np.zeros(max(self.tokens) + 1, np.int64)
        # The tokens as a tree: node and byte to the next node, and the token that ends at a node.
        self.child: dict[int, int] = {}
        self.ends: dict[int, int] = {}
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                node = self.child.setdefault(node << 8 | byte, len(self.child) + 1)
            self.ends[node] = rank
            self.length[rank] = len(token)
        self.fits: dict[int, bool] = {}
        self.edges: dict[tuple[int, int], list[tuple[bytes, int]]] = {}
        self._reset()

    def _reset(self) -> None:
        # A state is a set of open paths: tree node and, in the lowest bits, one more than the last whole token.
        # Packed into bytes, the paths take a third of the memory that Python's integers need.
        self.paths: list[bytes] = [array("q", [0]).tobytes()]
        self.number = {self.paths[0]: 0}
        self.steps: dict[int, int] = {}
        self.fits.clear()

    def merged(self, token: bytes, below: int) -> list[bytes]:
        """Parts left when the neighbours of lowest rank are merged until none ranks under ``below``."""
        parts = [token[i: i + 1] for i in range(len(token))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, below), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= below:
                break
            parts[i: i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _edge(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """The parts that stand at one edge of a token while it is merged, each with the rank that ends it."""
        edge = self.edges.get((token, side))
        if edge is None:
            parts = self.merged(self.tokens[token], token)
            edge = [] if len(parts) == 1 else [*self._edge(self.ranks[parts[side]], side), (parts[side], token)]
            self.edges[token, side] = edge
        return edge

    def _neighbours(self, a: int, b: int) -> bool:
        """Whether ``a`` and ``b`` stay two tokens when their bytes are merged together.

        Ranks only grow while merging, so the parts beside the border are
        known at any rank; the two stay apart if no pair of them merges first.
        """
        known = self.fits.get(a << TOKEN_BITS | b)
        if known is not None:
            return known
        left, right = self._edge(a, -1), self._edge(b, 0)
        i = j = 0
        known = True
        while known:
            x, until_x = left[i] if i < len(left) else (self.tokens[a], NEVER)
            y, until_y = right[j] if j < len(right) else (self.tokens[b], NEVER)
            across = self.ranks.get(x + y, NEVER)
            # Of equal ranks the leftmost pair merges first.
            if across < until_x and across <= until_y and across < NEVER:
                known = False
            elif until_x == until_y == NEVER:
                break
            elif until_x <= until_y:
                i += 1
            else:
                j += 1
        self.fits[a << TOKEN_BITS | b] = known
        return known

    def _next(self, key: int) -> int:
        """Follow every open path, and find the token with which the encoding of all bytes so far ends."""
        paths, whole = [], -1
        for path in array("q", self.paths[key >> 8]):
            node, last = self.child.get(path >> TOKEN_BITS << 8 | key & 255), (path & (1 << TOKEN_BITS) - 1) - 1
            if node is None:
                continue
            paths.append(node << TOKEN_BITS | last + 1)
            token = self.ends.get(node)
            if token is not None and (last < 0 or self._neighbours(last, token)):
                whole = token
        found = array("q", [*paths, whole + 1]).tobytes()
        state = self.number.setdefault(found, len(self.paths))
        if state == len(self.paths):
            self.paths.append(found)
        step = self.steps[key] = state << TOKEN_BITS | whole
        return step

    def _walk(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, out: np.ndarray) -> None:
        """Read pieces side by side; ``out`` gets the token that each byte puts out."""
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        state = np.zeros(len(starts), np.int64)
        for at in range(int(lengths[0]) if len(lengths) else 0):
            # Pieces that are through stand at the end.
            starts = starts[: np.searchsorted(-lengths, -at)]
            keys, inverse = np.unique(state[: len(starts)] << 8 | data[starts + at], return_inverse=True)
            steps = np.array([self.steps.get(key) or self._next(key) for key in keys.tolist()])[inverse]
            out[starts + at] = steps & (1 << TOKEN_BITS) - 1
            state = steps >> TOKEN_BITS

    def _walk_alone(self, piece: bytes) -> Iterator[int]:
        state = 0
        for byte in piece:
            key = state << 8 | byte
            step = self.steps.get(key) or self._next(key)
            yield step & (1 << TOKEN_BITS) - 1
            state = step >> TOKEN_BITS

    def encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and how many of them stand before each byte."""
        if len(self.paths) > STATES:
            self._reset()
        data, offsets = byte_view(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        ended = np.zeros(len(data), np.int32)
        short = lengths <= SIDE_BY_SIDE
        self._walk(data, starts[short], lengths[short], ended)
        for start, length in zip(starts[~short], lengths[~short]):
            ended[start: start + length] = np.fromiter(
                self._walk_alone(data[start: start + length].tobytes()), np.int32, length)
        stays = np.zeros(len(data), bool)
        last = offsets[1:][lengths > 0] - 1
        starts = starts[lengths > 0]
        while len(last):
            stays[last] = True
            last = last - self.length[ended[last]]
            starts, last = starts[last >= starts], last[last >= starts]
        return ended[stays], np.append(0, np.cumsum(stays))


class ByteBpe:
    """Encoder and decoder for whole texts."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT):
        self.transducer = Transducer(ranks)
        self.pattern = regex.compile(pattern)
        self.token_bytes = [self.transducer.tokens.get(i, b"") for i in range(max(ranks.values()) + 1)]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; null texts have none."""
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return chain.from_iterable(self._encode(part.column(0)) for part in slices(batch, size=BATCH_BYTES))

    def _encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        data, rows = byte_view(texts)
        # A space before a visible character always starts a match of the pattern, so texts are cut there first.
        cut = np.zeros(len(data) + 1, bool)
        cut[:-2] = (data[:-1] == 32) & _VISIBLE[data[1:]]
        cut[rows[1:-1] - 1] = False
        cut[rows] = True
        cuts = np.flatnonzero(cut)
        words = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)])
        words = words.dictionary_encode()
        # Distinct words that begin with such a space are split as one string; the others begin a text.
        spaced = pc.starts_with(words.dictionary, " ").to_numpy(zero_copy_only=False)
        order = np.argsort(~spaced, kind="stable")
        split = [self.pattern.findall("".join(words.dictionary.filter(pa.array(spaced)).to_pylist())),
                 *map(self.pattern.findall, words.dictionary.filter(pa.array(~spaced)).to_pylist())]
        ids, before = self.transducer.encode(pa.array(chain.from_iterable(split), pa.large_string()))
        places = before[byte_view(words.dictionary.take(pa.array(order)))[1]]
        codes = np.argsort(order)[words.indices.to_numpy()]
        counts = np.diff(places)[codes]
        ends = np.append(0, np.cumsum(counts))
        ids = ids[np.repeat(places[codes] - ends[:-1], counts) + np.arange(ends[-1])]
        return iter(np.split(ids, ends[np.searchsorted(cuts, rows[1:-1])]))

    def decode(self, ids: np.ndarray, portion: int = 65_536) -> Iterator[str]:
        """The text, in portions; a character cut by the end of one comes whole with the next."""
        stream = codecs.getincrementaldecoder("utf-8")("replace")
        for at in range(0, len(ids), portion):
            yield stream.decode(b"".join(map(self.token_bytes.__getitem__, ids[at: at + portion].tolist())))
        yield stream.decode(b"", final=True)


@lru_cache(2)
def codec(rank_file: bytes) -> ByteBpe:
    """One codec for each Python process, so that its states serve all of the process's tasks."""
    return ByteBpe(read_ranks(rank_file))


def _rank_file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def token_ids(text: Column, path: str) -> Column:
    """The token ids of each text by the rank file at ``path``; null and empty texts have none."""
    rank_file = _rank_file(path)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids = list(codec(rank_file).encode(texts))
        offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        pa.default_memory_pool().release_unused()  # the process waits for its next task with what it keeps
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))

    return encode(text)


def round_trip(text: Column, path: str) -> Column:
    """Encode and decode each text: a struct of n_tokens, ids_sha256 and decoded_sha256.

    Null and empty texts have no tokens and the digests of nothing; repeated
    rows are encoded each, and an empty table gives no rows.
    """
    rank_file = _rank_file(path)

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pa.Array) -> pa.Array:
        bpe, rows = codec(rank_file), []
        for ids in bpe.encode(texts):
            decoded = hashlib.sha256()
            for portion in bpe.decode(ids):
                decoded.update(portion.encode())
            rows.append((len(ids), hashlib.sha256(ids.astype("<u4")).hexdigest(), decoded.hexdigest()))
        n, ids, decoded = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
            ["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return docs.select("doc_id", round_trip(F.col("text"), default_rank_file()).alias("t")).select("doc_id", "t.*")
