"""A trie of the turns with which conversations begin, and what sharing them saves.

Every first part of a conversation has a digest that chains its turns. A
count-min sketch of all digests never counts too few, so a digest that it counts
once belongs to one conversation, and so do all longer parts of that
conversation: this tail becomes nodes on the spot. Only first parts that may be
shared are shuffled and grouped exactly.

The smallest conversation through a node owns it. Below the first node that a
conversation owns it owns all others on its way, so figures of whole subtrees are
sums of one value per conversation over the conversations through a node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revspan.sources.tables import storage_root

DIGEST = 16
ROWS = 3
# Cells in a row of the sketch. It has about four for each turn, as far as that keeps it small enough to send to
# every worker; with fewer, more first parts than needed are shuffled.
LEAST_CELLS, MOST_CELLS = 1 << 16, 1 << 24
BLOCK = 1 << 16
# Conversations whose numbers differ only below this bit are listed together before their list is hashed.
CHUNK_BITS = 10


def gather_turns(rows: DataFrame, key: str = "conv_id", order: str = "turn") -> DataFrame:
    """One row per conversation: ``key`` and turns, an array of role and text in their order, nulls first.

    Null roles and texts are empty. Turns that tie follow by role and text.
    Rows without a key belong to no conversation and are left out.
    """
    turn = F.struct(F.col(order).alias("at"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.array_sort(F.collect_list(turn)).alias("turns")).select(
        key, F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The chained digest and the length in characters of every turn."""
    for batch in batches:
        turns, out, lengths = batch.column(1), [], []
        for conversation in turns:
            digest, own = bytes(DIGEST), []
            for role, text in ((t["role"].as_py(), t["text"].as_py()) for t in conversation):
                role = role.encode()
                digest = hashlib.blake2b(b"%d:%b%b%b" % (len(role), role, digest, text.encode()),
                                         digest_size=DIGEST).digest()
                own.append(digest)
                lengths.append(len(text))
            out.append(b"".join(own))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(out, pa.binary()),
             pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(len(o) // DIGEST for o in out)]), pa.int32()),
                                      pa.array(lengths, pa.int32()))], ["key", "digests", "chars"])


def _cells(digests: pa.Array, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """For each digest its cell in every row of the sketch, and where the digests of each conversation begin."""
    joined = np.frombuffer(b"".join(digests.to_pylist()), "<u4").reshape(-1, DIGEST // 4)
    lengths = pc.binary_length(digests).to_numpy(zero_copy_only=False) // DIGEST
    return joined[:, :ROWS] % cells, np.append(0, np.cumsum(lengths))


def possibly_shared(paths: DataFrame, cells: int) -> np.ndarray:
    """The count-min sketch of all digests, reduced to whether a cell was counted more than once."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((ROWS, cells), np.uint8)
        for batch in batches:
            found, _ = _cells(batch.column(0), cells)
            for row in range(ROWS):
                at, n = np.unique(found[:, row], return_counts=True)
                table[row, at] = np.minimum(2, table[row, at] + n)
        blocks = table.reshape(-1, BLOCK)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(blocks))), pa.array([b.tobytes() for b in blocks], pa.binary())], ["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, total = None, None
        for batch in batches:
            for number, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts = np.frombuffer(counts.as_buffer(), np.uint8)
                if number != block:
                    if total is not None:
                        yield _packed(block, total)
                    block, total = number, counts
                else:
                    total = np.minimum(2, total + counts)
        if total is not None:
            yield _packed(block, total)

    def _packed(block: int, total: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([block]), pa.array([np.packbits(total > 1).tobytes()])], ["block", "bits"])

    merged = paths.select("digests").mapInArrow(count, "block long, counts binary").repartition("block") \
        .sortWithinPartitions("block").mapInArrow(add, "block long, bits binary")
    out = np.zeros((ROWS * cells // BLOCK, BLOCK // 8), np.uint8)
    for block, bits in merged.collect():  # a bit for each cell
        out[block] = np.frombuffer(bits, np.uint8)
    return np.unpackbits(out).astype(bool).reshape(ROWS, cells)


def _screen(shared: np.ndarray):
    """Add to each conversation how many of its first parts may be shared, and keep only their digests."""
    bits = np.packbits(shared)

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.unpackbits(bits).astype(bool).reshape(shared.shape)
        for batch in batches:
            cells, first = _cells(batch.column(1), shared.shape[1])
            alone = np.append(~np.logical_and.reduce([table[row, cells[:, row]] for row in range(ROWS)]), True)
            # The first digest counted once, at or behind the start of each conversation.
            single = np.flatnonzero(alone)
            depth = np.minimum(single[np.searchsorted(single, first[:-1])], first[1:]) - first[:-1]
            kept = [d.as_py()[: DIGEST * n] for d, n in zip(batch.column(1), depth.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), batch.column(2), pa.array(np.diff(first).astype(np.int32)),
                 pa.array(depth.astype(np.int32))], ["key", "digests", "chars", "length", "shared"])

    return screen


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the lists of each node one after the other, without ever holding them all."""
    node, state = None, None
    done = lambda: pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([state.hexdigest()])], ["node", "ends"])
    for batch in batches:
        for own, listed in zip(batch.column(0).to_pylist(), batch.column(1)):
            if own != node:
                if state:
                    yield done()
                node, state = own, hashlib.sha256()
            else:
                state.update(b",")
            state.update(listed.as_buffer())
    if state:
        yield done()


def prefix_trie(conversations: DataFrame, key: str = "conv_id", cells: int | None = None) -> DataFrame:
    """One row per distinct first part of a conversation, from the empty one (depth 0) on.

    ``conversations`` has an integer ``key``, unique and never null, and turns,
    as ``gather_turns`` gives them; null or empty turns make a conversation that
    only the root has. Columns: ``key`` (the smallest conversation that begins
    like this), depth, parent (the same of the part without its last turn, null
    for the root), n_convs, n_children, n_leaves (nodes below without children, or
    1 for such a node itself), saved_chars (characters of text that needn't be
    processed again, in the node and below) and ends_sha256 (of the numbers of
    conversations that end here, ascending and joined by commas). An empty
    table gives no rows, and other columns are ignored.
    """
    storage_root(conversations.sparkSession)
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    paths = conversations.select(F.col(key).cast("long").alias("key"), turns.alias("turns")).mapInArrow(
        _digests, "key long, digests binary, chars array<int>").checkpoint()
    if cells is None:
        total = paths.agg(F.sum(F.size("chars"))).first()[0] or 0
        cells = min(MOST_CELLS, max(LEAST_CELLS, 4 << total.bit_length()))
    ways = paths.mapInArrow(_screen(possibly_shared(paths, cells)),
                            "key long, digests binary, chars array<int>, length int, shared int").checkpoint()

    # The empty digest stands for the root. Digests chain their turns, so equal ones have equal depth.
    part = lambda depth: F.when(depth > 0, F.substring("digests", DIGEST * (depth - 1) + 1, F.lit(DIGEST))).otherwise(
        F.lit(b""))
    steps = lambda frame, *more: frame.select(
        "key", "length", "digests", "chars", *more, F.explode(F.sequence(F.lit(0), "shared")).alias("depth")).withColumn(
        "node", part(F.col("depth")))
    nodes = steps(ways).groupBy("node").agg(
        F.min("key").alias("owner"), F.first("depth").alias("depth"), F.count("*").alias("n_convs"),
        F.count_if(F.col("length") == F.col("depth")).alias("ended"),
        F.max(F.when(F.col("depth") > 0, F.get("chars", F.col("depth") - 1)).otherwise(0)).alias("chars"))
    below = Window.partitionBy("owner").orderBy(F.desc("depth"))
    nodes = nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("chars")).withColumn(
        "saved_on_way", F.sum("saved").over(below)).checkpoint()

    # What each conversation owns of the parts that may be shared; from there on its tail is its own anyway.
    owned = nodes.groupBy(F.col("owner").alias("key")).agg(
        F.min("depth").alias("top"), F.sum("saved").alias("own_saved"),
        F.max(F.struct("depth", (F.col("ended") == F.col("n_convs")).alias("leaf"))).alias("last"))
    tail = F.col("length") > F.col("shared")
    ways = ways.join(owned, "key", "left").select(
        "key", "digests", "chars", "length", "shared",
        F.coalesce("top", F.when(tail, F.col("shared") + 1)).alias("top"),
        F.coalesce("own_saved", F.lit(0)).alias("own_saved"),
        (tail | F.coalesce((F.col("last.depth") == F.col("length")) & F.col("last.leaf"), F.lit(False))).alias("leaf"),
    ).checkpoint()
    next_depth = F.col("depth") + 1
    sums = steps(ways, "top", "own_saved", "leaf").groupBy("node").agg(
        F.count_if((F.col("top") <= next_depth) & (next_depth <= F.col("length"))).alias("n_children"),
        F.count_if("leaf").alias("n_leaves"), F.sum("own_saved").alias("all_saved"))

    parents = ways.where("top > 0").select("key", part(F.col("top") - 1).alias("node")).join(
        nodes.select("node", F.col("owner").alias("above")), "node").select("key", "above")
    owners = ways.where("top IS NOT NULL").join(parents, "key", "left").select(
        F.col("key").alias("owner"), "top", "own_saved", "above", "shared", "length")
    parent = F.when(F.col("depth") > F.col("top"), F.col("owner")).otherwise(F.col("above")).alias("parent")

    lists = ways.where("length = shared").groupBy(part(F.col("length")).alias("node"), F.shiftright("key", CHUNK_BITS).alias("chunk")).agg(
        F.array_join(F.array_sort(F.collect_list("key")), ",").alias("listed"))
    ends = lists.repartition("node").sortWithinPartitions("node", "chunk").select(
        "node", F.col("listed").cast("binary")).mapInArrow(_hash_lists, "node binary, ends string")
    grouped = nodes.join(sums, "node").join(ends, "node", "left").join(owners.drop("shared", "length"), "owner").select(
        F.col("owner").alias(key), F.col("depth").cast("long").alias("depth"), parent, "n_convs", "n_children", "n_leaves",
        (F.col("all_saved") - F.col("own_saved") + F.col("saved_on_way")).alias("saved_chars"),
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    tails = owners.where(tail).withColumn("depth", F.explode(F.sequence(F.col("shared") + 1, "length")))
    last = F.col("depth") == F.col("length")
    count = lambda n: F.lit(n).cast("long")
    return grouped.unionByName(tails.select(
        F.col("owner").alias(key), F.col("depth").cast("long").alias("depth"), parent, count(1).alias("n_convs"),
        F.when(last, count(0)).otherwise(count(1)).alias("n_children"), count(1).alias("n_leaves"),
        count(0).alias("saved_chars"),
        F.sha2(F.when(last, F.col("owner").cast("string")).otherwise(""), 256).alias("ends_sha256")))
