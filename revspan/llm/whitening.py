"""Embedding whitening with eigenvectors refined in mixed precision.

Embeddings are counted in steps of 1/256, so that sums over any number of them
are exact. The covariance of the distinct vectors is summed on the executors.
Its eigenvectors are found in single precision and then corrected by
Ogita-Aishima iterations, which consist of matrix products in extended
precision and double the correct digits each time. Eigenvalues too close to
be told apart by that step are separated by a small problem of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revspan.sources.tables import storage_root

STEPS = 256
COMPONENTS = 4
# Rows worked on at once.
BLOCK = 8192


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))), F.lit(False))


def _in_steps(vectors: pa.Array, steps: int) -> Iterator[np.ndarray]:
    """Whole steps of each vector."""
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * steps).astype(np.int64)
    offsets = vectors.offsets.to_numpy()
    return (values[a:b] for a, b in zip(offsets - offsets[0], offsets[1:] - offsets[0]))


def _pack(row: np.ndarray) -> bytes:
    """A vector in as few bytes as its largest entry allows, the same for equal vectors."""
    largest = np.abs(row).max(initial=0)
    return row.astype("<i2" if largest < 1 << 15 else "<i4" if largest < 1 << 31 else "<i8").tobytes()


def _unpack(packed: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Matrices of up to ``BLOCK`` vectors."""
    for a in range(0, len(packed), BLOCK):
        rows = (v.as_buffer() for v in packed.slice(a, BLOCK))
        yield np.array([np.frombuffer(v, f"<i{v.size // size}") for v in rows], np.int64)


def distinct_vectors(rows: DataFrame, vector: str, steps: int = STEPS) -> DataFrame:
    """Each vector once, as ``size`` and ``packed``, from usable rows."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_in_steps(batch.column(0), steps))
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(len, found), pa.int32()), pa.array(map(_pack, found), pa.binary())], ["size", "packed"])

    return rows.select(vector).mapInArrow(pack, "size int, packed binary").distinct()


def _summed(vectors: DataFrame, size: int, values, shape: tuple[int, ...]) -> np.ndarray:
    """The sum over all vectors of what ``values`` gives for a block of them, an array of ``shape``."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for block in _unpack(batch.column(0), size):
                total += values(block)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

    # One partial sum for each core, however many partitions there are.
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    cells = vectors.select("packed").coalesce(cores).mapInArrow(partial, "at long, value double").groupBy("at").agg(
        F.sum("value").alias("value"))
    out = np.zeros(int(np.prod(shape)))
    for at, value in cells.collect():  # as many rows as the array has entries
        out[at] = value
    return out.reshape(shape)


def refined_eigenvectors(matrix: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of a symmetric matrix, both in extended precision."""
    a = matrix.astype(np.longdouble)
    scale = np.abs(a).max()
    if not scale:
        return np.zeros(len(a), np.longdouble), np.eye(len(a), dtype=np.longdouble)
    a = a / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    size, one, largest = np.linalg.norm(a), np.eye(len(a), dtype=np.longdouble), np.inf
    for _ in range(rounds):
        off, product = one - x.T @ x, x.T @ a @ x
        values = np.diag(product) / (1 - np.diag(off))
        bound = 2 * (np.linalg.norm(product - np.diag(values)) + size * np.linalg.norm(off))
        order = np.argsort(-values)
        x, values = x[:, order], values[order]
        for cluster in np.split(np.arange(len(a)), np.flatnonzero(-np.diff(values) > bound) + 1):
            if len(cluster) > 1:
                # Shifted by their mean, close eigenvalues lie far apart for their size.
                own = x[:, cluster]
                part = own.T @ (a @ own) - values[cluster].mean() * (own.T @ own)
                spread = np.abs(part).max() or 1
                x[:, cluster] = own @ np.linalg.eigh((part / spread).astype(np.float64))[1][:, ::-1]
        off, product = one - x.T @ x, x.T @ a @ x
        values = np.diag(product) / (1 - np.diag(off))
        gap = values - values[:, None]
        # What rounding alone may part stays as the sub-problem left it.
        apart = np.abs(gap) > 64 * np.finfo(np.longdouble).eps * size
        above = np.triu(np.where(apart, (product + values * off) / np.where(apart, gap, 1), off / 2), 1)
        # Opposite entries add up to what is missing to right angles, whatever rounding did to the first.
        change = above + np.tril(off, -1) - above.T + np.diag(np.diag(off) / 2)
        x = x + x @ change
        before, largest = largest, np.abs(change).max()
        if largest < 1e-17 or largest > before / 2:
            break
    order = np.argsort(-values)
    return values[order] * scale, x[:, order]


@dataclass
class Whitening:
    """A fitted whitening: ``basis`` has one column per component, each divided by its standard deviation."""

    count: int
    sums: np.ndarray
    basis: np.ndarray
    explained: list[float]
    identity_error: float

    def apply(self, block: np.ndarray) -> np.ndarray:
        return (block - self.sums / self.count) @ self.basis


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on the result of ``distinct_vectors``, or return None if it is empty.

    Vectors of another length than most are left out. Directions in which
    the vectors don't differ can't be whitened and give no component.
    """
    most = vectors.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    if most is None or not most["size"]:
        return None
    size, count = most["size"], most["count"]
    vectors = vectors.where(F.col("size") == size)
    # A first sum about a sample vector finds the middle; the products are then taken about it.
    start = next(_unpack(pa.array([vectors.first()["packed"]]), size))[0]
    shifted = _summed(vectors, size, lambda block: (block - start).sum(axis=0), (size,))
    sums = np.array([int(s) + count * int(o) for s, o in zip(shifted, start)], object)
    middle = np.array([(2 * s + count) // (2 * count) for s in sums], np.int64)

    def products(block: np.ndarray) -> np.ndarray:
        centred = (block - middle).astype(np.float64)
        return centred.T @ centred

    rest = np.array([s - count * int(m) for s, m in zip(sums, middle)], np.longdouble) / count
    covariance = _summed(vectors, size, products, (size, size)).astype(np.longdouble) / count - np.outer(rest, rest)
    values, basis = refined_eigenvectors(covariance)
    kept = int((values[:components] > 1e-13 * np.trace(covariance)).sum())
    basis = (basis[:, :kept] / np.sqrt(values[:kept])).astype(np.float64)
    found = Whitening(count, sums.astype(np.float64), basis, [float(v / np.trace(covariance)) for v in values[:kept]], 0.0)
    measured = _summed(vectors, size, lambda block: found.apply(block).T @ found.apply(block), (kept, kept)) / count
    found.identity_error = float(np.abs(measured - np.eye(kept)).max(initial=0))
    found.sums = sums
    return found


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS,
           steps: int = STEPS) -> tuple[DataFrame, Whitening | None]:
    """Whitened embeddings, and the fit they come from.

    One row per usable row: ``key``, deviation and whitened, an array with one
    value per component. ``deviation`` is the exact squared distance from the
    mean, times the squared number of distinct vectors. Rows whose vector is
    null, has a null or non-finite entry or another length than most are left
    out. Repeated rows and null keys give a row each but count once in the
    fit; other columns are ignored. An empty table gives no rows.
    """
    storage_root(rows.sparkSession)
    rows = rows.select(F.col(key), F.col(vector).alias("vector")).where(usable(F.col("vector")))
    found = fit(distinct_vectors(rows, "vector", steps).checkpoint(), components)
    schema = f"`{key}` {rows.schema[key].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>"
    if found is None:
        return rows.sparkSession.createDataFrame([], schema), None
    size = len(found.sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, mean = found.sums, Whitening(found.count, found.sums.astype(np.float64), found.basis, [], 0.0)
        largest = max(map(abs, sums))
        for batch in (b.slice(a, BLOCK) for b in batches for a in range(0, len(b), BLOCK)):
            block = np.array(list(_in_steps(batch.column(1), steps)), np.int64).reshape(-1, size)
            bound = (found.count * int(np.abs(block).max(initial=0)) + largest) ** 2 * size
            exact = np.int64 if bound < 1 << 63 else object
            deviation = ((found.count * block.astype(exact) - sums.astype(exact)) ** 2).sum(axis=1)
            values = mean.apply(block)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([Decimal(int(d)) for d in deviation], pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(np.arange(0, values.size + 1, max(1, values.shape[1]), np.int32)
                                          if values.size else np.zeros(len(block) + 1, np.int32), values.ravel())],
                [key, "deviation", "whitened"])

    return rows.where(F.size("vector") == size).mapInArrow(project, schema), found


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four whitened components of every embedding, with the quality of the fit."""
    rows, found = whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    explained = found.explained if found else []
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(found.count if found else 0).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"), "whitened",
        F.element_at(F.array(*map(F.lit, explained)).cast("array<double>"), F.col("at") + 1).alias("explained"),
        F.lit(found.identity_error if found else 0.0).alias("identity_error"))
