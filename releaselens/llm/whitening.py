"""Whitening of embeddings, from exact covariances.

Entries are rounded down to integers in steps of 1 / SCALE and moved by OFFSET.  The covariance of integers can
be computed without any rounding: in a block of vectors each dimension is less its smallest value there, and
its bit planes are packed across the vectors into words.  The number of ones in the AND of two planes, weighted
by both planes' places, adds up to the cross-products.  They are summed and centred as integers.  Only then the
eigenvectors are taken, in double precision, and vectors are projected on those of the largest eigenvalues.

Sums travel as 32-bit limbs, so that they can't overflow.  What reaches the driver is the square of the number
of dimensions, whatever the number of vectors.

A vector that is null, empty or holds null, NaN or infinite entries has no result, nor has one whose length
isn't the commonest (of equally common ones the longest).  An entry beyond LIMIT counts as LIMIT.  Repeated
rows count each time.  Directions without variance are no components, so that equal vectors, or none, have none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE, OFFSET = 64, 1_000_000
LIMIT = 2.0**50
COMPONENTS = 32
BLOCK = 8192  # vectors whose bit planes are packed together
LIMBS = 5
RESULT = "struct<deviation:long,whitened:array<double>>"


def integer_vectors(vectors: pa.Array) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """The length of each vector, 0 for one that can't be used, and the integers of all vectors of each length."""
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    entries = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # null entries become NaN
    ends = np.cumsum(sizes)
    bad = np.bincount(np.repeat(np.arange(len(sizes)), sizes)[~np.isfinite(entries)], minlength=len(sizes)) > 0
    lengths = np.where(bad, 0, sizes)
    found = {}
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = (ends[lengths == length] - length)[:, None] + np.arange(length)
        found[length] = np.floor(SCALE * np.clip(entries[rows], -LIMIT, LIMIT)).astype(np.int64) + OFFSET
    return lengths, found


def scatter(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of all columns and of the products of all pairs of columns, as Python integers."""
    least = rows.min(axis=0)
    shifted = rows - least
    bits = [int(top).bit_length() for top in shifted.max(axis=0)]
    padded = np.zeros((-(-len(rows) // 64) * 64, rows.shape[1]), np.int64)
    padded[: len(rows)] = shifted
    owner = np.repeat(np.arange(len(bits)), bits)
    place = np.concatenate([np.arange(b) for b in bits])
    planes = np.empty((len(owner), len(padded) // 64), np.uint64)
    for plane, (column, bit) in enumerate(zip(owner, place)):
        planes[plane] = np.packbits((padded[:, column] >> bit & 1).astype(np.uint8)).view(np.uint64)

    kind = np.int64 if 2 * max(bits) + len(rows).bit_length() < 63 else object
    weights = np.array([1 << int(b) for b in place], kind)
    low = np.zeros(len(bits), object)
    products = np.zeros((len(bits), len(bits)), object)
    if len(owner):
        ones = np.zeros((len(owner), len(owner)), np.int64)
        for plane in range(len(owner)):
            ones[plane, plane:] = np.bitwise_count(planes[plane] & planes[plane:]).sum(axis=1)
        ones = np.triu(ones) + np.triu(ones, 1).T
        firsts = np.flatnonzero(np.diff(owner, prepend=-1))
        used = owner[firsts]
        low[used] = np.add.reduceat(np.diag(ones).astype(kind) * weights, firsts)
        weighted = np.add.reduceat(ones.astype(kind) * weights[:, None] * weights, firsts, axis=0)
        products[np.ix_(used, used)] = np.add.reduceat(weighted, firsts, axis=1)
    base = least.astype(object)
    mixed = np.outer(base, low)
    return low + len(rows) * base, products + mixed + mixed.T + len(rows) * np.outer(base, base)


def _limbs(values: np.ndarray) -> list[pa.Array]:
    """Sums of limbs are limbs of the sum; the last one has the sign."""
    last = 32 * (LIMBS - 1)
    columns = [[v >> 32 * i & 0xFFFFFFFF for v in values] for i in range(LIMBS - 1)]
    return [pa.array(c, pa.int64()) for c in [*columns, [v >> last for v in values]]]


def _partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts, sums and products of the task's vectors of each length, as rows of limbs."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for length, rows in integer_vectors(batch.column(0))[1].items():
            upper = np.triu_indices(length)
            for first in range(0, len(rows), BLOCK):
                block = rows[first : first + BLOCK]
                sums, products = scatter(block)
                here = np.concatenate([np.array([len(block)], object), sums, products[upper]])
                totals[length] = totals.get(length, 0) + here
    for length, values in totals.items():
        columns = [pa.array(np.full(len(values), length)), pa.array(np.arange(len(values))), *_limbs(values)]
        yield pa.RecordBatch.from_arrays(columns, ["length", "place", *(f"limb_{i}" for i in range(LIMBS))])


@dataclass
class Whitening:
    """What a table of vectors is whitened with: `axes` has a column for each component."""

    count: int
    sums: np.ndarray  # of each dimension, as Python integers
    axes: np.ndarray
    variances: np.ndarray  # of the components, falling
    explained: np.ndarray  # each component's share of all variance

    def deviations(self, rows: np.ndarray) -> np.ndarray:
        """count * (row - mean), exactly."""
        largest = self.count * (int(np.abs(rows).max(initial=0)) + 1)
        if largest < 1 << 62:
            return self.count * rows - self.sums.astype(np.int64)
        return self.count * rows.astype(object) - self.sums

    def project(self, deviations: np.ndarray) -> np.ndarray:
        return (deviations / self.count).astype(float) @ self.axes / np.sqrt(self.variances)


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Learn from all vectors of the table."""
    limbs = [f"limb_{i}" for i in range(LIMBS)]
    kinds = "length long, place long, " + ", ".join(f"{limb} long" for limb in limbs)
    partial = vectors.select(vector_col).mapInArrow(_partial_sums, kinds)
    sums = partial.groupBy("length", "place").agg(*(F.sum(limb).alias(limb) for limb in limbs)).persist()
    counts = sums.where("place = 0").select("length", *limbs).collect()  # a row for each length of vectors
    if not counts:
        sums.unpersist()
        return Whitening(0, np.zeros(0, object), np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    value = lambda row: sum(row[limb] << 32 * i for i, limb in enumerate(limbs))
    count, length = max((value(row), row.length) for row in counts)
    rows = sums.where((F.col("length") == length) & (F.col("place") > 0)).orderBy("place").collect()
    sums.unpersist()
    values = np.array([value(row) for row in rows], object)
    totals, upper = values[:length], np.triu_indices(length)
    centred = np.zeros((length, length))
    centred[upper] = (count * values[length:] - totals[upper[0]] * totals[upper[1]]) / (count * count)
    centred = np.triu(centred) + np.triu(centred, 1).T

    variances, axes = np.linalg.eigh(centred)
    variances, axes = variances[::-1], axes[:, ::-1]
    kept = min(components, int((variances > variances[0] * length * np.finfo(float).eps).sum()))
    return Whitening(count, totals, axes[:, :kept], variances[:kept], variances[:kept] / max(np.trace(centred), 1e-300))


def whitened(vectors: DataFrame, model: Whitening, vector_col: str = "embedding") -> Column:
    """Per vector: `whitened`, its value on each component, and `deviation`, its squared distance from the mean.

    The deviation is that of integers, times the square of the number of vectors; it is null beyond 64 bits.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def transform(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for batch in batches:
            lengths, found = integer_vectors(batch)
            own = lengths == len(model.sums) if len(model.sums) else np.zeros(len(lengths), bool)
            places = np.full(len(batch), -1)
            places[own] = np.arange(own.sum())
            deviations = model.deviations(found.get(len(model.sums), np.zeros((0, len(model.sums)), np.int64)))
            squares = np.square(deviations.astype(float)).sum(axis=1)
            if (squares >= 2.0**62).any():
                exact = [sum(int(v) ** 2 for v in row) for row in deviations]
                squares = pa.array([v if v < 1 << 63 else None for v in exact], pa.int64())
            else:
                squares = pa.array(np.square(deviations.astype(np.int64)).sum(axis=1))
            values = model.project(deviations) if len(deviations) else np.zeros((0, len(model.variances)))
            bounds = pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1])
            lists = pa.ListArray.from_arrays(bounds, pa.array(values.ravel()))
            result = pa.StructArray.from_arrays([squares, lists], ["deviation", "whitened"])
            yield result.take(pa.array(places, mask=~own))

    return F.arrow_udf(transform, RESULT)(vector_col)


def identity_error(whitened_vectors: DataFrame, column: str, model: Whitening) -> float:
    """How far the covariance of whitened vectors is from the identity, in its worst entry."""
    size = len(model.variances)
    if not size:
        return 0.0

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            rows = batch.column(0).drop_null().flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            rows = np.hstack([rows, np.ones((len(rows), 1))])
            total += rows.T @ rows
        places = pa.array(np.arange(total.size))
        yield pa.RecordBatch.from_arrays([places, pa.array(total.ravel())], ["place", "sum"])

    sums = whitened_vectors.select(column).mapInArrow(add_up, "place long, sum double").groupBy("place").agg(F.sum("sum"))
    total = np.array([row[1] for row in sums.orderBy("place").collect()]).reshape(size + 1, size + 1) / model.count
    mean = total[:-1, -1]
    return float(np.abs(total[:-1, :-1] - np.outer(mean, mean) - np.eye(size)).max())
