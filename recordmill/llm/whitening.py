"""Whiten embedding vectors: uncorrelated components of unit variance, from exact sums.

Entries are cut to whole steps of 1/1024.  Each task shifts the steps of a
dimension so that the least is zero and packs every bit of them, over many
rows, into 64-bit words.  The sum of the products of two dimensions is then the
number of rows where a bit of the one meets a bit of the other, weighted by
both bits' values.  All sums are whole numbers, so the result does not depend
on how rows are dealt to tasks, and the mean is taken out before anything is
rounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Steps a unit.
GRID = 1024
# Vectors with entries this far from zero can't be placed on the grid.
FARTHEST = float(1 << 30)
BLOCK_ROWS = 8192
_COMPONENT = T.StructType().add("component", "integer").add("whitened", "double").add("explained", "double")
ADDED = T.StructType().add("n", "long").add("deviation", T.DecimalType(38, 0)).add("components", T.ArrayType(_COMPONENT)).add("identity_error", "double")


@dataclass(frozen=True)
class Whitening:
    """How to whiten vectors of one length, ``rows`` of which were seen."""

    rows: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def usable(vector: Column) -> Column:
    """Whether a vector can be whitened: it and its entries are neither null, non-finite nor beyond FARTHEST."""
    return F.coalesce(F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < FARTHEST)), F.lit(False))


def _steps(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of whole steps."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(x * GRID).astype(np.int64).reshape(len(column), -1)


def _by_length(batch: pa.RecordBatch, vector_col: str) -> Iterator[tuple[int, pa.RecordBatch]]:
    lengths = np.asarray(batch.column(vector_col).value_lengths())
    for length in np.unique(lengths):
        yield int(length), batch.take(pa.array(np.flatnonzero(lengths == length)))


def cross_products(x: np.ndarray) -> np.ndarray:
    """The exact sum over all rows of the product of each two columns of ``x``, as Python integers."""
    n, d = x.shape
    low = x.min(0)
    shifted = x - low
    depth = int(shifted.max()).bit_length()
    words = np.zeros((depth, d, -(-n // 64) * 8), np.uint8)
    for bit in range(depth):
        words[bit, :, : -(-n // 8)] = np.packbits((shifted.T >> bit) & 1 == 1, axis=1)
    words = words.view(np.uint64)
    kind = np.int64 if 2 * depth + n.bit_length() < 63 else object
    weights = np.array([1 << bit for bit in range(depth)], kind)
    products = np.zeros((d, d), kind)
    for i in range(d):
        for bit in range(depth):
            met = np.bitwise_count(words[bit, i] & words[:, i:]).sum(2, dtype=np.int64)
            products[i, i:] += weights[bit] * (weights[:, None] * met).sum(0)
    products = np.triu(products) + np.triu(products, 1).T
    low, sums = low.astype(object), shifted.sum(0).astype(object)
    return products.astype(object) + np.outer(low, sums) + np.outer(sums, low) + n * np.outer(low, low)


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of a task.  A column of ones stands first, so row 0 holds the count and the plain sums."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for length, rows in _by_length(batch, "vector"):
            for start in range(0, len(rows), BLOCK_ROWS):
                x = _steps(rows.column("vector").slice(start, BLOCK_ROWS))
                x = np.column_stack([np.ones(len(x), np.int64), x])
                totals[length] = totals.get(length, 0) + cross_products(x)
    for length, total in totals.items():
        i, j = np.triu_indices(length + 1)
        sums = pa.array([Decimal(v) for v in total[i, j]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(i), length, np.int32)), pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), sums],
            names=["length", "i", "j", "total"],
        )


def _solved(total: np.ndarray, components: int) -> Whitening:
    """The leading axes of exact sums.  Covariances are centred as integers and rounded once."""
    n, sums = total[0, 0], total[0, 1:]
    covariance = ((n * total[1:, 1:] - np.outer(sums, sums)) / (n * n)).astype(np.float64)
    variances, axes = np.linalg.eigh(covariance) if len(sums) else (np.zeros(0), np.zeros((0, 0)))
    variances, axes = variances[::-1], axes[:, ::-1]
    spread = variances > len(sums) * np.finfo(float).eps * variances[:1]
    variances = np.where(spread, variances, 0.0)[:components]
    trace = covariance.trace()
    scaled = axes[:, : np.count_nonzero(variances)] / np.sqrt(variances[variances > 0])
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(scaled.shape[1])).max(initial=0.0)
    return Whitening(n, sums, axes[:, :components], variances, variances / trace if trace else variances, float(error))


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = 8) -> dict[int, Whitening]:
    """What ``whiten`` needs to know of all usable vectors, by their length.

    Only sums leave the tasks, one for each two dimensions.
    """
    rows = vectors.where(usable(F.col(vector_col))).select(F.col(vector_col).alias("vector"))
    sums = rows.mapInArrow(_scatter, "length int, i int, j int, total decimal(38,0)")
    totals: dict[int, np.ndarray] = {}
    for length, i, j, total in sums.groupBy("length", "i", "j").agg(F.sum("total")).collect():
        into = totals.setdefault(length, np.zeros((length + 1, length + 1), object))
        into[i, j] = into[j, i] = int(total)
    return {length: _solved(total, components) for length, total in totals.items()}


def _deviations(x: np.ndarray, model: Whitening) -> pa.Array:
    """The squared distance of each row from the mean, times rows squared: an exact whole number."""
    farthest = model.rows * int(np.abs(x).max(initial=0)) + max(map(abs, model.sums), default=0)
    kind = np.int64 if x.shape[1] * farthest**2 < 1 << 63 else object
    found = ((model.rows * x.astype(kind) - model.sums.astype(kind)) ** 2).sum(1)
    return pa.array([Decimal(int(v)) if v < 10**38 else None for v in found], pa.decimal128(38, 0))


def whiten(vectors: DataFrame, model: dict[int, Whitening], vector_col: str = "embedding") -> DataFrame:
    """The usable rows of ``vectors`` with their place along each component.

    Adds n (how many vectors the model has seen), deviation (the squared
    distance from the mean in grid steps, times n squared), components (number
    from 1, whitened value, and share of the variance explained) and
    identity_error (how far the covariance of the whitened values is from the
    identity at most).  Columns of these names are replaced.

    Rows whose vector is null, or holds null, non-finite or huge entries, are
    left out.  Vectors of different lengths are whitened apart.  A component
    without any variance, as in a table of equal vectors, has a null whitened
    value; an empty vector has no components.  A deviation of over 38 digits is
    null.  Repeated rows count each.  An empty table gives no rows.
    """
    kept = vectors.drop(*(c for c in ADDED.names if c != vector_col))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, rows in _by_length(batch, vector_col):
                known, x = model[length], _steps(rows.column(vector_col))
                mean = (known.sums / known.rows).astype(np.float64)
                spread = known.variances > 0
                scale = np.where(spread, 1 / np.sqrt(np.where(spread, known.variances, 1.0)), np.nan)
                whitened = (x - mean) @ known.axes * scale
                k = len(scale)
                parts = pa.StructArray.from_arrays(
                    [
                        pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                        pa.array(whitened.ravel(), from_pandas=True),
                        pa.array(np.tile(known.explained, len(x))),
                    ],
                    ["component", "whitened", "explained"],
                )
                added = [
                    pa.array(np.full(len(x), known.rows, np.int64)),
                    _deviations(x, known),
                    pa.ListArray.from_arrays(np.arange(0, (len(x) + 1) * k, k, np.int32) if k else np.zeros(len(x) + 1, np.int32), parts),
                    pa.array(np.full(len(x), known.identity_error)),
                ]
                yield pa.RecordBatch.from_arrays([*rows.columns, *added], names=[*rows.schema.names, *ADDED.names])

    return kept.where(usable(F.col(vector_col))).mapInArrow(place, T.StructType([*kept.schema, *ADDED]))
