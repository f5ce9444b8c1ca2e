"""Whitening of embeddings: principal components scaled to unit variance.

Vectors are rounded to a grid of 1/64 first, so that equal vectors are found
exactly and the model is fitted on every distinct vector once; thousands of
copies of one text don't bend it. Sums and covariances come from Spark; only
the covariance matrix, as large as the vector is long, reaches the driver,
where its largest eigenpairs are found by contour integration.

Rows are left out if their vector is null, has null or non-finite entries, or
has another length than most distinct vectors (on a tie the longer). Entries
beyond 2**40 grid steps count as that far. Without usable rows, or if all
vectors are equal, there are no components and so no whitened values.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.llm.eigen import largest_eigenpairs
from streamtally.llm.stored import stored

#: Grid steps per unit, and the grid number of zero.
STEPS = 64
ZERO = 1_000_000
_FARTHEST = float(2**40)


@dataclass
class Whitening:
    """A fitted model: ``n`` distinct vectors with their ``sums``, and one column of ``projection`` per component."""

    n: int
    sums: np.ndarray
    projection: np.ndarray
    explained: np.ndarray
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.n, 1)


def on_grid(vectors: DataFrame, column: str) -> DataFrame:
    """Rows with a usable vector, with its grid numbers as ``x`` (array of long)."""

    def finite(entry: Column) -> Column:
        return F.coalesce(F.abs(entry) < float("inf"), F.lit(False))

    def number(entry: Column) -> Column:
        steps = entry.cast("double") * STEPS
        return F.floor(F.greatest(F.least(steps, F.lit(_FARTHEST)), F.lit(-_FARTHEST))) + ZERO

    return vectors.where(F.col(column).isNotNull() & F.forall(column, finite)).withColumn("x", F.transform(column, number))


def _matrix(x: pa.Array) -> np.ndarray:
    flat = x.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(x), -1)


def _covariance(fit: DataFrame, mean: np.ndarray, n: int, projection: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the vectors ``fit``, projected if asked; each task adds up its centred products."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                centred = _matrix(batch["x"]) - mean
                centred = centred if projection is None else centred @ projection
                total = total + centred.T @ centred
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    width = len(mean) if projection is None else projection.shape[1]
    cells = fit.select("x").mapInArrow(products, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    out = np.zeros(width * width)
    for cell, value in cells.collect():
        out[cell] = value / n
    return out.reshape(width, width)


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 16) -> Whitening:
    """Fit the ``components`` largest components on the distinct vectors of ``column``."""
    fit = stored(on_grid(vectors, column).select("x").distinct())
    totals = fit.select(F.size("x").alias("length"), F.posexplode("x")).groupBy("length", "pos").agg(F.count("*"), F.sum("col"))
    found = totals.collect()
    if not found:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    n, length = max((count, length) for length, _, count, _ in found)
    sums = np.array([s for _, s in sorted((pos, s) for size, pos, _, s in found if size == length)], np.int64)
    fit = fit.where(F.size("x") == length)
    covariance = _covariance(fit, sums / n, n)
    values, directions = largest_eigenpairs(covariance, components)
    projection = directions / np.sqrt(values)
    explained = values / np.trace(covariance) if len(values) else values
    error = np.abs(_covariance(fit, sums / n, n, projection) - np.eye(len(values))).max() if len(values) else 0.0
    return Whitening(n, sums, projection, explained, float(error))


def _deviations(x: np.ndarray, model: Whitening) -> pa.Array:
    """Sum over dimensions of (n * x - sum) ** 2, exactly; null where it doesn't fit a long."""
    farthest = np.abs(x - np.rint(model.mean).astype(np.int64)).max(initial=0) + 1
    if (int(farthest) * model.n) ** 2 * x.shape[1] < 2**63:
        return pa.array(((x * model.n - model.sums) ** 2).sum(axis=1))
    exact = ((x.astype(object) * model.n - model.sums.astype(object)) ** 2).sum(axis=1)
    return pa.array([int(v) if v < 2**63 else None for v in exact], pa.int64())


def whiten(vectors: DataFrame, model: Whitening, key: str, column: str = "embedding") -> DataFrame:
    """``key``, ``deviation`` and the array ``whitened`` of every usable row.

    ``deviation`` is the squared distance from the mean, times the square of
    the number of fitted vectors, in grid steps: a whole number.
    """
    schema = T.StructType(
        [vectors.schema[key], T.StructField("deviation", T.LongType()), T.StructField("whitened", T.ArrayType(T.DoubleType()))]
    )

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = model.projection.shape[1]
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch["x"])
                flat = ((x - model.mean) @ model.projection).ravel()
                whitened = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * width), pa.array(flat))
                yield pa.RecordBatch.from_arrays([batch[key], _deviations(x, model), whitened], schema.names)

    rows = on_grid(vectors, column).where(F.size("x") == len(model.sums)).select(key, "x")
    return rows.mapInArrow(project, schema)
