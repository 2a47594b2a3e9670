"""Whitening embeddings: uncorrelated components of variance one, the strongest directions first.

Tasks add up the scatter of the centred vectors, a table of dimensions by dimensions at any number of rows. A pivoted
Cholesky factor of it is rotated until its columns are at right angles (one-sided Jacobi): their squared lengths are the
eigenvalues, and the columns, brought to length one, the components. Working on the factor instead of the covariance keeps
small eigenvalues as exact as large ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COMPONENTS = 32
STEPS_PER_UNIT = 64
OFFSET = 1_000_000
_MOST_SWEEPS = 60


class Moments(NamedTuple):
    """Of ``n`` vectors: sums per dimension, the mean as ``base + rest``, and the covariance with divisor ``n``."""

    n: int
    sums: list
    base: np.ndarray
    rest: np.ndarray
    covariance: np.ndarray


class Axes(NamedTuple):
    """``vectors[:, k]`` is the component with the ``k``-th largest variance, ``values[k]``; those without variance are absent."""

    values: np.ndarray
    vectors: np.ndarray


def is_usable(vector: Column) -> Column:
    """Whether a vector has entries, and all of them are finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _centred(vectors: pa.Array, base: np.ndarray, rest: np.ndarray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), len(base)) - base - rest


def moments(vectors: DataFrame, column: str) -> Moments:
    """The moments of an array column without nulls, of whole numbers or doubles. All arrays must be of one length.

    Sums of whole numbers are exact, and so is their mean to double precision, however far it is from zero.
    """
    entries = vectors.select(F.posexplode(column).alias("i", "x")).groupBy("i").agg(F.count("*").alias("n"), F.sum("x").alias("s"))
    found = entries.orderBy("i").collect()
    if len({r["n"] for r in found}) > 1:
        raise ValueError(f"the arrays in {column} differ in length")
    n, sums, d = found[0]["n"] if found else 0, [r["s"] for r in found], len(found)
    base, rest = np.array([s // n for s in sums]), np.array([s % n / n for s in sums])

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((d, d))
        for batch in batches:
            x = _centred(batch.column(0), base, rest)
            total += x.T @ x
        i, j = np.triu_indices(d)
        yield pa.record_batch([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])], ["i", "j", "value"])

    parts = vectors.select(column).mapInArrow(scatter, "i int, j int, value double")
    covariance = np.zeros((d, d))
    for i, j, value in parts.groupBy("i", "j").agg(F.sum("value")).collect():
        covariance[i, j] = covariance[j, i] = value / n
    return Moments(n, sums, base, rest, covariance)


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """G with ``G @ G.T`` equal to the matrix: a triangular factor but for the order of its rows, with a column for each rank."""
    left, columns = matrix.copy(), []
    least = len(matrix) * np.finfo(float).eps * matrix.diagonal().max(initial=0)
    while len(columns) < len(matrix):
        pivot = left.diagonal().argmax()
        if left[pivot, pivot] <= least:
            break
        column = left[:, pivot] / np.sqrt(left[pivot, pivot])
        left -= np.outer(column, column)
        left[pivot] = left[:, pivot] = 0
        columns.append(column)
    return np.array(columns).reshape(len(columns), len(matrix)).T


def _rounds(n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every pair of ``n`` columns once, in rounds of pairs that share none."""
    order = np.arange(n + n % 2)
    for _ in range(len(order) - 1):
        a, b = order[: len(order) // 2], order[len(order) // 2 :][::-1]
        real = (a < n) & (b < n)
        yield a[real], b[real]
        order[1:] = np.roll(order[1:], 1)


def principal_axes(covariance: np.ndarray) -> Axes:
    """Eigenvalues and unit eigenvectors of a covariance, falling; each vector's largest entry is positive."""
    g = pivoted_cholesky(covariance)
    tolerance = len(g) * np.finfo(float).eps
    for _ in range(_MOST_SWEEPS):
        worst = 0.0
        for a, b in _rounds(g.shape[1]):
            x, y = g[:, a], g[:, b]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            cosine = np.abs(xy) / np.sqrt(xx * yy)
            worst = max(worst, cosine.max(initial=0))
            slope = (yy - xx) / (2 * np.where(xy == 0, 1, xy))
            tangent = np.where(xy == 0, 0, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)))
            c = 1 / np.hypot(1, tangent)
            g[:, a], g[:, b] = c * (x - tangent * y), c * (tangent * x + y)
        if worst <= tolerance:
            break
    lengths = np.sqrt((g * g).sum(0))
    order = np.argsort(-lengths, kind="stable")
    vectors = g[:, order] / lengths[order]
    signs = np.sign(vectors[np.abs(vectors).argmax(0), np.arange(len(order))]) if len(order) else np.ones(0)
    return Axes(lengths[order] ** 2, vectors * signs)


def whiten(vectors: DataFrame, column: str, fitted: Moments, axes: Axes, name: str = "whitened") -> DataFrame:
    """Adds each vector's coordinates on the axes, every one scaled to variance one over the vectors of the fit."""
    scaled, base, rest = axes.vectors / np.sqrt(axes.values), fitted.base, fitted.rest

    @F.arrow_udf("array<double>")
    def project(x: pa.Array) -> pa.Array:
        found = _centred(x, base, rest) @ scaled
        return pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * found.shape[1], found.ravel())

    return vectors.withColumn(name, project(column))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for every usable embedding and its 32 strongest components.

    Embeddings are null-free and finite, or left out; entries count in whole steps of 1/64. ``deviation`` is the exact squared
    distance of ``n`` times the vector from the sum of all, null where that is no 64-bit number. ``explained`` is the
    component's share of the variance, and ``identity_error`` tells how far the covariance of all whitened vectors is from
    the identity. Repeated rows each count. Equal vectors alone have no components, so they give no rows, like an empty table.
    """
    table = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS_PER_UNIT).cast("long") + OFFSET)
    vectors = table.select("vec_id", F.when(is_usable(F.col("embedding")), steps).alias("x")).where("x is not null")
    fitted = moments(vectors, "x")
    every = principal_axes(fitted.covariance)
    axes = Axes(every.values[:COMPONENTS], every.vectors[:, :COMPONENTS])
    done = whiten(vectors, "x", fitted, axes)
    error = np.abs(moments(done, "whitened").covariance - np.eye(len(axes.values))).max(initial=0)
    shares = (axes.values / fitted.covariance.trace()).tolist()
    gaps = F.zip_with("x", F.lit(fitted.sums or [0]), lambda x, s: fitted.n * x - s)
    deviation = F.aggregate(gaps, F.lit(0).cast("long"), lambda total, g: F.try_add(total, F.try_multiply(g, g)))
    measured = done.select("vec_id", "whitened", deviation.alias("deviation"))
    return measured.select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened")).select(
        "vec_id",
        (F.col("i") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(shares or [0.0]), F.col("i")).alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )
