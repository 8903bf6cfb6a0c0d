"""Least squares and PCA for vectors too long for a d x d matrix.

Both need that matrix only to multiply it with a few vectors. ``X^T (X V)`` is one pass over the rows: each
task multiplies its own, and partial results of d x k numbers are added in a tree. The driver and the tasks
hold a few such arrays, whatever the number of rows.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tessera.operators.pca import orient

# Functions of this module run inside Python tasks; ship them by value so that executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_NUMBERS = 4_000_000  # numbers of a batch multiplied at once


def _blocks(batch: pa.RecordBatch, column: str, dim: int) -> Iterator[tuple[int, np.ndarray]]:
    """The vectors of a batch as matrices of bounded size, each with the number of its first row."""
    rows = max(1, BLOCK_NUMBERS // dim)
    for start in range(0, batch.num_rows, rows):
        part = batch.column(column).slice(start, rows)
        yield start, part.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(part), dim)


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for blob in batch.column("part").to_pylist():
            part = np.frombuffer(blob)
            total = part.copy() if total is None else total + part
    if total is not None:
        yield pa.record_batch({"part": pa.array([total.tobytes()], pa.binary())})


def _summed(df: DataFrame, columns: list[str], part: Callable, size: int, fan_in: int = 32) -> np.ndarray:
    """The sum of the arrays ``part(batch)`` over all batches; at most ``fan_in`` of them reach the driver."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            total += part(batch)
        yield pa.record_batch({"part": pa.array([total.tobytes()], pa.binary())})

    sums = df.select(*columns).mapInArrow(fold, "part binary")
    tasks = df.rdd.getNumPartitions()
    while tasks > fan_in:
        tasks = max(fan_in, tasks // fan_in)
        sums = sums.repartition(tasks).mapInArrow(_added, "part binary")
    return sum((np.frombuffer(r["part"]) for r in sums.collect()), np.zeros(size))


def gram_product(df: DataFrame, vec_col: str, vectors: np.ndarray, center: np.ndarray | None = None) -> np.ndarray:
    """``X^T (X V)`` for the d x k array ``vectors``; rows are shifted by ``center`` first."""
    dim, k = vectors.shape

    def part(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros((dim, k))
        for _, x in _blocks(batch, vec_col, dim):
            x = x if center is None else x - center
            total += x.T @ (x @ vectors)
        return total.ravel()

    return _summed(df, [vec_col], part, dim * k).reshape(dim, k)


@dataclass(frozen=True)
class WideMoments:
    """What the descent functions need of a table of long vectors; each ``product`` is a pass over it."""
    n: int
    sum_x: np.ndarray
    sum_y: float
    yty: float
    xty: np.ndarray
    product: Callable[[np.ndarray], np.ndarray]

    @property
    def dim(self) -> int:
        return len(self.sum_x)

    def augmented(self) -> "WideMoments":
        """Moments of ``(x, 1)``: the extra coordinate carries an intercept."""
        def product(w: np.ndarray) -> np.ndarray:
            return np.append(self.product(w[:-1]) + self.sum_x * w[-1], self.sum_x @ w[:-1] + self.n * w[-1])
        return WideMoments(self.n, np.append(self.sum_x, self.n), self.sum_y, self.yty, np.append(self.xty, self.sum_y), product)


def wide_moments(df: DataFrame, vec_col: str, dim: int, label_col: str) -> WideMoments:
    """Sums of one pass over ``df``, which should be persisted: a descent reads it once for each iteration."""

    def part(batch: pa.RecordBatch) -> np.ndarray:
        y = batch.column(label_col).to_numpy(zero_copy_only=False).astype(float)
        total = np.zeros(3 + 2 * dim)
        total[:3] = len(y), y.sum(), y @ y
        for start, x in _blocks(batch, vec_col, dim):
            total[3:3 + dim] += x.sum(axis=0)
            total[3 + dim:] += y[start:start + len(x)] @ x
        return total

    sums = _summed(df, [vec_col, label_col], part, 3 + 2 * dim)
    return WideMoments(int(sums[0]), sums[3:3 + dim], float(sums[1]), float(sums[2]), sums[3 + dim:],
                       lambda w: gram_product(df, vec_col, w[:, None])[:, 0])


@dataclass(frozen=True)
class LeadingComponents:
    mean: np.ndarray             # (d,)
    eigenvalues: np.ndarray      # (k,), descending
    components: np.ndarray       # (k, d), unit rows
    total_variance: float
    n: int

    def shares(self) -> np.ndarray:
        return self.eigenvalues / self.total_variance if self.total_variance else np.full_like(self.eigenvalues, np.nan)


def leading_components(df: DataFrame, vec_col: str, dim: int, k: int, spare: int = 10, most_passes: int = 30,
                       tolerance: float = 1e-9, seed: int = 1) -> LeadingComponents:
    """The ``k`` leading principal components by randomised subspace iteration; ``df`` should be persisted.

    A random subspace of k + ``spare`` directions is multiplied with the covariance (which divides by n) until no
    leading eigenvalue changes by more than ``tolerance`` of the largest, or ``most_passes`` passes are over.
    Components closer to each other than that aren't told apart. A table without rows has zero components.
    """
    def first(batch: pa.RecordBatch) -> np.ndarray:
        return np.append(sum((x.sum(axis=0) for _, x in _blocks(batch, vec_col, dim)), np.zeros(dim)), batch.num_rows)

    sums = _summed(df, [vec_col], first, dim + 1)
    n, k = int(sums[-1]), min(k, dim)
    if not n:
        return LeadingComponents(np.zeros(dim), np.zeros(k), np.zeros((k, dim)), 0.0, 0)
    mean = sums[:-1] / n

    def squares(batch: pa.RecordBatch) -> np.ndarray:
        return np.array([sum(float(((x - mean) ** 2).sum()) for _, x in _blocks(batch, vec_col, dim))])

    total = float(_summed(df, [vec_col], squares, 1)[0]) / n
    space, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(dim, min(dim, k + spare))))
    values = np.full(k, math.inf)
    for _ in range(most_passes):
        image = gram_product(df, vec_col, space, mean) / n
        found, turn = np.linalg.eigh((space.T @ image + image.T @ space) / 2)
        newest, vectors = found[::-1][:k], (space @ turn[:, ::-1][:, :k]).T
        settled = np.abs(newest - values).max() <= tolerance * max(newest[0], 1e-300)
        values = newest
        if settled:
            break
        space, _ = np.linalg.qr(image)
    return LeadingComponents(mean, np.maximum(values, 0.0), orient(vectors), total, n)
