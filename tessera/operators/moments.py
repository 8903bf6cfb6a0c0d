"""First and second moments of vector columns in one distributed pass.

Each task folds its Arrow batches into ``n``, ``sum x``, ``X^T X`` (and, with a label,
``X^T y``, ``sum y``, ``y^T y``) per group with NumPy and returns them packed; partial sums
are added in a tree, so the driver only ever holds a few d x d arrays. Everything a least-squares fit, a covariance or a PCA needs follows from these.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Functions of this module run inside Python tasks; ship them by value so that executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Moments:
    n: int
    sum_x: np.ndarray          # (d,)
    xtx: np.ndarray            # (d, d)
    sum_y: float = 0.0
    yty: float = 0.0
    xty: np.ndarray | None = None  # (d,)

    @property
    def dim(self) -> int:
        return int(self.sum_x.shape[0])

    def product(self, w: np.ndarray) -> np.ndarray:
        """``X^T X w``."""
        return self.xtx @ w

    def mean(self) -> np.ndarray:
        return self.sum_x / self.n

    def covariance(self) -> np.ndarray:
        """Population covariance (divides by n)."""
        mu = self.mean()
        return self.xtx / self.n - np.outer(mu, mu)

    def augmented(self) -> "Moments":
        """Moments of ``(x, 1)``: the extra coordinate carries an intercept."""
        d = self.dim
        xtx = np.empty((d + 1, d + 1))
        xtx[:d, :d] = self.xtx
        xtx[:d, d] = xtx[d, :d] = self.sum_x
        xtx[d, d] = self.n
        xty = None if self.xty is None else np.append(self.xty, self.sum_y)
        return Moments(self.n, np.append(self.sum_x, self.n), xtx, self.sum_y, self.yty, xty)


def _fold(vec_col: str, label_col: str | None, group_col: str | None, dim: int,
          center: np.ndarray | None):
    def fold(batches):
        acc: dict = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            lists = batch.column(vec_col)
            if isinstance(lists, pa.ChunkedArray):
                lists = lists.combine_chunks()
            x = np.asarray(lists.flatten().to_numpy(zero_copy_only=False), dtype=np.float64)
            x = x.reshape(batch.num_rows, dim)
            if center is not None:
                x = x - center
            y = (np.asarray(batch.column(label_col).to_numpy(zero_copy_only=False), dtype=np.float64)
                 if label_col else None)
            groups = (np.asarray(batch.column(group_col).to_pylist(), dtype=object)
                      if group_col else None)
            keys = [None] if groups is None else sorted(set(groups.tolist()), key=str)
            for key in keys:
                if groups is None:
                    xs, ys = x, y
                else:
                    mask = groups == key
                    xs = x[mask]
                    ys = None if y is None else y[mask]
                a = acc.setdefault(key, np.zeros(_size(dim)))
                a[0] += xs.shape[0]
                a[3:3 + dim] += xs.sum(axis=0)
                a[3 + 2 * dim:] += (xs.T @ xs).ravel()
                if ys is not None:
                    a[1] += float(ys.sum())
                    a[2] += float(ys @ ys)
                    a[3 + dim:3 + 2 * dim] += xs.T @ ys
        for key, flat in acc.items():
            yield pa.RecordBatch.from_pydict(
                {"_group": pa.array([None if key is None else str(key)], pa.string()),
                 "_blob": pa.array([flat.tobytes()], pa.binary())})
    return fold


def _size(dim: int) -> int:
    return 3 + 2 * dim + dim * dim


def _merge(batches):
    """Add the partial blobs of each group (second level of the reduction)."""
    acc: dict = {}
    for batch in batches:
        for g, b in zip(batch.column("_group").to_pylist(), batch.column("_blob").to_pylist()):
            v = np.frombuffer(b, dtype=np.float64)
            acc[g] = v.copy() if g not in acc else acc[g] + v
    for g, v in acc.items():
        yield pa.RecordBatch.from_pydict({"_group": pa.array([g], pa.string()),
                                          "_blob": pa.array([v.tobytes()], pa.binary())})


def vector_moments(df: DataFrame, vec_col: str, dim: int, label_col: str | None = None,
                   group_col: str | None = None, center: np.ndarray | None = None,
                   fan_in: int = 32) -> dict:
    """Moments per value of ``group_col`` (key ``None`` without groups).

    Rows must carry exactly ``dim`` non-null values in ``vec_col``. With ``center`` the
    vectors are shifted first, which keeps the second moments well conditioned. Each task
    returns one packed partial sum per group; with more than ``fan_in`` tasks the partials are
    added in a second distributed level, so the driver receives at most ``fan_in`` of them
    per group, each of size about d x d.
    """
    cols = [vec_col] + ([label_col] if label_col else []) + ([group_col] if group_col else [])
    partial = df.select(*cols).mapInArrow(
        _fold(vec_col, label_col, group_col, dim, None if center is None else np.asarray(center, float)),
        "_group string, _blob binary")
    if df.rdd.getNumPartitions() > fan_in:
        partial = partial.repartition(fan_in).mapInArrow(_merge, "_group string, _blob binary")
    out: dict = {}
    for r in partial.collect():
        v = np.frombuffer(r["_blob"], dtype=np.float64)
        out[r["_group"]] = v.copy() if r["_group"] not in out else out[r["_group"]] + v
    result = {}
    for key, flat in out.items():
        n = int(round(flat[0]))
        sx = flat[3:3 + dim]
        xty = flat[3 + dim:3 + 2 * dim]
        xtx = flat[3 + 2 * dim:].reshape(dim, dim)
        result[key] = Moments(n, sx, xtx, float(flat[1]), float(flat[2]),
                              xty if label_col else None)
    return result
