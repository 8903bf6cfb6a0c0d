"""Principal component analysis of vector columns.

Moments come from one distributed pass (``vector_moments``); the d x d eigenproblem is
solved with NumPy on the Spark driver; scores and reconstructions are column expressions
with the components as literals, so they stay inside the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.arrays import dot, literal_vector, mat_vec, with_scalar
from tessera.operators.moments import vector_moments


@dataclass(frozen=True)
class PCAModel:
    mean: np.ndarray             # (d,)
    covariance: np.ndarray       # (d, d), divided by n
    eigenvalues: np.ndarray      # (d,), descending
    components: np.ndarray       # (k, d), unit rows
    n: int

    @property
    def k(self) -> int:
        return int(self.components.shape[0])

    def shares(self) -> np.ndarray:
        total = self.eigenvalues.sum()
        return self.eigenvalues / total if total else np.full_like(self.eigenvalues, np.nan)


def orient(vectors: np.ndarray) -> np.ndarray:
    """Flip each row so that its entry of largest magnitude (the first on a tie) is positive."""
    out = vectors.copy()
    for r in range(out.shape[0]):
        idx = int(np.argmax(np.abs(out[r])))
        if out[r, idx] < 0:
            out[r] = -out[r]
    return out


def eigen(cov: np.ndarray, k: int):
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values = values[order]
    comps = orient(vectors[:, order[:k]].T)
    return values, comps


def covariance_moments(df: DataFrame, vec_col: str, dim: int):
    """Population mean and covariance in two passes (the second over centered rows)."""
    first = vector_moments(df, vec_col, dim).get(None)
    if first is None or first.n == 0:
        return 0, np.zeros(dim), np.zeros((dim, dim))
    mean = first.mean()
    second = vector_moments(df, vec_col, dim, center=mean)[None]
    centered_mean = second.sum_x / second.n
    cov = second.xtx / second.n - np.outer(centered_mean, centered_mean)
    return first.n, mean, (cov + cov.T) / 2.0


def mapped_pca(model: PCAModel, matrix, k: int) -> PCAModel:
    """PCA of ``M v`` from the moments of ``v``: mean ``M mu`` and covariance ``M C M^T``.

    A linear map of the rows needs no new pass over the data.
    """
    m = np.asarray(matrix, dtype=float)
    cov = m @ model.covariance @ m.T
    cov = (cov + cov.T) / 2.0
    values, comps = eigen(cov, min(k, m.shape[0]))
    return PCAModel(m @ model.mean, cov, values, comps, model.n)


def fit_pca(df: DataFrame, vec_col: str, dim: int, k: int) -> PCAModel:
    n, mean, cov = covariance_moments(df, vec_col, dim)
    values, comps = eigen(cov, min(k, dim))
    return PCAModel(mean, cov, values, comps, n)


def scores(df: DataFrame, model: PCAModel, vec_col: str, out_col: str = "scores") -> Column:
    """Projection of the row itself (not centered) on each component."""
    return mat_vec(F.array(*[literal_vector(c) for c in model.components]), F.col(vec_col)).alias(out_col)


def reconstruct(vec_col: str, model: PCAModel, component: int = 0) -> Column:
    """``m + (c . (v - m)) c`` with the row centered first."""
    m = literal_vector(model.mean)
    c = literal_vector(model.components[component])
    centered = F.zip_with(F.col(vec_col), m, lambda v, mu: v - mu)
    shifted = with_scalar(c, dot(c, centered), lambda ci, t: ci * t)
    return F.zip_with(m, shifted, lambda mu, d: mu + d)


def covariance_table(spark: SparkSession, cov: np.ndarray) -> DataFrame:
    d = cov.shape[0]
    rows = [(i, j, float(cov[i, j])) for i in range(d) for j in range(d)]
    return spark.createDataFrame(rows, "i int, j int, covariance double")


def eigen_table(spark: SparkSession, model: PCAModel) -> DataFrame:
    rows = [(r + 1, float(v), [float(x) for x in model.components[r]] if r < model.k else None)
            for r, v in enumerate(model.eigenvalues)]
    return spark.createDataFrame(rows, "rank int, eigenvalue double, component array<double>")
