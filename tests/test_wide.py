"""Solvers without a d x d matrix, against those with one."""

import numpy as np
import pytest

from tessera.operators.descent import plain_descent, ridge_descent, rmse_from_moments
from tessera.operators.moments import vector_moments
from tessera.operators.pca import fit_pca
from tessera.operators.wide import gram_product, leading_components, wide_moments


def frame(spark, x, y=None):
    y = np.zeros(len(x)) if y is None else y
    return spark.createDataFrame([(v.tolist(), float(t)) for v, t in zip(x, y)], "features array<double>, label double").repartition(3).cache()


def test_descents_equal_those_on_the_full_matrix(spark):
    rng = np.random.default_rng(3)
    x = rng.random((200, 12))
    df = frame(spark, x, x @ rng.normal(size=12) + 2 + rng.normal(size=200) / 10)
    full, wide = vector_moments(df, "features", 12, "label")[None], wide_moments(df, "features", 12, "label")
    (w1, c1), (w2, c2) = plain_descent(full, 8), plain_descent(wide, 8)
    assert np.allclose(w1, w2, atol=1e-10) and np.allclose(c1, c2, atol=1e-10)
    a, b = ridge_descent(full, 8), ridge_descent(wide, 8)
    assert np.allclose(a.augmented(), b.augmented(), atol=1e-10)
    assert rmse_from_moments(full, a) == pytest.approx(rmse_from_moments(wide, b))


def test_twenty_thousand_features(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(60, 20_000)) / 140
    df = frame(spark, x, x @ rng.normal(size=20_000))
    _, curve = plain_descent(wide_moments(df, "features", 20_000, "label"), 4, step=20.0)
    assert curve == sorted(curve, reverse=True) and curve[-1] < 0.8 * curve[0]


def test_leading_components_equal_the_full_decomposition(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 40)) * np.linspace(3, 0.1, 40) ** 2 + 7
    df = frame(spark, x)
    full, few = fit_pca(df, "features", 40, 3), leading_components(df, "features", 40, 3)
    assert np.allclose(few.eigenvalues, full.eigenvalues[:3], rtol=1e-8)
    assert np.allclose(few.components, full.components, atol=1e-3)
    assert np.allclose(few.shares(), full.shares()[:3], rtol=1e-8) and np.allclose(few.mean, full.mean)


def test_odd_tables(spark):
    none = leading_components(frame(spark, np.ones((1, 4))).limit(0), "features", 4, 2)
    assert none.n == 0 and not none.components.any()
    same = leading_components(frame(spark, np.ones((9, 4))), "features", 4, 2)
    assert same.n == 9 and not same.eigenvalues.any()
    assert np.allclose(gram_product(frame(spark, np.eye(4)), "features", np.eye(4)[:, :2]), np.eye(4)[:, :2])
