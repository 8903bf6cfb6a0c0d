"""Full-batch gradient descent for least squares, on sufficient statistics.

The least-squares gradient over a table is ``X^T X w - X^T y``, so one distributed pass
(``tessera.operators.moments``) serves every iteration, every step size and every
regularization value; the loops below only touch d x d NumPy arrays on the Spark driver. For vectors too
long for that, ``tessera.operators.wide`` gives moments whose product with ``w`` is a pass over the rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tessera.operators.moments import Moments
from tessera.operators.wide import WideMoments


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    intercept: float = 0.0

    def augmented(self) -> np.ndarray:
        return np.append(self.weights, self.intercept)


def rmse_from_moments(m: Moments | WideMoments, model: LinearModel) -> float | None:
    """Root mean squared error of ``w.x + b`` over the rows summarized by ``m``.

    NULL (None) for an empty table or a diverged, non-finite model.
    """
    if m.n == 0:
        return None
    a = m.augmented()
    w = model.augmented()
    with np.errstate(all="ignore"):
        sse = float(w @ a.product(w) - 2.0 * (w @ a.xty) + a.yty)
    if not math.isfinite(sse):
        return None
    return math.sqrt(max(sse, 0.0) / m.n)


def plain_descent(m: Moments | WideMoments, iterations: int = 50, step: float = 1.0):
    """Least squares without intercept: start at 0 and, for i = 0.., record the training
    RMSE, then ``w -= step / (n sqrt(i + 1)) * sum((w.x - y) x)``.

    Returns the final weights and the per-iteration training RMSE (before each update).
    """
    w = np.zeros(m.dim)
    curve = []
    for i in range(iterations):
        curve.append(rmse_from_moments(m, LinearModel(w, 0.0)))
        grad = m.product(w) - m.xty
        w = w - step / (max(m.n, 1) * math.sqrt(i + 1)) * grad  # without rows the gradient is 0
    return w, curve


def ridge_descent(m: Moments | WideMoments, iterations: int = 500, step: float = 1.0, reg: float = 0.1,
                  initial_intercept: float = 1.0) -> LinearModel:
    """L2-regularized descent with an intercept that starts at 1.0 and is regularized.

    For t = 1..iterations: ``e = step / sqrt(t)``, ``g`` the mean gradient of the squared
    error over ``(x, 1)``, and ``(w, b) <- (w, b)(1 - e reg) - e g``. All iterations run.
    """
    a = m.augmented()
    w = np.zeros(a.dim)
    w[-1] = initial_intercept
    with np.errstate(all="ignore"):
        for t in range(1, iterations + 1):
            e = step / math.sqrt(t)
            g = (a.product(w) - a.xty) / max(m.n, 1)
            w = w * (1.0 - e * reg) - e * g
    return LinearModel(w[:-1].copy(), float(w[-1]))


def least_squares_gradient(m: Moments, weights: np.ndarray) -> np.ndarray:
    """``sum((w.x - y) x)`` over the summarized rows."""
    return m.xtx @ np.asarray(weights, float) - m.xty
