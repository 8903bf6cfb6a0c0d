"""Model-quality expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substitute for a probability of exactly 0 (and 1 - it for exactly 1) in log loss.
LOG_LOSS_EPSILON = 1e-11


def log_loss(p: Column, y: Column, eps: float = LOG_LOSS_EPSILON) -> Column:
    """-ln p for y = 1, -ln(1 - p) for y = 0; only p of exactly 0 or 1 is replaced."""
    q = F.when(p == 0.0, F.lit(eps)).when(p == 1.0, F.lit(1.0 - eps)).otherwise(p)
    return F.when(y == 1.0, -F.ln(q)).otherwise(-F.ln(F.lit(1.0) - q))
