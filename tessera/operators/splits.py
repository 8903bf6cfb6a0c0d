"""Seeded, key-hashed train / validation / test assignment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.hashing import md5_unit


def split_column(keys: Sequence[Column | str], seed: int,
                 weights: Sequence[tuple[str, float]]) -> Column:
    """Split name from the MD5 fraction of ``"<seed>:<key>:..."`` against cumulative weights.

    Weights are normalized. Membership depends only on the key, so the split is the same for
    any partitioning, row order or re-run.
    """
    total = float(sum(w for _, w in weights))
    u = md5_unit(F.lit(str(seed)), *[F.col(k).cast("string") if isinstance(k, str) else k.cast("string")
                                     for k in keys])
    expr = None
    bound = 0.0
    for i, (name, w) in enumerate(weights):
        bound += w / total
        if i == len(weights) - 1:
            expr = F.lit(name) if expr is None else expr.otherwise(F.lit(name))
        else:
            expr = (F.when(u < bound, F.lit(name)) if expr is None
                    else expr.when(u < bound, F.lit(name)))
    return expr


def assign_split(df: DataFrame, keys: Sequence[str], seed: int,
                 weights: Sequence[tuple[str, float]], split_col: str = "split") -> DataFrame:
    return df.withColumn(split_col, split_column(keys, seed, weights))


TRAIN_VALIDATION_TEST_80_10_10 = (("train", 0.8), ("validation", 0.1), ("test", 0.1))
TRAIN_VALIDATION_TEST_6_2_2 = (("train", 6.0), ("validation", 2.0), ("test", 2.0))
