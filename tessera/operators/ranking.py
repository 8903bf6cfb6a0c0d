"""Top-k selection with an explicit, total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with a 1-based rank.

    ``orderBy(...).limit(k)`` is planned as a per-partition top-k followed by one merge of at
    most k rows per partition, so no full sort or global shuffle happens. The order must be
    total (end it with a key) for the result to be deterministic.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, k: int, group: Sequence[str], order: Sequence[Column],
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group with a 1-based rank.

    A ``row_number() <= k`` filter lets Spark insert a partial group limit before the
    exchange, so even a group holding a large share of the rows ships only ``k`` rows per
    map partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
