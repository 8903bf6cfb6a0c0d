"""Joins with groups of very different sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, parts: int = 10_000) -> DataFrame:
    """Left join of ``rows`` with ``groups``, which has one row per ``key`` and says in ``size`` how many
    rows share it.

    There are fewer than ``parts`` groups with more than one in ``parts`` of all these rows, so these are
    broadcast, and their rows stay where they are. No task gets a large share of what is shuffled.
    """
    total = groups.agg(F.sum(size)).collect()[0][0] or 0
    large = F.col(size) * parts > total
    hot = F.broadcast(groups.where(large))
    rest = rows.join(hot.select(key), key, "left_anti").join(groups.where(~large), key, "left")
    return rows.join(hot, key).unionByName(rest)
