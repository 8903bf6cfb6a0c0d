"""Connected components of large link tables, with every step on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % (1 << 40))).collect()[0]
    return row[0], row[1]


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node, component`` for every id in ``links`` (``u, v``, of any type with an order): the smallest id it can reach.

    Each step ties the neighbours of every id to the smallest among them, first the larger
    neighbours and then the smaller ones, until only stars around the smallest ids are left. The
    number of steps grows with the logarithm of a component's size.
    """
    star = checkpoint(links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                      .distinct(), "links")
    before = _state(star)
    while before[0]:
        both = star.union(star.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.u", "e.v").where("u != v").distinct())
        star = checkpoint(small, "links")
        after = _state(star)
        if after == before:
            break
        before = after
    return star.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        star.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
