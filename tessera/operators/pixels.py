"""Per-pixel time series: rescaling, ranges, variability, aggregation over trials or
directions, and per-pixel component images and colors."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.arrays import (array_sum, dot, literal_matrix, mat_vec, series_mean, sum_by_block, sum_by_phase,
                                     with_scalar)
from tessera.functions.evaluation import with_once
from tessera.operators.components import smallest_reachable
from tessera.operators.grouping import join_groups
from tessera.session import checkpoint


def rescale_series(pixels: DataFrame) -> DataFrame:
    """``(v - m) / m`` with ``m`` the series mean; series with mean 0 are left out."""
    m = series_mean(F.col("series"))
    scaled = with_scalar(F.col("series"), m, lambda v, mu: F.try_divide(v - mu, mu))
    return pixels.where(m != 0).select("x", "y", scaled.alias("series"))


def population_std(col: Column) -> Column:
    m = series_mean(col)
    return F.sqrt(array_sum(with_scalar(col, m, lambda v, mu: (v - mu) * (v - mu))) / F.size(col))


def series_range(raw: DataFrame, scaled: DataFrame) -> DataFrame:
    a = raw.agg(F.min(F.array_min("series")).alias("raw_min"), F.max(F.array_max("series")).alias("raw_max"))
    b = scaled.agg(F.min(F.array_min("series")).alias("scaled_min"), F.max(F.array_max("series")).alias("scaled_max"))
    return a.select("raw_min", "raw_max", b.select("scaled_min").scalar().alias("scaled_min"),
                    b.select("scaled_max").scalar().alias("scaled_max"))


def variable_series(raw: DataFrame, scaled: DataFrame, raw_bound: float = 100.0,
                    scaled_bound: float = 0.1) -> DataFrame:
    def pick(df, kind, bound):
        return (df.select(F.lit(kind).alias("kind"), "x", "y", population_std(F.col("series")).alias("stddev"))
                  .where(F.col("stddev") > bound))
    return pick(raw, "raw", raw_bound).unionByName(pick(scaled, "rescaled", scaled_bound))


def series_sum_by_phase(scaled: DataFrame, period: int = 20) -> DataFrame:
    return scaled.select("x", "y", sum_by_phase(F.col("series"), period).alias("series"))


def series_sum_by_block(scaled: DataFrame, block: int = 20) -> DataFrame:
    return scaled.select("x", "y", sum_by_block(F.col("series"), block).alias("series"))


def series_mean_by_position(scaled: DataFrame) -> DataFrame:
    return (scaled.select(F.posexplode("series").alias("position", "v"))
                  .groupBy(F.col("position").cast("int").alias("position")).agg(F.avg("v").alias("mean")))


def correlated_regions(pixels: DataFrame, correlation: float = 0.5) -> DataFrame:
    """``x, y, region_x, region_y, pixels``: regions of neighbouring pixels whose series rise and fall together.

    Pixels that differ by 1 in one coordinate are linked when the Pearson correlation of their series, rounded to 9
    decimals, is at least ``correlation``; chains of links of any length make one region, named by its pixel with the
    smallest x, then y. A constant series has no links. Each series meets two neighbours, never the whole image.
    """
    single = pixels.groupBy("x", "y").agg(F.min("series").alias("series"))
    varied = single.where(F.array_min("series") != F.array_max("series"))
    centered = with_once(varied.select(F.struct("x", "y").alias("at"), "series"), with_scalar(F.col("series"), series_mean(F.col("series")), lambda v, m: v - m), "c")
    unit = checkpoint(centered.select("at", with_scalar(F.col("c"), F.sqrt(dot(F.col("c"), F.col("c"))), lambda v, n: v / n).alias("unit")), "unit-series")
    beside = F.explode(F.array(*[F.struct((F.col("at.x") + dx).alias("x"), (F.col("at.y") + dy).alias("y")) for dx, dy in ((1, 0), (0, 1))]))
    near = unit.select(F.col("at").alias("u"), F.col("unit").alias("first"), beside.alias("at")).join(unit, "at")
    links = near.where(F.round(dot(F.col("first"), F.col("unit")), 9) >= correlation).select("u", F.col("at").alias("v"))
    found = checkpoint(smallest_reachable(links), "regions")
    named = single.select(F.struct("x", "y").alias("node")).join(found, "node", "left").select("node", F.coalesce("component", "node").alias("region"))
    sizes = found.groupBy(F.col("component").alias("region")).agg(F.count("*").alias("pixels"))
    return join_groups(named, sizes, "region", "pixels").select(
        "node.x", "node.y", F.col("region.x").alias("region_x"), F.col("region.y").alias("region_y"), F.coalesce("pixels", F.lit(1)).cast("bigint").alias("pixels"))


def center_vectors(scaled: DataFrame, mean: np.ndarray) -> DataFrame:
    m = F.array(*[F.lit(float(v)) for v in mean])
    return scaled.select("x", "y", F.zip_with("series", m, lambda v, mu: v - mu).alias("centered"))


def phase_matrix(length: int, period: int) -> list[list[float]]:
    """The m x length matrix whose product with a series gives its phase sums."""
    return [[1.0 if i % period == j else 0.0 for i in range(length)] for j in range(period)]


def block_matrix(length: int, block: int) -> list[list[float]]:
    return [[1.0 if i // block == b else 0.0 for i in range(length)] for b in range(length // block)]


def series_linear_map(scaled: DataFrame, matrix) -> DataFrame:
    return scaled.select("x", "y", mat_vec(literal_matrix(matrix), F.col("series")).alias("series"))


def score_image(scored: DataFrame) -> DataFrame:
    """One row per variant, pixel and component (1-based) from ``(variant, x, y, scores)``."""
    return scored.select("variant", "x", "y", F.posexplode("scores").alias("component", "score")).withColumn(
        "component", (F.col("component") + 1).cast("int"))


def polar_colors(scored: DataFrame, scales: dict[str, float]) -> DataFrame:
    """RGB of each pixel from its first two scores ``a``, ``b`` per variant, read straight
    from the ``(variant, x, y, scores)`` rows (no regrouping).

    Hue ``((atan2(-a, -b) + pi/2) mod 2 pi) / 2 pi``, value ``scale * hypot(a, b)``, full
    saturation; each channel ``v (1 - max(0, min(q, 4 - q, 1)))`` with ``q = (n + 6h) mod 6``
    for n = 5, 3, 1, then multiplied by the scale again and clipped to [0, 1].
    """
    wide = scored.select("variant", "x", "y", F.get(F.col("scores"), 0).alias("a"),
                         F.get(F.col("scores"), 1).alias("b"))
    scale = F.coalesce(*[F.when(F.col("variant") == k, F.lit(float(v))) for k, v in scales.items()], F.lit(1.0))
    a, b = F.col("a"), F.col("b")
    h = F.pmod(F.atan2(-a, -b) + F.lit(math.pi / 2), F.lit(2 * math.pi)) / F.lit(2 * math.pi)
    v = scale * F.sqrt(a * a + b * b)

    def channel(n):
        q = F.pmod(F.lit(float(n)) + 6 * h, F.lit(6.0))
        c = v * (1 - F.greatest(F.lit(0.0), F.least(q, 4 - q, F.lit(1.0))))
        return F.least(F.greatest(c * scale, F.lit(0.0)), F.lit(1.0))
    return wide.select("variant", "x", "y", channel(5).alias("red"), channel(3).alias("green"), channel(1).alias("blue"))
