"""Least-squares regression over labeled points: profiles, baselines, descent fits and
their evaluation. Fits read per-split sufficient statistics gathered in one pass."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.arrays import dot, literal_vector, outer_flat
from tessera.operators.descent import LinearModel, rmse_from_moments
from tessera.operators.moments import Moments, vector_moments
from tessera.operators.splits import TRAIN_VALIDATION_TEST_80_10_10, assign_split


def point_split(points: DataFrame, seed: int = 42, weights=TRAIN_VALIDATION_TEST_80_10_10) -> DataFrame:
    return assign_split(points, ["line_id"], seed, weights)


def dataset_profile(points: DataFrame, dim: int = 12) -> DataFrame:
    """Count, dimension, label range and per-position feature sums, in one aggregation."""
    return points.agg(
        F.count(F.lit(1)).alias("points"),
        F.lit(dim).cast("int").alias("dimension"),
        F.min("label").alias("min_label"), F.max("label").alias("max_label"),
        F.array(*[F.coalesce(F.sum(F.get(F.col("features"), j)), F.lit(0.0)) for j in range(dim)]).alias("feature_sums"))


def shift_labels(points: DataFrame) -> DataFrame:
    """Labels minus the smallest label (a scalar subquery, evaluated once)."""
    m = points.select(F.min("label")).scalar()
    return points.withColumn("label", F.col("label") - m)


def label_counts(points: DataFrame) -> DataFrame:
    return points.groupBy("label").agg(F.count(F.lit(1)).alias("points"))


def mean_label_baseline(split_points: DataFrame) -> DataFrame:
    m = split_points.where(F.col("split") == "train").select(F.avg("label")).scalar()
    return split_points.groupBy("split").agg(F.sqrt(F.avg(F.pow(F.col("label") - m, 2))).alias("rmse"))


def linear_predict(points: DataFrame, weights: Sequence[float], intercept: float = 0.0) -> DataFrame:
    pred = F.lit(float(intercept)) + dot(literal_vector(weights), F.col("features"))
    return (points.select("line_id", "label", pred.alias("prediction"))
                  .withColumn("squared_error", F.pow(F.col("label") - F.col("prediction"), 2)))


def least_squares_gradient(points: DataFrame, weights: Sequence[float]) -> DataFrame:
    """``sum((w.x - y) x_j)`` per position j, as one aggregation with one sum per position."""
    residual = dot(literal_vector(weights), F.col("features")) - F.col("label")
    d = len(weights)
    row = points.select(residual.alias("_r"), "features").agg(
        F.array(*[F.coalesce(F.sum(F.col("_r") * F.get(F.col("features"), j)), F.lit(0.0)) for j in range(d)]).alias("g"))
    return row.select(F.posexplode("g").alias("position", "gradient")).withColumn("position", F.col("position").cast("int"))


def two_way_interactions(points: DataFrame) -> DataFrame:
    """Features followed by all ordered products ``x_i x_j`` (outer index first)."""
    return points.withColumn("features", F.concat(F.col("features"), outer_flat(F.col("features"))))


def split_moments(split_points: DataFrame, dim: int) -> dict[str, Moments]:
    """Sufficient statistics of (features, label) for every split in one pass."""
    return vector_moments(split_points, "features", dim, label_col="label", group_col="split")


def empty_moments(dim: int) -> Moments:
    return Moments(0, np.zeros(dim), np.zeros((dim, dim)), 0.0, 0.0, np.zeros(dim))


def model_rmse(moments: dict[str, Moments], model: LinearModel, split: str) -> float | None:
    m = moments.get(split)
    return None if m is None else rmse_from_moments(m, model)
