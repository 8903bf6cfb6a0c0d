"""Regression jobs over labeled points: ingest, profiles, baselines and descent fits."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import regression as ops
from tessera.operators.descent import LinearModel, plain_descent, ridge_descent
from tessera.session import checkpoint, work_path
from tessera.sources.points import parse_point_lines
from tessera.sources.quarantine import write_by_status
from tessera.sources.tables import read_table, spread

DIM = 12
REG_VALUES = (0.1, 1e-10, 1e-5, 1.0)
GRID_STEPS = (1e-5, 10.0)
GRID_ITERATIONS = (500, 5)


def _points(spark, data_dir) -> DataFrame:
    parsed = parse_point_lines(spread(read_table(spark, data_dir, "point_lines")), DIM)
    return parsed.where(F.col("status") == "valid").select("line_id", "label", "features")


def ingest_points(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    path = path or work_path(spark, "points_ingest")
    lines = write_by_status(parse_point_lines(read_table(spark, data_dir, "point_lines"), DIM), path)
    return lines.where("status = 'valid'").select("line_id", "label", "features")


def _shifted_split(points: DataFrame) -> DataFrame:
    return checkpoint(ops.point_split(ops.shift_labels(points)))


def points_ingest(spark, data_dir):
    return ingest_points(spark, data_dir)


def point_split(spark, data_dir):
    return ops.point_split(_points(spark, data_dir)).select("line_id", "split")


def dataset_profile(spark, data_dir):
    return ops.dataset_profile(_points(spark, data_dir), DIM)


def shift_labels(spark, data_dir):
    return ops.shift_labels(_points(spark, data_dir))


def label_counts(spark, data_dir):
    return ops.label_counts(_points(spark, data_dir))


def mean_label_baseline(spark, data_dir):
    return ops.mean_label_baseline(_shifted_split(_points(spark, data_dir)))


def _descent(split_points: DataFrame, dim: int = DIM, iterations: int = 50):
    moments = ops.split_moments(split_points, dim)
    train = moments.get("train", ops.empty_moments(dim))
    return plain_descent(train, iterations)


def linear_predict(spark, data_dir):
    """Predictions of the 50-iteration descent model for every shifted point."""
    split = _shifted_split(_points(spark, data_dir))
    w, _ = _descent(split)
    return ops.linear_predict(split, w.tolist(), 0.0)


def least_squares_gradient(spark, data_dir, weights=None):
    """Gradient over the train rows at ``weights`` (default: all ones)."""
    split = _shifted_split(_points(spark, data_dir))
    w = weights if weights is not None else [1.0] * DIM
    return ops.least_squares_gradient(split.where(F.col("split") == "train"), w)


def gradient_descent_fit(spark, data_dir):
    w, _ = _descent(_shifted_split(_points(spark, data_dir)))
    return spark.createDataFrame([(j, float(v)) for j, v in enumerate(w)], "position int, weight double")


def training_curve(spark, data_dir):
    _, curve = _descent(_shifted_split(_points(spark, data_dir)))
    rows = [(i, r, (math.log(r) if r and r > 0 else None)) for i, r in enumerate(curve)]
    return spark.createDataFrame(rows, "iteration int, rmse double, log_rmse double")


def _terms(model: LinearModel) -> list:
    return [(f"x{j + 1}", float(v)) for j, v in enumerate(model.weights)] + [("intercept", model.intercept)]


def ridge_fit(spark, data_dir, iterations=500, step=1.0, reg=0.1):
    moments = ops.split_moments(_shifted_split(_points(spark, data_dir)), DIM)
    model = ridge_descent(moments.get("train", ops.empty_moments(DIM)), iterations, step, reg)
    return spark.createDataFrame(_terms(model), "term string, weight double")


def _reg_search(moments):
    train = moments.get("train", ops.empty_moments(DIM))
    rows = []
    for reg in REG_VALUES:
        model = ridge_descent(train, 500, 1.0, reg)
        rows.append((reg, ops.model_rmse(moments, model, "validation")))
    finite = [e for _, e in rows if e is not None]
    best_err = min(finite) if finite else None
    best = next((r for r, e in rows if e == best_err), None)
    return rows, best


def ridge_reg_search(spark, data_dir):
    rows, best = _reg_search(ops.split_moments(_shifted_split(_points(spark, data_dir)), DIM))
    return spark.createDataFrame([(r, e, r == best) for r, e in rows],
                                 "reg_param double, validation_rmse double, best boolean")


def ridge_param_grid(spark, data_dir):
    moments = ops.split_moments(_shifted_split(_points(spark, data_dir)), DIM)
    _, best = _reg_search(moments)
    train = moments.get("train", ops.empty_moments(DIM))
    rows = []
    for step in GRID_STEPS:
        for iterations in GRID_ITERATIONS:
            model = ridge_descent(train, iterations, step, best if best is not None else 0.0)
            rows.append((step, iterations, ops.model_rmse(moments, model, "validation")))
    return spark.createDataFrame(rows, "step double, iterations int, validation_rmse double")


def two_way_interactions(spark, data_dir):
    return ops.two_way_interactions(ops.shift_labels(_points(spark, data_dir)))


def year_regression_report(spark, data_dir):
    """Validation and test RMSE of the baseline, descent, ridge, tuned ridge and interaction
    models, from raw lines (ingested with quarantine)."""
    split = _shifted_split(ingest_points(spark, data_dir))
    moments = ops.split_moments(split, DIM)
    inter = ops.split_moments(ops.two_way_interactions(split), DIM + DIM * DIM)
    train = moments.get("train", ops.empty_moments(DIM))
    base = {r["split"]: r["rmse"] for r in ops.mean_label_baseline(split).collect()}
    w, _ = plain_descent(train, 50)
    _, best = _reg_search(moments)
    models = {
        "descent": (moments, LinearModel(w, 0.0)),
        "ridge": (moments, ridge_descent(train, 500, 1.0, 0.1)),
        "ridge_tuned": (moments, ridge_descent(train, 500, 1.0, best if best is not None else 0.0)),
        "interaction": (inter, ridge_descent(inter.get("train", ops.empty_moments(DIM + DIM * DIM)), 500, 1.0, 1e-10)),
    }
    rows = [("baseline", s, base.get(s)) for s in ("validation", "test")]
    for name, (mom, model) in models.items():
        rows += [(name, s, ops.model_rmse(mom, model, s)) for s in ("validation", "test")]
    rows = [(m, s, (e if e is not None and np.isfinite(e) else None)) for m, s, e in rows]
    return spark.createDataFrame(rows, "model string, split string, rmse double")


# DuckDB statements of the point jobs over the raw tables.
_WS = r"[ \t\r\n\v\f]"
_DEC = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_POINTS = rf"""
pparts AS (
  SELECT line_id, list_transform(string_split(regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g'), ','),
                                 lambda v: regexp_replace(v, '^{_WS}+|{_WS}+$', '', 'g')) AS f
  FROM point_lines),
points AS (
  SELECT line_id, v[1] AS label, v[2:13] AS features FROM (
    SELECT line_id, list_transform(f, lambda x: CAST(x AS DOUBLE)) AS v FROM pparts
    WHERE len(f) = 13 AND list_bool_and(list_transform(f, lambda x: regexp_full_match(x, '{_DEC}'))))
  WHERE list_bool_and(list_transform(v, lambda x: isfinite(x)))),
shifted AS (SELECT line_id, label - (SELECT min(label) FROM points) AS label, features FROM points),
point_splits AS (
  SELECT line_id, CASE WHEN u < 0.8 THEN 'train' WHEN u < 0.9 THEN 'validation' ELSE 'test' END AS split
  FROM (SELECT line_id, ('0x' || substr(md5('42:' || line_id), 1, 8))::UBIGINT / 4294967296.0 AS u FROM points))"""


def _points_sql(body: str) -> str:
    return f"WITH {_POINTS}\n{body}"


POINTS_INGEST_SQL = _points_sql("SELECT line_id, label, features FROM points")
POINT_SPLIT_SQL = _points_sql("SELECT line_id, split FROM point_splits")
DATASET_PROFILE_SQL = _points_sql(
    "SELECT count(*) AS points, 12 AS dimension, min(label) AS min_label, max(label) AS max_label, ["
    + ", ".join(f"coalesce(sum(features[{j + 1}]), 0.0)" for j in range(DIM)) + "] AS feature_sums FROM points")
SHIFT_LABELS_SQL = _points_sql("SELECT line_id, label, features FROM shifted")
LABEL_COUNTS_SQL = _points_sql("SELECT label, count(*) AS points FROM points GROUP BY label")
MEAN_LABEL_BASELINE_SQL = _points_sql(
    "SELECT split, sqrt(avg(power(label - (SELECT avg(label) FROM shifted JOIN point_splits USING (line_id) "
    "WHERE split = 'train'), 2))) AS rmse FROM shifted JOIN point_splits USING (line_id) GROUP BY split")
LEAST_SQUARES_GRADIENT_SQL = _points_sql(
    "SELECT CAST(j - 1 AS INTEGER) AS position, coalesce(sum((list_sum(features) - label) * features[j]), 0.0) "
    "AS gradient FROM shifted JOIN point_splits USING (line_id) CROSS JOIN range(1, 13) r(j) WHERE split = 'train' "
    "GROUP BY j")
TWO_WAY_INTERACTIONS_SQL = _points_sql(
    "SELECT line_id, label, list_concat(features, flatten(list_transform(features, "
    "lambda a: list_transform(features, lambda b: a * b)))) AS features FROM shifted")
