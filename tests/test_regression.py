import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import regression as ops
from tessera.operators.descent import plain_descent, ridge_descent, rmse_from_moments
from tessera.operators.moments import vector_moments
from tessera.plans import regression as plan
from tessera.sources.points import parse_point_lines


def _points(spark, rows):
    return spark.createDataFrame([(i, float(y), [float(v) for v in x]) for i, (y, x) in enumerate(rows)],
                                 "line_id bigint, label double, features array<double>")


def test_literal_goldens(spark):
    df = spark.createDataFrame([(3.0, 1.0), (1.0, 2.0), (2.0, 2.0)], "label double, prediction double")
    rmse = df.agg(F.sqrt(F.avg(F.pow(F.col("label") - F.col("prediction"), 2)))).first()[0]
    assert rmse == pytest.approx(1.29099444874)
    pts = _points(spark, [(0, [1, 0.5]), (0, [0.5, 0.5])])
    assert [r["prediction"] for r in ops.linear_predict(pts, [1, 1.5]).orderBy("line_id").collect()] == [1.75, 1.25]
    g = {r[0]: r[1] for r in ops.least_squares_gradient(_points(spark, [(2, [3, 1, 4])]), [1, 1, 1]).collect()}
    assert [g[i] for i in range(3)] == [18, 6, 24]
    g2 = {r[0]: r[1] for r in ops.least_squares_gradient(_points(spark, [(3, [-1.4, 4.2, 2.1])]), [.24, 1.2, -1.4]).collect()}
    assert [g2[i] for i in range(3)] == pytest.approx([1.7304, -5.1912, -2.5956])
    inter = ops.two_way_interactions(_points(spark, [(0, [2, 3]), (0, [1, 2, 3])])).orderBy("line_id").collect()
    assert inter[0]["features"] == [2, 3, 4, 6, 6, 9]
    assert inter[1]["features"] == [1, 2, 3, 1, 2, 3, 2, 4, 6, 3, 6, 9]


def test_point_parser(spark):
    good = "2006.0," + ",".join(["0.5"] * 12)
    lines = [good, good + " ", "", "2006.0," + ",".join(["0.5"] * 11), "2006.0," + ",".join(["0.5"] * 11 + ["nan"]),
             "2006.0," + ",".join(["0.5"] * 11 + [""])]
    raw = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")
    assert [r["status"] for r in parse_point_lines(raw).orderBy("line_id").collect()] == \
        ["valid", "valid", "rejected", "rejected", "rejected", "rejected"]


def _direct_plain(X, y, iters):
    w = np.zeros(X.shape[1])
    errs = []
    for i in range(iters):
        pred = X @ w
        errs.append(math.sqrt(np.mean((pred - y) ** 2)))
        w = w - (1.0 / (len(y) * math.sqrt(i + 1))) * ((pred - y) @ X)
    return w, errs


def _direct_ridge(X, y, iters, step, reg):
    Xa = np.hstack([X, np.ones((len(y), 1))])
    w = np.zeros(Xa.shape[1])
    w[-1] = 1.0
    for t in range(1, iters + 1):
        e = step / math.sqrt(t)
        g = ((Xa @ w - y) @ Xa) / len(y)
        w = w * (1 - e * reg) - e * g
    return w


def test_descent_matches_row_by_row_loop(spark):
    rng = np.random.default_rng(0)
    X = rng.random((200, 4))
    y = X @ np.array([3.0, -1.0, 2.0, 0.5]) + rng.normal(scale=0.1, size=200) + 5
    df = _points(spark, list(zip(y, X.tolist())))
    m = vector_moments(df, "features", 4, label_col="label")[None]
    w, curve = plain_descent(m, 30)
    w2, curve2 = _direct_plain(X, y, 30)
    assert np.allclose(w, w2) and np.allclose(curve, curve2)
    model = ridge_descent(m, 100, 1.0, 0.1)
    wr = _direct_ridge(X, y, 100, 1.0, 0.1)
    assert np.allclose(model.augmented(), wr)
    direct = math.sqrt(np.mean((X @ model.weights + model.intercept - y) ** 2))
    assert rmse_from_moments(m, model) == pytest.approx(direct)


def test_diverging_step_is_null(spark):
    rng = np.random.default_rng(1)
    X = rng.random((50, 3))
    df = _points(spark, list(zip((X.sum(1) * 10).tolist(), X.tolist())))
    m = vector_moments(df, "features", 3, label_col="label")[None]
    assert rmse_from_moments(m, ridge_descent(m, 500, 1e6, 0.0)) is None


def test_report_on_data(spark, small_dir):
    rows = plan.year_regression_report(spark, small_dir).collect()
    assert {(r["model"], r["split"]) for r in rows} == {(m, s) for m in
            ("baseline", "descent", "ridge", "ridge_tuned", "interaction") for s in ("validation", "test")}
    search = plan.ridge_reg_search(spark, small_dir).collect()
    assert sum(r["best"] for r in search) == 1 and len(search) == 4


SQL_CASES = ["points_ingest", "point_split", "dataset_profile", "shift_labels", "label_counts",
             "mean_label_baseline", "least_squares_gradient", "two_way_interactions"]


@pytest.mark.parametrize("name", SQL_CASES)
def test_matches_sql(spark, medium_dir, name):
    from tests.oracle import assert_matches, duck
    assert_matches(getattr(plan, name)(spark, medium_dir), duck(medium_dir), getattr(plan, name.upper() + "_SQL"))
