"""The logistic model with a table of weights, against the one with an array."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.logistic import fit_logistic, score_logistic
from tessera.operators.partitioned_logistic import fit_partitioned, pack_chunks, score_partitioned
from tessera.plans import clicks as plan


@pytest.fixture(scope="module")
def rows(spark):
    """Feature 0 is in every row, most others in few."""
    rng = np.random.default_rng(2)
    data = []
    for i in range(700):
        features = sorted({0, *(int(f) for f in 1 + rng.zipf(1.5, 6) % 300)})
        data.append((i, float(rng.random() < 0.2 + 0.5 * (7 in features)), features, [float(v) for v in rng.integers(1, 4, len(features))]))
    data.append((700, 1.0, [], []))
    return spark.createDataFrame(data, "line_id bigint, label double, indices array<int>, values array<double>").repartition(4).cache()


@pytest.mark.parametrize("values_col", [None, "values"])
def test_same_weights_and_probabilities(spark, rows, values_col):
    direct = fit_logistic(rows, 301, [(3.0, 1e-2)], 4, values_col=values_col)[0]
    table = fit_partitioned(rows, 3.0, 1e-2, 4, values_col=values_col, rows_per_chunk=60)
    got = {r["feature"]: r["weight"] for r in table.collect()}
    assert got.pop(-1) == pytest.approx(direct.intercept, abs=1e-12)
    assert all(abs(got.get(i, 0.0) - w) < 1e-12 for i, w in enumerate(direct.weights))
    want = {r["line_id"]: r["probabilities"][0] for r in score_logistic(rows, [direct], values_col=values_col, keep=["line_id"]).collect()}
    scored = score_partitioned(rows, table, ["line_id"], values_col=values_col, rows_per_chunk=50).collect()
    assert len(scored) == 701 and all(abs(r["probability"] - want[r["line_id"]]) < 1e-12 for r in scored)


def test_a_feature_of_every_row_is_asked_for_once_by_each_chunk(rows):
    chunks = pack_chunks(rows, ["label"], "indices", rows_per_chunk=100)
    asked = chunks.select(F.explode("features").alias("f")).where("f = 0").count()
    assert asked == chunks.count() < 15


def test_unknown_features_and_no_rows(spark, rows):
    none = fit_partitioned(rows.limit(0), 1.0, 0.1, 3)
    assert [tuple(r) for r in none.collect()] == [(-1, 1.0)]
    scores = score_partitioned(rows, none, ["line_id"]).select("probability").distinct().collect()
    assert [r[0] for r in scores] == [pytest.approx(1 / (1 + np.exp(-1)))]
    assert score_partitioned(rows.limit(0), none, ["line_id"]).count() == 0


def test_click_model_is_the_same_both_ways(spark, data_root, monkeypatch):
    monkeypatch.setitem(plan.ONE_HOT_FIT, "iterations", 3)
    data = plan._data(spark, os.path.join(data_root, "sf0.001"))
    direct, table = plan.fit_one_hot(data), plan.fit_one_hot(data, most_direct=10)
    one, two = ({(r["line_id"], r["split"], r["label"]): r["probability"] for r in plan.probabilities(data.one_hot(), m).collect()} for m in (direct, table))
    assert one.keys() == two.keys() and all(abs(one[k] - two[k]) < 1e-12 for k in one)
