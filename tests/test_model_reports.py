"""Values of the jobs that fit and compare models."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.metrics import log_loss
from tessera.operators import ratings as ops
from tessera.plans import clicks, ratings


def test_factorization_recovers_planted_structure(spark):
    rng = np.random.default_rng(7)
    users, items = rng.normal(size=(60, 2)), rng.normal(size=(50, 2))
    rows = [(u, i, float(np.clip(3 + users[u] @ items[i], 0.5, 5)), ["train", "train", "train", "validation", "test"][int(rng.integers(5))])
            for u in range(60) for i in range(50) if rng.random() < 0.7]
    split = spark.createDataFrame(rows, "user_id int, item_id int, rating double, split string")
    table, models, best = ops.rank_search(split, ranks=(3, 5))  # two directions and the level of 3
    mean = {r["split"]: r["rmse"] for r in ops.mean_rating_baseline(split).collect()}
    scores = {r["rank"]: r for r in table.collect()}
    assert all(r["validation_rmse"] < 0.5 * mean["validation"] for r in scores.values()), (scores, mean)
    assert scores[best]["best"] and scores[best]["validation_rmse"] == min(r["validation_rmse"] for r in scores.values())
    pairs = split.where("split = 'validation'")
    again = ops.rmse(pairs, ops.predict(models[best], pairs.select("user_id", "item_id")), predicted_col="prediction").first()["rmse"]
    assert again == pytest.approx(scores[best]["validation_rmse"])


def test_factors_give_the_reported_errors(spark, medium_dir):
    factors = ratings.als_fit(spark, medium_dir, ranks=(4,)).collect()
    vectors = {(r["side"], r["id"]): np.array(r["features"]) for r in factors}
    assert {r["rank"] for r in factors} == {4} and all(len(v) == 4 for v in vectors.values())
    errors = [(vectors["user", r["user_id"]] @ vectors["item", r["item_id"]] - r["rating"]) ** 2
              for r in ratings.rating_split(spark, medium_dir).where("split = 'validation'").collect()
              if ("user", r["user_id"]) in vectors and ("item", r["item_id"]) in vectors]
    table = {r["rank"]: r["validation_rmse"] for r in ratings.als_rank_search(spark, medium_dir).collect()}
    assert np.sqrt(np.mean(errors)) == pytest.approx(table[4], rel=0.02)
    test = {r["model"]: r["test_rmse"] for r in ratings.als_test_rmse(spark, medium_dir).collect()}
    assert test["als"] < test["mean"]


def test_click_report_repeats_the_results_of_its_parts(spark, small_dir, monkeypatch):
    monkeypatch.setattr(clicks.grid_search, "__defaults__", (5,))
    report = {(r["model"], r["split"]): r["log_loss"] for r in clicks.click_model_report(spark, small_dir).collect()}
    grid = clicks.logistic_grid_search(spark, small_dir).collect()
    losses = [r["validation_log_loss"] for r in grid]
    assert [r["best"] for r in grid] == [v == min(losses) for v in losses] and len(grid) == 4
    assert report["hashed", "validation"] == pytest.approx(min(losses))
    base = {r["split"]: r["log_loss"] for r in clicks.baseline_log_loss(spark, small_dir).collect()}
    scored = clicks.click_probability(spark, small_dir).groupBy("split").agg(F.avg(log_loss(F.col("probability"), F.col("label"))).alias("l"))
    one_hot = {r["split"]: r["l"] for r in scored.collect()}
    for split in ("validation", "test"):
        assert report["baseline", split] == pytest.approx(base[split]) and report["one_hot", split] == pytest.approx(one_hot[split])
