"""Regions of pixels and importance of click fields, against plain versions."""

import math

import numpy as np
import pytest

from tessera.operators import clicks, pixels
from tessera.plans import clicks as click_plan
from tessera.plans import pixels as pixel_plan


def plain_regions(series):
    unit = {at: (v - v.mean()) / np.linalg.norm(v - v.mean()) for at, v in series.items() if v.min() != v.max()}
    group = {at: at for at in series}
    for x, y in unit:
        for other in ((x + 1, y), (x, y + 1)):
            if other in unit and round(float(unit[x, y] @ unit[other]), 9) >= 0.5:
                low, high = sorted((group[x, y], group[other]))
                group = {at: low if g == high else g for at, g in group.items()}
    sizes = {g: list(group.values()).count(g) for g in group.values()}
    return {(*at, *g, sizes[g]) for at, g in group.items()}


def test_regions_equal_plain_ones(spark):
    rng = np.random.default_rng(3)
    waves = rng.normal(size=(3, 30))
    series = {(x, y): 5 + waves[(x // 4 + y // 5) % 3] * (1 + x) + rng.normal(size=30) * 0.8 for x in range(-2, 10) for y in range(11) if rng.random() < 0.9}
    series[3, 3] = np.full(30, 7.0)
    df = spark.createDataFrame([(x, y, v.tolist()) for (x, y), v in series.items()], "x int, y int, series array<double>")
    got = [tuple(r) for r in pixels.correlated_regions(df).collect()]
    want = plain_regions(series)
    assert len(got) == len(series) and set(got) == want and max(r[4] for r in want) > 10
    assert pixels.correlated_regions(df.limit(0)).count() == 0


def test_regions_of_the_image(spark, medium_dir):
    series = {(r["x"], r["y"]): np.array(r["series"]) for r in pixel_plan.pixels_ingest(spark, medium_dir).collect()}
    assert {tuple(r) for r in pixel_plan.pixel_regions(spark, medium_dir).collect()} == plain_regions(series)


def test_importance_equals_a_plain_loop(spark, small_dir):
    data = click_plan._data(spark, small_dir)
    model = click_plan.fit_one_hot(data)
    field = {r["index"]: r["feature_id"] for r in data.dictionary().collect()}
    rows = [(r["split"], r["label"], {field[i]: float(model.weights[i]) for i in r["indices"]}) for r in data.one_hot().collect()]
    train, validation = ([r for r in rows if r[0] == s] for s in ("train", "validation"))

    def loss(margin, label):
        p = 1 / (1 + math.exp(-min(max(margin, -20), 20)))
        return -math.log(p if label == 1 else 1 - p)

    full = np.mean([loss(model.intercept + sum(p.values()), y) for _, y, p in validation])
    got = {r["feature_id"]: r for r in click_plan.click_feature_importance(spark, small_dir).collect()}
    assert got.keys() == set(field.values())
    for f, r in got.items():
        mean = sum(p.get(f, 0.0) for _, _, p in train) / len(train)
        want = np.mean([loss(model.intercept + sum(p.values()) - p.get(f, 0.0) + mean, y) for _, y, p in validation])
        assert r["log_loss"] == pytest.approx(want, abs=1e-9) and r["full_log_loss"] == pytest.approx(full, abs=1e-9)


def test_a_field_that_says_the_same_everywhere_changes_nothing(spark):
    encoded = spark.createDataFrame([(i, s, float(i % 2), [0, 1 + i % 2]) for i, s in enumerate(["train", "train", "validation", "validation", "test"])],
                                    "line_id bigint, split string, label double, indices array<int>")
    dictionary = spark.createDataFrame([(0, "a", 0), (1, "b", 1), (1, "c", 2)], "feature_id int, value string, index int")
    weights = spark.createDataFrame([(0, 0.7), (1, -1.0), (2, 1.0), (-1, 0.2)], "index int, weight double")
    got = {r["feature_id"]: r for r in clicks.feature_importance(encoded, dictionary, weights).collect()}
    assert got[0]["log_loss"] == pytest.approx(got[0]["full_log_loss"]) and got[1]["log_loss"] > got[1]["full_log_loss"]
    none = clicks.feature_importance(encoded.where("split = 'train'"), dictionary, weights).collect()
    assert [(r["log_loss"], r["full_log_loss"]) for r in none] == [(None, None)] * 2
