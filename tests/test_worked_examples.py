"""Small hand-worked examples of operators whose formulas are easy to get subtly wrong."""

import numpy as np
import pytest

from tessera.operators import clicks, pixels
from tessera.plans import pixels as pixel_jobs


def test_feature_sparsity_is_the_mean_share_of_nonzeros(spark):
    one_hot = spark.createDataFrame([(5, [0, 2]), (5, [1])], "size int, indices array<int>")
    hashed = spark.createDataFrame([([1],), ([2, 3, 4],)], "indices array<int>")
    got = {r["encoding"]: (r["nonzeros"], r["sparsity"]) for r in clicks.feature_sparsity(one_hot, hashed, buckets=10).collect()}
    assert got["one_hot"] == (3, pytest.approx(0.3)) and got["hashed"] == (4, pytest.approx(0.2))


def test_centered_vectors_lose_the_mean(spark):
    series = spark.createDataFrame([(1, 2, [1.0, 5.0, 3.0])], "x int, y int, series array<double>")
    assert pixels.center_vectors(series, np.array([0.5, 2.0, 4.0])).first()["centered"] == [0.5, 3.0, -1.0]


def test_score_image_numbers_components_from_one(spark):
    scored = spark.createDataFrame([("phase", 3, 4, [0.5, -2.0])], "variant string, x int, y int, scores array<double>")
    got = pixels.score_image(scored).select("variant", "x", "y", "component", "score").collect()
    assert sorted(map(tuple, got)) == [("phase", 3, 4, 1, 0.5), ("phase", 3, 4, 2, -2.0)]


def test_explained_variance_equals_numpy(spark, small_dir):
    series = np.array([r["series"] for r in pixel_jobs.rescale_series(spark, small_dir).collect()])
    values = np.linalg.eigvalsh(np.cov(series.T, bias=True))[::-1]
    got = [r["share"] for r in pixel_jobs.variance_explained(spark, small_dir).orderBy("k").collect()]
    assert got == pytest.approx(list(np.cumsum(values) / values.sum()), abs=1e-9)
