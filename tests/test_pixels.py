import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import pixels as ops
from tessera.operators.pca import fit_pca, reconstruct, scores
from tessera.sources.pixels import parse_pixel_lines


def _series(spark, rows, col="series"):
    return spark.createDataFrame([(i, 0, [float(v) for v in r]) for i, r in enumerate(rows)],
                                 f"x int, y int, {col} array<double>")


def test_pca_golden(spark):
    df = _series(spark, [list(range(4 * i, 4 * i + 4)) for i in range(5)])
    model = fit_pca(df, "series", 4, 2)
    assert np.allclose(model.covariance, 32.0)
    assert np.allclose(model.eigenvalues, [128, 0, 0, 0], atol=1e-9)
    assert np.allclose(model.components[0], [0.5] * 4)
    got = [r["scores"][0] for r in df.select("x", scores(df, model, "series")).orderBy("x").collect()]
    assert got == pytest.approx([3, 11, 19, 27, 35])


@pytest.mark.parametrize("cov,eig", [([[1, .9], [.9, 1]], [1.94345403, 0.13820481]),
                                     ([[1, 0], [0, 1]], [1.4204546, 0.99521397])])
def test_seeded_gaussians(spark, cov, eig):
    data = np.random.RandomState(142).multivariate_normal([50, 50], cov, 100)
    df = _series(spark, data.tolist())
    model = fit_pca(df, "series", 2, 2)
    assert np.allclose(model.eigenvalues, eig)
    if cov[0][1] == .9:
        assert np.allclose(model.mean, [49.95739037, 49.97180477])
        assert np.allclose(model.covariance, [[0.99558386, 0.90148989], [0.90148989, 1.08607497]])


def test_three_dimensional_gaussian_share(spark):
    sd = np.array([5.0, 20.0, 20.0])
    corr = np.array([[1, .9, .7], [.9, 1, .1], [.7, .1, 1]])
    with np.errstate(all="ignore"):
        import warnings
        with warnings.catch_warnings():
            warnings.simplefilter("ignore")
            data = np.random.RandomState(142).multivariate_normal([50] * 3, corr * np.outer(sd, sd), 100)
    model = fit_pca(_series(spark, data.tolist()), "series", 3, 2)
    assert model.eigenvalues.sum() == pytest.approx(969.796443367)
    assert model.eigenvalues[:2].sum() / model.eigenvalues.sum() == pytest.approx(0.993967356912)


def test_phase_and_block_goldens(spark):
    df = _series(spark, [[0, 1, 2, 3, 4, 5]])
    assert ops.series_sum_by_phase(df, 2).first()["series"] == [6, 9]
    assert ops.series_sum_by_phase(df, 3).first()["series"] == [3, 5, 7]
    assert ops.series_sum_by_block(df, 3).first()["series"] == [3, 12]
    assert ops.series_sum_by_block(df, 2).first()["series"] == [1, 5, 9]
    assert ops.series_linear_map(df, ops.phase_matrix(6, 3)).first()["series"] == [3, 5, 7]
    assert ops.series_linear_map(df, ops.block_matrix(6, 2)).first()["series"] == [1, 5, 9]


def test_rescale_std_and_dead_pixels(spark):
    df = _series(spark, [[1, 2, 3, 6], [0, 0, 0, 0], [2, 2, 2, 2]])
    scaled = {r["x"]: r["series"] for r in ops.rescale_series(df).collect()}
    assert set(scaled) == {0, 2} and scaled[0] == pytest.approx([-2 / 3, -1 / 3, 0, 1])
    var = ops.variable_series(df, ops.rescale_series(df), 1.0, 0.5).collect()
    assert {(r["kind"], r["x"]) for r in var} == {("raw", 0), ("rescaled", 0)}
    assert [r["stddev"] for r in var if r["kind"] == "raw"][0] == pytest.approx(np.std([1, 2, 3, 6]))


def test_reconstruct_and_colors(spark):
    rng = np.random.default_rng(4)
    data = rng.normal(size=(30, 5))
    df = _series(spark, data.tolist())
    model = fit_pca(df, "series", 5, 3)
    rec = np.array([r["r"] for r in df.select("x", reconstruct("series", model).alias("r")).orderBy("x").collect()])
    c = model.components[0]
    want = model.mean + ((data - model.mean) @ c)[:, None] * c
    assert np.allclose(rec, want)
    scored = df.select(F.lit("phase").alias("variant"), "x", "y", scores(df, model, "series"))
    colors = {r["x"]: r for r in ops.polar_colors(scored, {"phase": 3.0}).collect()}
    for x, r in enumerate(data):
        a, b = (r @ model.components[0]), (r @ model.components[1])
        h = ((math.atan2(-a, -b) + math.pi / 2) % (2 * math.pi)) / (2 * math.pi)
        v = 3.0 * math.hypot(a, b)
        want = [min(max(v * (1 - max(0, min((n + 6 * h) % 6, 4 - (n + 6 * h) % 6, 1))) * 3.0, 0), 1) for n in (5, 3, 1)]
        assert [colors[x]["red"], colors[x]["green"], colors[x]["blue"]] == pytest.approx(want)


def test_pixel_parser(spark):
    good = "1 2 " + " ".join(["3.5"] * 240)
    lines = [good, "\t" + good.replace(" ", "  ") + " ", "1 2 " + " ".join(["3.5"] * 239), "x 2 " + " ".join(["1"] * 240), ""]
    raw = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")
    assert [r["status"] for r in parse_pixel_lines(raw).orderBy("line_id").collect()] == \
        ["valid", "valid", "rejected", "rejected", "rejected"]


SQL_CASES = ["pixels_ingest", "rescale_series", "series_range", "series_sum_by_phase", "series_sum_by_block",
             "series_mean", "series_linear_map"]


@pytest.mark.parametrize("name", SQL_CASES)
def test_matches_sql(spark, medium_dir, name):
    from tessera.plans import pixels as plan
    from tests.oracle import assert_matches, duck
    assert_matches(getattr(plan, name)(spark, medium_dir), duck(medium_dir), getattr(plan, name.upper() + "_SQL"))


def test_mapped_pca_equals_direct(spark):
    from tessera.operators.pca import mapped_pca
    rng = np.random.default_rng(7)
    data = rng.normal(size=(60, 12)) + np.arange(12)
    df = _series(spark, data.tolist())
    base = fit_pca(df, "series", 12, 3)
    m = np.array(ops.block_matrix(12, 4))
    direct = fit_pca(ops.series_sum_by_block(df, 4), "series", 3, 3)
    mapped = mapped_pca(base, m, 3)
    assert np.allclose(mapped.eigenvalues, direct.eigenvalues) and np.allclose(mapped.components, direct.components)
    assert np.allclose(mapped.mean, direct.mean) and np.allclose(mapped.covariance, direct.covariance)
