"""Pixel time-series jobs: parse, rescale, aggregate and PCA of per-pixel responses."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import pixels as ops
from tessera.operators.projection import project
from tessera.operators.pca import PCAModel, covariance_table, eigen_table, fit_pca, mapped_pca, reconstruct
from tessera.session import checkpoint, work_path
from tessera.sources.pixels import SERIES_LENGTH, parse_pixel_lines
from tessera.sources.quarantine import write_by_status
from tessera.sources.tables import read_table, spread

PERIOD = 20
BLOCK = 20
K = 3
REPORT_COMPONENTS = 5
COLOR_SCALES = {"rescaled": 2.0, "phase": 3.0, "block": 2.0}


def _pixels(spark, data_dir) -> DataFrame:
    parsed = parse_pixel_lines(spread(read_table(spark, data_dir, "pixel_lines")), SERIES_LENGTH)
    return parsed.where(F.col("status") == "valid").select("x", "y", "series")


def ingest_pixels(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    path = path or work_path(spark, "pixels_ingest")
    lines = write_by_status(parse_pixel_lines(read_table(spark, data_dir, "pixel_lines"), SERIES_LENGTH), path)
    return lines.where("status = 'valid'").select("x", "y", "series")


def _scaled(spark, data_dir, pixels: DataFrame | None = None) -> DataFrame:
    src = pixels if pixels is not None else _pixels(spark, data_dir)
    return checkpoint(ops.rescale_series(src))


def _variant_pca(scaled: DataFrame) -> dict[str, tuple[PCAModel, np.ndarray]]:
    """The rescaled, phase-sum and block-sum PCAs from one moments computation.

    Phase and block sums are linear maps ``M`` of the rescaled series, so their PCAs follow
    from the rescaled mean and covariance; each value maps to the weights ``C M`` that score
    a rescaled series directly (``c . (M v) = (c M) . v``).
    """
    base = fit_pca(scaled, "series", SERIES_LENGTH, K)
    phase = np.array(ops.phase_matrix(SERIES_LENGTH, PERIOD))
    block = np.array(ops.block_matrix(SERIES_LENGTH, BLOCK))
    out = {"rescaled": (base, base.components)}
    for name, m in (("phase", phase), ("block", block)):
        model = mapped_pca(base, m, K)
        out[name] = (model, model.components @ m)
    return out


def _scored(scaled: DataFrame, fits) -> DataFrame:
    """``(variant, x, y, scores)`` for every variant in one pass over the rescaled series."""
    names = list(fits)
    weights = np.vstack([fits[n][1] for n in names])
    parts = []
    start = 1
    for n in names:
        k = fits[n][1].shape[0]
        parts.append(F.struct(F.lit(n).alias("variant"), F.slice(F.col("_s"), start, k).alias("scores")))
        start += k
    return (project(scaled, "series", weights, "_s", keep=("x", "y"))
                  .select("x", "y", F.inline(F.array(*parts)))
                  .select("variant", "x", "y", "scores"))


def pixel_regions(spark, data_dir, correlation: float = 0.5):
    """From raw pixel lines to regions of the image whose activity rises and falls together (ingest included)."""
    return ops.correlated_regions(ingest_pixels(spark, data_dir), correlation)


def pixels_ingest(spark, data_dir):
    return ingest_pixels(spark, data_dir)


def rescale_series(spark, data_dir):
    return ops.rescale_series(_pixels(spark, data_dir))


def series_range(spark, data_dir):
    raw = _pixels(spark, data_dir)
    return ops.series_range(raw, ops.rescale_series(raw))


def variable_series(spark, data_dir):
    raw = _pixels(spark, data_dir)
    return ops.variable_series(raw, ops.rescale_series(raw))


def series_sum_by_phase(spark, data_dir):
    return ops.series_sum_by_phase(ops.rescale_series(_pixels(spark, data_dir)), PERIOD)


def series_sum_by_block(spark, data_dir):
    return ops.series_sum_by_block(ops.rescale_series(_pixels(spark, data_dir)), BLOCK)


def series_mean(spark, data_dir):
    return ops.series_mean_by_position(ops.rescale_series(_pixels(spark, data_dir)))


def series_linear_map(spark, data_dir, matrix=None):
    """Rescaled series times ``matrix`` (default: the phase-sum matrix, period 20)."""
    m = matrix if matrix is not None else ops.phase_matrix(SERIES_LENGTH, PERIOD)
    return project(ops.rescale_series(_pixels(spark, data_dir)), "series", m, "series", keep=("x", "y"))


def _fit(spark, data_dir):
    scaled = _scaled(spark, data_dir)
    return scaled, fit_pca(scaled, "series", SERIES_LENGTH, K)


def center_vectors(spark, data_dir):
    scaled, model = _fit(spark, data_dir)
    return ops.center_vectors(scaled, model.mean)


def covariance_matrix(spark, data_dir):
    _, model = _fit(spark, data_dir)
    return covariance_table(spark, model.covariance)


def pca_fit(spark, data_dir):
    _, model = _fit(spark, data_dir)
    return eigen_table(spark, model)


def pca_scores(spark, data_dir):
    scaled, model = _fit(spark, data_dir)
    return project(scaled, "series", model.components, "scores", keep=("x", "y"))


def variance_explained(spark, data_dir):
    _, model = _fit(spark, data_dir)
    total = float(model.eigenvalues.sum())
    cum = model.eigenvalues.cumsum()
    rows = [(k + 1, float(cum[k] / total) if total else None) for k in range(len(cum))]
    return spark.createDataFrame(rows, "k int, share double")


def pca_reconstruct(spark, data_dir):
    scaled, model = _fit(spark, data_dir)
    return scaled.select("x", "y", reconstruct("series", model).alias("reconstructed"))


def score_image(spark, data_dir):
    scaled = _scaled(spark, data_dir)
    return ops.score_image(_scored(scaled, _variant_pca(scaled)))


def polar_colors(spark, data_dir):
    scaled = _scaled(spark, data_dir)
    return ops.polar_colors(_scored(scaled, _variant_pca(scaled)), COLOR_SCALES)


def pixel_pca_report(spark, data_dir):
    """From raw lines (ingested with quarantine) to leading eigenvalues and shares per
    variant; the per-pixel score image and colors are written beside it."""
    scaled = _scaled(spark, data_dir, ingest_pixels(spark, data_dir))
    fits = _variant_pca(scaled)
    scored = checkpoint(_scored(scaled, fits))
    out = work_path(spark, "pixel_pca")
    ops.score_image(scored).write.parquet(f"{out}/score_image")
    ops.polar_colors(scored, COLOR_SCALES).write.parquet(f"{out}/polar_colors")
    rows = []
    for name, (model, _) in fits.items():
        shares = model.shares()
        for c in range(min(REPORT_COMPONENTS, len(model.eigenvalues))):
            rows.append((name, c + 1, float(model.eigenvalues[c]), float(shares[c])))
    return spark.createDataFrame(rows, "variant string, component int, eigenvalue double, share double")


# DuckDB statements of the pixel jobs over the raw tables.
_WS = r"[ \t\r\n\v\f]"
_DEC = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_PIXELS = rf"""
xparts AS (SELECT string_split_regex(regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g'), '{_WS}+') AS f FROM pixel_lines),
pixels AS (
  SELECT CAST(f[1] AS INTEGER) AS x, CAST(f[2] AS INTEGER) AS y,
         list_transform(f[3:], lambda v: CAST(v AS DOUBLE)) AS series
  FROM xparts WHERE len(f) = 242 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[2], '[+-]?[0-9]+')
    AND list_bool_and(list_transform(f[3:], lambda v: regexp_full_match(v, '{_DEC}')))),
scaled AS (
  SELECT x, y, list_transform(series, lambda v: (v - m) / m) AS series
  FROM (SELECT *, list_avg(series) AS m FROM pixels) WHERE m <> 0)"""


def _pixels_sql(body: str) -> str:
    return f"WITH {_PIXELS}\n{body}"


PIXELS_INGEST_SQL = _pixels_sql("SELECT x, y, series FROM pixels")
RESCALE_SERIES_SQL = _pixels_sql("SELECT x, y, series FROM scaled")
SERIES_RANGE_SQL = _pixels_sql(
    "SELECT (SELECT min(list_min(series)) FROM pixels) AS raw_min, (SELECT max(list_max(series)) FROM pixels) AS raw_max, "
    "(SELECT min(list_min(series)) FROM scaled) AS scaled_min, (SELECT max(list_max(series)) FROM scaled) AS scaled_max")
SERIES_SUM_BY_PHASE_SQL = _pixels_sql(
    "SELECT x, y, [" + ", ".join(f"list_sum(list_filter(series, lambda v, i: (i - 1) % {PERIOD} = {j}))"
                                 for j in range(PERIOD)) + "] AS series FROM scaled")
SERIES_SUM_BY_BLOCK_SQL = _pixels_sql(
    "SELECT x, y, [" + ", ".join(f"list_sum(series[{b * BLOCK + 1}:{(b + 1) * BLOCK}])"
                                 for b in range(SERIES_LENGTH // BLOCK)) + "] AS series FROM scaled")
SERIES_MEAN_SQL = _pixels_sql(
    "SELECT CAST(p - 1 AS INTEGER) AS position, avg(v) AS mean FROM "
    "(SELECT unnest(series) AS v, generate_subscripts(series, 1) AS p FROM scaled) GROUP BY p")
SERIES_LINEAR_MAP_SQL = SERIES_SUM_BY_PHASE_SQL
