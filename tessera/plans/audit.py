"""Line accounting for every raw table: valid, header, repeated or rejected.

Each source is one scan and one small aggregation by status; every input row gets exactly one
status, so the lines of a source add up to its row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.catalog import parse_match_lines, parse_product_lines
from tessera.sources.clicks import parse_click_lines
from tessera.sources.pixels import parse_pixel_lines
from tessera.sources.points import parse_point_lines
from tessera.sources.ratings import parse_item_lines, parse_rating_lines
from tessera.sources.tables import read_table
from tessera.sources.weblog import collapse_redeliveries, parse_access_log


def _by_status(parsed: DataFrame, source) -> DataFrame:
    src = source if not isinstance(source, str) else F.lit(source)
    return parsed.groupBy(src.alias("source"), F.col("status")).agg(F.count(F.lit(1)).alias("lines"))


def access_log_audit(raw: DataFrame) -> DataFrame:
    """The first delivery of a (file_name, line_no) is classified by the parser; every further
    copy counts as 'repeated'."""
    one = parse_access_log(collapse_redeliveries(raw.select("file_name", "line_no", "line")))
    per = one.groupBy("status").agg(F.count(F.lit(1)).alias("lines"), F.sum(F.col("copies") - 1).alias("extra"))
    classified = per.select(F.lit("access_log").alias("source"), "status", F.col("lines").cast("bigint").alias("lines"))
    repeated = per.agg(F.lit("access_log").alias("source"), F.lit("repeated").alias("status"),
                       F.coalesce(F.sum("extra"), F.lit(0)).cast("bigint").alias("lines"))
    return classified.unionByName(repeated)


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = lambda name: read_table(spark, data_dir, name)
    parts = [
        access_log_audit(t("access_log")),
        _by_status(parse_product_lines(t("product_lines")), F.concat(F.lit("product_lines_"), F.col("catalog"))),
        _by_status(parse_match_lines(t("match_lines")), "match_lines"),
        _by_status(parse_item_lines(t("item_lines")), "item_lines"),
        _by_status(parse_rating_lines(t("rating_lines")), "rating_lines"),
        _by_status(parse_point_lines(t("point_lines")), "point_lines"),
        _by_status(parse_click_lines(t("click_lines")), "click_lines"),
        _by_status(parse_pixel_lines(t("pixel_lines")), "pixel_lines"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p.select("source", "status", F.col("lines").cast("bigint").alias("lines")))
    return out.where(F.col("lines") > 0)


def _audit_sql() -> str:
    from tessera.plans.clicks import _CLICKS
    from tessera.plans.pixels import _PIXELS
    from tessera.plans.ratings import _RATINGS
    from tessera.plans.regression import _POINTS
    from tessera.plans.weblogs import PARSED_LOG_SQL
    catalog_match = "regexp_matches(line, '^(.+),\"(.+)\",(.*),(.*),(.*)')"
    catalog_header = "regexp_extract(line, '^(.+),\"(.+)\",(.*),(.*),(.*)', 1) = '\"id\"'"
    match_match = "regexp_matches(line, '^(.+),(.+)')"
    match_header = "regexp_extract(line, '^(.+),(.+)', 1) = '\"idLeft\"'"
    items_valid = ("len(string_split(line, '::')) >= 2 AND regexp_full_match(string_split(line, '::')[1], '[+-]?[0-9]+') "
                   "AND TRY_CAST(string_split(line, '::')[1] AS INTEGER) IS NOT NULL")
    return f"""
WITH {_RATINGS}, {_POINTS}, {_CLICKS}, {_PIXELS},
log_requests AS ({PARSED_LOG_SQL}),
log_counts AS (SELECT count(*) AS total, count(DISTINCT (file_name, line_no)) AS keys FROM access_log),
audit_counts AS (
  SELECT 'access_log' AS source, 'valid' AS status, (SELECT count(*) FROM log_requests) AS lines
  UNION ALL SELECT 'access_log', 'rejected', (SELECT keys FROM log_counts) - (SELECT count(*) FROM log_requests)
  UNION ALL SELECT 'access_log', 'repeated', (SELECT total - keys FROM log_counts)
  UNION ALL SELECT 'product_lines_' || catalog,
                   CASE WHEN NOT {catalog_match} THEN 'rejected' WHEN {catalog_header} THEN 'header' ELSE 'valid' END,
                   count(*) FROM product_lines GROUP BY 1, 2
  UNION ALL SELECT 'match_lines',
                   CASE WHEN NOT {match_match} THEN 'rejected' WHEN {match_header} THEN 'header' ELSE 'valid' END,
                   count(*) FROM match_lines GROUP BY 1, 2
  UNION ALL SELECT 'item_lines', CASE WHEN {items_valid} THEN 'valid' ELSE 'rejected' END, count(*)
            FROM item_lines GROUP BY 1, 2
  UNION ALL SELECT 'rating_lines', 'valid', (SELECT count(*) FROM ratings)
  UNION ALL SELECT 'rating_lines', 'rejected', (SELECT count(*) FROM rating_lines) - (SELECT count(*) FROM ratings)
  UNION ALL SELECT 'point_lines', 'valid', (SELECT count(*) FROM points)
  UNION ALL SELECT 'point_lines', 'rejected', (SELECT count(*) FROM point_lines) - (SELECT count(*) FROM points)
  UNION ALL SELECT 'click_lines', 'valid', (SELECT count(*) FROM crows)
  UNION ALL SELECT 'click_lines', 'rejected', (SELECT count(*) FROM click_lines) - (SELECT count(*) FROM crows)
  UNION ALL SELECT 'pixel_lines', 'valid', (SELECT count(*) FROM pixels)
  UNION ALL SELECT 'pixel_lines', 'rejected', (SELECT count(*) FROM pixel_lines) - (SELECT count(*) FROM pixels))
SELECT source, status, CAST(lines AS BIGINT) AS lines FROM audit_counts WHERE lines > 0"""


# DuckDB statement of the audit, built from the statements of each table's parser.
INGEST_AUDIT_SQL = _audit_sql()
