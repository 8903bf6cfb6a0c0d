"""Rating jobs: ingest, current ratings, statistics, baselines and ALS recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import ratings as ops
from tessera.session import checkpoint, work_path
from tessera.sources.quarantine import write_by_status
from tessera.sources.ratings import item_titles, parse_item_lines, parse_rating_lines
from tessera.sources.tables import read_table, spread

RATING_COLUMNS = ("line_id", "user_id", "item_id", "rating", "rated_at")


def _valid_ratings(spark, data_dir) -> DataFrame:
    parsed = parse_rating_lines(spread(read_table(spark, data_dir, "rating_lines")))
    return parsed.where(F.col("status") == "valid").select(*RATING_COLUMNS)


def _titles(spark, data_dir) -> DataFrame:
    return item_titles(parse_item_lines(read_table(spark, data_dir, "item_lines")))


def _current(spark, data_dir) -> DataFrame:
    return ops.latest_ratings(_valid_ratings(spark, data_dir)).drop("line_id")


def _split(spark, data_dir) -> DataFrame:
    return checkpoint(ops.rating_split(_current(spark, data_dir)))


def ingest_ratings(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write rating lines by status (valid rows typed, rejected lines kept) and return the valid rows."""
    path = path or work_path(spark, "ratings_ingest")
    lines = write_by_status(parse_rating_lines(read_table(spark, data_dir, "rating_lines")), path)
    return lines.where("status = 'valid'").select(*RATING_COLUMNS)


def ingest_items(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    path = path or work_path(spark, "items_ingest")
    return item_titles(write_by_status(parse_item_lines(read_table(spark, data_dir, "item_lines")), path))


def ratings_ingest(spark, data_dir):
    return ingest_ratings(spark, data_dir)


def items_ingest(spark, data_dir):
    return ingest_items(spark, data_dir)


def rating_upsert(spark, data_dir):
    """Merge all valid ratings into a fresh current-ratings table and return it."""
    table = ops.RatingTable(spark, work_path(spark, "current_ratings"))
    table.merge(ingest_ratings(spark, data_dir))
    return table.current().select("user_id", "item_id", "rating", "rated_at")


def item_rating_stats(spark, data_dir):
    return ops.item_rating_stats(_current(spark, data_dir))


def named_item_ratings(spark, data_dir):
    return ops.named_item_ratings(ops.item_rating_stats(_current(spark, data_dir)), _titles(spark, data_dir))


def top_rated_items(spark, data_dir, min_ratings: int = 500, k: int = 20):
    named = ops.named_item_ratings(ops.item_rating_stats(_current(spark, data_dir)), _titles(spark, data_dir))
    return ops.top_rated_items(named, min_ratings, k)


def rating_split(spark, data_dir):
    return ops.rating_split(_current(spark, data_dir))


def mean_rating_baseline(spark, data_dir):
    return ops.mean_rating_baseline(_split(spark, data_dir))


def rating_rmse(spark, data_dir):
    """RMSE on the test split of a per-item mean predictor fitted on the train split."""
    split = _split(spark, data_dir)
    predicted = (split.where(F.col("split") == "train").groupBy("item_id").agg(F.avg("rating").alias("rating"))
                 .join(split.where(F.col("split") == "test").select("user_id", "item_id"), "item_id"))
    return ops.rmse(split.where(F.col("split") == "test"), predicted)


def unrated_items(spark, data_dir):
    return ops.unrated_items(_current(spark, data_dir), _titles(spark, data_dir))


def als_fit(spark, data_dir, ranks=(4, 8, 12)):
    """User and item factors of the factorization of the train split at each rank."""
    train = _split(spark, data_dir).where(F.col("split") == "train")
    out = spark.createDataFrame([], "rank int, side string, id int, features array<double>")
    for r in ranks:
        model = ops.fit_als(train, r)
        for side in ("user", "item"):
            out = out.unionByName(ops.factors(model, side, spark).select(
                F.lit(r).alias("rank"), F.lit(side).alias("side"), "id", F.col("factors").alias("features")))
    return checkpoint(out)


def als_rank_search(spark, data_dir):
    table, _, _ = ops.rank_search(_split(spark, data_dir))
    return table


def als_test_rmse(spark, data_dir):
    split = _split(spark, data_dir)
    _, models, best = ops.rank_search(split)
    test = split.where(F.col("split") == "test")
    als_err = ops.rmse(test, ops.predict(models.get(best), test.select("user_id", "item_id")),
                       predicted_col="prediction").first()["rmse"]
    mean_err = ops.mean_rating_baseline(split).where(F.col("split") == "test").agg(F.first("rmse")).first()[0]
    return spark.createDataFrame([("als", als_err), ("mean", mean_err)], "model string, test_rmse double")


def rating_recommendations(spark, data_dir, min_ratings: int = 75, k: int = 20):
    """From raw ratings and titles to the top ``k`` unrated titles per user, with quarantine,
    a current-ratings upsert and the rank chosen on validation."""
    table = ops.RatingTable(spark, work_path(spark, "current_ratings"))
    current = table.merge(ingest_ratings(spark, data_dir)).select("user_id", "item_id", "rating", "rated_at")
    titles = ingest_items(spark, data_dir)
    split = checkpoint(ops.rating_split(current))
    _, models, best = ops.rank_search(split)
    path = work_path(spark, "recommendations")
    ops.recommend(models.get(best), current, titles, min_ratings, k).write.parquet(path)
    return spark.read.parquet(path)


def similar_items(spark, data_dir, min_ratings: int = 75, k: int = 20):
    """From raw ratings and titles to the ``k`` items most similar to each item (ingest included)."""
    table = ops.RatingTable(spark, work_path(spark, "current_ratings"))
    current = table.merge(ingest_ratings(spark, data_dir)).select("user_id", "item_id", "rating")
    return ops.similar_items(current, ingest_items(spark, data_dir), min_ratings, k)


def add_user_ratings(spark, data_dir):
    """Refit the factorization with a new user's ratings at the rank chosen on validation, and
    return its error on the test split and on the new ratings."""
    split = _split(spark, data_dir)
    _, _, best = ops.rank_search(split)
    new = ops.valid_user_ratings(read_table(spark, data_dir, "new_user_ratings"))
    return ops.refit_with_user(split, checkpoint(new), best)


# DuckDB statements of the rating jobs over the raw tables.
_WS = r"[ \t\r\n\v\f]"
_RATINGS = rf"""
rparts AS (SELECT line_id, string_split(regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g'), '::') AS f FROM rating_lines),
ratings AS (
  SELECT line_id, CAST(f[1] AS INTEGER) AS user_id, CAST(f[2] AS INTEGER) AS item_id, CAST(f[3] AS DOUBLE) AS rating,
         TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(f[4] AS BIGINT)) AS rated_at
  FROM rparts
  WHERE len(f) = 4 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[2], '[+-]?[0-9]+')
    AND regexp_full_match(f[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND regexp_full_match(f[4], '[0-9]+')
    AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
    AND CAST(f[3] AS DOUBLE) BETWEEN 0.5 AND 5),
current AS (
  SELECT user_id, item_id, rating, rated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, line_id DESC) AS k FROM ratings)
  WHERE k = 1),
titles AS (
  SELECT CAST(f[1] AS INTEGER) AS item_id, arg_min(f[2], line_id) AS title
  FROM (SELECT line_id, string_split(line, '::') AS f FROM item_lines)
  WHERE len(f) >= 2 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
  GROUP BY 1),
split AS (
  SELECT user_id, item_id, rating,
         CASE WHEN u < 0.6 THEN 'train' WHEN u < 0.8 THEN 'validation' ELSE 'test' END AS split
  FROM (SELECT *, ('0x' || substr(md5('0:' || user_id || ':' || item_id), 1, 8))::UBIGINT / 4294967296.0 AS u
        FROM current)),
stats AS (SELECT item_id, count(*) AS ratings, avg(rating) AS avg_rating FROM current GROUP BY item_id)"""


def _ratings_sql(body: str) -> str:
    return f"WITH {_RATINGS}\n{body}"


RATINGS_INGEST_SQL = _ratings_sql("SELECT line_id, user_id, item_id, rating, rated_at FROM ratings")
ITEMS_INGEST_SQL = _ratings_sql("SELECT item_id, title FROM titles")
RATING_UPSERT_SQL = _ratings_sql("SELECT user_id, item_id, rating, rated_at FROM current")
ITEM_RATING_STATS_SQL = _ratings_sql("SELECT item_id, ratings, avg_rating FROM stats")
NAMED_ITEM_RATINGS_SQL = _ratings_sql(
    "SELECT item_id, title, ratings, avg_rating FROM stats JOIN titles USING (item_id)")
TOP_RATED_ITEMS_SQL = _ratings_sql(
    "SELECT item_id, title, ratings, avg_rating, CAST(row_number() OVER "
    "(ORDER BY round_even(avg_rating, 3) DESC, title DESC, item_id) AS INTEGER) AS rank "
    "FROM stats JOIN titles USING (item_id) WHERE ratings > 500 "
    "ORDER BY round_even(avg_rating, 3) DESC, title DESC, item_id LIMIT 20")
RATING_SPLIT_SQL = _ratings_sql("SELECT user_id, item_id, rating, split FROM split")
MEAN_RATING_BASELINE_SQL = _ratings_sql(
    "SELECT split, sqrt(avg(power(rating - (SELECT avg(rating) FROM split WHERE split = 'train'), 2))) AS rmse "
    "FROM split GROUP BY split")
RATING_RMSE_SQL = _ratings_sql(
    "SELECT sqrt(avg(power(p.rating - t.rating, 2))) AS rmse FROM split t JOIN "
    "(SELECT item_id, avg(rating) AS rating FROM split WHERE split = 'train' GROUP BY item_id) p USING (item_id) "
    "WHERE t.split = 'test'")
UNRATED_ITEMS_SQL = _ratings_sql(
    "SELECT u.user_id, t.item_id FROM (SELECT DISTINCT user_id FROM current) u CROSS JOIN titles t "
    "WHERE NOT EXISTS (SELECT 1 FROM current c WHERE c.user_id = u.user_id AND c.item_id = t.item_id)")
SIMILAR_ITEMS_SQL = _ratings_sql("""
, items AS (SELECT item_id, title, sqrt(sum(rating * rating)) AS length FROM current JOIN titles USING (item_id)
          GROUP BY item_id, title HAVING count(*) >= 75),
pairs AS (SELECT a.item_id, b.item_id AS similar_item_id, sum(a.rating * b.rating) AS dot FROM current a JOIN current b USING (user_id)
          WHERE a.item_id <> b.item_id GROUP BY ALL),
scores AS (SELECT p.item_id, similar_item_id, j.title, dot / (i.length * j.length) AS similarity
           FROM pairs p JOIN items i ON i.item_id = p.item_id JOIN items j ON j.item_id = p.similar_item_id)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY round(similarity, 9) DESC, similar_item_id) AS INTEGER) AS rank,
       similar_item_id, title, similarity FROM scores QUALIFY rank <= 20""")
