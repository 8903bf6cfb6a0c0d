"""Rating statistics, current-rating upserts, baselines and matrix-factorization models."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tessera.operators.item_blocks import ITEMS_PER_BLOCK, nearest_items
from tessera.operators.ranking import top_k, top_k_per_group
from tessera.operators.splits import TRAIN_VALIDATION_TEST_6_2_2, assign_split
from tessera.operators.topk_scores import top_k_unrated
from tessera.session import checkpoint

RATING_KEY = ("user_id", "item_id")

# Items that are compared with a user's ratings at once.
ITEMS_PER_LIST = 20_000


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (user, item): the latest ``rated_at``, ties to the larger ``line_id``.

    A single max-of-struct aggregation; it is associative, so merging batches in any order
    or grouping gives the same table.
    """
    best = ratings.groupBy(*RATING_KEY).agg(F.max(F.struct("rated_at", "line_id", "rating")).alias("_b"))
    return best.select(*RATING_KEY, F.col("_b.rating").alias("rating"),
                       F.col("_b.rated_at").alias("rated_at"), F.col("_b.line_id").alias("line_id"))


class RatingTable:
    """A current-ratings table kept as versioned snapshots under one path.

    ``merge`` folds a batch of ratings into the latest snapshot and writes the next version;
    replaying a batch changes nothing because the merge keeps the latest rating per key.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _stored(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path)
        except AnalysisException:
            return None

    def version(self) -> int:
        stored = self._stored()
        if stored is None:
            return 0
        # from the folders, since a version may hold no rows
        return max((int(v) for f in stored.inputFiles() for v in re.findall(r"/v=(\d+)/", f)), default=0)

    def current(self) -> DataFrame:
        stored = self._stored()
        if stored is None:
            raise ValueError(f"no ratings stored at {self.path}")
        return stored.where(F.col("v") == self.version()).drop("v")

    def merge(self, batch: DataFrame) -> DataFrame:
        cols = [*RATING_KEY, "rating", "rated_at", "line_id"]
        version = self.version()
        incoming = batch.select(*cols)
        merged = incoming if version == 0 else self.current().select(*cols).unionByName(incoming)
        latest_ratings(merged).write.parquet(f"{self.path}/v={version + 1}")
        return self.current()


def rating_split(current: DataFrame, seed: int = 0,
                 weights=TRAIN_VALIDATION_TEST_6_2_2) -> DataFrame:
    return assign_split(current.select(*RATING_KEY, "rating"), list(RATING_KEY), seed, weights)


def item_rating_stats(current: DataFrame) -> DataFrame:
    return current.groupBy("item_id").agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("avg_rating"))


def named_item_ratings(stats: DataFrame, titles: DataFrame) -> DataFrame:
    return stats.join(titles, "item_id").select("item_id", "title", "ratings", "avg_rating")


def top_rated_items(named: DataFrame, min_ratings: int = 500, k: int = 20) -> DataFrame:
    """Best ``k`` items with more than ``min_ratings`` ratings: mean rounded half-even to 3
    decimals descending, then title descending, then item id."""
    eligible = named.where(F.col("ratings") > min_ratings)
    return top_k(eligible, k, [F.bround("avg_rating", 3).desc(), F.col("title").desc(), F.col("item_id").asc()])


def rmse(actual: DataFrame, predicted: DataFrame, key: Sequence[str] = RATING_KEY,
         actual_col: str = "rating", predicted_col: str = "rating") -> DataFrame:
    """RMSE over keys present in both tables; NULL when none are."""
    a = actual.select(*key, F.col(actual_col).alias("_a"))
    p = predicted.select(*key, F.col(predicted_col).alias("_p"))
    return a.join(p, list(key)).agg(F.sqrt(F.avg(F.pow(F.col("_p") - F.col("_a"), 2))).alias("rmse"))


def mean_rating_baseline(split: DataFrame) -> DataFrame:
    m = split.where(F.col("split") == "train").select(F.avg("rating")).scalar()
    return split.groupBy("split").agg(F.sqrt(F.avg(F.pow(F.col("rating") - m, 2))).alias("rmse"))


def unrated_items(current: DataFrame, titles: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Every (user, titled item) the user has not rated; ``users`` defaults to all raters.

    The result is a user x item grid minus the ratings, so its size is the product by
    definition. Each user's rated items are taken out of lists of items, so the grid is never shuffled.
    """
    users = users if users is not None else current.select("user_id").distinct()
    rated = current.where("item_id IS NOT NULL").groupBy("user_id").agg(F.collect_set("item_id").alias("rated"))
    # Taking out makes a list distinct, so an item that is listed twice goes to two lists.
    items = titles.groupBy("item_id").count().select("item_id", F.explode(F.sequence(F.lit(1), F.col("count").cast("int"))).alias("copy"))
    place = F.pmod(F.xxhash64("item_id"), F.lit(max(1, titles.count() // ITEMS_PER_LIST)))
    lists = checkpoint(items.groupBy(place.alias("place"), "copy").agg(F.collect_list(F.struct("item_id")).alias("_i"))
                       .select(F.col("_i.item_id").alias("items")), "item-lists")
    left = F.array_except("items", F.coalesce("rated", F.array().cast("array<int>")))
    return users.select("user_id").join(rated, "user_id", "left").crossJoin(lists).select("user_id", F.explode(left).alias("item_id"))


def similar_items(current: DataFrame, titles: DataFrame, min_ratings: int = 75, k: int = 20,
                  per_group: int = ITEMS_PER_BLOCK) -> DataFrame:
    """For each titled item with at least ``min_ratings`` ratings the ``k`` most similar such items:
    ``item_id, rank, similar_item_id, title, similarity``.

    Similarity is the cosine of both items' ratings over all users. Blocks of about ``per_group`` items meet in a
    task, which keeps the best ``k`` of each item, so pairs of items are not shuffled.
    """
    items = current.groupBy("item_id").agg(F.count("*").alias("_n"), F.sqrt(F.sum(F.col("rating") * F.col("rating"))).alias("length"))
    items = checkpoint(items.where(F.col("_n") >= min_ratings).join(titles, "item_id").select("item_id", "length", "title"), "items")
    near = nearest_items(current, items, k, per_group)
    best = top_k_per_group(near, k, ["item_id"], [F.round("similarity", 9).desc(), F.col("similar_item_id").asc()])
    return (best.join(items.select(F.col("item_id").alias("similar_item_id"), "title"), "similar_item_id")
            .select("item_id", "rank", "similar_item_id", "title", "similarity"))


def als(rank: int, iterations: int = 5, reg: float = 0.1, seed: int = 5, blocks: int = 10) -> ALS:
    """Explicit-feedback alternating least squares; unseen users or items get no prediction.

    ``blocks`` sets the user and item block counts, i.e. the parallelism of every ALS stage. The
    start values are drawn per block, so the result depends on it; it is fixed and doesn't follow
    the cluster. Raise it for large inputs.
    """
    return ALS(rank=rank, maxIter=iterations, regParam=reg, seed=seed, implicitPrefs=False,
               userCol="user_id", itemCol="item_id", ratingCol="rating",
               numUserBlocks=blocks, numItemBlocks=blocks,
               coldStartStrategy="drop").setPredictionCol("prediction")


def fit_als(train: DataFrame, rank: int, **fit_args) -> ALSModel | None:
    """The factorization of ``train``, or None without any rating."""
    return None if train.isEmpty() else als(rank, **fit_args).fit(train)


def factors(model: ALSModel | None, side: str, spark: SparkSession) -> DataFrame:
    """``id, factors`` of every "user" or "item" that the model knows."""
    if model is None:
        return spark.createDataFrame([], "id int, factors array<double>")
    known = model.userFactors if side == "user" else model.itemFactors
    return known.select("id", F.col("features").cast("array<double>").alias("factors"))


def predict(model: ALSModel | None, pairs: DataFrame) -> DataFrame:
    """Add ``prediction`` to the pairs whose user and item the model knows."""
    if model is None:
        return pairs.limit(0).withColumn("prediction", F.lit(None).cast("double"))
    return model.transform(pairs).withColumn("prediction", F.col("prediction").cast("double"))


def rank_search(split: DataFrame, ranks: Sequence[int] = (4, 8, 12), **fit_args):
    """Validation RMSE per rank; returns the table and the fitted models by rank."""
    train = split.where(F.col("split") == "train").select(*RATING_KEY, "rating").persist(StorageLevel.MEMORY_AND_DISK)
    validation = split.where(F.col("split") == "validation").select(*RATING_KEY, "rating")
    models, scores = {}, []
    try:
        for r in ranks:
            models[r] = fit_als(train, r, **fit_args)
            err = rmse(validation, predict(models[r], validation.select(*RATING_KEY)),
                       predicted_col="prediction").first()["rmse"]
            scores.append((r, err))
    finally:
        train.unpersist()
    finite = [e for _, e in scores if e is not None]
    best = min(finite) if finite else None
    chosen = next((r for r, e in scores if e is not None and e == best), None)
    spark = split.sparkSession
    table = spark.createDataFrame([(r, e, r == chosen) for r, e in scores],
                                  "rank int, validation_rmse double, best boolean")
    return table, models, chosen


def valid_user_ratings(rows: DataFrame) -> DataFrame:
    """Ratings of a new user that can be trained on: ids within range, 0.5 to 5, repeats once."""
    ids = [F.col(c).try_cast("int").alias(c) for c in RATING_KEY]
    return (rows.select(*ids, F.col("rating").cast("double").alias("rating"))
                .where("user_id IS NOT NULL AND item_id IS NOT NULL AND rating BETWEEN 0.5 AND 5").distinct())


def refit_with_user(split: DataFrame, user_ratings: DataFrame, rank: int | None, **fit_args) -> DataFrame:
    """Fit the train rows plus ``user_ratings`` at ``rank`` and score the test rows and the new ones.

    ``split, ratings, rmse`` for "test" and "new_user"; only rows whose user and item were trained
    on count, and without any the error is null.
    """
    cols = [*RATING_KEY, "rating"]
    train = split.where(F.col("split") == "train").select(*cols).unionByName(user_ratings.select(*cols))
    model = fit_als(train, rank, **fit_args)
    rows = (split.where(F.col("split") == "test").select(*cols, "split")
                 .unionByName(user_ratings.select(*cols, F.lit("new_user").alias("split"))))
    scores = predict(model, rows).groupBy("split").agg(
        F.count(F.lit(1)).alias("ratings"), F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2))).alias("rmse"))
    names = split.sparkSession.createDataFrame([("test",), ("new_user",)], "split string")
    return names.join(scores, "split", "left").select("split", F.coalesce("ratings", F.lit(0)).cast("bigint").alias("ratings"), "rmse")


def recommend(model: ALSModel | None, current: DataFrame, titles: DataFrame, min_ratings: int = 75,
              k: int = 20, block: int = 2048) -> DataFrame:
    """Top ``k`` predicted titled items per training user among items with at least
    ``min_ratings`` current ratings that the user has not rated.

    Scores are products of user and item factors, computed for ``block`` users and ``block``
    items at a time.
    """
    often = current.groupBy("item_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_ratings)
    spark = current.sparkSession
    items = (factors(model, "item", spark).withColumnRenamed("id", "item_id")
                  .join(often.select("item_id"), "item_id").join(titles.select("item_id"), "item_id", "left_semi"))
    users = factors(model, "user", spark).withColumnRenamed("id", "user_id")
    return (top_k_unrated(users, items, current, k, block).join(titles, "item_id")
            .select("user_id", "rank", "item_id", "title", "prediction"))
