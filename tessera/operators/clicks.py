"""Categorical click features: one-hot dictionaries, hashing, sparsity and evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.hashing import md5_mod
from tessera.functions.metrics import log_loss
from tessera.operators.grouping import join_groups
from tessera.operators.ordering import dense_index, running_totals
from tessera.operators.splits import TRAIN_VALIDATION_TEST_80_10_10, assign_split
from tessera.session import checkpoint

HASH_BUCKETS = 2 ** 15


def click_split(rows: DataFrame, seed: int = 42, weights=TRAIN_VALIDATION_TEST_80_10_10) -> DataFrame:
    return assign_split(rows, ["line_id"], seed, weights)


def _pairs(rows: DataFrame) -> DataFrame:
    return rows.select(F.inline("features"))


def distinct_features(rows: DataFrame) -> DataFrame:
    return _pairs(rows).distinct()


def feature_cardinality(rows: DataFrame) -> DataFrame:
    """Distinct values per feature; the (feature, value) pairs are de-duplicated first, a
    partial aggregation, so a very common value never piles up in one task."""
    return (distinct_features(rows).groupBy("feature_id")
            .agg(F.count(F.lit(1)).alias("categories")))


def one_hot_dictionary(rows: DataFrame) -> DataFrame:
    """Index 0..n-1 of every distinct (feature_id, value) pair in (feature_id, value) order.

    The order is built by range partitioning and per-partition offsets, never in one task.
    """
    indexed = dense_index(distinct_features(rows), ["feature_id", "value"], "index")
    return indexed.select("feature_id", "value", F.col("index").cast("int").alias("index"))


def one_hot_encode(rows: DataFrame, dictionary: DataFrame, keep=("line_id", "split", "label")) -> DataFrame:
    """Sorted dictionary indices per row; unseen pairs are ignored and a row with none keeps
    an empty array. ``size`` is the dictionary size."""
    size = dictionary.select(F.count(F.lit(1)).cast("int")).scalar()
    flat = rows.select(*keep, F.explode_outer("features").alias("_f")).select(
        *keep, F.col("_f.feature_id").alias("feature_id"), F.col("_f.value").alias("value"))
    joined = flat.join(dictionary, ["feature_id", "value"], "left")
    return (joined.groupBy(*keep).agg(F.sort_array(F.collect_list("index")).alias("indices"))
                  .select(*keep, size.alias("size"), "indices"))


def feature_counts(encoded: DataFrame) -> DataFrame:
    return (encoded.select(F.explode("indices").alias("index"))
                   .groupBy("index").agg(F.count(F.lit(1)).alias("rows")))


def power_of_two_bucket(c, top: int = 1024):
    """Smallest power of two at least ``c`` for 1 <= c <= top, exactly (no logarithms)."""
    expr = None
    p = 1
    while p <= top:
        expr = F.when(c <= p, F.lit(p)) if expr is None else expr.when(c <= p, F.lit(p))
        p *= 2
    return expr


def feature_frequency_buckets(counts: DataFrame, top: int = 1024) -> DataFrame:
    kept = counts.where((F.col("rows") >= 1) & (F.col("rows") <= top))
    return (kept.groupBy(power_of_two_bucket(F.col("rows"), top).cast("int").alias("bucket"))
                .agg(F.count(F.lit(1)).alias("features")))


def hash_features(rows: DataFrame, buckets: int = HASH_BUCKETS, keep=("line_id", "split", "label")) -> DataFrame:
    """Count vectors by MD5 bucket of ``value || feature_id``; equal strings in a row count
    once, different strings in one bucket add up. Pure column expressions per row."""
    strings = F.array_distinct(F.transform("features", lambda f: F.concat(f["value"], f["feature_id"].cast("string"))))
    hashed = rows.select(*keep, F.transform(strings, lambda s: md5_mod(s, buckets)).alias("_b"))
    indices = F.sort_array(F.array_distinct("_b"))
    return hashed.select(*keep, indices.alias("indices"),
                         F.transform(indices, lambda i: (F.size("_b") - F.size(F.array_remove("_b", i))).cast("double")).alias("values"))


def feature_sparsity(one_hot_train: DataFrame, hashed_train: DataFrame, buckets: int = HASH_BUCKETS) -> DataFrame:
    dim = one_hot_train.select(F.max("size")).scalar()
    a = one_hot_train.agg(F.lit("one_hot").alias("encoding"),
                          F.coalesce(F.sum(F.size("indices")), F.lit(0)).cast("bigint").alias("nonzeros"),
                          (F.avg(F.size("indices")) / dim).alias("sparsity"))
    b = hashed_train.agg(F.lit("hashed").alias("encoding"),
                         F.coalesce(F.sum(F.size("indices")), F.lit(0)).cast("bigint").alias("nonzeros"),
                         (F.avg(F.size("indices")) / F.lit(float(buckets))).alias("sparsity"))
    return a.unionByName(b)


def baseline_log_loss(split_rows: DataFrame) -> DataFrame:
    p = split_rows.where(F.col("split") == "train").select(F.avg("label")).scalar()
    return split_rows.groupBy("split").agg(F.avg(log_loss(p, F.col("label"))).alias("log_loss"))


def roc_curve(scored: DataFrame, score_col: str = "probability", label_col: str = "label") -> DataFrame:
    """TPR and FPR at every distinct score s (rows with score >= s predicted positive).

    Counts per score are one aggregation; the running totals in descending score order are
    computed by range partition, so millions of distinct scores never meet in one task.
    """
    per_score = scored.groupBy(F.col(score_col).alias("score")).agg(
        F.sum(F.when(F.col(label_col) == 1.0, 1).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(F.col(label_col) == 1.0, 0).otherwise(1)).cast("bigint").alias("neg"))
    cum = running_totals(per_score, [F.col("score").desc()], ["pos", "neg"])
    tot_pos = per_score.select(F.sum("pos")).scalar()
    tot_neg = per_score.select(F.sum("neg")).scalar()
    return cum.select("score",
                      F.try_divide(F.col("pos_cum").cast("double"), tot_pos.cast("double")).alias("tpr"),
                      F.try_divide(F.col("neg_cum").cast("double"), tot_neg.cast("double")).alias("fpr"))


def feature_importance(encoded: DataFrame, dictionary: DataFrame, weights: DataFrame, bound: float = 20.0) -> DataFrame:
    """``feature_id, log_loss, full_log_loss``: how well the model does on the validation rows when one field of the rows
    tells nothing, and when nothing is missing.

    A field's contribution to a row is the weight of its category. It is replaced by the field's mean contribution to
    the train rows. ``weights`` holds ``index, weight`` with the intercept as index -1. Both losses are null without
    validation rows.
    """
    rows = encoded.where(F.col("split").isin("train", "validation"))
    intercept = weights.where("index = -1").agg(F.sum("weight")).collect()[0][0] or 0.0
    known = dictionary.select("index", "feature_id").join(weights, "index").join(feature_counts(rows), "index")
    entries = join_groups(rows.select("line_id", "split", "label", F.explode_outer("indices").alias("index")), known, "index", "rows")
    part = F.when(F.col("feature_id").isNotNull(), F.struct("feature_id", "weight"))
    parts = checkpoint(entries.groupBy("line_id", "split", "label").agg(
        F.map_from_entries(F.collect_list(part)).alias("parts"), (F.coalesce(F.sum("weight"), F.lit(0.0)) + intercept).alias("margin")), "contributions")
    train = parts.where("split = 'train'")
    sums = train.select(F.explode("parts").alias("feature_id", "weight")).groupBy("feature_id").agg(F.sum("weight").alias("total"))
    # One value for each field of the input format.
    means = dictionary.select("feature_id").distinct().join(sums, "feature_id", "left").select(
        "feature_id", (F.coalesce("total", F.lit(0.0)) / max(train.count(), 1)).alias("mean"))
    fields = [F.struct(F.lit(r["feature_id"]).alias("feature_id"), F.lit(r["mean"]).alias("mean")) for r in means.collect()]
    if not fields:
        return encoded.sparkSession.createDataFrame([], "feature_id int, log_loss double, full_log_loss double")
    loss = lambda margin: log_loss(1 / (1 + F.exp(-F.greatest(F.least(margin, F.lit(bound)), F.lit(-bound)))), F.col("label"))
    changed = parts.where("split = 'validation'").select("label", "margin", "parts", F.inline(F.array(*fields)))
    without = F.col("margin") - F.coalesce(F.try_element_at("parts", F.col("feature_id")), F.lit(0.0)) + F.col("mean")
    losses = changed.groupBy("feature_id").agg(F.avg(loss(without)).alias("log_loss"), F.avg(loss(F.col("margin"))).alias("full_log_loss"))
    return means.select("feature_id").join(losses, "feature_id", "left")
