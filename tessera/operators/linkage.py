"""TF-IDF record linkage between a left and a right catalog.

Sparse vectors are long tables ``(catalog, id, token, weight)``; nothing corpus-sized is
collected or broadcast. Most pairs of records share some common token, so jobs over all such pairs
compare blocks of records. Close matches share a rare one: these come from a join on ``token``, in
which tokens of very many records are salted, so that their work is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import word_tokens
from tessera.operators.components import smallest_reachable
from tessera.operators.grouping import join_groups
from tessera.operators.ranking import top_k, top_k_per_group
from tessera.operators.record_blocks import RECORDS_PER_BLOCK, dot_products, shared_tokens
from tessera.session import checkpoint

# Postings of one catalog that meet in one join group of a token.
POSTINGS_PER_GROUP = 1_500


def record_tokens(records: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``(catalog, id, tokens)``: word tokens in order with repeats, stop words removed."""
    stop = stop_words.select(F.col("word").alias("token"), F.lit(True).alias("stop")).distinct()
    flat = records.select("catalog", "id", F.posexplode_outer(word_tokens(F.col("text"))).alias("pos", "token"))
    kept = F.when(F.col("stop").isNull() & F.col("token").isNotNull(), F.struct("pos", "token"))
    return (flat.join(stop, "token", "left").groupBy("catalog", "id")
                .agg(F.array_sort(F.collect_list(kept)).alias("_t"))
                .select("catalog", "id", F.col("_t.token").alias("tokens")))


def token_count(tokens: DataFrame) -> DataFrame:
    return tokens.groupBy("catalog").agg(F.sum(F.size("tokens")).cast("bigint").alias("tokens"))


def longest_records(tokens: DataFrame, k: int = 1) -> DataFrame:
    sized = tokens.select("catalog", "id", F.size("tokens").cast("bigint").alias("tokens"))
    return top_k_per_group(sized, k, ["catalog"], [F.col("tokens").desc(), F.col("id").asc()]).drop("rank")


def term_frequency(tokens: DataFrame) -> DataFrame:
    """``tf`` = occurrences of a token in a record / tokens of the record."""
    flat = tokens.select("catalog", "id", F.size("tokens").alias("_n"), F.explode("tokens").alias("token"))
    return (flat.groupBy("catalog", "id", "token")
                .agg(F.count(F.lit(1)).alias("_c"), F.first("_n").alias("_n"))
                .select("catalog", "id", "token", (F.col("_c") / F.col("_n")).alias("tf")))


def inverse_doc_frequency(tokens: DataFrame) -> DataFrame:
    """``idf = N / df`` over all records together, ``N`` counting records with no tokens."""
    n = tokens.select(F.count(F.lit(1))).scalar()
    df = (tokens.select(F.explode(F.array_distinct("tokens")).alias("token"))
                .groupBy("token").agg(F.count(F.lit(1)).alias("df")))
    return df.select("token", "df", (n / F.col("df")).cast("double").alias("idf"))


def lowest_idf_tokens(idf: DataFrame, k: int = 11) -> DataFrame:
    return top_k(idf.select("token", "idf"), k, [F.col("idf").asc(), F.col("token").asc()])


def idf_histogram(idf: DataFrame, bins: int = 50) -> DataFrame:
    """``bins`` equal-width bins between the smallest and largest IDF; the last one also
    holds the maximum; all bins are returned, empty ones with 0."""
    lo = idf.select(F.min("idf")).scalar()
    hi = idf.select(F.max("idf")).scalar()
    width = (hi - lo) / F.lit(float(bins))
    b = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.floor((F.col("idf") - lo) / width) + 1, F.lit(bins))).cast("int")
    counts = idf.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("tokens"))
    spark = idf.sparkSession
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (all_bins.join(counts, "bin", "left")
                    .select("bin",
                            (lo + (F.col("bin") - 1) * width).alias("lower"),
                            (lo + F.col("bin") * width).alias("upper"),
                            F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens")))


def tfidf_weights(tf: DataFrame, idf: DataFrame) -> DataFrame:
    return (tf.join(idf.select("token", "idf"), "token")
              .select("catalog", "id", "token", (F.col("tf") * F.col("idf")).alias("weight")))


def record_norms(records: DataFrame, weights: DataFrame) -> DataFrame:
    norms = weights.groupBy("catalog", "id").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    return (records.select("catalog", "id").join(norms, ["catalog", "id"], "left")
                   .withColumn("norm", F.coalesce("norm", F.lit(0.0))))


def inverted_index(tokens: DataFrame) -> DataFrame:
    return tokens.select("catalog", F.explode(F.array_distinct("tokens")).alias("token"), "id")


def _salted_sides(left: DataFrame, right: DataFrame, per_group: int):
    """Cut each token's postings into groups of about ``per_group`` on either side.

    A posting picks a group of its own side by its id and is copied to every group of the other
    side, so each left-right pair meets in exactly one group. A side with few postings causes no
    copies of the other one. Only the tokens that are cut are looked up, which are few enough to be broadcast
    unless the catalogs are huge; the postings then don't move for it.
    """
    groups = lambda name: F.ceil(F.count(F.lit(1)) / F.lit(per_group)).cast("int").alias(name)
    cuts = (left.groupBy("token").agg(groups("_gl")).join(right.groupBy("token").agg(groups("_gr")), "token")
            .where((F.col("_gl") > 1) | (F.col("_gr") > 1)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda id_name, n: F.pmod(F.xxhash64(id_name), F.col(n)).cast("int")
    cut = lambda side: side.join(cuts, "token", "left").fillna(1, ["_gl", "_gr"])
    l = cut(left).withColumn("_sl", own("left_id", "_gl")).withColumn("_sr", every("_gr"))
    r = cut(right).withColumn("_sr", own("right_id", "_gr")).withColumn("_sl", every("_gl"))
    return l.drop("_gl", "_gr"), r.drop("_gl", "_gr")


def _postings(df: DataFrame, catalog: str, id_name: str, value: str | None) -> DataFrame:
    cols = [F.col("id").alias(id_name), "token"] + ([F.col(value).alias(value + "_" + id_name[0])] if value else [])
    return df.where(F.col("catalog") == catalog).select(*cols)


def _unit_vectors(records: DataFrame | None, weights: DataFrame, norms: DataFrame, matches: DataFrame | None = None) -> DataFrame:
    """``catalog, id, tokens, weights``: each record's weights divided by its norm. All ``records`` are
    listed if given, else those with weights. With ``matches``, left records list theirs."""
    vectors = (weights.join(norms.where(F.col("norm") > 0), ["catalog", "id"])
               .groupBy("catalog", "id").agg(F.collect_list(F.struct("token", (F.col("weight") / F.col("norm")).alias("u"))).alias("_v")))
    if records is not None:
        vectors = records.select("catalog", "id").join(vectors, ["catalog", "id"], "left")
    listed = lambda field, kind: F.coalesce(F.col(field), F.array().cast(f"array<{kind}>"))
    columns = [listed("_v.token", "string").alias("tokens"), listed("_v.u", "double").alias("weights")]
    if matches is not None:
        own = matches.groupBy(F.lit("left").alias("catalog"), F.col("left_id").alias("id")).agg(F.collect_set("right_id").alias("matches"))
        vectors = vectors.join(own, ["catalog", "id"], "left")
        columns.append(listed("matches", "string").alias("matches"))
    return checkpoint(vectors.select("catalog", "id", *columns), "vectors")


def similarity_join(weights: DataFrame, norms: DataFrame, per_group: int = RECORDS_PER_BLOCK, matches: DataFrame | None = None) -> DataFrame:
    """Exact cosine of every left-right pair that shares a token, with no frequency cap.

    Weights are divided by their record's norm first, so a pair's cosine is the plain sum of
    unit-weight products over shared tokens. Blocks of ``per_group`` records of either catalog meet
    in one task, so pairs are neither shuffled nor stored. The unit weights are materialized once;
    each use of the result forms the pairs again, which takes less than to write and read them.

    With ``matches`` (``left_id, right_id``) the column ``known`` tells which pairs are among them. The
    functions below then need no join of all pairs with the known ones.
    """
    return dot_products(_unit_vectors(None, weights, norms, matches), per_group)


def _likely_to_matter(unit: DataFrame, threshold: float) -> DataFrame:
    """The tokens of each record that a pair reaching ``threshold`` must share, and what the others can add.

    Tokens are ordered from rare to common. A record's last tokens whose weights together stay below the
    threshold can't lift any pair to it on their own, so the first token that such a pair shares is among the
    rest, in both records. ``left_out`` is the length of the tokens dropped.
    """
    frequency = unit.groupBy("token").agg(F.count("*").alias("df"))
    onwards = Window.partitionBy("catalog", "id").orderBy(F.desc("df"), "token").rowsBetween(Window.unboundedPreceding, 0)
    squares = unit.join(frequency, "token").withColumn("_from_here", F.sum(F.col("u") * F.col("u")).over(onwards))
    kept = F.col("_from_here") >= (threshold - 1e-9) ** 2
    record = Window.partitionBy("catalog", "id")
    return (squares.withColumn("left_out", F.sqrt(F.coalesce(F.max(F.when(~kept, F.col("_from_here"))).over(record), F.lit(0.0))))
            .where(kept).select("catalog", "id", "token", F.struct("u", "left_out").alias("w")))


def close_matches(weights: DataFrame, norms: DataFrame, threshold: float = 0.5, per_group: int = POSTINGS_PER_GROUP) -> DataFrame:
    """The left-right pairs whose cosine, rounded to 9 decimals, is at least ``threshold`` (above 0, at most 1).

    Only pairs that share one of their rarer tokens are formed, and only those whose shared rare tokens and a
    bound on all others can reach the threshold are scored over all tokens.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    unit = checkpoint(weights.join(norms.where(F.col("norm") > 0), ["catalog", "id"])
                             .select("catalog", "id", "token", (F.col("weight") / F.col("norm")).alias("u")))
    rare = checkpoint(_likely_to_matter(unit, threshold))
    l, r = _salted_sides(_postings(rare, "left", "left_id", "w"), _postings(rare, "right", "right_id", "w"), per_group)
    most = F.sum(F.col("w_l.u") * F.col("w_r.u")) + F.greatest(F.max("w_l.left_out"), F.max("w_r.left_out"))
    candidates = (l.join(r, ["token", "_sl", "_sr"]).groupBy("left_id", "right_id").agg(most.alias("most"))
                  .where(F.col("most") >= threshold - 1e-9).select("left_id", "right_id"))
    scored = (candidates.join(_postings(unit, "left", "left_id", "u"), "left_id")
              .join(_postings(unit, "right", "right_id", "u"), ["right_id", "token"])
              .groupBy("left_id", "right_id").agg(F.sum(F.col("u_l") * F.col("u_r")).alias("similarity")))
    return scored.where(F.round("similarity", 9) >= threshold)


def best_threshold(sweep: DataFrame) -> float | None:
    """The lowest threshold with the highest F1, compared at 9 decimals; None when no F1 is defined."""
    best = sweep.where("f1 IS NOT NULL").orderBy(F.round("f1", 9).desc(), "threshold").limit(1).collect()
    return best[0]["threshold"] if best else None


def entities(records: DataFrame, similar: DataFrame, threshold: float | None, bins: int = 100) -> DataFrame:
    """``catalog, id, entity, records``: records that links join, directly or through others, are one entity.

    A pair of ``similar`` is linked when its score bin is at least that of ``threshold``. ``entity`` is the smallest
    "<catalog>:<id>" among its records; ``records`` is their number. Without a threshold nothing is linked.
    """
    name = lambda catalog, record: F.concat(F.lit(catalog + ":"), F.col(record))
    linked = F.lit(False) if threshold is None else score_bin(F.col("similarity"), bins) >= round(threshold * bins)
    links = similar.where(linked).select(name("left", "left_id").alias("u"), name("right", "right_id").alias("v"))
    found = checkpoint(smallest_reachable(links), "entities")
    own = records.select("catalog", "id", F.concat_ws(":", "catalog", "id").alias("node"))
    named = own.join(found, "node", "left").select("catalog", "id", F.coalesce("component", "node").alias("entity"))
    sizes = found.groupBy(F.col("component").alias("entity")).agg(F.count("*").alias("records"))
    return join_groups(named, sizes, "entity", "records").select("catalog", "id", "entity", F.coalesce("records", F.lit(1)).cast("bigint").alias("records"))


def price_comparison(matches: DataFrame, prices: DataFrame) -> DataFrame:
    """Each left record of ``matches`` beside its best right one, with both prices and their difference.

    ``prices`` holds ``catalog, id, amount, currency``. The best match has the highest similarity at 9 decimals, then
    the smallest id. Prices in different currencies have no difference; a missing currency equals only itself.
    """
    best = F.min_by(F.struct("right_id", "similarity"), F.struct((-F.round("similarity", 9)).alias("falling"), "right_id"))
    pairs = matches.groupBy("left_id").agg(best.alias("b")).select("left_id", "b.right_id", "b.similarity")
    for side in ("left", "right"):
        own = prices.where(F.col("catalog") == side).select(
            F.col("id").alias(f"{side}_id"), F.col("amount").alias(f"{side}_price"), F.lower("currency").alias(f"{side}_currency"))
        pairs = pairs.join(own, f"{side}_id", "left")
    same = F.col("left_currency").eqNullSafe(F.col("right_currency"))
    return pairs.select("left_id", "right_id", "similarity", "left_price", "right_price",
                        F.when(same, F.col("right_price") - F.col("left_price")).alias("difference"))


def common_tokens(tokens: DataFrame, per_group: int = RECORDS_PER_BLOCK) -> DataFrame:
    """Left-right pairs sharing at least one token, with the sorted distinct shared tokens."""
    records = inverted_index(tokens).groupBy("catalog", "id").agg(F.collect_set("token").alias("tokens"))
    return shared_tokens(checkpoint(records, "token-sets"), per_group)


def all_pairs_similarity(records: DataFrame, similar: DataFrame | None = None, *, weights: DataFrame | None = None,
                         norms: DataFrame | None = None) -> DataFrame:
    """Cosine of every left record with every right record, zeros included.

    The result has |left| x |right| rows by definition. From ``weights`` and ``norms`` all of them are
    formed where blocks of records meet. Scores that exist already can be given as ``similar``; this
    joins them to all pairs of ids, which shuffles both.
    """
    if similar is None:
        return dot_products(_unit_vectors(records, weights, norms), every_pair=True)
    lefts = records.where(F.col("catalog") == "left").select(F.col("id").alias("left_id"))
    rights = records.where(F.col("catalog") == "right").select(F.col("id").alias("right_id"))
    return (lefts.crossJoin(rights).join(similar, ["left_id", "right_id"], "left")
                 .select("left_id", "right_id", F.coalesce("similarity", F.lit(0.0)).alias("similarity")))


def pair_cosine(pairs: DataFrame, idf: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add ``similarity``, the cosine of both texts, to ``left_id, right_id, left_text, right_text``.

    A token weighs its occurrences in the text times its IDF; tokens without IDF are dropped. A pair
    in which a text has no tokens left scores 0. The ids together must identify a pair.
    """
    side = lambda name: pairs.select(F.lit(name).alias("catalog"), F.struct("left_id", "right_id").alias("id"),
                                     F.col(f"{name}_text").alias("text"))
    tokens = record_tokens(side("left").unionByName(side("right")), stop_words)
    weight = lambda name: (F.count_if(F.col("catalog") == name) * F.any_value("idf")).alias(name)
    words = (tokens.select("catalog", "id", F.explode("tokens").alias("token")).join(idf.select("token", "idf"), "token")
                   .groupBy("id", "token").agg(weight("left"), weight("right")))
    square = lambda name: F.sum(F.col(name) * F.col(name))
    cosine = F.try_divide(F.sum(F.col("left") * F.col("right")), F.sqrt(square("left")) * F.sqrt(square("right")))
    scores = words.groupBy("id").agg(cosine.alias("similarity")).select("id.*", "similarity")
    return (pairs.join(scores, ["left_id", "right_id"], "left")
                 .select("left_id", "right_id", "left_text", "right_text", F.coalesce("similarity", F.lit(0.0)).alias("similarity")))


def _among(similar: DataFrame, matches: DataFrame, known: bool) -> DataFrame:
    """The pairs of ``similar`` that are among ``matches``, or those that aren't."""
    if "known" in similar.columns:
        return similar.where(F.col("known") == known).drop("known")
    return similar.join(matches.select("left_id", "right_id"), ["left_id", "right_id"], "left_semi" if known else "left_anti")


def gold_pair_scores(matches: DataFrame, similar: DataFrame) -> DataFrame:
    """Similarity of each known match, 0 for those not in ``similar``."""
    matches = checkpoint(matches, "known-matches")
    found = _among(similar, matches, True)
    return (matches.join(found, ["left_id", "right_id"], "left")
                   .select("left_id", "right_id", F.coalesce("similarity", F.lit(0.0)).alias("similarity")))


def gold_similarity_summary(records: DataFrame, matches: DataFrame, similar: DataFrame) -> DataFrame:
    """Count and mean score of known pairs between records, and mean of all other pairs.

    Pairs that aren't in ``similar`` score 0 and add nothing to a sum, so the |L| x |R| grid is never
    built: the other pairs number |L||R| less the known ones.
    """
    lefts = records.where(F.col("catalog") == "left").select(F.col("id").alias("left_id"))
    rights = records.where(F.col("catalog") == "right").select(F.col("id").alias("right_id"))
    grid = (lefts.select(F.count(F.lit(1))).scalar() * rights.select(F.count(F.lit(1))).scalar())
    true_pairs = matches.join(lefts, "left_id", "left_semi").join(rights, "right_id", "left_semi").select(F.count(F.lit(1))).scalar()
    if "known" not in similar.columns:
        similar = similar.join(matches.distinct().withColumn("known", F.lit(True)), ["left_id", "right_id"], "left")
    known = F.coalesce("known", F.lit(False))
    total = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("similarity"))), F.lit(0.0))
    sums = similar.agg(total(known).alias("known"), total(~known).alias("other"))
    return sums.select(true_pairs.cast("bigint").alias("true_pairs"),
                       F.try_divide(F.col("known"), true_pairs).alias("avg_true_similarity"),
                       F.try_divide(F.col("other"), (grid - true_pairs).cast("double")).alias("avg_other_similarity"))


def score_bin(similarity: Column, bins: int = 100) -> Column:
    """Bin of a score: floor(round(bins * s, 7)), so 0.29 falls in bin 29.

    Rounding is slow and changes the result only just below a whole number, so only such scores are rounded.
    """
    scaled = similarity * F.lit(float(bins))
    whole = F.floor(scaled)
    return F.when(scaled - whole < 0.999999, whole).otherwise(F.floor(F.round(scaled, 7))).cast("int")


def score_histogram(similar: DataFrame, bins: int = 100) -> DataFrame:
    counts = similar.groupBy(score_bin(F.col("similarity"), bins).alias("bin")).agg(F.count(F.lit(1)).alias("pairs"))
    all_bins = similar.sparkSession.range(0, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return all_bins.join(counts, "bin", "left").select("bin", F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"))


def threshold_sweep(gold_scores: DataFrame, similar: DataFrame, bins: int = 100) -> DataFrame:
    """TP, FP, FN, precision, recall and F1 at thresholds k / bins for k = 0..bins-1.

    Both inputs are reduced to counts per score bin (at most bins + 1 rows) in one
    aggregation each; the suffix sums then run over those few rows only.
    """
    spark = similar.sparkSession
    gold_scores = checkpoint(gold_scores, "gold-scores")
    gold_bins = gold_scores.groupBy(score_bin(F.col("similarity"), bins).alias("bin")).agg(F.count(F.lit(1)).alias("g"))
    non_gold = _among(similar, gold_scores, False)
    fp_bins = non_gold.groupBy(score_bin(F.col("similarity"), bins).alias("bin")).agg(F.count(F.lit(1)).alias("f"))
    grid = spark.range(0, bins + 1).select(F.col("id").cast("int").alias("bin"))
    per_bin = (grid.join(gold_bins, "bin", "left").join(fp_bins, "bin", "left")
                   .select("bin", F.coalesce("g", F.lit(0)).alias("g"), F.coalesce("f", F.lit(0)).alias("f")))
    suffix = Window.orderBy(F.col("bin").desc()).rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy()
    swept = (per_bin.withColumn("tp", F.sum("g").over(suffix))
                    .withColumn("fp", F.sum("f").over(suffix))
                    .withColumn("fn", F.sum("g").over(total) - F.col("tp"))
                    .where(F.col("bin") < bins))
    p = F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double"))
    r = F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double"))
    out = swept.select((F.col("bin") / F.lit(float(bins))).alias("threshold"),
                       F.col("tp").cast("bigint").alias("tp"), F.col("fp").cast("bigint").alias("fp"),
                       F.col("fn").cast("bigint").alias("fn"), p.alias("precision"), r.alias("recall"))
    return out.withColumn("f1", F.try_divide(2 * F.col("precision") * F.col("recall"),
                                             F.col("precision") + F.col("recall")))
