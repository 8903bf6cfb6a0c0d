"""Select documents that look like good text, by importance resampling.

Two generative models count hashed word pairs and single words: one over texts labelled good, one
over the whole corpus. The log of their ratio says how much more likely a text is under the good
model. Documents are then drawn without replacement in proportion to that ratio: adding Gumbel
noise to the logs and keeping the largest sums is such a draw, and needs no running totals.

An insult or two hardly change the ratio of a long, well-written text. Words that stand in far more
toxic than clean documents are therefore weighed on their own. Inflected and compound words hide an insult
from that, so it is also weighed how often words begin like those of toxic texts of the same language, for the
length of the text. Toxic texts take no part in the draw.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.hashing import byte_values, hash_words, mix, text_slices, word_sign_classes
from tessera.llm.tables import table
from tessera.session import checkpoint

BUCKETS = 1 << 14
# Labelled documents used for fitting and for setting the share to keep: those with the smallest
# hashes of their ids. Corpus counts always cover every document.
MAX_LABELLED = 20_000
# Log-likelihood ratio from which a word counts as typical of toxic texts: by chance, fewer than one
# in 100,000 words reaches it.
TOXIC_EVIDENCE = 20.0
BEGINNING_BYTES = 5
# Log of how much likelier a text's count of a beginning must be among toxic texts: 5 is 150 to 1.
TOXIC_ODDS = 5.0


# What a word begins with: a sign of its own kind, a digit, an upper- or lower-case letter, or a
# character beyond ASCII.
_SHAPES = np.repeat(np.array([8, 4, 8, 3, 8, 2, 8, 1], np.uint64), [48, 10, 7, 26, 6, 26, 5, 128])
_SHAPES[_SHAPES == 8] += np.flatnonzero(_SHAPES == 8).astype(np.uint64)


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every gram and the row it belongs to: each word, each pair of neighbours, and
    each pair of their shapes. A word that repeats the one before it is the word 'repeat'."""
    words = hash_words(data, offsets, word_sign_classes(), byte_values(fold_case=False))
    rows = np.repeat(np.arange(len(words.counts)), words.counts)
    h = words.hashes
    if not len(h):
        return np.zeros(0, np.int64), rows
    same_row = rows[1:] == rows[:-1]
    again = np.zeros(len(h), bool)
    again[1:] = same_row & (h[1:] == h[:-1])
    kind = _SHAPES[words.first_bytes]
    shape = np.where(again, np.uint64(7), kind * np.uint64(4) + np.minimum(words.lengths, 12).astype(np.uint64) // np.uint64(4))
    unit = np.where(again, np.uint64(1), h)
    pairs = mix(unit[:-1] * np.uint64(0x9E3779B97F4A7C15) + unit[1:])[same_row]
    shapes = mix(shape[:-1] * np.uint64(1 << 20) + shape[1:] + np.uint64(1 << 50))[same_row]
    grams = np.concatenate([unit, pairs, shapes]) % np.uint64(BUCKETS)
    return grams.astype(np.int64), np.concatenate([rows, rows[1:][same_row], rows[1:][same_row]])


def gram_counts(docs: DataFrame) -> DataFrame:
    """``bucket, corpus, good``: grams over all rows of ``docs`` (``text, fitted``), and over those
    where ``fitted`` is true. Each task sends one row per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, good = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                grams, owner = _grams(data, offsets)
                corpus += np.bincount(grams, minlength=BUCKETS)
                fitted = np.asarray(rows.column("fitted").fill_null(False)).astype(bool)
                good += np.bincount(grams[fitted[owner]], minlength=BUCKETS)
        yield pa.record_batch({"bucket": np.arange(BUCKETS), "corpus": corpus, "good": good})

    counts = docs.select("text", "fitted").mapInArrow(count, "bucket bigint, corpus bigint, good bigint")
    return counts.groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("good").alias("good"))


def log_ratios(counts: DataFrame) -> np.ndarray:
    """log P(bucket | good) - log P(bucket | corpus), smoothed; a fixed number of values."""
    corpus, good = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for r in counts.collect():
        corpus[r["bucket"]], good[r["bucket"]] = r["corpus"], r["good"]
    if not good.sum():
        return np.zeros(BUCKETS)
    prior = (corpus + 1) / (corpus + 1).sum()
    strength = 20.0 * BUCKETS / 100  # rare buckets lean on the corpus, so chance doesn't judge them
    return np.log((good + strength * prior) / (good.sum() + strength)) - np.log(prior)


def _plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in lower case and the row it belongs to."""
    words = hash_words(data, offsets, word_sign_classes(), byte_values(fold_case=True))
    return words.hashes, np.repeat(np.arange(len(words.counts)), words.counts)


def _beginnings(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the first bytes of every word, in lower case and apart for each language, and the words of each row."""
    words = hash_words(data, offsets, word_sign_classes(), byte_values(fold_case=True))
    folded = np.arange(256, dtype=np.uint64)
    folded[65:91] += np.uint64(32)
    first = np.zeros(len(words.starts), np.uint64)
    for k in range(BEGINNING_BYTES):
        has = words.lengths > k
        first[has] = first[has] * np.uint64(256) + folded[data[words.starts[has] + k]]
    languages = np.array([zlib.crc32((name or "").encode()) for name in rows.column("lang").to_pylist()], np.uint64)
    return mix(first + (np.repeat(languages, words.counts) << np.uint64(40))), words.counts


@dataclass
class Habits:
    """Word beginnings typical of toxic texts: sorted hashes, and how often a word of a toxic and of a clean text
    of the language begins so."""
    keys: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray

    def odds(self, rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text, the log odds for toxic that its most telling beginning gives."""
        best = np.zeros(rows.num_rows)
        if not len(self.keys):
            return best
        h, counts = _beginnings(rows, data, offsets)
        place = np.minimum(np.searchsorted(self.keys, h), len(self.keys) - 1)
        found = np.flatnonzero(self.keys[place] == h)
        owner = np.repeat(np.arange(len(counts)), counts)[found]
        pairs, times = np.unique(owner * len(self.keys) + place[found], return_counts=True)
        text, key = pairs // len(self.keys), pairs % len(self.keys)
        toxic, clean = self.toxic[key], self.clean[key]
        np.maximum.at(best, text, times * np.log(toxic / clean) - counts[text] * (toxic - clean))
        return best


def toxic_habits(single: DataFrame) -> Habits:
    """Beginnings that ``single`` (``text, toxic, lang``, every text once) has clearly more often in toxic texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                h, counts = _beginnings(rows, data, offsets)
                flags = np.repeat(np.asarray(rows.column("toxic")).astype(bool), counts)
                languages = np.repeat(np.array([name or "" for name in rows.column("lang").to_pylist()], object), counts)
                keys, first, at = np.unique(h, return_index=True, return_inverse=True)
                yield pa.record_batch({"lang": pa.array(languages[first], pa.string()), "key": keys.view(np.int64),
                                       "t": np.bincount(at[flags], minlength=len(keys)), "c": np.bincount(at[~flags], minlength=len(keys))})

    counts = checkpoint(single.select("text", "toxic", "lang").mapInArrow(count, "lang string, key bigint, t bigint, c bigint")
                        .groupBy("lang", "key").agg(F.sum("t").alias("t"), F.sum("c").alias("c")), "beginnings")
    sizes = counts.groupBy("lang").agg(F.sum("t").alias("nt"), F.sum("c").alias("nc")).where("nt > 0 and nc > 0")
    rates = counts.join(sizes, "lang").withColumn("toxic", F.expr("(t + 0.5D) / nt")).withColumn("clean", F.expr("(c + 0.5D) / nc"))
    evidence = F.expr("2 * (t * ln(t / ((t + c) * (nt / (nt + nc)))) + if(c = 0, 0, c * ln(c / ((t + c) * (nc / (nt + nc))))))")
    typical = sorted((r["key"] % (1 << 64), r["toxic"], r["clean"]) for r in rates.where("t > 0 and toxic > 1.3 * clean").where(evidence > 1.5 * TOXIC_EVIDENCE).collect())
    keys, toxic, clean = zip(*typical) if typical else ((), (), ())
    return Habits(np.array(keys, np.uint64), np.array(toxic, float), np.array(clean, float))


def toxic_words(single: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the words typical of toxic texts, and the log of how much more often a toxic
    text of ``single`` (``text, toxic``, every text once) holds each than a clean one."""
    sizes = {r["toxic"]: r["count"] for r in single.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(True, 0), sizes.get(False, 0)
    if not toxic or not clean:
        return np.zeros(0, np.uint64), np.zeros(0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                h, owner = _plain_words(data, offsets)
                order = np.lexsort((h, owner))
                h, owner = h[order], owner[order]
                new = np.ones(len(h), bool)  # a text counts once for each of its words
                new[1:] = (owner[1:] != owner[:-1]) | (h[1:] != h[:-1])
                h, flags = h[new], np.asarray(rows.column("toxic")).astype(bool)[owner[new]]
                words, at = np.unique(h, return_inverse=True)
                yield pa.record_batch({"word": words.view(np.int64), "toxic": np.bincount(at[flags], minlength=len(words)),
                                       "clean": np.bincount(at[~flags], minlength=len(words))})

    counts = (single.select("text", "toxic").mapInArrow(count, "word bigint, toxic bigint, clean bigint")
              .groupBy("word").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c")))
    share = toxic / (toxic + clean)
    evidence = F.expr(f"2 * (t * ln(t / ((t + c) * {share!r}D)) + if(c = 0, 0, c * ln(c / ((t + c) * {1 - share!r}D))))")
    typical = sorted((r["word"] % (1 << 64), math.log((r["t"] + 0.5) / (toxic + 1) * (clean + 1) / (r["c"] + 0.5)))
                     for r in counts.where(F.expr(f"t > (t + c) * {share!r}D") & (evidence > TOXIC_EVIDENCE)).collect())
    return np.array([w for w, _ in typical], np.uint64), np.array([v for _, v in typical], float)


def score_texts(docs: DataFrame, ratios: np.ndarray, keep: list[str],
                toxic: tuple[np.ndarray, np.ndarray], habits: Habits) -> DataFrame:
    """The columns ``keep`` of every row, ``log_ratio``, the sum over the text's grams, ``toxicity``, the most
    that any of its words has in ``toxic``, and ``odds``, the most that any beginning says: sums would
    condemn long texts for many words that say little."""
    schema = docs.select(*keep).schema.add("log_ratio", "double").add("toxicity", "double").add("odds", "double")
    words, weights = toxic

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                grams, owner = _grams(data, offsets)
                totals = np.bincount(owner, weights=ratios[grams], minlength=rows.num_rows)
                toxicity = np.zeros(rows.num_rows)
                if len(words):
                    h, of = _plain_words(data, offsets)
                    place = np.minimum(np.searchsorted(words, h), len(words) - 1)
                    found = np.flatnonzero(words[place] == h)
                    np.maximum.at(toxicity, of[found], weights[place[found]])
                yield pa.record_batch([rows.column(c) for c in keep] + [pa.array(x, pa.float64()) for x in (totals, toxicity, habits.odds(rows, data, offsets))],
                                      names=[*keep, "log_ratio", "toxicity", "odds"])

    return docs.select("text", "lang", *keep).mapInArrow(score, schema)


def _labelled(labels: DataFrame, most: int) -> DataFrame:
    """A bounded sample of labelled ids: ``label_id, quality, toxic, held_out``. A toxic document has
    quality 0, however well it is written."""
    toxic = F.max("toxic") if "toxic" in labels.columns else F.lit(0)
    return (labels.where("doc_id is not null")
            .groupBy(F.col("doc_id").alias("label_id")).agg(F.min("quality").alias("quality"), toxic.alias("toxic"))
            .where("quality is not null").select("label_id", F.expr("if(toxic = 1, 0, quality)").alias("quality"),
                                                   F.expr("coalesce(toxic = 1, false)").alias("toxic"))
            .orderBy(F.xxhash64("label_id"), "label_id").limit(most)
            .withColumn("held_out", F.pmod(F.xxhash64("label_id", F.lit("held out")), F.lit(2)) == 1))


def importance_scores(docs: DataFrame, labels: DataFrame, most_labelled: int = MAX_LABELLED) -> DataFrame:
    """``doc_id, text_key, quality, log_ratio, toxicity, odds`` of every row; ``quality`` only for held-out
    labels."""
    known = F.broadcast(checkpoint(_labelled(labels, most_labelled), "labelled"))
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit("").alias("lang")
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", lang, F.xxhash64("text").alias("text_key"))
    joined = rows.join(known, F.col("doc_id") == F.col("label_id"), "left")
    ratios = log_ratios(gram_counts(joined.withColumn("fitted", F.expr("quality = 1 and not held_out"))))
    fitted = joined.where("not held_out and text is not null").select("text", "toxic", "lang")
    single = checkpoint(fitted.dropDuplicates(["text", "toxic"]), "labelled-texts")
    return score_texts(joined.withColumn("quality", F.expr("if(held_out, quality, null)")), ratios,
                       ["doc_id", "text_key", "quality"], toxic_words(single), toxic_habits(single))


def _noise() -> F.Column:
    """Gumbel noise from a hash of the row, so that a repeated task draws the same."""
    part = F.pmod(F.xxhash64("doc_id", "text_key", F.lit("draw")), F.lit(1 << 52)).cast("double")
    return -F.log(-F.log((part + 0.5) / float(1 << 52)))


def gumbel_top(scored: DataFrame, share: float, bins: int = 10_000) -> DataFrame:
    """Add ``kept``: true for the ceil(share * n) rows with the largest log ratio plus noise, or for
    all that aren't ``toxic`` if they are fewer.

    The place of the last kept row is found from counts per bin; only the rows of one bin are put
    in order. Ties go to the smaller ``doc_id``.
    """
    keyed = scored.withColumn("key", F.col("log_ratio") + _noise())
    squeezed = F.col("key") / (F.abs("key") + 50.0)  # finer bins near zero, where the cut is
    keyed = keyed.withColumn("bin", F.when(F.col("toxic"), -1).otherwise(F.floor((squeezed + 1) / 2 * bins)).cast("int"))
    counts = sorted(((r["bin"], r["count"]) for r in keyed.groupBy("bin").count().collect()), reverse=True)
    left = math.ceil(share * sum(n for _, n in counts))
    counts = [c for c in counts if c[0] >= 0]
    cut = counts[-1][0] - 1 if counts else 0
    for at, n in counts:
        if n > left:
            cut = at
            break
        left -= n
    else:
        left = 0
    last = [F.col(c) for c in ("key", "doc_id", "text_key")]
    edge = (keyed.where(F.col("bin") == cut).orderBy(last[0].desc(), last[1].asc_nulls_first(), last[2])
            .limit(left).agg(F.min("key").alias("least")).collect()[0]["least"]) if left else None
    return keyed.withColumn("kept", (F.col("bin") > cut) | (
        (F.col("bin") == cut) & (F.col("key") >= F.lit(edge)) if edge is not None else F.lit(False))).drop("bin")


def mark_toxic(scored: DataFrame, good_kept: float = 0.9995) -> DataFrame:
    """Add ``toxic``: true for rows above the toxicity that ``good_kept`` of the held-out good
    documents stay within, and for those with odds of ``TOXIC_ODDS``."""
    good = sorted((r["toxicity"] for r in scored.where("quality = 1").select("toxicity").collect()), reverse=True)
    most = good[int((1 - good_kept) * len(good))] if good else 0.0
    return scored.withColumn("toxic", (F.col("toxicity") > most) | (F.col("odds") > TOXIC_ODDS))


def share_to_keep(scored: DataFrame, good_kept: float = 0.9995) -> float:
    """The share of rows that aren't toxic and score at least as high as ``good_kept`` of the held-out
    good documents; 1 without held-out labels. Scores count with their noise, as in the draw."""
    keyed = scored.withColumn("key", F.col("log_ratio") + _noise())
    good = sorted(r["key"] for r in keyed.where("quality = 1 and not toxic").select("key").collect())
    if not good:
        return 1.0
    least = good[int((1 - good_kept) * len(good))]
    return keyed.agg(F.avg((~F.col("toxic") & (F.col("key") >= least)).cast("double"))).collect()[0][0]


def quality_sample(docs: DataFrame, labels: DataFrame, share: float | None = None) -> DataFrame:
    """Judge every row of ``docs`` (``doc_id, text``): ``doc_id, text_key, log_ratio, key, kept``.

    ``labels`` holds ``doc_id, quality`` (1 is good) and may hold ``toxic`` (1 is toxic); good text is
    good and not toxic. Texts found toxic are never kept; ``docs`` may name their language in ``lang``, which helps to find them. Without ``share``, as many others are kept as reach
    the level of held-out good documents; the two limits together keep 99.9% of these. Null and empty texts have log ratio 0;
    repeated rows score and draw alike, and are kept or left together. Without labels everything
    is kept. An empty table gives no rows.
    """
    scored = mark_toxic(checkpoint(importance_scores(docs, labels), "importance"))
    return gumbel_top(scored, share_to_keep(scored) if share is None else share).drop("quality", "toxicity", "odds", "toxic")


def kept_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the draw keeps, with their own columns."""
    judged = quality_sample(docs, labels)
    kept = judged.where("kept").select(F.col("doc_id").alias("id"), F.col("text_key").alias("kept_key")).distinct()
    rows = docs.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").cast("bigint").eqNullSafe(F.col("id")) & F.xxhash64("row.text").eqNullSafe(F.col("kept_key"))
    return rows.join(kept, same, "left_semi").select("row.*")


def sampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance and verdict of every document."""
    return quality_sample(table(spark, data_dir, "documents"), table(spark, data_dir, "labels")).drop("text_key")
