"""Draw the documents that fit a target distribution best, by importance resampling.

A word's bucket is the CRC-32 of its bytes. A bucket's gain is the log of how much more often it
occurs in the target texts than in all documents, and a document's weight is the mean gain of its
words. Gumbel noise from a hash of the id turns the highest sums of weight and noise into a draw.

The lowest drawn score is located without sorting all scores. A quantile sketch gives two values
around it, exact counts of the rows outside show whether it lies between them, and the bracket is
widened until it does. Only the rows in the bracket are put in order.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.hashing import GAP, LETTER, byte_values, hash_words, text_slices
from tessera.llm.tables import table, texts
from tessera.operators.ordering import dense_index
from tessera.session import checkpoint

BUCKETS = 10_000
LONG_WORD = 48  # bytes from which a word is hashed on its own
SKETCH_ACCURACY = 10_000  # the sketch's ranks are off by at most one in this many rows


def _crc_table() -> np.ndarray:
    values = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        values = np.where(values & 1, (values >> 1) ^ np.uint32(0xEDB88320), values >> 1)
    return values


_CRC = _crc_table()
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32


def letter_classes() -> np.ndarray:
    """Words are runs of ASCII letters, digits and non-ASCII characters."""
    kinds = np.full(256, GAP, np.uint8)
    for low, high in ((48, 58), (65, 91), (97, 123), (128, 256)):
        kinds[low:high] = LETTER
    return kinds


def word_buckets(data: np.ndarray, offsets: np.ndarray, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word, A-Z in lower case, and the number of words of each text. All words move
    through the checksum together, one byte at a time."""
    words = hash_words(data, offsets, letter_classes(), byte_values(fold_case=True))
    crc = np.full(len(words.starts), 0xFFFFFFFF, np.uint32)
    short = words.lengths < LONG_WORD
    live = np.flatnonzero(short)
    for k in range(LONG_WORD):
        live = live[words.lengths[live] > k]
        if not len(live):
            break
        state = crc[live]
        crc[live] = _CRC[(state ^ _FOLDED[data[words.starts[live] + k]]) & np.uint32(0xFF)] ^ (state >> np.uint32(8))
    crc = ~crc
    for i in np.flatnonzero(~short):
        crc[i] = zlib.crc32(_FOLDED[data[words.starts[i]:words.starts[i] + words.lengths[i]]].tobytes())
    return (crc % np.uint32(buckets)).astype(np.int64), words.counts


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many words of all texts fall into each bucket. Every task sends one row per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch):
                total += np.bincount(word_buckets(data, offsets, buckets)[0], minlength=buckets)
        yield pa.record_batch({"bucket": np.arange(buckets), "words": total})

    sums = docs.select("text").mapInArrow(count, "bucket bigint, words bigint").groupBy("bucket").agg(F.sum("words").alias("words"))
    total = np.zeros(buckets, np.int64)
    for row in sums.collect():
        total[row["bucket"]] = row["words"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much more likely each bucket is in the target; one is added to every count."""
    s, t = corpus.astype(float), target.astype(float)
    every, wanted = s.sum() + len(s), t.sum() + len(t)
    return np.array([math.floor(1000 * math.log((b + 1) * every / ((a + 1) * wanted))) for a, b in zip(s, t)], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_features, weight``: words of every text and the mean of their gains, rounded down."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                found, counts = word_buckets(data, offsets, len(gains))
                before = np.concatenate([[0], np.cumsum(gains[found])])
                ends = np.cumsum(counts)
                total = before[ends] - before[ends - counts]
                yield pa.record_batch({"doc_id": part.column("doc_id"), "n_features": counts.astype(np.int64),
                                       "weight": total // np.maximum(counts, 1)})

    return docs.select("doc_id", "text").mapInArrow(work, "doc_id bigint, n_features bigint, weight bigint")


def gumbel_noise(seed: int | str) -> F.Column:
    """Thousandths of Gumbel noise from a hash of seed and id, so that a repeated task draws the same."""
    start = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8)
    share = (F.conv(start, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def cutoff(scores: DataFrame, wanted: int, accuracy: int = SKETCH_ACCURACY) -> tuple[int, int] | None:
    """``(score, doc_id)`` of the row at place ``wanted`` when ``scores`` are in descending order, ties to the
    smaller id."""
    total = scores.count()
    if not 0 < wanted <= total:
        return None
    middle, margin = 1 - wanted / total, 2 / accuracy
    while True:
        low, high = scores.agg(F.percentile_approx("score", [max(middle - margin, 0.0), min(middle + margin, 1.0)], accuracy)).collect()[0][0]
        if margin >= 1:  # everything
            low, high = scores.agg(F.min("score"), F.max("score")).collect()[0]
        above, within = scores.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).collect()[0]
        if above < wanted <= above + within:
            break
        margin *= 8
    bracket = dense_index(scores.where(F.col("score").between(low, high)).select((-F.col("score")).alias("falling"), "doc_id"), ["falling", "doc_id"])
    row = bracket.where(F.col("index") == wanted - above - 1).collect()[0]
    return -row["falling"], row["doc_id"]


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int | str = 2024,
             accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Draw ``percent`` % of the rows of ``docs`` (``doc_id, text``) that have ``least_words`` words, so that
    they resemble the texts of ``target``: ``doc_id, n_features, weight, score, rank`` of every row.

    ``rank`` counts from 1 at the highest score, ties to the smaller id, and is null for rows that
    aren't drawn. A null or empty text has no words and weight 0. Rows without id have no score and aren't
    drawn; rows that repeat an id are judged one by one. Without target texts all weights come from the corpus
    alone. Empty ``docs`` give no rows. Other columns are ignored.
    """
    rows = texts(docs)
    gains = bucket_gains(bucket_counts(rows), bucket_counts(target))
    scored = checkpoint(weigh(rows, gains).withColumn("score", F.col("weight") + gumbel_noise(seed)), "scores")
    able = (F.col("n_features") >= least_words) & F.col("score").isNotNull()
    candidates = scored.where(able)
    wanted = candidates.count() * percent // 100
    last = cutoff(candidates.select("score", "doc_id"), wanted, accuracy)
    if last is None:
        return scored.withColumn("rank", F.lit(None).cast("bigint"))
    score, doc_id = last
    drawn = F.coalesce(able & ((F.col("score") > score) | ((F.col("score") == score) & (F.col("doc_id") <= doc_id))), F.lit(False))
    ranked = dense_index(scored.where(drawn).withColumn("falling", -F.col("score")), ["falling", "doc_id"]).select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("index") < wanted, F.col("index") + 1).alias("rank"))
    return ranked.unionByName(scored.where(~drawn).withColumn("rank", F.lit(None).cast("bigint")))


def drawn_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, score and place in the draw of every document, with the benchmark's texts as the target."""
    return resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
