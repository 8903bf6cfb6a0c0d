"""Weights and the draw against plain versions. All texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.llm.target_resampling import cutoff, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOW = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def buckets(text):
    return [zlib.crc32(w.encode()) % 10_000 for w in WORD.findall((text or "").translate(LOW))]


def plain_draw(docs, target, percent, least):
    s, t = Counter(b for _, x in docs for b in buckets(x)), Counter(b for x in target for b in buckets(x))
    every, wanted = s.total() + 10_000, t.total() + 10_000
    rows = []
    for i, text in docs:
        own = buckets(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * every / ((s[b] + 1) * wanted))) for b in own]
        weight = sum(gains) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: k for k, r in enumerate(able[:len(able) * percent // 100], 1)}
    return {(*r, ranks.get(r[0])) for r in rows}


def made_up_texts():
    rng = random.Random(8)
    words = ["Apple", "pear", "ÄPFEL", "x1", "it's", "long" * 30, "日本語", "a-b"] + [f"w{i}" for i in range(200)]
    rows = [" ".join(rng.choice(words) for _ in range(rng.randrange(60))) for _ in range(700)]
    return list(enumerate([*rows, None, "", "...", "pear " * 100_000, "é" * 200_000], 1))


@pytest.mark.parametrize("percent", [10, 100, 0])
def test_draw_equals_a_plain_one(spark, percent):
    docs, target = made_up_texts(), ["apple pear apple", None, "w1 W2 äpfel"]
    got = resample(spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id bigint, text string, score string").repartition(5),
                   spark.createDataFrame([(t,) for t in target], "text string"), percent)
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(docs) and set(rows) == plain_draw(docs, target, percent, 20)


def test_cutoff_is_exact_for_any_sketch(spark):
    ties = spark.range(5000).select(F.expr("id div 700 * 1000").alias("score"), (F.col("id") * 7919 % 5000).alias("doc_id")).repartition(3)
    ordered = sorted(((r["score"], r["doc_id"]) for r in ties.collect()), key=lambda r: (-r[0], r[1]))
    for wanted in (1, 99, 700, 701, 2500, 5000):
        for accuracy in (5, 10_000):
            assert cutoff(ties, wanted, accuracy) == ordered[wanted - 1]
    assert cutoff(ties, 0) is None and cutoff(ties, 5001) is None


def test_empty_tables_and_rows_without_id(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    some = spark.createDataFrame([(None, "a " * 30), (1, "a " * 30), (1, "a " * 30)], "doc_id bigint, text string")
    assert resample(none, some).count() == 0
    assert sorted((r["doc_id"] or 0, r["rank"] or 0) for r in resample(some, none, 50).collect()) == [(0, 0), (1, 0), (1, 1)]
