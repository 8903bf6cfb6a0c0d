"""Exact groups and the live index against plain dictionaries. All texts are made up for the tests."""

import hashlib
import random

import pyarrow as pa

from tessera.llm.digest_index import CuckooFilter, DigestIndex, Shard, exact_groups

SCHEMA = "doc_id bigint, text string, digest string"


def plain_groups(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    return {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}


def made_up_rows(seed, start=0):
    rng = random.Random(seed)
    rows = [(start + i, rng.choice(["same text", f"text {rng.randrange(300)}", f"only {seed} {i}"])) for i in range(900)]
    return rows + [(start + 900, None), (start + 901, ""), (start + 902, "Same text"), (start + 903, "same text "), (start + 904, "ä" * 300_000)]


def test_groups_equal_a_dictionary(spark):
    rows = made_up_rows(1)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA).repartition(7)
    got = [tuple(r) for r in exact_groups(docs, shard_rows=10).collect()]
    assert len(got) == len(rows) and set(got) == plain_groups(rows)
    assert exact_groups(docs.limit(0)).count() == 0


def test_insertions_and_deletions_keep_the_index_right(spark, tmp_path):
    frame = lambda rows: spark.createDataFrame([(i, t, "") for i, t in rows], SCHEMA)
    first, second = made_up_rows(1), made_up_rows(2, 5000)
    index = DigestIndex(spark, f"file://{tmp_path}/index")
    index.insert(frame(first))
    index = DigestIndex(spark, f"file://{tmp_path}/index")  # opened again
    index.insert(frame(second))
    live = dict(first + second)
    check = lambda: {(r[0], r[1], r[2], r[3], r[4].hex()) for r in index.groups().collect()} == plain_groups(live.items())
    assert check()
    gone = [i for i in live if i % 3] + [-1]
    index.delete(spark.createDataFrame([(i,) for i in gone], "doc_id bigint"))
    live = {i: t for i, t in live.items() if i % 3 == 0}
    assert check()
    index.insert(frame([(i + 20_000, t) for i, t in second]))
    live |= {i + 20_000: t for i, t in second}
    assert check()
    held = [r for r in index.filters().collect()]
    assert sum(len(r["keys"]) // 8 for r in held) == index.content().count() == len({t or "" for t in live.values()})
    for r in held:
        filled = CuckooFilter(prints=bytes(r["prints"]))
        assert all(int.from_bytes(r["keys"][k:k + 8], "little") in filled for k in range(0, len(r["keys"]), 8))


def test_full_filters_are_built_again_from_their_keys():
    rng = random.Random(5)
    keys = [rng.getrandbits(64) for _ in range(5000)]
    shard = Shard(pa.table({"prints": [], "keys": []}), buckets=2)
    for key in keys:
        shard.insert(key)
    assert all(k in shard.filter for k in keys) and shard.filter.mask + 1 >= 5000 / 4
    assert sum(rng.getrandbits(64) in shard.filter for _ in range(5000)) < 25
    for key in keys[:4000]:
        shard.filter.delete(key)
    assert all(k in shard.filter for k in keys[4000:]) and sum(k in shard.filter for k in keys[:4000]) < 25
