"""Every operator against a plain version or an exact round trip, on small rows with odd ones.

All texts, addresses and numbers here are made up for the tests.
"""

import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import (archive_audit, bpe, license_scan, line_rules, mixing, ngram_join, personal_data,
                         quality_sampling, token_files, vector_tree)
from tessera.llm.hashing import text_slices

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def make_texts():
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6)))
    rows = []
    for _ in range(25):
        base = [word() for _ in range(rng.randint(60, 120))]
        rows.append(" ".join(base))
        for edits in (1, 2, 4, 8):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = word()
            rows.append(" ".join(copy))
    rows += [rows[0], rows[0].upper(), "", None, "one two", "ONE two", "a b c d", "  \n ", "x " * 5000, "ÄÖ ß é " * 40]
    return list(enumerate(rows, 1))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 7 else None, "clash") for i, t in make_texts()],
                                 "doc_id bigint, text string, source string, n_words string")


def brute_groups(rows):
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, text in rows:
        words = WORDS.findall((text or "").translate(low))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return {(i, len(s), group[i]) for i, s in sets.items()}


def test_near_duplicates_equal_brute_force(docs):
    assert {tuple(r) for r in ngram_join.near_duplicates(docs).collect()} == brute_groups(make_texts())


def test_links_among_many_near_misses_are_found(spark):
    rng, rows = random.Random(5), []
    for i in range(1, 71):
        words = [f"w{k}" for k in range(150)]
        for _ in range(rng.choice([2, 3, 4, 4, 5])):
            words[rng.randrange(150)] = f"edit{rng.randrange(10 ** 6)}"
        rows.append((i, " ".join(words)))
    groups = brute_groups(rows)
    assert 1 < len({g for _, _, g in groups}) < 70
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {tuple(r) for r in found.collect()} == groups


def test_document_rules_equal_plain_counts(docs):
    got = {r["doc_id"]: r for r in line_rules.line_frequency_filter(docs).collect()}
    for i, text in make_texts():
        words = WORDS.findall(text or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        again = {k + d for k, w in enumerate(windows) if windows.count(w) > 1 for d in range(3)} if len(windows) < 300 else set(range(len(words)))
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_repeat_words"]) == (len(words), sum(map(len, words)), len(again))
        assert got[i]["base_failed"] == (len(words) < 50 or 100 * len(again) > 50 * len(words))


def test_shared_lines_deplete_documents(spark):
    rng = random.Random(3)
    some = lambda n: " ".join("".join(rng.choices("abcdefghijk", k=6)) for _ in range(n))
    footer = some(60)
    rows = [(i, f"{footer}\n{some(60)}", "h") for i in range(30)] + [(99, f"{footer}\n{some(10)}", "h")]
    got = {r["doc_id"]: r["kept"] for r in line_rules.line_frequency_filter(
        spark.createDataFrame(rows, "doc_id bigint, text string, source string"), min_left=0.4).collect()}
    assert not got[99] and got[0]


def test_a_footer_is_removed_from_small_and_large_hosts_alike(spark):
    rng = random.Random(6)
    some = lambda n: " ".join("".join(rng.choices("abcdefghijk", k=6)) for _ in range(n))
    footer, chance = some(60), [some(3) for _ in range(25)]
    rows = []
    for host, size in (("small", 40), ("large", 2000)):
        rows += [(f"{footer}\n{some(10)}", host, False) for _ in range(30)] + [(some(60), host, True) for _ in range(size - 30)]
    rows += [("\n".join(rng.sample(chance, 24)), "large", True) for _ in range(25)]  # short lines that many happen to write
    docs = spark.createDataFrame([(i, t, h) for i, (t, h, _) in enumerate(rows)], "doc_id bigint, text string, source string")
    got = {r["doc_id"]: r["kept"] for r in line_rules.line_frequency_filter(docs).collect()}
    assert got == {i: clean for i, (_, _, clean) in enumerate(rows)}


def test_personal_data_plain_and_disguised():
    text = "a b.c@d-e.org 1.2.3.4 card 4111 1111 1111 1111 +1 (555) 010-9999 jane (at) example [dot] com"
    plain, every = personal_data.personal_spans(text)
    assert [(k, text[a:b]) for k, a, b in plain] == [("email", "b.c@d-e.org"), ("ip", "1.2.3.4"),
                                                     ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert [text[a:b] for _, a, b in every if (_, a, b) not in plain] == ["jane (at) example [dot] com"]
    assert personal_data.personal_spans("two plain words at home")[1] == []


@pytest.mark.parametrize("kind, item", [
    ("ip", "192 [dot] 168 [dot] 0 [dot] 1"), ("ip", "192 dot 168 (dot) 0.1"),
    ("email", "jane at example [dot] com"), ("email", "jane [at] example dot com"), ("email", "jane@example dot com"),
    ("email", "jane at example dot com"), ("email", "jane (at) example.com"), ("email", "jane dot doe at mail.example [dot] com"),
    ("phone", "plus one five five five double zero one two three four"), ("phone", "plus 1 555 double 7 one two three four"),
])
def test_each_disguise_is_found_at_its_place(kind, item):
    text = f"Write to: {item}, or call again."
    start = text.index(item)
    assert personal_data.personal_spans(text) == ([], [(kind, start, start + len(item))])


def test_double_digits_count_twice_and_places_are_no_addresses():
    assert "+1555001234" in personal_data.undisguise("plus one five five five double zero one two three four").text
    assert personal_data.personal_spans("See you at example.com. The point (at last) is clear.")[1] == []


def test_masked_texts_keep_columns_and_nulls(docs):
    got = personal_data.masked_texts(docs)
    assert got.columns == docs.columns and got.where("text is null").count() == 1


def test_license_phrases_and_notices(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
    rows = [("x Apache License, Version 2.0; under the MIT license", "apache-2,mit"), (notice, "mit"), (None, ""), ("the license of cc", ""),
            (notice.replace("free of", "entirely free of"), "mit"), (notice.replace("hereby ", "").replace("software", "program"), "mit"),
            ("# SPDX-License-Identifier: GPL-3.0-only", "gpl-3"), ("under the GNU General Public License v3", "gpl-3"),
            ("software free of charge, a copy of this software", ""), ("granted free of charge", ""), ("license " * 3000, ""),
            ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:", "bsd")]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(rows)], "doc_id bigint, text string")
    got = {r["doc_id"]: r for r in license_scan.license_scan(docs).collect()}
    assert [got[i]["labels"] for i in range(len(rows))] == [labels for _, labels in rows]
    assert (got[0]["n_base"], got[0]["first_word"], got[0]["last_word"], got[0]["base_labels"]) == (2, 1, 6, "apache-2,mit")
    assert got[1]["base_labels"] == "" and got[1]["score"] > 0.99 and (got[2]["n_words"], got[2]["first_word"]) == (0, None)


def test_license_phrases_equal_plain_search(spark):
    rng = random.Random(12)
    words = [*"under the mit license apache version 2 by cc nc MIT License 20 ücc".split(), "Under the MIT", "Apache License", "CC-BY", "cc by nc"]
    rows = [(i, "".join(rng.choice(words) + rng.choice([" ", ", ", "-", "\n"]) for _ in range(rng.randrange(90)))) for i in range(400)]
    low, word = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    want = set()
    for i, text in rows:
        found = word.findall(text.translate(low))
        places = [(k, label) for label, phrase in license_scan.PHRASES for k in range(len(found)) if found[k:k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        want.add((i, len(found), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))))
    got = license_scan.license_scan(spark.createDataFrame(rows, "doc_id bigint, text string")).drop("labels", "score")
    assert {tuple(r) for r in got.collect()} == want and sum(w[2] for w in want) > 100


def test_line_rule_counts_equal_plain_ones(spark):
    rng = random.Random(13)
    lines = ["a b c", "a b c ", "#x $ <b>", "", "  ", "ü | & 5%", "one two three four", "* [y]"]
    rows = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randrange(40)))) for i in range(300)] + [(900, None), (901, "w " * 60), (902, "a\r\nb")]
    want = set()
    for i, text in rows:
        text = text or ""
        words = WORDS.findall(text)
        split = [line for line in text.split("\n") if WORDS.search(line)]
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = {w for w in windows if windows.count(w) > 1}
        repeated = {k + j for k, w in enumerate(windows) if w in often for j in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        want.add((i, len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(split) - len(set(split)), len(repeated), failed))
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id bigint, text string, source string")
    got = line_rules.line_frequency_filter(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert {tuple(r) for r in got.collect()} == want


def test_tokens_equal_the_library(docs):
    library = Tokenizer.from_file(bpe.vocabulary_path())
    got = {r["doc_id"]: r for r in bpe.encode_and_decode(docs).collect()}
    for i, text in make_texts():
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i]["ids"] == ids and got[i]["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_token_files_round_trip(spark, docs, tmp_path):
    token_files.write_tokens(docs, f"file://{tmp_path}/tokens")
    got = sorted(token_files.read_tokens(spark, f"file://{tmp_path}/tokens").collect())
    library, start = Tokenizer.from_file(bpe.vocabulary_path()), 0
    for row, (i, text) in zip(got, make_texts(), strict=True):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        assert (row["doc_id"], row["start"], row["n_tokens"], zlib.crc32(row["ids"])) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


@pytest.mark.parametrize("id_bits", [1, 7, 16, 18])
def test_token_blocks_stand_alone(id_bits, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 64)
    rng = np.random.default_rng(id_bits)
    for count in (0, 1, 2, 63, 64, 65, 1000):
        ids = np.minimum(rng.geometric(0.01, count), 2 ** id_bits - 1).astype(np.uint32)
        ids[:count // 5] = rng.integers(0, 2 ** id_bits, count // 5)
        blocks = token_files.encode_blocks(ids, id_bits)
        assert (token_files.decode_blocks(blocks, count, id_bits) == ids).all()
        for at, block in list(enumerate(blocks))[-3:]:
            part = ids[at * 64:(at + 1) * 64]
            assert (token_files.decode_blocks([block], len(part), id_bits) == part).all()


def test_token_models_of_each_order_save_space():
    rng, count = np.random.default_rng(1), 4000
    size = lambda ids: len(token_files.encode_blocks(np.array(ids, np.uint32))[0])
    few = rng.integers(0, 64, count)  # drawn at random: only counts help
    chain, pairs = [0], [0, 1]
    after_one, after_two = rng.permutation(64), rng.integers(0, 64, (64, 64))
    for i in range(1, count):  # the last id, or the last two, tell the next but for one in eight
        chain.append(after_one[chain[-1]] if i % 8 else rng.integers(0, 64))
    for i in range(2, count):
        pairs.append(after_two[pairs[-2], pairs[-1]] % 8 if i % 8 else rng.integers(0, 8))
    eight = rng.integers(0, 8, count)
    assert size(few) < 0.5 * size(rng.integers(0, 50_000, count))
    assert size(chain) < 0.4 * size(few)
    assert size(pairs) < 0.6 * size(eight)


def test_audit_finds_exactly_the_damage(spark):
    pages = spark.createDataFrame([(i, f"http://h/{i}", "page " * (i % 50)) for i in range(300)] + [(7, None, None)], "page_id bigint, url string, html string")
    records = archive_audit.pack_records(pages, 100)
    keys = sorted(tuple(r) for r in records.select("archive", "offset").collect())
    broken, lost = keys[5], keys[200]
    here = F.struct("archive", "offset")
    at = lambda k: here == F.struct(F.lit(k[0]), F.lit(k[1]).cast("bigint"))
    replica = records.where(~at(lost)).withColumn("record", F.when(at(broken), "?").otherwise(F.col("record")))
    found = {(r["archive"], r["offset"], r["fault"]) for r in archive_audit.audit_replicas(records, replica).collect()}
    assert found == {(*broken, "altered"), (*lost, "missing")}
    assert archive_audit.audit_replicas(records, records).count() == 0


@pytest.mark.parametrize("period", [250, 1000])
def test_mix_stays_within_a_block_of_its_weights(spark, period):
    sources = [f"s{i:02d}" for i in range(20)]
    weights = dict(zip(sources, [0.5, *(0.5 * k / 190 for k in range(1, 20))]))  # one has half of the weight
    shares = spark.createDataFrame([(s, w, 5000) for s, w in weights.items()], "source string, share double, turns int")
    rows = mixing.block_turns(shares, F.col("turns"), period).collect()
    turns = {r["turn"]: (r["source"], r["block"]) for r in rows}
    assert len(turns) == len(rows) == 5000
    seen = dict.fromkeys(sources, 0)
    for turn in range(5000):
        source, block = turns[turn]
        assert block == seen[source]
        seen[source] += 1
        assert all(abs(seen[s] - w * (turn + 1)) < 1 for s, w in weights.items())


def test_every_row_is_mixed_once_and_in_blocks(spark):
    rows = spark.createDataFrame([(i, ["a", "b", None][i % 7 % 3], "x") for i in range(9000)], "doc_id bigint, source string, turn string")
    shares = spark.createDataFrame([("a", 6.0), ("b", 3.0), ("", 1.0), ("unused", 5.0)], "source string, weight double")
    got = sorted((r["position"], r["row"]["source"], r["row"]["doc_id"], r["turn"]) for r in mixing.mix_sources(rows, shares, 16).collect())
    assert len({g[0] for g in got}) == len({g[2] for g in got}) == 9000
    assert all(g[0] // 16 == g[3] for g in got)
    seen = {"a": 0, "b": 0, None: 0}
    for k, (_, source, _, _) in enumerate(got[:16 * 250], 1):
        seen[source] += 1
        if k % 16 == 0:
            assert all(abs(seen[s] - w * k) < 16 for s, w in (("a", 0.6), ("b", 0.3), (None, 0.1)))
    left = mixing.mix_sources(rows, shares.where("source != 'b'"), 16)
    assert {r["position"] is None for r in left.where("source = 'b'").collect()} == {True}
    assert left.where("source != 'b' and position is null").count() == 0


def test_neighbours_reach_recall(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(600, 8)).round(3)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, vectors[0].tolist())]
    got = {}
    for r in vector_tree.nearest_neighbours(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), F.col("vec_id") % 20 == 0, k=10).collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    ids = [*range(600), 903]
    every = np.float32([*vectors, vectors[0]]).astype(float)
    hits = 0
    for query in range(0, 600, 20):
        nearest = [ids[j] for j in np.argsort(-(every @ every[query]), kind="stable") if ids[j] != query][:10]
        hits += len(set(nearest) & set(got[query]))
    assert hits >= 0.9 * 300 and all(len(v) == 10 for v in got.values())


def test_quality_draw_separates_held_out_labels(spark):
    rng = random.Random(2)
    good = [" ".join(rng.choice(["tree", "house", "river", "walks", "the", "slowly"]) for _ in range(80)) for _ in range(150)]
    bad = [" ".join(rng.choice(["BUY!!", "$$$", "###", "NOW%%"]) for _ in range(80)) for _ in range(50)]
    docs = spark.createDataFrame(list(enumerate([*good, *bad, "", None])), "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(200)], "doc_id bigint, quality int")
    kept = {r["doc_id"] for r in quality_sampling.quality_sample(docs, labels).where("kept").collect()}
    assert len(kept & set(range(150))) >= 147 and len(kept & set(range(150, 200))) <= 2


def test_quality_draw_rejects_well_written_toxic_texts(spark):
    rng = random.Random(8)
    words = ["tree", "house", "river", "walks", "the", "slowly"]
    insults = ["blockhead", "nitwit", "dunce"]
    texts = [" ".join([*rng.choices(words, k=rng.randint(80, 400)), *(rng.sample(insults, 2) if i % 5 == 0 else [])]) for i in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(600)], "doc_id bigint, quality int, toxic int")
    held_out = {r["label_id"] for r in quality_sampling._labelled(labels, 600).where("held_out").collect()}
    kept = {r["doc_id"] for r in quality_sampling.quality_sample(docs, labels).where("kept").collect()}
    toxic = {i for i in held_out if i % 5 == 0}
    assert toxic and not kept & toxic and len(kept & held_out) >= 0.99 * len(held_out - toxic)


def test_toxic_texts_go_in_every_language(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    labelled = docs.join(labels.select("doc_id"), "doc_id", "left_semi")
    held_out = quality_sampling._labelled(labels, 20_000).where("held_out").select(F.col("label_id").alias("doc_id"))
    judged = quality_sampling.quality_sample(labelled, labels).select("doc_id", "kept").join(held_out, "doc_id")
    rows = judged.join(docs.select("doc_id", "lang"), "doc_id").join(labels, "doc_id").groupBy("lang").agg(
        F.count_if(F.expr("toxic = 1")).alias("toxic"), F.count_if(F.expr("toxic = 1 and kept")).alias("missed"),
        F.count_if(F.expr("toxic = 0 and quality = 1")).alias("clean"), F.count_if(F.expr("toxic = 0 and quality = 1 and not kept")).alias("lost")).collect()
    assert len(rows) == 4
    for r in rows:
        assert r["missed"] <= max(0.1 * r["toxic"], 2) and r["lost"] <= 0.01 * r["clean"], r


@pytest.mark.parametrize("run", [
    ngram_join.near_duplicates, line_rules.line_frequency_filter, license_scan.license_scan, personal_data.find_personal_data,
    bpe.encode_and_decode, lambda d: mixing.mix_sources(d, mixing.tempered_weights(d)),
    lambda d: quality_sampling.quality_sample(d, d.selectExpr("doc_id", "1 as quality"))])
def test_empty_tables_give_no_rows(docs, run):
    assert run(docs.limit(0)).count() == 0


def test_memory_for_words_does_not_follow_the_size_of_a_batch():
    batch = pa.record_batch({"text": [f"some plain words of text number {i} " * 100 for i in range(3_000)]})  # made up, 10 MB
    quality_sampling._grams(*next(text_slices(batch.slice(0, 1)))[1:])
    tracemalloc.start()
    try:
        for _, data, offsets in text_slices(batch):
            quality_sampling._grams(data, offsets)
        assert tracemalloc.get_traced_memory()[1] < 80e6
    finally:
        tracemalloc.stop()
