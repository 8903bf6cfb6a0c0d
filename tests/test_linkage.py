import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.operators import linkage as ops
from tessera.plans import linkage as plan
from tessera.sources.catalog import catalog_records, match_pairs, parse_match_lines, parse_product_lines

STOP = ["a", "an", "and", "at", "being", "for", "in", "is", "it", "of", "on", "over", "that", "the", "to", "why", "with"]


def _tokens(spark, texts, catalog="left"):
    records = spark.createDataFrame([(catalog, str(i), t) for i, t in enumerate(texts)],
                                    "catalog string, id string, text string")
    stop = spark.createDataFrame([(w,) for w in STOP + ["the"]], "word string")
    return ops.record_tokens(records, stop)


def test_tokenize_goldens(spark):
    rows = _tokens(spark, ["!!!!123A/456_B/789C.123A", " ", "fox fox", "Why a the?", "Being at the_?",
                           "A quick brown fox jumps over the lazy dog.", "Café über", None]).orderBy(
        F.col("id").cast("int")).collect()
    assert [r["tokens"] for r in rows] == [
        ["123a", "456_b", "789c", "123a"], [], ["fox", "fox"], [], ["the_"],
        ["quick", "brown", "fox", "jumps", "lazy", "dog"], ["caf", "ber"], []]


def test_term_frequency_goldens(spark):
    tf = {r["token"]: r["tf"] for r in ops.term_frequency(_tokens(spark, ["one_ one_ two!"])).collect()}
    assert tf == pytest.approx({"one_": 2 / 3, "two": 1 / 3})


def test_norm_and_dot_goldens(spark):
    w = spark.createDataFrame([("left", "a", "foo", 2.0), ("left", "a", "bar", 3.0), ("left", "a", "baz", 5.0),
                               ("right", "b", "foo", 1.0), ("right", "b", "bar", 0.0), ("right", "b", "baz", 20.0)],
                              "catalog string, id string, token string, weight double")
    recs = w.select("catalog", "id").distinct()
    norms = {r["id"]: r["norm"] for r in ops.record_norms(recs, w).collect()}
    assert norms["a"] == pytest.approx(6.16441400297)
    sim = ops.similarity_join(w, ops.record_norms(recs, w)).first()["similarity"]
    assert sim == pytest.approx(102 / (norms["a"] * norms["b"]))


def test_pair_cosine_goldens(spark):
    idf = spark.createDataFrame([("foo", 1.0), ("bar", 1.5), ("baz", 5.0)], "token string, idf double")
    stop = spark.createDataFrame([("the",)], "word string")
    baz = "baz " * 4
    rows = [("a", "x", "foo the bar, FOO bar baz unknown", "Foo " + baz), ("a", "y", "the", "foo"), ("b", "x", None, "foo"),
            ("b", "y", "bar foo", "foo BAR"), ("c", "x", "foo", "bar")]
    pairs = spark.createDataFrame(rows, "left_id string, right_id string, left_text string, right_text string")
    got = {(r["left_id"], r["right_id"]): r["similarity"] for r in ops.pair_cosine(pairs, idf, stop).collect()}
    assert got == pytest.approx({("a", "x"): 102 / math.sqrt(38 * 401), ("a", "y"): 0, ("b", "x"): 0, ("b", "y"): 1, ("c", "x"): 0})


def test_catalog_parsing(spark):
    lines = ['"id","title","description","manufacturer","price"',
             '"b1","photo editor","edits, photos","acme",9.5',
             '"b1","later copy","x","y",1',
             'broken line',
             '"b2","Brävik ""pro""","","",""']
    raw = spark.createDataFrame([(i + 1, "left", l) for i, l in enumerate(lines)], "line_id bigint, catalog string, line string")
    parsed = {r["line_id"]: r for r in parse_product_lines(raw).collect()}
    assert [parsed[i]["status"] for i in range(1, 6)] == ["header", "valid", "valid", "rejected", "valid"]
    recs = {r["id"]: r for r in catalog_records(parse_product_lines(raw)).collect()}
    assert recs["b1"]["text"] == 'photo editor "edits, photos" "acme"' and recs["b1"]["line_id"] == 2
    matches = spark.createDataFrame([(1, '"idLeft","idRight"'), (2, '"b1","http://x/1"'), (3, '"b1","http://x/1"'), (4, "")],
                                    "line_id bigint, line string")
    assert [tuple(r) for r in match_pairs(parse_match_lines(matches)).collect()] == [("b1", "http://x/1")]


def _brute_force(tokens_rows):
    """Cosine of every left-right pair straight from the definition, in plain Python."""
    docs = {(r["catalog"], r["id"]): r["tokens"] for r in tokens_rows}
    n = len(docs)
    df = Counter(t for toks in docs.values() for t in set(toks))
    vec = {}
    for key, toks in docs.items():
        c = Counter(toks)
        vec[key] = {t: (c[t] / len(toks)) * (n / df[t]) for t in c}
    out = {}
    for (cl, il), a in vec.items():
        if cl != "left":
            continue
        for (cr, ir), b in vec.items():
            if cr != "right":
                continue
            shared = set(a) & set(b)
            if not shared:
                continue
            na = math.sqrt(sum(v * v for v in a.values()))
            nb = math.sqrt(sum(v * v for v in b.values()))
            out[(il, ir)] = sum(a[t] * b[t] for t in shared) / (na * nb)
    return out


def test_similarity_join_equals_brute_force(spark, small_dir):
    run = plan.linkage(spark, small_dir)
    want = _brute_force(run.tokens.collect())
    got = {(r["left_id"], r["right_id"]): r["similarity"] for r in run.similar().collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-9)
    allp = ops.all_pairs_similarity(run.records, run.similar())
    n_left = run.records.where("catalog = 'left'").count()
    n_right = run.records.where("catalog = 'right'").count()
    assert allp.count() == n_left * n_right
    assert {(r[0], r[1]) for r in allp.where("similarity > 0").collect()} == set(want)


def test_salting_does_not_change_scores(spark, small_dir):
    run = plan.linkage(spark, small_dir)
    w = run.weights()
    norms = ops.record_norms(run.records, w)
    plain = {(r[0], r[1]): r[2] for r in ops.similarity_join(w, norms).collect()}
    salted = {(r[0], r[1]): r[2] for r in ops.similarity_join(w, norms, per_group=2).collect()}
    assert plain.keys() == salted.keys()
    assert all(abs(plain[k] - salted[k]) < 1e-12 for k in plain)
    common = {(r[0], r[1]): r[2] for r in ops.common_tokens(run.tokens, per_group=2).collect()}
    assert common.keys() == plain.keys()


def test_threshold_sweep_matches_definition(spark, small_dir):
    run = plan.linkage(spark, small_dir)
    similar = run.similar()
    gold = ops.gold_pair_scores(run.matches, similar)
    sweep = {round(r["threshold"], 2): r for r in ops.threshold_sweep(gold, similar).collect()}
    g = [(r[0], r[1], r[2]) for r in gold.collect()]
    gold_keys = {(a, b) for a, b, _ in g}
    cands = [((r[0], r[1]), r[2]) for r in similar.collect()]
    b = lambda s: math.floor(round(s * 100, 7))
    for k in (0, 10, 29, 50, 99):
        tp = sum(1 for _, _, s in g if b(s) >= k)
        fp = sum(1 for key, s in cands if key not in gold_keys and b(s) >= k)
        row = sweep[k / 100]
        assert (row["tp"], row["fp"], row["fn"]) == (tp, fp, len(g) - tp)
    assert len(sweep) == 100


def test_score_bins_edge(spark):
    df = spark.createDataFrame([(0.29,), (0.57,), (0.58,), (1.0,), (0.0,)], "similarity double")
    assert [r[0] for r in df.select(ops.score_bin(F.col("similarity"))).collect()] == [29, 57, 58, 100, 0]


def test_score_bins_are_those_of_rounded_scores(spark):
    near = [k / 100 + d for k in range(101) for d in (0.0, 1e-15, -1e-15, -4e-10, -6e-10, -1e-8, 1e-3)]
    df = spark.createDataFrame([(s,) for s in near] + [(None,)], "similarity double")
    plain = F.floor(F.round(F.col("similarity") * 100.0, 7)).cast("int")
    assert df.where(~ops.score_bin(F.col("similarity")).eqNullSafe(plain)).count() == 0


def test_idf_histogram_covers_all_tokens(spark, small_dir):
    idf = plan.linkage(spark, small_dir).idf()
    hist = ops.idf_histogram(idf).orderBy("bin").collect()
    assert len(hist) == 50 and sum(r["tokens"] for r in hist) == idf.count()


SQL_CASES = ["catalog_ingest", "match_ingest", "record_tokens", "token_count", "longest_records", "term_frequency",
             "inverse_doc_frequency", "lowest_idf_tokens", "tfidf_weights", "record_norms", "inverted_index",
             "common_tokens", "similarity_join", "all_pairs_similarity", "gold_pair_scores",
             "gold_similarity_summary", "score_histogram", "catalog_linkage_evaluation"]


@pytest.mark.parametrize("name", SQL_CASES)
def test_matches_sql(spark, medium_dir, name):
    from tests.oracle import assert_matches, duck
    assert_matches(getattr(plan, name)(spark, medium_dir), duck(medium_dir), getattr(plan, name.upper() + "_SQL"))


def test_hot_token_is_salted_and_exact(spark):
    # every record shares the token "common"; a few also share rarer ones
    texts_left = [f"common item{i} part{i % 3}" for i in range(30)]
    texts_right = [f"common thing{i} part{i % 3}" for i in range(40)]
    records = spark.createDataFrame([("left", f"l{i}", t) for i, t in enumerate(texts_left)] +
                                    [("right", f"r{i}", t) for i, t in enumerate(texts_right)],
                                    "catalog string, id string, text string")
    stop = spark.createDataFrame([("the",)], "word string")
    tokens = ops.record_tokens(records, stop)
    tf = ops.term_frequency(tokens)
    w = ops.tfidf_weights(tf, ops.inverse_doc_frequency(tokens))
    norms = ops.record_norms(tokens.select("catalog", "id"), w)
    left = w.where("catalog = 'left'").select(F.col("id").alias("left_id"), "token")
    right = w.where("catalog = 'right'").select(F.col("id").alias("right_id"), "token")
    l, r = ops._salted_sides(left, right, per_group=10)
    met = l.where("token = 'common'").join(r, ["token", "_sl", "_sr"])
    assert met.select("_sl", "_sr").distinct().count() == 3 * 4 and met.count() == 30 * 40
    got = {(r[0], r[1]): r[2] for r in ops.similarity_join(w, norms, per_group=10).collect()}
    want = _brute_force(tokens.collect())
    assert got.keys() == want.keys() and len(got) == 30 * 40
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_short_side_of_a_token_causes_no_copies(spark):
    left = spark.createDataFrame([("l", "t")], "left_id string, token string")
    right = spark.range(20_000).selectExpr("string(id) AS right_id", "'t' AS token")
    l, r = ops._salted_sides(left, right, per_group=1_000)
    assert (l.count(), r.count()) == (20, 20_000)
