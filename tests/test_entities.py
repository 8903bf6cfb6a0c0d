"""Close matches, entities and prices of catalog records. All records are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from tessera.operators import linkage as ops
from tessera.operators.components import smallest_reachable
from tessera.plans import linkage as plan
from tests.oracle import assert_matches, duck


@pytest.fixture(scope="module")
def vectors(spark):
    """Weights of records that mix rare words with a few that nearly all of them hold."""
    rng = random.Random(6)
    rows = []
    for catalog in ("left", "right"):
        for i in range(150):
            words = {f"common{k}": rng.uniform(0.1, 1) for k in range(4) if rng.random() < 0.9}
            words |= {f"rare{rng.randrange(120)}": rng.uniform(0.5, 4) for _ in range(rng.randrange(5))}
            rows += [(catalog, f"r{i}", w, v) for w, v in words.items()]
    weights = spark.createDataFrame(rows, "catalog string, id string, token string, weight double").cache()
    return weights, ops.record_norms(weights.select("catalog", "id").distinct(), weights)


@pytest.mark.parametrize("threshold", [0.05, 0.5, 0.9, 1.0])
@pytest.mark.parametrize("per_group", [7, 1_500])
def test_close_matches_are_those_of_the_full_join(vectors, threshold, per_group):
    pairs = lambda df: {(r["left_id"], r["right_id"]): round(r["similarity"], 9) for r in df.collect()}
    every = pairs(ops.similarity_join(*vectors))
    assert pairs(ops.close_matches(*vectors, threshold, per_group)) == {k: v for k, v in every.items() if v >= threshold}


def test_pairs_that_share_only_common_words_are_not_formed(vectors):
    weights, norms = vectors
    unit = weights.join(norms, ["catalog", "id"]).select("catalog", "id", "token", (F.col("weight") / F.col("norm")).alias("u"))
    kept = ops._likely_to_matter(unit, 0.8)
    side = lambda df, name: df.where(F.col("catalog") == name).select("token", F.col("id").alias(name))
    formed = lambda df: side(df, "left").join(side(df, "right"), "token").select("left", "right").distinct().count()
    assert formed(kept) < formed(unit) / 4


def plain_groups(links, nodes):
    group = {n: n for n in nodes}
    for u, v in links:
        low, high = sorted((group[u], group[v]))
        group = {n: low if g == high else g for n, g in group.items()}
    return group


def test_components_equal_union_find(spark):
    rng = random.Random(9)
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(200)]  # one long chain
    star = [("hub", f"s{i}") for i in range(80)]
    links = chain + star + [(f"n{rng.randrange(90)}", f"n{rng.randrange(90)}") for _ in range(60)]
    rng.shuffle(links)
    want = plain_groups(links, {n for link in links for n in link})
    got = {r["node"]: r["component"] for r in smallest_reachable(spark.createDataFrame(links, "u string, v string")).collect()}
    alone = {u for u, v in links if u == v} - {n for u, v in links if u != v for n in (u, v)}
    assert got == {n: g for n, g in want.items() if n not in alone}


def test_entities_follow_chains_and_name_their_first_record(spark):
    records = spark.createDataFrame([("left", "b"), ("left", "c"), ("right", "a"), ("right", "d"), ("right", "x"), ("left", "A")], "catalog string, id string")
    similar = spark.createDataFrame([("b", "a", 0.31), ("c", "a", 0.3), ("c", "d", 0.299999999999), ("A", "x", 0.29)], "left_id string, right_id string, similarity double")
    got = {(r["catalog"], r["id"]): (r["entity"], r["records"]) for r in ops.entities(records, similar, 0.3).collect()}
    one = ("left:b", 4)
    assert got == {("left", "b"): one, ("left", "c"): one, ("right", "a"): one, ("right", "d"): one,
                   ("right", "x"): ("right:x", 1), ("left", "A"): ("left:A", 1)}
    assert {r["records"] for r in ops.entities(records, similar, None).collect()} == {1}


def test_entities_of_the_catalogs(spark, medium_dir):
    rows = plan.catalog_entity_resolution(spark, medium_dir).collect()
    run = plan.linkage(spark, medium_dir)
    similar = run.similar().cache()
    sweep = ops.threshold_sweep(ops.gold_pair_scores(run.matches, similar), similar).collect()
    best = max(round(r["f1"], 9) for r in sweep if r["f1"] is not None)
    cut = min(r["threshold"] for r in sweep if r["f1"] is not None and round(r["f1"], 9) == best)
    links = [("left:" + r["left_id"], "right:" + r["right_id"]) for r in similar.collect() if int(round(100 * r["similarity"], 7)) >= round(100 * cut)]
    want = plain_groups(links, {f"{r['catalog']}:{r['id']}" for r in run.records.collect()})
    sizes = {g: sum(1 for x in want.values() if x == g) for g in want.values()}
    assert {(f"{r['catalog']}:{r['id']}", r["entity"], r["records"]) for r in rows} == {(n, g, sizes[g]) for n, g in want.items()}
    assert max(sizes.values()) > 1


@pytest.mark.parametrize("name,sql", [("catalog_close_matches", plan.CATALOG_CLOSE_MATCHES_SQL), ("catalog_price_comparison", plan.CATALOG_PRICE_COMPARISON_SQL)])
def test_matches_sql(spark, medium_dir, name, sql):
    assert_matches(getattr(plan, name)(spark, medium_dir), duck(medium_dir), sql)


def test_prices_need_one_currency(spark):
    from tessera.sources.catalog import catalog_prices, parse_product_lines
    price = ["12", ' "12.50" ', "12.50 gbp", "9 GBP", "12.", "", "1,5", "3 gbp x"]
    lines = spark.createDataFrame([(i, "left", f'"a{i}","t","d","m",{p}') for i, p in enumerate(price)], "line_id bigint, catalog string, line string")
    got = {r["id"]: (r["amount"], r["currency"]) for r in catalog_prices(parse_product_lines(lines)).collect()}
    none = (None, None)
    assert [got[f"a{i}"] for i in range(6)] == [(12.0, None), (12.5, None), (12.5, "gbp"), (9.0, "GBP"), none, none] and got["a7"] == none
    prices = spark.createDataFrame([("left", "p", 2.0, None), ("right", "q", 5.0, None), ("right", "r", 5.0, "gbp"), ("left", "s", 1.0, "GBP")],
                                   "catalog string, id string, amount double, currency string")
    matches = spark.createDataFrame([("p", "q", 0.7), ("p", "r", 0.7000000000001), ("s", "r", 0.6)], "left_id string, right_id string, similarity double")
    assert {(r["left_id"], r["right_id"], r["difference"]) for r in ops.price_comparison(matches, prices).collect()} == {("p", "q", 3.0), ("s", "r", 4.0)}
