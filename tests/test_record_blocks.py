"""Jobs over all pairs that share a token finish each pair where its records meet."""

import re

import pytest

from tessera.operators.record_blocks import dot_products
from tessera.plans import linkage


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("name", ["similarity_join", "common_tokens", "all_pairs_similarity", "score_histogram"])
def test_pairs_are_not_shuffled(spark, small_dir, capsys, name):
    plan = _plan(getattr(linkage, name)(spark, small_dir), capsys)
    assert "FlatMapGroupsInArrow" in plan and "hashpartitioning(left_id" not in plan


def test_blocks_are_packed_before_they_are_copied(spark, capsys):
    records = spark.createDataFrame([(side, f"{side}{i}", ["a", f"t{i % 7}"], [0.5, 0.5]) for side in ("left", "right") for i in range(40)],
                                    "catalog string, id string, tokens array<string>, weights array<double>")
    pairs = dot_products(records, per_block=5)
    plan = _plan(pairs, capsys)
    assert plan.index("Generate") < plan.index("FlatMapGroupsInArrow")  # the later step is listed first
    assert pairs.count() == pairs.select("left_id", "right_id").distinct().count() == 1600


def test_similarity_summary_copies_packed_blocks(spark, small_dir, capsys):
    plan = _plan(linkage.gold_similarity_summary(spark, small_dir), capsys)
    assert plan.index("Generate") < plan.index("FlatMapGroupsInArrow")


@pytest.mark.parametrize("name", ["gold_pair_scores", "gold_similarity_summary", "catalog_linkage_evaluation"])
def test_pairs_do_not_move_to_meet_known_matches(spark, small_dir, capsys, monkeypatch, name):
    written = []
    monkeypatch.setattr(linkage, "checkpoint", lambda df, name="stage", store=linkage.checkpoint: (written.append(df.columns), store(df, name))[1])
    # Known matches of large catalogs exceed the size up to which a table is sent to all tasks.
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(getattr(linkage, name)(spark, small_dir), capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert ["left_id", "right_id", "similarity"] not in written
    assert "FlatMapGroupsInArrow" in plan and not re.search(r"\[left_id#\d+, right_id#\d+\], (LeftSemi|LeftAnti)", plan)


def test_known_pairs_are_marked_in_every_block(spark):
    records = spark.createDataFrame(
        [("left", f"l{i}", ["a", f"t{i % 3}"], [0.5, 0.5], ["r7", f"r{i}", "gone"]) for i in range(20)]
        + [("right", f"r{i}", ["a", f"t{i % 3}"], [0.5, 0.5], []) for i in range(20)],
        "catalog string, id string, tokens array<string>, weights array<double>, matches array<string>")
    pairs = dot_products(records, per_block=6).collect()
    assert len(pairs) == 400
    assert {(r["left_id"], r["right_id"]) for r in pairs if r["known"]} == {(f"l{i}", r) for i in range(20) for r in ("r7", f"r{i}")}
