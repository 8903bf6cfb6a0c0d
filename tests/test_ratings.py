import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import ratings as ops
from tessera.plans import ratings as plan
from tessera.sources.ratings import item_titles, parse_item_lines, parse_rating_lines
from tests.oracle import assert_matches, duck


def test_item_stats_goldens(spark):
    rows = [(1, 1, float(r)) for r in (1, 2, 3, 4)] + [(i, 2, float(r)) for i, r in enumerate((10, 20, 30))] + \
           [(i, 3, float(i)) for i in range(20)]
    df = spark.createDataFrame(rows, "user_id int, item_id int, rating double")
    stats = {r["item_id"]: (r["ratings"], r["avg_rating"]) for r in ops.item_rating_stats(df).collect()}
    assert stats == {1: (4, 2.5), 2: (3, 20.0), 3: (20, 9.5)}


def test_rmse_goldens(spark):
    schema = "user_id int, item_id int, rating double"
    actual = spark.createDataFrame([(1, 2, 3.0), (1, 3, 5.0), (2, 1, 5.0), (2, 2, 1.0)], schema)
    pred = spark.createDataFrame([(1, 1, 5.0), (1, 2, 3.0), (1, 3, 4.0), (2, 1, 3.0), (2, 2, 2.0), (2, 3, 4.0)], schema)
    assert ops.rmse(actual, pred).first()[0] == pytest.approx(1.22474487139)
    pred2 = spark.createDataFrame([(2, 2, 5.0), (1, 2, 5.0)], schema)
    assert ops.rmse(actual, pred2).first()[0] == pytest.approx(3.16227766017)
    assert ops.rmse(actual, actual).first()[0] == 0
    none = spark.createDataFrame([(9, 9, 1.0)], schema)
    assert ops.rmse(actual, none).first()[0] is None


def test_rating_parser(spark):
    lines = ["1::2::3.5::978300760", "1::2::4::978300761\r", "", "1::2::NA::1", "1::2::0::1", "1::2::6::1",
             "1::2::4", " 3::4::5.0::0 "]
    raw = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")
    rows = {r["line_id"]: r for r in parse_rating_lines(raw).collect()}
    assert [rows[i]["status"] for i in range(len(lines))] == ["valid", "valid"] + ["rejected"] * 5 + ["valid"]
    assert str(rows[0]["rated_at"]) == "2000-12-31 22:12:40"
    items = spark.createDataFrame([(1, "7::Signal, The (1999)::Drama"), (2, "7::Other (2000)::X"),
                                   (3, "8::A:: B (2001)::War"), (4, "x::y"), (5, "9::Only title")],
                                  "line_id bigint, line string")
    titles = {r["item_id"]: r["title"] for r in item_titles(parse_item_lines(items)).collect()}
    assert titles == {7: "Signal, The (1999)", 8: "A", 9: "Only title"}


def test_upsert_is_order_and_batch_independent(spark, tmp_path):
    import datetime as dt
    t = lambda s: dt.datetime(2030, 1, 1) + dt.timedelta(seconds=s)
    rows = [(1, 1, 1, 3.0, t(5)), (2, 1, 1, 4.0, t(9)), (3, 1, 1, 1.0, t(9)), (4, 2, 1, 5.0, t(1)), (5, 1, 2, 2.0, t(2))]
    schema = "line_id bigint, user_id int, item_id int, rating double, rated_at timestamp_ntz"
    df = spark.createDataFrame(rows, schema)
    once = ops.RatingTable(spark, str(tmp_path / "once"))
    once.merge(df)
    twice = ops.RatingTable(spark, str(tmp_path / "twice"))
    twice.merge(spark.createDataFrame(rows[3:], schema))
    twice.merge(spark.createDataFrame(rows[:3], schema))
    twice.merge(df)
    key = lambda tbl: sorted(tuple(r) for r in tbl.current().select("user_id", "item_id", "rating").collect())
    assert key(once) == key(twice) == [(1, 1, 1.0), (1, 2, 2.0), (2, 1, 5.0)]


def test_split_is_disjoint_complete_and_stable(spark):
    df = spark.createDataFrame([(u, i, 1.0) for u in range(30) for i in range(30)], "user_id int, item_id int, rating double")
    a = {(r[0], r[1]): r[3] for r in ops.rating_split(df).collect()}
    b = {(r[0], r[1]): r[3] for r in ops.rating_split(df.repartition(7)).collect()}
    assert a == b and len(a) == 900 and set(a.values()) == {"train", "validation", "test"}
    share = sum(1 for v in a.values() if v == "train") / 900
    assert 0.5 < share < 0.7


def test_unrated_and_recommendations_exclude_rated(spark):
    rng = np.random.default_rng(3)
    users, items = 40, 30
    u = rng.normal(size=(users, 3))
    v = rng.normal(size=(items, 3))
    full = 3 + u @ v.T * 0.5
    rows = [(a, b, float(np.clip(full[a, b], 1, 5))) for a in range(users) for b in range(items) if rng.random() < 0.6]
    current = spark.createDataFrame(rows, "user_id int, item_id int, rating double")
    titles = spark.createDataFrame([(b, f"t{b}") for b in range(items)], "item_id int, title string")
    rated = {(a, b) for a, b, _ in rows}
    unrated = {(r[0], r[1]) for r in ops.unrated_items(current, titles).collect()}
    assert not (unrated & rated)
    assert len(unrated) == users * items - len(rated)
    split = ops.rating_split(current)
    table, models, best = ops.rank_search(split, ranks=(2, 3))
    assert table.count() == 2 and best in (2, 3)
    baseline = {r["split"]: r["rmse"] for r in ops.mean_rating_baseline(split).collect()}
    best_rmse = table.where(F.col("best")).first()["validation_rmse"]
    assert best_rmse < baseline["validation"]
    recs = ops.recommend(models[best], current, titles, min_ratings=1, k=5).collect()
    assert recs and all((r["user_id"], r["item_id"]) not in rated for r in recs)
    by_user = {}
    for r in recs:
        by_user.setdefault(r["user_id"], []).append(r)
    for lst in by_user.values():
        lst.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in lst] == list(range(1, len(lst) + 1))
        assert all(lst[i]["prediction"] >= lst[i + 1]["prediction"] for i in range(len(lst) - 1))


def test_top_rated_order(spark):
    named = spark.createDataFrame([(1, "b", 600, 4.0625), (2, "a", 600, 4.0625), (3, "c", 700, 4.06249),
                                   (4, "z", 100, 5.0)], "item_id int, title string, ratings bigint, avg_rating double")
    rows = ops.top_rated_items(named, 500, 20).collect()
    assert [r["item_id"] for r in rows] == [3, 1, 2] and [r["rank"] for r in rows] == [1, 2, 3]


SQL_CASES = ["ratings_ingest", "items_ingest", "rating_upsert", "item_rating_stats", "named_item_ratings",
             "top_rated_items", "rating_split", "mean_rating_baseline", "rating_rmse", "unrated_items"]


@pytest.mark.parametrize("name", SQL_CASES)
def test_matches_sql(spark, medium_dir, name):
    from tessera.plans import ratings as plan
    assert_matches(getattr(plan, name)(spark, medium_dir), duck(medium_dir), getattr(plan, name.upper() + "_SQL"))


def test_refit_with_user_scores_known_pairs_only(spark):
    rows = [(u, i, 1.0 + (u + i) % 5, "test" if (u, i) == (3, 4) else "train") for u in range(12) for i in range(8)]
    split = spark.createDataFrame(rows + [(99, 1, 3.0, "test")], "user_id int, item_id int, rating double, split string")
    new = spark.createDataFrame([(50, 1, 5.0), (50, 1, 5.0), (50, 2, 1.0), (50, 3, 9.0), (None, 3, 4.0), (1 << 40, 3, 4.0)],
                                "user_id bigint, item_id bigint, rating double")
    valid = ops.valid_user_ratings(new)
    assert sorted(tuple(r) for r in valid.collect()) == [(50, 1, 5.0), (50, 2, 1.0)]
    got = {r["split"]: r for r in ops.refit_with_user(split, valid, 2).collect()}
    assert {s: r["ratings"] for s, r in got.items()} == {"test": 1, "new_user": 2}
    assert all(0 <= r["rmse"] < 5 for r in got.values())
    none = {r["split"]: tuple(r)[1:] for r in ops.refit_with_user(split, valid.limit(0), 2).collect()}
    assert none["new_user"] == (0, None)


def test_recommendations_equal_plain_scores_in_any_blocks(spark):
    rng = np.random.default_rng(11)
    rows = [(a, b, float(rng.integers(1, 6))) for a in range(25) for b in range(20) if rng.random() < 0.5]
    current = spark.createDataFrame(rows, "user_id int, item_id int, rating double")
    titles = spark.createDataFrame([(b, f"t{b}") for b in range(18)], "item_id int, title string")
    model = ops.als(3).fit(current)
    u, v = ({r["id"]: np.array(r["features"], float) for r in f.collect()} for f in (model.userFactors, model.itemFactors))
    rated, count = {(a, b) for a, b, _ in rows}, {b: sum(r[1] == b for r in rows) for b in range(18)}
    want = []
    for a in u:
        open_items = [(-float(u[a] @ v[b]), b) for b in v if b < 18 and count[b] >= 3 and (a, b) not in rated]
        want += [(a, i + 1, b, f"t{b}") for i, (_, b) in enumerate(sorted(open_items)[:4])]
    for block in (7, 2048):
        got = ops.recommend(model, current, titles, min_ratings=3, k=4, block=block).collect()
        assert sorted(tuple(r)[:4] for r in got) == sorted(want)
        assert all(abs(r["prediction"] - u[r["user_id"]] @ v[r["item_id"]]) < 1e-9 for r in got)


@pytest.mark.parametrize("per_group", [3, 1_000])
def test_similar_items_with_a_user_who_rated_everything(spark, per_group):

    rng = random.Random(4)
    rated = {(0, i): float(rng.randint(1, 5)) for i in range(40)}
    rated |= {(rng.randrange(1, 60), rng.randrange(40)): rng.randint(1, 10) / 2 for _ in range(300)}
    current = spark.createDataFrame([(u, i, r) for (u, i), r in rated.items()], "user_id int, item_id int, rating double")
    titles = spark.createDataFrame([(i, f"t{i}") for i in range(1, 41)], "item_id int, title string")
    users = lambda i: {u: r for (u, j), r in rated.items() if i == j}
    length = lambda i: math.sqrt(sum(r * r for r in users(i).values()))
    items = [i for i in range(1, 40) if len(users(i)) >= 6]
    want = set()
    for i in items:
        scores = {j: sum(r * users(j)[u] for u, r in users(i).items() if u in users(j)) / (length(i) * length(j)) for j in items if j != i}
        for rank, j in enumerate(sorted(scores, key=lambda j: (-round(scores[j], 9), j))[:5], 1):
            want.add((i, rank, j, f"t{j}", round(scores[j], 9)))
    got = ops.similar_items(current, titles, min_ratings=6, k=5, per_group=per_group)
    assert {(*r[:4], round(r[4], 9)) for r in got.collect()} == want


def test_pairs_of_items_are_not_shuffled(spark, small_dir, capsys):
    current = plan._current(spark, small_dir)
    near = ops.similar_items(current, plan._titles(spark, small_dir), min_ratings=2)
    capsys.readouterr()
    near.explain()
    shown = capsys.readouterr().out
    assert "CartesianProduct" in shown and "SortMergeJoin" not in shown.split("CartesianProduct")[0] and "hashpartitioning(one" not in shown


def test_unrated_items_keep_repeats_and_never_shuffle_the_grid(spark, capsys):
    current = spark.createDataFrame([(1, 10, 3.0), (2, 11, 4.0), (2, None, 4.0)], "user_id int, item_id int, rating double")
    titles = spark.createDataFrame([(10, "a"), (11, "b"), (11, "b"), (None, "c")], "item_id int, title string")
    left = ops.unrated_items(current, titles)
    assert sorted(left.collect(), key=str) == sorted([(1, 11), (1, 11), (1, None), (2, 10), (2, None)], key=str)
    capsys.readouterr()
    left.explain()
    assert "LeftAnti" not in capsys.readouterr().out


def test_similar_items_match_sql(spark, medium_dir):
    assert_matches(plan.similar_items(spark, medium_dir), duck(medium_dir), plan.SIMILAR_ITEMS_SQL)


def test_no_training_ratings_give_null_errors(spark):
    split = spark.createDataFrame([(1, 2, 3.0, "test"), (1, 3, 3.0, "validation")], "user_id int, item_id int, rating double, split string")
    table, models, best = ops.rank_search(split)
    assert [(r["rank"], r["validation_rmse"]) for r in table.collect()] == [(4, None), (8, None), (12, None)] and best is None
    new = split.limit(0).select("user_id", "item_id", "rating")
    assert {(r["split"], r["ratings"], r["rmse"]) for r in ops.refit_with_user(split, new, best).collect()} == {("test", 0, None), ("new_user", 0, None)}
