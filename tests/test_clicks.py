import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.hashing import md5_mod
from tessera.functions.metrics import log_loss
from tessera.operators import clicks as ops
from tessera.operators.logistic import PACKED_SCHEMA, _pack_fn, fit_logistic, score_logistic
from tessera.sources.clicks import parse_click_lines

ANIMALS = [["mouse", "black"], ["cat", "tabby", "mouse"], ["bear", "black", "salmon"]]


def _rows(spark, lists, split="train"):
    return spark.createDataFrame(
        [(i, split, float(i % 2), [(j, v) for j, v in enumerate(vals)]) for i, vals in enumerate(lists)],
        "line_id bigint, split string, label double, features array<struct<feature_id:int,value:string>>")


def test_dictionary_and_encoding_goldens(spark):
    rows = _rows(spark, ANIMALS)
    d = {(r["feature_id"], r["value"]): r["index"] for r in ops.one_hot_dictionary(rows).collect()}
    assert d == {(0, "bear"): 0, (0, "cat"): 1, (0, "mouse"): 2, (1, "black"): 3, (1, "tabby"): 4,
                 (2, "mouse"): 5, (2, "salmon"): 6}
    enc = ops.one_hot_encode(rows, ops.one_hot_dictionary(rows)).orderBy("line_id").collect()
    assert [r["indices"] for r in enc] == [[2, 3], [1, 4, 5], [0, 3, 6]] and enc[0]["size"] == 7
    unseen = _rows(spark, [["dog", "white"]], "test")
    assert ops.one_hot_encode(unseen, ops.one_hot_dictionary(rows)).first()["indices"] == []


def test_hash_goldens(spark):
    rows = _rows(spark, ANIMALS)
    four = ops.hash_features(rows.where("line_id = 0"), 4).first()
    assert dict(zip(four["indices"], four["values"])) == {2: 1.0, 3: 1.0}
    hundred = ops.hash_features(rows.where("line_id = 2"), 100).first()
    assert dict(zip(hundred["indices"], hundred["values"])) == {5: 1.0, 14: 1.0, 72: 1.0}
    import hashlib
    words = ["ab3", "", "1", "zz9"]
    df = spark.createDataFrame([(w,) for w in words], "s string")
    got = [r[0] for r in df.select(md5_mod(F.col("s"), 1000003)).collect()]
    assert got == [int(hashlib.md5(w.encode()).hexdigest(), 16) % 1000003 for w in words]


def test_md5_buckets_read_only_the_digits_they_need(spark):
    texts = ["", "a", "04ae0", "é7"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    for buckets, reads in ((1, 1), (2 ** 15, 1), (2 ** 30, 1), (3 * 2 ** 10, 4)):
        column = md5_mod(F.col("s"), buckets)
        assert str(column).count("conv(") == reads
        assert [r[0] for r in df.select(column).collect()] == [int(hashlib.md5(t.encode()).hexdigest(), 16) % buckets for t in texts]


def test_equal_strings_count_once(spark):
    feats = [""] * 12
    feats[1] = "11"
    feats[11] = "1"
    row = ops.hash_features(_rows(spark, [feats[:12]]), 32768).first()
    assert sum(row["values"]) == len({v + str(i) for i, v in enumerate(feats[:12])})


def test_log_loss_goldens(spark):
    df = spark.createDataFrame([(.5, 1.0), (.01, 0.0), (.01, 1.0), (0.0, 1.0), (1.0, 1.0), (1.0, 0.0)], "p double, y double")
    got = [r[0] for r in df.select(log_loss(F.col("p"), F.col("y"))).collect()]
    assert got[:3] == pytest.approx([0.69314718056, 0.0100503358535, 4.60517018599])
    assert got[3:] == pytest.approx([25.3284360229, 1.00000008275e-11, 25.3284360229], rel=1e-5)


def test_click_parser(spark):
    lines = ["1\ta\t\tb", "0,x,y,", "", "2,a", "1", "0\t1"]
    raw = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")
    rows = {r["line_id"]: r for r in parse_click_lines(raw).collect()}
    assert [rows[i]["status"] for i in range(6)] == ["valid", "valid", "rejected", "rejected", "rejected", "valid"]
    assert [tuple(f) for f in rows[0]["features"]] == [(0, "a"), (1, ""), (2, "b")]
    assert [f["value"] for f in rows[1]["features"]] == ["x", "y", ""]


def test_frequency_buckets_exact(spark):
    counts = spark.createDataFrame([(i, c) for i, c in enumerate([1, 2, 3, 4, 5, 1024, 1025, 513])], "index int, rows bigint")
    got = {r[0]: r[1] for r in ops.feature_frequency_buckets(counts).collect()}
    assert got == {1: 1, 2: 1, 4: 2, 8: 1, 1024: 2}


def _numpy_logistic(rows, dim, step, reg, iters):
    w = np.zeros(dim)
    b = 1.0
    for t in range(1, iters + 1):
        g = np.zeros(dim)
        gb = 0.0
        for idx, vals, y in rows:
            m = b + sum(w[i] * v for i, v in zip(idx, vals))
            r = 1 / (1 + math.exp(-m)) - y
            for i, v in zip(idx, vals):
                g[i] += r * v
            gb += r
        e = step / math.sqrt(t)
        w = w * (1 - e * reg) - e * g / len(rows)
        b = b * (1 - e * reg) - e * gb / len(rows)
    return w, b


def test_logistic_matches_direct_loop(spark):
    rng = np.random.default_rng(5)
    rows = []
    for _ in range(60):
        idx = sorted(rng.choice(8, size=3, replace=False).tolist())
        rows.append((idx, [1.0, 2.0, 1.0], float(rng.random() < 0.4)))
    rows.append(([], [], 1.0))
    df = spark.createDataFrame(rows, "indices array<int>, values array<double>, label double").repartition(3)
    models = fit_logistic(df, 8, [(1.0, 0.1), (10.0, 1e-6)], 20, values_col="values", depth=3, rows_per_task=10)
    for model, (step, reg) in zip(models, [(1.0, 0.1), (10.0, 1e-6)]):
        w, b = _numpy_logistic(rows, 8, step, reg, 20)
        assert np.allclose(model.weights, w) and model.intercept == pytest.approx(b)
    scored = score_logistic(df, models, values_col="values", keep=("indices", "values")).collect()
    for r in scored:
        for k, model in enumerate(models):
            margin = model.intercept + sum(model.weights[i] * v for i, v in zip(r["indices"], r["values"]))
            margin = min(max(margin, -20.0), 20.0)
            assert r["probabilities"][k] == pytest.approx(1 / (1 + math.exp(-margin)))


def test_logistic_rows_are_packed_in_few_bytes(spark):
    rows = spark.range(2_000).selectExpr("double(id % 2) AS label", "transform(sequence(0, 19), i -> int(i * 1000 + id % 50)) AS indices",
                                         "transform(sequence(0, 19), i -> if(i = 3 AND id % 10 = 0, 2D, 1D)) AS values")
    packed = rows.coalesce(1).mapInArrow(_pack_fn("label", "indices", "values"), PACKED_SCHEMA)
    sizes = packed.selectExpr(*[f"length({c})" for c in packed.columns]).collect()
    assert sum(map(sum, sizes)) < 4 * 2_000 * 20  # every iteration reads them again


def test_roc_matches_definition(spark):
    rng = np.random.default_rng(2)
    scores = np.round(rng.random(300), 2)
    labels = (rng.random(300) < scores).astype(float)
    df = spark.createDataFrame(list(zip(scores.tolist(), labels.tolist())), "probability double, label double")
    got = {r["score"]: (r["tpr"], r["fpr"]) for r in ops.roc_curve(df).collect()}
    pos, neg = labels.sum(), (1 - labels).sum()
    for s in set(scores.tolist()):
        tpr = ((scores >= s) & (labels == 1)).sum() / pos
        fpr = ((scores >= s) & (labels == 0)).sum() / neg
        assert got[s] == pytest.approx((tpr, fpr))
    assert len(got) == len(set(scores.tolist()))


SQL_CASES = ["clicks_ingest", "click_split", "distinct_features", "feature_cardinality", "one_hot_dictionary",
             "one_hot_encode", "feature_counts", "feature_frequency_buckets", "baseline_log_loss"]


@pytest.mark.parametrize("name", SQL_CASES)
def test_matches_sql(spark, medium_dir, name):
    from tessera.plans import clicks as plan
    from tests.oracle import assert_matches, duck
    assert_matches(getattr(plan, name)(spark, medium_dir), duck(medium_dir), getattr(plan, name.upper() + "_SQL"))
