import random

from pyspark.sql import functions as F

from tessera.operators.ordering import dense_index, running_totals


def test_dense_index_is_the_sorted_position(spark):
    random.seed(1)
    keys = sorted({(random.randint(0, 20), "".join(random.choice("ab") for _ in range(random.randint(0, 3))))
                   for _ in range(400)})
    df = spark.createDataFrame(random.sample(keys, len(keys)), "f int, v string").repartition(5)
    got = {(r["f"], r["v"]): r["index"] for r in dense_index(df, ["f", "v"], partitions=4).collect()}
    assert got == {k: i for i, k in enumerate(keys)}


def test_running_totals_descending(spark):
    rows = [(float(i % 37), i % 3) for i in range(500)]
    per = spark.createDataFrame(rows, "s double, c int").groupBy("s").agg(F.sum("c").alias("c"))
    got = {r["s"]: r["c_cum"] for r in running_totals(per, [F.col("s").desc()], ["c"], partitions=6).collect()}
    totals = {}
    for s, c in rows:
        totals[s] = totals.get(s, 0) + c
    for s in totals:
        assert got[s] == sum(v for k, v in totals.items() if k >= s)
