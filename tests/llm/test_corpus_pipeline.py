"""Stages of the corpus pipeline on small made-up documents."""

import corpus_pipeline
from tessera.llm import mixing


def test_the_mixed_order_survives_several_files(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i}", "aaaabbc"[i % 7]) for i in range(700)], "doc_id bigint, text string, source string")
    expected = [r["doc_id"] for r in mixing.mix_sources(docs, mixing.tempered_weights(docs)).orderBy("position").select("row.doc_id").collect()]
    path = f"{tmp_path}/tokens"
    corpus_pipeline.encode_texts(spark, docs, "").write.option("maxRecordsPerFile", 50).parquet(f"file://{path}")
    assert len(list((tmp_path / "tokens").glob("*.parquet"))) > 10
    stored = spark.read.parquet(f"file://{path}")
    assert [r["doc_id"] for r in stored.orderBy("position").collect()] == expected


def test_tokens_keep_the_positions_of_the_source_mix(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "ab"[i % 2]) for i in range(40)], "doc_id bigint, text string, source string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns + ["position"]
    turned = mixed.withColumn("position", 1000 - mixed.position)
    positions = lambda df: {r["doc_id"]: r["position"] for r in df.collect()}
    assert positions(corpus_pipeline.encode_texts(spark, turned, "")) == positions(turned)


def test_different_texts_with_one_id_are_kept(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(1, text("a")), (5, text("a") + " end"), (5, text("b")), (5, text("c")), (5, text("c")), (7, text("c") + " end"), (None, text("a"))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted((r["doc_id"] or 0, r["text"][0], len(r["text"])) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect())
    assert got == [(i, t, len(text(t))) for i, t in ((0, "a"), (1, "a"), (5, "b"), (5, "c"))]
