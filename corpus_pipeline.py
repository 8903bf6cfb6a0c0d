"""From raw documents to a mixed, tokenized training corpus.

Each stage takes ``(spark, docs, sf_dir)``, works on all rows it is given and returns a DataFrame,
which is written before the next stage reads it. All stages but the last return the columns of
``documents``; the source mix adds ``position``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import bpe, mixing, ngram_join, personal_data, quality_sampling
from tessera.llm.tables import table
from tessera.session import checkpoint, work_path


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that importance resampling draws."""
    return quality_sampling.kept_rows(docs, table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones: that with the smallest id. Different texts
    that share an id are judged each on its own. Rows without id are in no group and stay."""
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("bigint").alias("id"),
                       F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    # Ids with several texts are few: written first, their size is known to the joins below.
    shared = checkpoint(rows.groupBy("id").agg(F.min("text_key").alias("first_key"), F.max("text_key").alias("last_key"))
                        .where("id is not null and first_key != last_key").select(F.col("id").alias("shared_id"), "first_key"), "shared-ids")
    named = rows.where("id is not null").join(shared, F.col("id") == F.col("shared_id"), "left").withColumn(
        "key", F.expr("if(first_key is null or text_key = first_key, id, xxhash64(id, text_key))"))
    groups = ngram_join.near_duplicates(named.select(F.col("key").alias("doc_id"), "row.text"))
    kept = (groups.select(F.col("doc_id").alias("key"), "component_id").join(named.select("key", "id"), "key")
            .groupBy("component_id").agg(F.min(F.struct("id", "key")).alias("least")).select("least.key"))
    first = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("row.text")))
    single = named.join(kept, "key", "left_semi").withColumn("first", first).where("first = 1").select("row.*")
    return single.unionByName(rows.where("id is null").select("row.*"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.masked_texts(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents into an order in which sources follow their target weights, and add their
    ``position`` in it: files don't keep an order among them, so readers sort by it."""
    return mixing.mixed_order(docs, mixing.tempered_weights(docs), "position")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with its source and its ``position`` in the source mix. Documents
    that have no position yet are mixed first."""
    mixed = docs if "position" in docs.columns else mix_sources(spark, docs, sf_dir)
    return bpe.encode_texts(mixed, keep=["doc_id", "source", "position"], lexicon_from=docs)


STAGES = [
    ("quality", select_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
