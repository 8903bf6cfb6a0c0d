"""Reading the tables these operators work on, and passing small settings into their plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Java and Python regular expression for the gaps between words: a space or one of the ASCII
# controls tab to carriage return.
WORD_GAP = r"[ \t-\r]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet dataset ``name`` under ``data_dir``, through Spark's own reader only."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def texts(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id``, ``text`` with null as the empty text, and the named columns; nothing else,
    so that extra columns of the input can't clash with what an operator adds."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.coalesce(F.col("text"), F.lit("")).alias("text"), *more)
