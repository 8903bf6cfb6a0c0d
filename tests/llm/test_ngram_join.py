"""Effort of the near-duplicate join: what is compared, and how fast."""

import re

from pyspark.sql import functions as F

from tessera.llm import ngram_join


def test_frequent_ngrams_come_last_while_few_are_frequent(spark):
    # n-gram 1 is in all sets, every other one in a single set
    sets = spark.range(40).selectExpr("id as set_key", "8L as n", "array(1L) || transform(sequence(1L, 7L), i -> 100 * (id + 1) + i) as grams")
    before, ngram_join.MAX_COMMON = ngram_join.MAX_COMMON, 4
    try:
        chosen = ngram_join._prefixes(sets, 75)
        assert chosen.count() == 40 * 3 and chosen.where("gram = 1").count() == 0
    finally:
        ngram_join.MAX_COMMON = before


def test_set_comparison_is_short_enough_to_be_compiled(spark, capsys):
    sketch = F.array(*[F.col("id") * k for k in range(ngram_join.SKETCH_WORDS)]).alias("sketch")
    side = lambda name: spark.range(3).select("id", F.struct(F.col("id").alias("set_key"), F.lit(9).alias("n"), F.lit(0).alias("place"), sketch).alias(name))
    pairs = (side("x").join(side("y").hint("merge"), "id")
             .where(ngram_join._possible("x", "y", 75) & ngram_join._alike("x", "y", 75))
             .select(*ngram_join._pair("x", "y"), ngram_join._differing("x", "y").alias("differing")))
    assert [r["differing"] for r in pairs.collect()] == [0, 0, 0]
    capsys.readouterr()
    pairs.explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8_000  # longer methods are only interpreted
