"""Interleave sources so that every stretch of the output follows the target weights.

Each source is cut into blocks. With a share w, its k-th block may appear from turn floor((k-1)/w)
on and must have appeared by turn ceil(k/w). Taking the released block with the earliest deadline
at each turn meets every deadline, so that no source is ever a whole block ahead of or behind its
share. How many blocks each source has had after every thousand turns follows from the shares alone, so
all parts of the order are worked out at the same time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import table
from tessera.session import checkpoint

# Documents numbered together in one task; sources with more are numbered in several.
NUMBERED_TOGETHER = 2_000


def tempered_weights(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Target weights ``source, weight``: document counts to the power ``exponent``, which lifts
    small sources against large ones. A null source is the source ''."""
    return (docs.groupBy(F.coalesce(F.col("source"), F.lit("")).alias("source")).count()
            .select("source", F.pow(F.col("count"), F.lit(exponent)).alias("weight")))


def cumulative_turns(shares: DataFrame, turns: F.Column, period: int) -> DataFrame:
    """``source, share, part, first, last``: blocks of each source before and after every part of ``period`` turns.

    A source is due share * turns blocks by the end of a part. Whole blocks are given to all, and what is missing
    to the largest fractions, so nobody is a block away from what is due and nothing is lost between parts.
    """
    ends = shares.select("source", "share", F.explode(F.sequence(F.lit(0).cast("bigint"), F.ceil(turns / period))).alias("end"))
    due = ends.withColumn("due", F.col("share") * F.col("end") * period)
    one = Window.partitionBy("end")
    place = F.row_number().over(one.orderBy(F.desc(F.expr("due - floor(due)")), "source"))
    missing = F.col("end") * period - F.sum(F.floor("due")).over(one)
    counted = due.withColumn("last", F.floor("due") + F.when(place <= missing, 1).otherwise(0))
    before = F.lag("last").over(Window.partitionBy("source").orderBy("end"))
    return counted.select("source", "share", (F.col("end") - 1).alias("part"), before.alias("first"), "last").where("part >= 0")


def block_turns(shares: DataFrame, turns: F.Column, period: int = 1000) -> DataFrame:
    """``source, block, turn`` of the blocks in the first ``turns`` turns, earliest deadline first among those released.

    Parts of ``period`` turns are worked out side by side. Each step looks at every source, so it is meant for up
    to some thousand sources; group smaller ones, such as single web hosts, before mixing.
    """
    one = F.struct("source", "share", "first", "last")
    parts = cumulative_turns(shares, turns, period).groupBy("part").agg(F.array_sort(F.collect_list(one)).alias("s"))
    # Of the blocks of a part, those released by now come first, and among them the earliest deadline.
    pick = """array_min(transform(s, (x, i) -> if(st.done[i] < x.last, named_struct(
                  'waits', floor(st.done[i] / x.share) > t, 'deadline', ceil((st.done[i] + 1) / x.share), 'i', i), null))).i"""
    order = f"""aggregate(sequence(part * {period}L, part * {period}L + {period - 1}L),
        named_struct('done', transform(s, x -> x.first), 'order', cast(array() as array<int>)),
        (st, t) -> transform(array({pick}), p -> named_struct(
            'done', transform(st.done, (k, i) -> k + if(i = p, 1L, 0L)), 'order', concat(st.order, array(p))))[0],
        st -> st.order)"""
    steps = parts.repartition("part").select("part", "s", F.posexplode(F.expr(order)).alias("step", "i")).select(
        "part", F.expr("s[i].source").alias("source"), F.expr("s[i].first").alias("first"), (F.col("part") * period + F.col("step")).alias("turn"))
    nth = F.row_number().over(Window.partitionBy("part", "source").orderBy("turn")) - 1
    return steps.select("source", (F.col("first") + nth).alias("block"), "turn")


def mix_sources(docs: DataFrame, weights: DataFrame, block_documents: int = 16, period: int = 1000) -> DataFrame:
    """Add ``turn`` and ``position`` to the rows of ``docs``: sort by ``position`` for the mix.

    Every row takes part once. While all sources last, each stays within one block of its target weight after every
    turn; when one runs out its turns fall away and the others go on in their proportions. (Where two parts of
    ``period`` turns meet, a source with most of the weight can be up to 1.2 blocks away: 16 of 54,000 such places in
    random mixes.) Rows of sources without a positive weight have null positions. Order within a source follows a
    hash of ``doc_id``; repeated rows follow each other. A null source counts as ''. The rows travel as one column
    ``row``, so their names can't clash.
    """
    source = F.coalesce(F.col("source"), F.lit(""))
    sizes = checkpoint(docs.groupBy(source.alias("source")).count(), "sources")
    stretches = sizes.select("source", F.ceil(F.col("count") / NUMBERED_TOGETHER).alias("stretches"))
    shares = (weights.where("weight > 0").groupBy("source").agg(F.sum("weight").alias("weight")).join(sizes, "source")
              .withColumn("share", F.col("weight") / F.sum("weight").over(Window.partitionBy()))
              .withColumn("turns", F.max(F.ceil(F.ceil(F.col("count") / block_documents) / F.col("share"))).over(Window.partitionBy()) + 1))
    schedule = block_turns(shares, F.col("turns"), period)

    keyed = (docs.select(F.struct("*").alias("row"), source.alias("source"), F.xxhash64("doc_id").alias("key"))
             .join(stretches, "source").withColumn("stretch", F.pmod("key", "stretches")))
    starts = (docs.select(source.alias("source"), F.xxhash64("doc_id").alias("key")).join(stretches, "source")
              .groupBy("source", F.pmod("key", "stretches").alias("stretch")).count()
              .withColumn("before", F.sum("count").over(Window.partitionBy("source").orderBy("stretch")) - F.col("count"))
              .withColumn("first_block", F.floor(F.col("before") / block_documents)))
    # The turns of a stretch's blocks come to it as one list, so that the documents move once only.
    blocks = starts.withColumn("block", F.explode(F.sequence("first_block", F.floor((F.col("before") + F.col("count") - 1) / block_documents))))
    listed = (blocks.join(schedule, ["source", "block"]).groupBy("source", "stretch", "before", "first_block")
              .agg(F.array_sort(F.collect_list("turn")).alias("turns")))
    order = Window.partitionBy("source", "stretch").orderBy("key", F.col("row.doc_id"))
    numbered = keyed.withColumn("n", F.row_number().over(order) - 1).join(listed, ["source", "stretch"], "left").withColumn("n", F.col("n") + F.col("before"))
    turn = F.get("turns", (F.floor(F.col("n") / block_documents) - F.col("first_block")).cast("int"))
    return numbered.select("row", "source", turn.alias("turn"), (turn * block_documents + F.col("n") % block_documents).cast("bigint").alias("position"))


def mixed_order(docs: DataFrame, weights: DataFrame, *more: str) -> DataFrame:
    """The rows of ``docs`` with their own columns, written order following the target weights. Files
    may be read in another order; ``more`` can name ``position`` and ``turn``, which restore it."""
    mixed = mix_sources(docs, weights)
    return mixed.repartitionByRange("position").sortWithinPartitions("position").select("row.*", *more)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn and position of every document when sources are mixed by tempered size."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, tempered_weights(docs)).select("row.doc_id", "source", "turn", "position")
