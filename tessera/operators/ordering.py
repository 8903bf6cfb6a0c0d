"""Exact global numbering and running sums without funnelling rows through one task.

Both operators range-partition by the sort key, materialize the partitions in the shared
checkpoint folder so that their boundaries stay fixed, count each partition, and add the
partition offsets (one small row per partition) back with a broadcast join.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def _partitions(df: DataFrame, partitions: int | None) -> int:
    return partitions or max(df.sparkSession.sparkContext.defaultParallelism, 1)


def _offsets(spark, totals: dict, name: str, dtype: str) -> DataFrame:
    """Exclusive prefix sums of per-partition totals: one row per partition, so its size is
    bounded by the partition count and it is always safe to broadcast."""
    pids = sorted(totals)
    starts = [0] + list(accumulate(totals[p] for p in pids))[:-1]
    return spark.createDataFrame([(int(p), s) for p, s in zip(pids, starts)], f"_pid int, {name} {dtype}")


def dense_index(df: DataFrame, order: Sequence[str], index_col: str = "index",
                partitions: int | None = None) -> DataFrame:
    """Number the rows 0..n-1 in ``order`` (ascending); the order must be total."""
    spark = df.sparkSession
    ranged = df.repartitionByRange(_partitions(df, partitions), *order).sortWithinPartitions(*order)
    fixed = checkpoint(ranged.withColumn("_mid", F.monotonically_increasing_id()))
    fixed = (fixed.withColumn("_pid", F.shiftright(F.col("_mid"), _LOCAL_BITS).cast("int"))
                  .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    counts = {r["_pid"]: int(r["n"]) for r in fixed.groupBy("_pid").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return fixed.drop("_mid", "_pid", "_local").withColumn(index_col, F.lit(None).cast("bigint"))
    offsets = _offsets(spark, counts, "_offset", "bigint")
    return (fixed.join(F.broadcast(offsets), "_pid")
                 .withColumn(index_col, F.col("_offset") + F.col("_local"))
                 .drop("_mid", "_pid", "_local", "_offset"))


def running_totals(df: DataFrame, order: Sequence[Column | str], sums: Sequence[str],
                   partitions: int | None = None, suffix: str = "_cum") -> DataFrame:
    """Inclusive running sums of ``sums`` in ``order``; the order must be total.

    Rows are range-partitioned by the order, so each partition holds one contiguous stretch.
    A window per partition computes local sums, and the totals of all earlier partitions are
    added as offsets.
    """
    spark = df.sparkSession
    ranged = df.repartitionByRange(_partitions(df, partitions), *order)
    fixed = checkpoint(ranged.withColumn("_pid", F.spark_partition_id()))
    w = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = fixed
    for c in sums:
        local = local.withColumn(c + "_local", F.sum(c).over(w))
    totals = fixed.groupBy("_pid").agg(*[F.sum(c).alias(c) for c in sums]).collect()
    if not totals:
        out = fixed.drop("_pid")
        for c in sums:
            out = out.withColumn(c + suffix, F.col(c))
        return out
    out = local
    for c in sums:
        part_totals = {r["_pid"]: (r[c] if r[c] is not None else 0) for r in totals}
        dtype = "double" if fixed.schema[c].dataType.typeName() in ("double", "float", "decimal") else "bigint"
        offsets = _offsets(spark, part_totals, "_off_" + c, dtype)
        out = (out.join(F.broadcast(offsets), "_pid")
                  .withColumn(c + suffix, F.col(c + "_local") + F.col("_off_" + c))
                  .drop(c + "_local", "_off_" + c))
    return out.drop("_pid")
