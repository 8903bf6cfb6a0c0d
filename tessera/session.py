"""Session construction and shared storage for intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this package benefits from: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tessera",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables and checkpoints.

    It is the session's ``spark.checkpoint.dir``. Only a local session may do without that setting:
    a private temporary folder then serves it. On a cluster, executors would each write to a disk
    of their own, so a missing setting is an error there.
    """
    context = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not base:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="tessera-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(base)
    return base


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared folder for one table written by one run."""
    return f"{shared_dir(spark).rstrip('/')}/tessera/{name}-{uuid.uuid4().hex[:12]}"


def checkpoint(df, name: str = "stage"):
    """Materialize ``df`` as a Parquet table in the shared folder and read it back.

    This cuts the lineage (a lost executor never forces a recomputation from the raw input),
    computes the plan exactly once (an RDD checkpoint of an uncached plan computes it twice),
    and gives adaptive execution real file sizes for its join decisions. Callers must not
    rely on the physical partitioning of the result, only on its rows.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    stored = spark.read.parquet(path)
    # Small stages read back as one task (files are packed by size); spread them again so
    # that the per-row work after them stays parallel. Large stages are left as read.
    wanted = spark.sparkContext.defaultParallelism
    return stored.repartition(wanted) if stored.rdd.getNumPartitions() < wanted else stored
