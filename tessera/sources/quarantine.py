"""Writing parsed lines together with their status, so rejects are kept and can be audited."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_by_status(df: DataFrame, path: str, status_col: str = "status") -> DataFrame:
    """Write ``df`` partitioned by its status and read it back.

    One pass writes every status: ``<path>/status=valid`` holds accepted rows and the other
    partitions (``rejected``, ``header``) hold the lines that were set aside. The table is read with
    the schema that was written, since without any row there is no file to take it from.
    """
    df.write.mode("errorifexists").partitionBy(status_col).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
