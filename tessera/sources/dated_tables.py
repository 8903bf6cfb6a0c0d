"""Tables kept by calendar date, into which deliveries are loaded one after another.

Every load writes folders of its own and counts only once its last step, the commit, is written: a load
that stops halfway leaves nothing that readers see, and can run again. Nothing is ever overwritten.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "load string, number bigint, dates array<date>"


class DatedTables:
    """Tables under ``path`` whose rows have a ``date``. The list of loads with their dates is all that the
    driver holds."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        try:
            rows = spark.read.schema(COMMITS).parquet(f"{path}/commits").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = []
        self.loads = sorted((r["number"], r["load"], r["dates"]) for r in rows)

    def new_load(self) -> str:
        return uuid.uuid4().hex

    def write(self, load: str, name: str, rows: DataFrame) -> None:
        # Few files for each date; Spark splits what is too large for one.
        rows.hint("rebalance", "date").write.partitionBy("date").parquet(f"{self.path}/{name}/load={load}")

    def commit(self, load: str, dates: Iterable[datetime.date]) -> None:
        """Let everything that ``load`` wrote count; it holds rows of these ``dates``."""
        entry = (self.loads[-1][0] + 1 if self.loads else 1, load, sorted(dates))
        row = self.spark.createDataFrame([(load, entry[0], entry[2])], COMMITS)
        row.coalesce(1).write.mode("append").parquet(f"{self.path}/commits")
        self.loads.append(entry)

    def _read(self, name: str, schema: str, parts: list[tuple[str, datetime.date]]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], f"{schema}, date date")
        # Both are partition columns, so that only the folders named here are read.
        here = F.concat_ws("/", "load", F.col("date").cast("string")).isin([f"{load}/{date}" for load, date in parts])
        stored = self.spark.read.schema(f"{schema}, load string, date date").parquet(f"{self.path}/{name}")
        return stored.where(here).drop("load")

    def written(self, load: str, name: str, schema: str) -> DataFrame:
        """What ``load`` wrote, committed or not."""
        return self.spark.read.schema(f"{schema}, date date").parquet(f"{self.path}/{name}/load={load}")

    def all_rows(self, name: str, schema: str, dates: Iterable[datetime.date] | None = None) -> DataFrame:
        """What all loads together wrote, for ``dates`` or every date."""
        wanted = None if dates is None else set(dates)
        return self._read(name, schema, [(load, d) for _, load, has in self.loads for d in has if wanted is None or d in wanted])

    def newest_rows(self, name: str, schema: str, dates: Iterable[datetime.date] | None = None) -> DataFrame:
        """For each date, what the last load that touched it wrote."""
        newest = {d: load for _, load, has in self.loads for d in has}
        wanted = set(newest) if dates is None else set(dates)
        return self._read(name, schema, [(load, d) for d, load in newest.items() if d in wanted])
