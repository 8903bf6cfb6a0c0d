"""Summaries of an access log that are kept per calendar date while deliveries arrive.

A delivery changes only the dates that its lines were logged on, however late they come. Its lines are
parsed once, and earlier deliveries aren't parsed again.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.dated_tables import DatedTables
from tessera.sources.quarantine import write_by_status
from tessera.sources.weblog import KEY, parse_access_log

LINE_KEYS = "file_name string, line_no bigint"
TRAFFIC = "endpoint string, requests bigint, not_found bigint, bytes bigint"
HOSTS = "hosts binary"
SKETCH_SIZE = 14  # 2^14 registers: a standard error of 0.8% in 16 KB for each date


class _LogSummary:
    """Loads deliveries of raw lines (``file_name, line_no, line``) into tables under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path, self.tables = spark, path, DatedTables(spark, f"{path}/tables")

    def load(self, delivery: DataFrame) -> list[datetime.date]:
        """Add a delivery and return the dates it touched. Rejected lines are kept under ``lines/<load>``."""
        load = self.tables.new_load()
        parsed = parse_access_log(delivery.select(*KEY, "line")).withColumn("date", F.to_date("date_time"))
        kept_line = F.when(F.col("status") == "rejected", F.col("line")).alias("line")
        lines = write_by_status(parsed.select(*KEY, "date", *self.fields, kept_line, "status"), f"{self.path}/lines/{load}")
        requests = lines.where("status = 'valid'")
        dates = [r["date"] for r in requests.select("date").distinct().collect()]
        if dates:
            self._update(load, requests, dates)
            self.tables.commit(load, dates)
        return dates


class TrafficRollup(_LogSummary):
    """Requests, 404 responses and bytes for each date and endpoint.

    A line counts once, however often and in whatever deliveries it comes: its key is looked up among the lines
    already counted on its date.
    """

    fields = ("endpoint", "response_code", "content_size")

    def _update(self, load: str, requests: DataFrame, dates: list[datetime.date]) -> None:
        counted = self.tables.all_rows("requests", LINE_KEYS, dates)
        arrived = requests.select("date", *KEY, *self.fields).distinct()
        self.tables.write(load, "requests", arrived.join(counted, ["date", *KEY], "left_anti"))
        new = self.tables.written(load, "requests", "endpoint string, response_code int, content_size bigint")
        counts = new.select("date", "endpoint", F.lit(1).alias("requests"), (F.col("response_code") == 404).cast("int").alias("not_found"),
                            F.col("content_size").alias("bytes"))
        both = counts.unionByName(self.tables.newest_rows("traffic", TRAFFIC, dates))
        self.tables.write(load, "traffic", both.groupBy("date", "endpoint").agg(
            *[F.sum(c).cast("bigint").alias(c) for c in ("requests", "not_found", "bytes")]))

    def table(self) -> DataFrame:
        """``date, endpoint, requests, not_found, bytes`` after the last load."""
        return self.tables.newest_rows("traffic", TRAFFIC).select("date", "endpoint", "requests", "not_found", "bytes")


class HostReach(_LogSummary):
    """Distinct hosts in any range of dates, from one HyperLogLog sketch for each date.

    Sketches of the same hosts are the same, so repeated lines and deliveries need no further care.
    """

    fields = ("host",)

    def _update(self, load: str, requests: DataFrame, dates: list[datetime.date]) -> None:
        new = requests.groupBy("date").agg(F.hll_sketch_agg("host", F.lit(SKETCH_SIZE)).alias("hosts"))
        both = new.unionByName(self.tables.newest_rows("hosts", HOSTS, dates))
        self.tables.write(load, "hosts", both.groupBy("date").agg(F.hll_union_agg("hosts").alias("hosts")))

    def estimate(self, ranges: DataFrame) -> DataFrame:
        """Add ``unique_hosts`` to ``last_date, days``; ranges without any request are left out."""
        first = F.date_sub("last_date", F.col("days") - 1)
        dates = ranges.select("last_date", "days").distinct().withColumn("date", F.explode(F.sequence(first, "last_date")))
        merged = dates.join(self.tables.newest_rows("hosts", HOSTS), "date").groupBy("last_date", "days").agg(F.hll_union_agg("hosts").alias("hosts"))
        return merged.select("last_date", "days", F.greatest(F.hll_sketch_estimate("hosts"), F.lit(1)).cast("bigint").alias("unique_hosts"))

    def dates(self) -> DataFrame:
        """Every date with a request."""
        return self.tables.newest_rows("hosts", HOSTS).select("date")
