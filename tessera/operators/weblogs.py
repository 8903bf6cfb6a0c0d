"""Traffic and error reports over parsed requests (the output of ``parsed_requests``).

All reports are partial-then-final hash aggregations: a host sending a large share of all
requests is combined inside each map task, so skew never reaches a single reducer. Top-k
reports end with a total order (count, then key) so that their result is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ranking import top_k
from tessera.sources.weblog import STRICT_LOG_PATTERN, parse_access_log

NOT_FOUND = 404


def content_size_stats(requests: DataFrame) -> DataFrame:
    """Integer mean (rounded down), minimum and maximum response size."""
    return requests.agg(
        F.floor(F.try_divide(F.sum("content_size"), F.count(F.lit(1)))).cast("bigint").alias("avg_content_size"),
        F.min("content_size").alias("min_content_size"),
        F.max("content_size").alias("max_content_size"))


def status_counts(requests: DataFrame) -> DataFrame:
    """Requests per response code and each code's share of all requests."""
    counts = requests.groupBy("response_code").agg(F.count(F.lit(1)).alias("requests"))
    # The window runs over the few aggregated rows (one per code), not over requests.
    return counts.withColumn("share", F.col("requests") / F.sum("requests").over(Window.partitionBy()))


def _count_by(requests: DataFrame, key: str) -> DataFrame:
    return requests.groupBy(key).agg(F.count(F.lit(1)).alias("requests"))


def _top_by_count(counts: DataFrame, key: str, k: int) -> DataFrame:
    return top_k(counts, k, [F.col("requests").desc(), F.col(key).asc()]).select(key, "requests", "rank")


def frequent_hosts(requests: DataFrame, min_requests: int = 10, k: int = 20) -> DataFrame:
    """The ``k`` smallest host names among hosts with more than ``min_requests`` requests."""
    busy = _count_by(requests, "host").where(F.col("requests") > min_requests)
    return busy.orderBy("host").limit(k)


def endpoint_hits(requests: DataFrame) -> DataFrame:
    return _count_by(requests, "endpoint")


def top_endpoints(requests: DataFrame, k: int = 10) -> DataFrame:
    return _top_by_count(endpoint_hits(requests), "endpoint", k)


def top_error_endpoints(requests: DataFrame, k: int = 10, ok_code: int = 200) -> DataFrame:
    """Busiest endpoints counting every response other than ``ok_code`` (302 and 304 count)."""
    return _top_by_count(_count_by(requests.where(F.col("response_code") != ok_code), "endpoint"),
                         "endpoint", k)


def unique_hosts(requests: DataFrame) -> DataFrame:
    return requests.agg(F.count_distinct("host").alias("distinct_hosts"))


def approx_unique_hosts(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct hosts.

    Sketches are merged per partition and then globally, so the cost is one pass with a
    fixed-size state whatever the number of hosts; the estimate does not depend on row order
    or partitioning. ``rsd`` is the relative standard deviation of the estimate.
    """
    return requests.agg(F.approx_count_distinct("host", rsd).cast("bigint").alias("distinct_hosts"))


def _day(requests: DataFrame) -> DataFrame:
    return requests.withColumn("day", F.dayofmonth("date_time").cast("int"))


def daily_report(requests: DataFrame, code: int = NOT_FOUND) -> DataFrame:
    """Per day of month: requests, distinct hosts, requests per host (rounded down), 404s.

    Distinct hosts are counted by first grouping on ``(day, host)``, which is a partial
    aggregation, and then counting rows per day.
    """
    per_host = (_day(requests).groupBy("day", "host")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.sum(F.when(F.col("response_code") == code, 1).otherwise(0)).alias("nf")))
    daily = per_host.groupBy("day").agg(
        F.sum("n").cast("bigint").alias("requests"),
        F.count(F.lit(1)).cast("bigint").alias("unique_hosts"),
        F.sum("nf").cast("bigint").alias("not_found"))
    return daily.select("day", "requests", "unique_hosts",
                        F.floor(F.col("requests") / F.col("unique_hosts")).cast("bigint").alias("requests_per_host"),
                        "not_found")


def approx_daily_unique_hosts(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (_day(requests).groupBy("day")
            .agg(F.greatest(F.approx_count_distinct("host", rsd), F.lit(1)).cast("bigint").alias("unique_hosts")))


def not_found_records(requests: DataFrame, code: int = NOT_FOUND) -> DataFrame:
    return requests.where(F.col("response_code") == code)


def not_found_endpoints(requests: DataFrame, k: int = 40, code: int = NOT_FOUND) -> DataFrame:
    """The ``k`` smallest distinct endpoints that returned ``code``."""
    return not_found_records(requests, code).select("endpoint").distinct().orderBy("endpoint").limit(k)


def top_not_found_endpoints(requests: DataFrame, k: int = 20, code: int = NOT_FOUND) -> DataFrame:
    return _top_by_count(_count_by(not_found_records(requests, code), "endpoint"), "endpoint", k)


def top_not_found_hosts(requests: DataFrame, k: int = 25, code: int = NOT_FOUND) -> DataFrame:
    return _top_by_count(_count_by(not_found_records(requests, code), "host"), "host", k)


def top_not_found_days(requests: DataFrame, k: int = 5, code: int = NOT_FOUND) -> DataFrame:
    return _top_by_count(_count_by(_day(not_found_records(requests, code)), "day"), "day", k)


def not_found_by_day(requests: DataFrame, code: int = NOT_FOUND) -> DataFrame:
    """Number of ``code`` responses per day of month (months fall together), in day order."""
    return (_day(not_found_records(requests, code)).groupBy("day")
            .agg(F.count(F.lit(1)).alias("not_found")).orderBy("day"))


def not_found_by_hour(requests: DataFrame, code: int = NOT_FOUND) -> DataFrame:
    return (not_found_records(requests, code)
            .groupBy(F.hour("date_time").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("not_found")))


def strict_pattern_rejects(raw: DataFrame) -> DataFrame:
    """Lines (each re-delivered row once) that the lenient request pattern accepts and the
    strict one rejects: the rows a strict-only parse would lose, to audit the pattern choice."""
    lines = ["file_name", "line_no", "line"]
    lenient = parse_access_log(raw.select(*lines)).where(F.col("status") == "valid").select(*lines)
    return parse_access_log(lenient, STRICT_LOG_PATTERN).where(F.col("status") == "rejected").select(*lines).distinct()


def _visits(rows: DataFrame, keys: list[str], pause_minutes: int) -> DataFrame:
    """Join stretches of requests with the same ``keys`` unless a longer pause lies between them."""
    order = Window.partitionBy(*keys).orderBy("started_at")
    pause = F.timestamp_diff("SECOND", F.lag("ended_at").over(order), F.col("started_at"))
    begins = F.when(pause <= 60 * pause_minutes, 0).otherwise(1)
    return (rows.withColumn("_begins", begins).withColumn("_visit", F.sum("_begins").over(order))
                .groupBy(*keys, "_visit").agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                                              F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes")).drop("_visit"))


def host_visits(requests: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Runs of requests by one host without a pause of more than ``pause_minutes``.

    Visits are formed within each day first and then joined across midnight. A busy host's requests
    are thus spread by day, and what it brings together afterwards is a few visits a day.
    """
    seconds = (requests.groupBy("host", F.col("date_time").alias("started_at"))
               .agg(F.count(F.lit(1)).alias("requests"), F.sum("content_size").alias("bytes"))
               .select("host", F.to_date("started_at").alias("date"), "started_at", F.col("started_at").alias("ended_at"), "requests", "bytes"))
    return _visits(_visits(seconds, ["host", "date"], pause_minutes).drop("date"), ["host"], pause_minutes)


def peak_visits(visits: DataFrame) -> DataFrame:
    """``date, peak_visits, peak_at``: the highest number of visits open in one second of each date, and the first
    such second.

    A visit is open from its first to its last request, both seconds included. Visits are cut at midnight and
    reduced to how many begin and end in each second, so a date has at most two rows for each of its seconds.
    """
    days = visits.select("started_at", "ended_at", F.explode(F.sequence(F.to_date("started_at"), F.to_date("ended_at"))).alias("date"))
    midnight = F.col("date").cast("timestamp_ntz")
    second = lambda at: F.timestamp_diff("SECOND", midnight, at)
    begins, ends = F.greatest(second(F.col("started_at")), F.lit(0)), F.least(second(F.col("ended_at")) + 1, F.lit(86_400))
    changes = (days.select("date", F.explode(F.array(F.struct(begins.alias("second"), F.lit(1).alias("change")),
                                                     F.struct(ends.alias("second"), F.lit(-1).alias("change")))).alias("c"))
               .groupBy("date", "c.second").agg(F.sum("c.change").alias("change")))
    until = Window.partitionBy("date").orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    busiest = F.max(F.struct("open", (-F.col("second")).alias("before"))).alias("peak")
    peaks = changes.withColumn("open", F.sum("change").over(until)).groupBy("date").agg(busiest)
    return peaks.select("date", F.col("peak.open").cast("bigint").alias("peak_visits"),
                        (midnight + F.make_dt_interval(secs=(-F.col("peak.before")).cast("decimal(18,6)"))).alias("peak_at"))
