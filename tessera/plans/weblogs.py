"""Web server log jobs: ingest with quarantine, and traffic and 404 reports."""

from __future__ import annotations

import datetime
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import weblogs as ops
from tessera.operators.log_summaries import HostReach, TrafficRollup
from tessera.session import work_path
from tessera.sources.tables import read_table, spread
from tessera.sources.weblog import LogIngest, ingest_access_log, parsed_requests, valid_requests


def _requests(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return parsed_requests(spread(read_table(spark, data_dir, "access_log")), *columns)


def _deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests with repeated deliveries, for results that repeats can't change."""
    return valid_requests(spread(read_table(spark, data_dir, "access_log")))


def run_ingest(spark: SparkSession, data_dir: str, path: str | None = None) -> LogIngest:
    """Write the request and quarantine tables for ``access_log`` and return them."""
    return ingest_access_log(spark, read_table(spark, data_dir, "access_log"),
                             path or work_path(spark, "access_log_ingest"))


def weblog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed requests, one per (file_name, line_no), read back from the written request table."""
    return run_ingest(spark, data_dir).requests


def weblog_not_found_report(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """From raw lines to the ``k`` endpoints with the most 404 responses (ingest included)."""
    return ops.top_not_found_endpoints(run_ingest(spark, data_dir).requests, k)


def weblog_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw lines to visits: a host's requests without a pause of more than 30 minutes (ingest included)."""
    return ops.host_visits(run_ingest(spark, data_dir).requests)


def weblog_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw lines to the highest number of simultaneous visits on each date (ingest included)."""
    return ops.peak_visits(weblog_sessions(spark, data_dir))


def daily_deliveries(raw: DataFrame, days_at_once: int = 7) -> Iterator[DataFrame]:
    """The log as it was delivered, by the dates of ``received_at`` in order. A backlog is handed on a week at a
    time: a load has fixed costs, and what it holds makes no difference to the summaries."""
    days = sorted(r["day"] for r in raw.select(F.to_date("received_at").alias("day")).distinct().collect())
    for i in range(0, len(days), days_at_once):
        group = days[i:i + days_at_once]
        end = group[-1] + datetime.timedelta(days=1)
        yield raw.where((F.col("received_at") >= F.lit(str(group[0])).cast("timestamp_ntz")) & (F.col("received_at") < F.lit(str(end)).cast("timestamp_ntz")))


def weblog_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic per calendar date and endpoint, kept up to date from daily deliveries; late lines correct the
    dates they were logged on."""
    rollup = TrafficRollup(spark, work_path(spark, "daily_rollup"))
    for delivery in daily_deliveries(read_table(spark, data_dir, "access_log")):
        rollup.load(delivery)
    return rollup.table()


def weblog_host_reach(spark: SparkSession, data_dir: str, lengths: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Estimated distinct hosts in the 7 and the 30 days that end with each date, from daily sketches that are
    kept as deliveries arrive."""
    reach = HostReach(spark, work_path(spark, "host_reach"))
    for delivery in daily_deliveries(read_table(spark, data_dir, "access_log")):
        reach.load(delivery)
    days = F.explode(F.array(*[F.lit(n) for n in lengths]))
    return reach.estimate(reach.dates().select(F.col("date").alias("last_date"), days.alias("days")))


def weblog_daily_report(spark, data_dir):
    return ops.daily_report(_requests(spark, data_dir, "host", "date_time", "response_code"))


def content_size_stats(spark, data_dir):
    return ops.content_size_stats(_requests(spark, data_dir, "content_size"))


def status_counts(spark, data_dir):
    return ops.status_counts(_requests(spark, data_dir, "response_code"))


def frequent_hosts(spark, data_dir):
    return ops.frequent_hosts(_requests(spark, data_dir, "host"))


def endpoint_hits(spark, data_dir):
    return ops.endpoint_hits(_requests(spark, data_dir, "endpoint"))


def top_endpoints(spark, data_dir):
    return ops.top_endpoints(_requests(spark, data_dir, "endpoint"))


def top_error_endpoints(spark, data_dir):
    return ops.top_error_endpoints(_requests(spark, data_dir, "endpoint", "response_code"))


def unique_hosts(spark, data_dir):
    return ops.unique_hosts(_deliveries(spark, data_dir))


def approx_unique_hosts(spark, data_dir):
    return ops.approx_unique_hosts(_deliveries(spark, data_dir))


def approx_daily_unique_hosts(spark, data_dir):
    return ops.approx_daily_unique_hosts(_deliveries(spark, data_dir))


def not_found_records(spark, data_dir):
    return ops.not_found_records(_requests(spark, data_dir))


def not_found_endpoints(spark, data_dir):
    return ops.not_found_endpoints(_deliveries(spark, data_dir))


def top_not_found_hosts(spark, data_dir):
    return ops.top_not_found_hosts(_requests(spark, data_dir, "host", "response_code"))


def top_not_found_days(spark, data_dir):
    return ops.top_not_found_days(_requests(spark, data_dir, "date_time", "response_code"))


def strict_pattern_rejects(spark, data_dir):
    return ops.strict_pattern_rejects(read_table(spark, data_dir, "access_log"))


def not_found_by_day(spark, data_dir):
    return ops.not_found_by_day(_requests(spark, data_dir, "date_time", "response_code"))


def not_found_by_hour(spark, data_dir):
    return ops.not_found_by_hour(_requests(spark, data_dir, "date_time", "response_code"))


# DuckDB statement of the parsed log: the lenient pattern with explicit white-space classes,
# a strict dd/Mon/yyyy:HH:MM:SS time that must be a real calendar time, and sizes that are
# all digits or '-'. Every report below reads this view.
PARSED_LOG_SQL = r"""
WITH one AS (
  SELECT file_name, line_no, any_value(line) AS line FROM access_log GROUP BY file_name, line_no
), g AS (
  SELECT file_name, line_no,
    regexp_matches(line, '^([^ \t\n\v\f\r]+) ([^ \t\n\v\f\r]+) ([^ \t\n\v\f\r]+) \[([A-Za-z0-9_:/]+)[ \t\n\v\f\r][+\-][0-9]{4}\] "([^ \t\n\v\f\r]+) ([^ \t\n\v\f\r]+)[ \t\n\v\f\r]*([^ \t\n\v\f\r]*)[ \t\n\v\f\r]*" ([0-9]{3}) ([^ \t\n\v\f\r]+)') AS ok,
    regexp_extract(line, '^([^ \t\n\v\f\r]+) ([^ \t\n\v\f\r]+) ([^ \t\n\v\f\r]+) \[([A-Za-z0-9_:/]+)[ \t\n\v\f\r][+\-][0-9]{4}\] "([^ \t\n\v\f\r]+) ([^ \t\n\v\f\r]+)[ \t\n\v\f\r]*([^ \t\n\v\f\r]*)[ \t\n\v\f\r]*" ([0-9]{3}) ([^ \t\n\v\f\r]+)',
      ['host', 'client_identd', 'user_id', 't', 'method', 'endpoint', 'protocol', 'code', 'size']) AS m
  FROM one
), t AS (
  SELECT file_name, line_no, m.host, m.client_identd, m.user_id, m.method, m.endpoint, m.protocol,
    CAST(m.code AS INTEGER) AS response_code,
    CASE WHEN m.size = '-' THEN 0 WHEN regexp_full_match(m.size, '[0-9]+') THEN TRY_CAST(m.size AS BIGINT) END AS content_size,
    CASE WHEN regexp_full_match(m.t, '[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
          AND CAST(substr(m.t, 13, 2) AS INT) < 24 AND CAST(substr(m.t, 16, 2) AS INT) < 60
          AND CAST(substr(m.t, 19, 2) AS INT) < 60 AND CAST(substr(m.t, 8, 4) AS INT) >= 1
         THEN TRY(make_timestamp(CAST(substr(m.t, 8, 4) AS BIGINT),
                  list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], substr(m.t, 4, 3)),
                  CAST(substr(m.t, 1, 2) AS BIGINT), CAST(substr(m.t, 13, 2) AS BIGINT),
                  CAST(substr(m.t, 16, 2) AS BIGINT), CAST(substr(m.t, 19, 2) AS DOUBLE))) END AS date_time
  FROM g WHERE ok
)
SELECT file_name, line_no, host, client_identd, user_id, CAST(date_time AS TIMESTAMP) AS date_time,
       method, endpoint, protocol, response_code, content_size
FROM t WHERE date_time IS NOT NULL AND content_size IS NOT NULL
"""


def _over_log(body: str) -> str:
    return f"WITH requests AS ({PARSED_LOG_SQL})\n{body}"


WEBLOG_INGEST_SQL = PARSED_LOG_SQL
NOT_FOUND_RECORDS_SQL = _over_log("SELECT * FROM requests WHERE response_code = 404")
CONTENT_SIZE_STATS_SQL = _over_log(
    "SELECT CAST(floor(sum(content_size) / count(*)) AS BIGINT) AS avg_content_size, "
    "min(content_size) AS min_content_size, max(content_size) AS max_content_size FROM requests")
STATUS_COUNTS_SQL = _over_log(
    "SELECT response_code, count(*) AS requests, count(*) / sum(count(*)) OVER () AS share "
    "FROM requests GROUP BY response_code")
FREQUENT_HOSTS_SQL = _over_log(
    "SELECT host, count(*) AS requests FROM requests GROUP BY host HAVING count(*) > 10 "
    "ORDER BY host LIMIT 20")
ENDPOINT_HITS_SQL = _over_log("SELECT endpoint, count(*) AS requests FROM requests GROUP BY endpoint")


def _top_sql(key: str, where: str, k: int) -> str:
    return _over_log(
        f"SELECT {key}, requests, CAST(row_number() OVER (ORDER BY requests DESC, {key}) AS INTEGER) AS rank "
        f"FROM (SELECT {key}, count(*) AS requests FROM requests {where} GROUP BY {key}) "
        f"ORDER BY requests DESC, {key} LIMIT {k}")


TOP_ENDPOINTS_SQL = _top_sql("endpoint", "", 10)
TOP_ERROR_ENDPOINTS_SQL = _top_sql("endpoint", "WHERE response_code <> 200", 10)
TOP_NOT_FOUND_ENDPOINTS_SQL = _top_sql("endpoint", "WHERE response_code = 404", 20)
TOP_NOT_FOUND_HOSTS_SQL = _top_sql("host", "WHERE response_code = 404", 25)
TOP_NOT_FOUND_DAYS_SQL = _over_log(
    "SELECT day, requests, CAST(row_number() OVER (ORDER BY requests DESC, day) AS INTEGER) AS rank FROM "
    "(SELECT CAST(day(date_time) AS INTEGER) AS day, count(*) AS requests FROM requests "
    "WHERE response_code = 404 GROUP BY 1) ORDER BY requests DESC, day LIMIT 5")
UNIQUE_HOSTS_SQL = _over_log("SELECT count(DISTINCT host) AS distinct_hosts FROM requests")
NOT_FOUND_ENDPOINTS_SQL = _over_log(
    "SELECT DISTINCT endpoint FROM requests WHERE response_code = 404 ORDER BY endpoint LIMIT 40")
NOT_FOUND_BY_HOUR_SQL = _over_log(
    "SELECT CAST(hour(date_time) AS INTEGER) AS hour, count(*) AS not_found FROM requests "
    "WHERE response_code = 404 GROUP BY 1")
NOT_FOUND_BY_DAY_SQL = _over_log(
    "SELECT CAST(day(date_time) AS INTEGER) AS day, count(*) AS not_found FROM requests "
    "WHERE response_code = 404 GROUP BY 1 ORDER BY 1")
WEBLOG_DAILY_REPORT_SQL = _over_log(
    "SELECT CAST(day(date_time) AS INTEGER) AS day, count(*) AS requests, count(DISTINCT host) AS unique_hosts, "
    "CAST(floor(count(*) / count(DISTINCT host)) AS BIGINT) AS requests_per_host, "
    "CAST(count(*) FILTER (WHERE response_code = 404) AS BIGINT) AS not_found FROM requests GROUP BY 1")
WEBLOG_SESSIONS_SQL = _over_log(
    "SELECT host, min(date_time) AS started_at, max(date_time) AS ended_at, count(*) AS requests, "
    "CAST(sum(content_size) AS BIGINT) AS bytes FROM (SELECT *, sum(begins) OVER (PARTITION BY host ORDER BY date_time) AS visit "
    "FROM (SELECT *, CASE WHEN date_time - lag(date_time) OVER (PARTITION BY host ORDER BY date_time) <= INTERVAL 30 MINUTE "
    "THEN 0 ELSE 1 END AS begins FROM requests)) GROUP BY host, visit")

WEBLOG_DAILY_ROLLUP_SQL = _over_log(
    "SELECT CAST(date_time AS DATE) AS date, endpoint, count(*) AS requests, count(*) FILTER (WHERE response_code = 404) AS not_found, "
    "CAST(sum(content_size) AS BIGINT) AS bytes FROM requests GROUP BY ALL")
EXACT_HOST_REACH_SQL = _over_log(
    "SELECT last_date, days, count(DISTINCT host) AS unique_hosts FROM (SELECT DISTINCT CAST(date_time AS DATE) AS last_date FROM requests), "
    "(VALUES (7), (30)) AS lengths(days), requests WHERE date_diff('day', CAST(date_time AS DATE), last_date) BETWEEN 0 AND days - 1 GROUP BY ALL")
WEBLOG_PEAK_LOAD_SQL = f"""
WITH visits AS ({WEBLOG_SESSIONS_SQL}),
seconds AS (SELECT started_at AS s FROM visits UNION SELECT date_trunc('day', ended_at) FROM visits WHERE CAST(started_at AS DATE) < CAST(ended_at AS DATE)),
load AS (SELECT s, count(*) AS n FROM seconds, visits WHERE s BETWEEN started_at AND ended_at GROUP BY s)
SELECT CAST(s AS DATE) AS date, max(n) AS peak_visits, min(s) FILTER (WHERE n = top) AS peak_at
FROM (SELECT *, max(n) OVER (PARTITION BY CAST(s AS DATE)) AS top FROM load) GROUP BY 1"""
