"""Common Log Format access logs: parsing, de-duplication of re-delivered rows, quarantine.

Input rows are ``(file_name, line_no, received_at, line)``. A ``(file_name, line_no)`` pair
always carries the same row, so a re-delivered copy is recognized by that key alone.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.functions.evaluation import with_once

_log = logging.getLogger(__name__)

# Request line patterns with ten groups: host, identity, user, time, zone, method, endpoint, protocol,
# response code and size. The lenient one also accepts white space before the closing quote of the
# request; protocol may be empty; the end is not anchored.
LENIENT_LOG_PATTERN = r'^(\S+) (\S+) (\S+) \[([\w:/]+)\s([+\-]\d{4})\] "(\S+) (\S+)\s*(\S*)\s*" (\d{3}) (\S+)'
STRICT_LOG_PATTERN = r'^(\S+) (\S+) (\S+) \[([\w:/]+)\s([+\-]\d{4})\] "(\S+) (\S+)\s*(\S*)" (\d{3}) (\S+)'

# English month abbreviations, in calendar order, as written in log timestamps.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

LOG_TIME_PATTERN = r"^(\d{2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2})$"

REQUEST_COLUMNS = ("file_name", "line_no", "host", "client_identd", "user_id", "date_time",
                   "method", "endpoint", "protocol", "response_code", "content_size")

KEY = ("file_name", "line_no")

_SEP = "\n"  # no group can hold a line feed


def parse_log_time(text: Column) -> Column:
    """``dd/Mon/yyyy:HH:MM:SS`` as a naive timestamp; NULL unless it is a real calendar time.

    One pattern test fixes the layout, so the parts are then read by position.
    """
    part = lambda pos, n: F.substring(text, pos, n).cast("int")
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.substring(text, 4, 3)).cast("int")
    day, year = part(1, 2), part(8, 4)
    hour, minute, second = part(13, 2), part(16, 2), part(19, 2)
    ok = (text.rlike(LOG_TIME_PATTERN) & (month > 0) & (year >= 1) & (hour < 24)
          & (minute < 60) & (second < 60))
    return F.when(ok, F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def parse_access_log(raw: DataFrame, pattern: str = LENIENT_LOG_PATTERN,
                     line_col: str = "line") -> DataFrame:
    """Add the nine typed request fields and ``status`` ('valid' or 'rejected') to ``raw``.

    The pattern is evaluated twice per line (a match test and one rewrite of all groups into a
    separator-joined string), not once per field, and the result is computed once per row.
    A line is valid when it matches, its time is a real calendar time and its size is all
    digits or '-' (meaning 0). A ``pattern`` of your own needs the same ten groups.
    """
    line = F.col(line_col)
    joined = F.regexp_replace(line, pattern + r"(?s).*$", _SEP.join(f"${i}" for i in range(1, 11)))
    matched = F.coalesce(line.rlike(pattern), F.lit(False))
    out = with_once(raw, F.when(matched, F.split(joined, _SEP, 10)), "_g")
    g = lambda i: F.get(F.col("_g"), i - 1)
    size = (F.when(g(10) == "-", F.lit(0).cast("bigint"))
             .when(g(10).rlike(r"^[0-9]+$"), g(10).try_cast("bigint")))
    out = with_once(out, parse_log_time(g(4)), "date_time")
    out = out.select(
        *[c for c in raw.columns],
        g(1).alias("host"), g(2).alias("client_identd"), g(3).alias("user_id"), "date_time",
        g(6).alias("method"), g(7).alias("endpoint"), g(8).alias("protocol"),
        g(9).cast("int").alias("response_code"), size.alias("content_size"))
    valid = F.col("host").isNotNull() & F.col("date_time").isNotNull() & F.col("content_size").isNotNull()
    return out.withColumn("status", F.when(valid, F.lit("valid")).otherwise(F.lit("rejected")))


def collapse_redeliveries(raw: DataFrame, key: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """One row per key with ``copies``, the number of deliveries.

    Copies are identical in every column, so any one represents the key. This is a single
    hash aggregation on a near-unique key: it shuffles evenly however skewed hosts or pages are.
    """
    # Copies agree in every column, so grouping by all columns groups by the key; the only
    # aggregate is a count, which keeps the plan a partial-then-final hash aggregation.
    return raw.groupBy(*key, *[c for c in raw.columns if c not in key]).agg(F.count(F.lit(1)).alias("copies"))


def valid_requests(raw: DataFrame, pattern: str = LENIENT_LOG_PATTERN) -> DataFrame:
    """Valid requests with the request columns, re-delivered rows included."""
    parsed = parse_access_log(raw.select(*KEY, "line"), pattern)
    return parsed.where(F.col("status") == "valid").select(*REQUEST_COLUMNS)


def parsed_requests(raw: DataFrame, *columns: str, pattern: str = LENIENT_LOG_PATTERN) -> DataFrame:
    """Valid requests, each re-delivered row once, with the named ``columns`` (default: all).

    Lines are parsed where they are read, and copies removed after that. The shuffle which that
    needs carries the key of a line and the named columns only, and a report's filter on a
    request column applies before it.
    """
    wanted = columns or REQUEST_COLUMNS
    return valid_requests(raw, pattern).select(*dict.fromkeys([*KEY, *wanted])).distinct().select(*wanted)


@dataclass
class LogIngest:
    """Result of one ingest run: the request table and the quarantine table."""
    path: str
    requests: DataFrame
    quarantine: DataFrame


def ingest_access_log(spark: SparkSession, raw: DataFrame, path: str,
                      pattern: str = LENIENT_LOG_PATTERN) -> LogIngest:
    """Parse ``raw`` once and write requests and quarantined lines to ``path``.

    The table is partitioned by ``status``: ``status=valid`` holds the typed request rows and
    ``status=rejected`` the raw line with its ``file_name`` and ``line_no``. One scan, one
    shuffle (the re-delivery collapse) and one write serve both outputs, and the write counts
    the lines for the log message.
    """
    parsed = parse_access_log(collapse_redeliveries(raw), pattern)
    keep_line = F.when(F.col("status") == "rejected", F.col("line"))
    lines = Observation("access log lines")
    written = (parsed.observe(lines, F.count_if(F.col("status") == "valid").alias("valid"),
                    F.count_if(F.col("status") == "rejected").alias("rejected"),
                    F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeated"))
           .withColumn("line", keep_line)
           .select(*REQUEST_COLUMNS, "received_at", "line", "copies", "status"))
    written.write.mode("errorifexists").partitionBy("status").parquet(path)
    stored = spark.read.schema(written.schema).parquet(path)
    requests = stored.where(F.col("status") == "valid").select(*REQUEST_COLUMNS)
    quarantine = (stored.where(F.col("status") == "rejected")
                        .select("file_name", "line_no", "received_at", "line"))
    _log.info("access log ingest into %s: %s", path, lines.get)
    return LogIngest(path, requests, quarantine)
