import pytest
from pyspark.sql import Row

from tessera.plans import weblogs as plan
from tessera.sources.weblog import parse_access_log, parsed_requests
from tests.oracle import assert_matches, duck

CASES = [
    ("weblog_ingest", plan.WEBLOG_INGEST_SQL),
    ("not_found_records", plan.NOT_FOUND_RECORDS_SQL),
    ("content_size_stats", plan.CONTENT_SIZE_STATS_SQL),
    ("status_counts", plan.STATUS_COUNTS_SQL),
    ("frequent_hosts", plan.FREQUENT_HOSTS_SQL),
    ("endpoint_hits", plan.ENDPOINT_HITS_SQL),
    ("top_endpoints", plan.TOP_ENDPOINTS_SQL),
    ("top_error_endpoints", plan.TOP_ERROR_ENDPOINTS_SQL),
    ("weblog_not_found_report", plan.TOP_NOT_FOUND_ENDPOINTS_SQL),
    ("top_not_found_hosts", plan.TOP_NOT_FOUND_HOSTS_SQL),
    ("top_not_found_days", plan.TOP_NOT_FOUND_DAYS_SQL),
    ("unique_hosts", plan.UNIQUE_HOSTS_SQL),
    ("not_found_endpoints", plan.NOT_FOUND_ENDPOINTS_SQL),
    ("not_found_by_hour", plan.NOT_FOUND_BY_HOUR_SQL),
    ("not_found_by_day", plan.NOT_FOUND_BY_DAY_SQL),
    ("weblog_daily_report", plan.WEBLOG_DAILY_REPORT_SQL),
    ("weblog_sessions", plan.WEBLOG_SESSIONS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_matches_sql(spark, medium_dir, name, sql):
    assert_matches(getattr(plan, name)(spark, medium_dir), duck(medium_dir), sql)


def test_approximate_hosts_within_bound(spark, medium_dir):
    exact = plan.unique_hosts(spark, medium_dir).first()[0]
    approx = plan.approx_unique_hosts(spark, medium_dir).first()[0]
    assert abs(approx - exact) <= 0.05 * exact
    daily = {r["day"]: r["unique_hosts"] for r in plan.weblog_daily_report(spark, medium_dir).collect()}
    for r in plan.approx_daily_unique_hosts(spark, medium_dir).collect():
        assert r["unique_hosts"] >= 1
        assert abs(r["unique_hosts"] - daily[r["day"]]) <= 0.05 * daily[r["day"]]


def _lines(spark, lines):
    return spark.createDataFrame(
        [Row(file_name="f", line_no=i, line=l) for i, l in enumerate(lines)],
        "file_name string, line_no bigint, line string")


def test_edge_lines(spark):
    lines = [
        'h1 - - [01/Aug/1995:00:00:01 -0400] "GET /a HTTP/1.0" 200 12',     # valid
        'h1 - - [01/Aug/1995:00:00:01 -0400] "GET /a" 304 -',               # no protocol, size '-'
        'h1 - - [01/Aug/1995:00:00:01 -0400] "GET /a HTTP/1.0 " 200 5',     # lenient only
        'h1 - - [01/Aug/1995:00:00:01 -0400] "GET /a b HTTP/1.0" 200 5',    # space in path
        'h1 - - [31/Feb/1995:00:00:01 -0400] "GET /a HTTP/1.0" 200 5',      # impossible date
        'h1 - - [01/aug/1995:00:00:01 -0400] "GET /a HTTP/1.0" 200 5',      # month case
        'h1 - - [01/Aug/1995:00:00:01 -0400] "GET /a HTTP/1.0" 200 12.3K',  # size not digits
        '',
    ]
    parsed = {r["line_no"]: r for r in parse_access_log(_lines(spark, lines)).collect()}
    assert [parsed[i]["status"] for i in range(len(lines))] == (
        ["valid", "valid", "valid"] + ["rejected"] * 5)
    assert parsed[1]["protocol"] == "" and parsed[1]["content_size"] == 0
    assert str(parsed[0]["date_time"]) == "1995-08-01 00:00:01"


def test_redelivered_rows_count_once(spark):
    row = 'h1 - - [01/Aug/1995:00:00:01 -0400] "GET /a HTTP/1.0" 200 12'
    df = spark.createDataFrame([("f", 1, row), ("f", 1, row), ("f", 2, row)],
                               "file_name string, line_no bigint, line string")
    assert parsed_requests(df).count() == 2


def test_strict_pattern_rejects(spark, medium_dir):
    import re
    from tessera.sources.weblog import LENIENT_LOG_PATTERN, STRICT_LOG_PATTERN
    rows = plan.strict_pattern_rejects(spark, medium_dir).collect()
    assert rows
    for r in rows:
        assert re.match(LENIENT_LOG_PATTERN, r["line"]) and not re.match(STRICT_LOG_PATTERN, r["line"])


def test_visits_cross_midnight_and_end_after_a_longer_pause(spark):
    from tessera.operators.weblogs import host_visits
    times = ["1995-08-01 23:20:00", "1995-08-01 23:50:00", "1995-08-01 23:50:00", "1995-08-02 00:20:00",
             "1995-08-02 00:50:01", "1995-08-04 00:10:00"]
    rows = spark.createDataFrame([("h", t, 5) for t in times] + [("H", times[0], 1)], "host string, t string, content_size bigint")
    got = host_visits(rows.selectExpr("host", "CAST(t AS timestamp_ntz) AS date_time", "content_size")).collect()
    assert sorted((r["host"], str(r["started_at"]), str(r["ended_at"]), r["requests"], r["bytes"]) for r in got) == [
        ("H", times[0], times[0], 1, 1), ("h", times[0], times[3], 4, 20), ("h", times[4], times[4], 1, 5), ("h", times[5], times[5], 1, 5)]
