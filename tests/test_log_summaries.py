"""Daily summaries kept from deliveries, against one pass over the whole log."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from tessera.operators.log_summaries import HostReach, TrafficRollup
from tessera.plans import weblogs as plan
from tests.oracle import assert_matches, duck


@pytest.fixture(scope="module")
def raw(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/access_log.parquet")


@pytest.fixture(scope="module")
def whole(raw):
    rows = (plan.parsed_requests(raw).groupBy(F.to_date("date_time"), "endpoint")
            .agg(F.count("*"), F.count_if(F.col("response_code") == 404), F.sum("content_size")))
    return sorted(tuple(r) for r in rows.collect())


def test_any_order_and_repeated_deliveries_give_one_pass(spark, raw, whole, tmp_path):
    parts = [raw.where(F.pmod(F.dayofyear("received_at"), F.lit(5)) == k) for k in range(5)]
    parts.append(raw.where(F.hour("received_at") < 3))  # lines that came before, now in another delivery
    rng = random.Random(2)
    for run in range(2):
        order = parts + [rng.choice(parts)]
        rng.shuffle(order)
        rollup = TrafficRollup(spark, f"file://{tmp_path}/{run}")
        for delivery in order:
            rollup.load(delivery)
        assert sorted(tuple(r) for r in rollup.table().collect()) == whole
        # a reader that comes later sees the same table
        assert sorted(tuple(r) for r in TrafficRollup(spark, f"file://{tmp_path}/{run}").table().collect()) == whole


def test_a_load_that_stops_halfway_changes_nothing(spark, raw, whole, tmp_path, monkeypatch):
    rollup = TrafficRollup(spark, f"file://{tmp_path}/t")
    rollup.load(raw.where("line_no % 2 = 0"))
    before = sorted(tuple(r) for r in rollup.table().collect())

    def stop(*_):
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as patch:
        patch.setattr(rollup.tables, "commit", stop)
        with pytest.raises(RuntimeError):
            rollup.load(raw)
    rollup = TrafficRollup(spark, f"file://{tmp_path}/t")
    assert sorted(tuple(r) for r in rollup.table().collect()) == before
    touched = rollup.load(raw)
    assert sorted(tuple(r) for r in rollup.table().collect()) == whole and touched


def test_a_delivery_rewrites_only_the_dates_it_touches(spark, raw, tmp_path):
    rollup = TrafficRollup(spark, f"file://{tmp_path}/t")
    rollup.load(raw)
    line = 'h - - [02/Apr/2031:00:00:01 -0400] "GET /new HTTP/1.0" 404 7'
    late = spark.createDataFrame([("late", 1, line), ("late", 2, "junk")], "file_name string, line_no bigint, line string")
    assert [str(d) for d in rollup.load(late)] == ["2031-04-02"]
    assert [(str(r["date"]), r["requests"], r["not_found"], r["bytes"]) for r in rollup.table().where("endpoint = '/new'").collect()] == [("2031-04-02", 1, 1, 7)]
    assert len(spark.read.parquet(rollup.tables.path + "/traffic/load=" + rollup.tables.loads[-1][1]).select("date").distinct().collect()) == 1


def test_host_reach_is_close_for_any_range(spark, raw, tmp_path):
    reach = HostReach(spark, f"file://{tmp_path}/r")
    for k in (1, 0, 1):
        reach.load(raw.where(F.dayofyear("received_at") % 2 == k))
    requests = plan.parsed_requests(raw, "host", "date_time").select("host", F.to_date("date_time").alias("d")).distinct().collect()
    ranges = spark.sql("SELECT date'2031-04-01' AS last_date, explode(array(1, 3, 31, 400)) AS days UNION SELECT date'2020-01-01', 5")
    got = {r["days"]: r["unique_hosts"] for r in reach.estimate(ranges).collect()}
    assert sorted(got) == [1, 3, 31, 400]
    for days, estimate in got.items():
        exact = len({r["host"] for r in requests if 0 <= (datetime.date(2031, 4, 1) - r["d"]).days < days})
        assert abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("name,sql", [("weblog_daily_rollup", plan.WEBLOG_DAILY_ROLLUP_SQL), ("weblog_peak_load", plan.WEBLOG_PEAK_LOAD_SQL)])
def test_matches_sql(spark, medium_dir, name, sql):
    assert_matches(getattr(plan, name)(spark, medium_dir), duck(medium_dir), sql)


def test_peak_of_touching_visits(spark):
    rows = [("10:00:00", "10:05:00"), ("10:05:00", "10:20:00"), ("10:30:00", "10:30:00")]
    visits = spark.createDataFrame([(f"2031-03-01 {a}", f"2031-03-01 {b}") for a, b in rows] + [("2031-03-02 23:59:59", "2031-03-03 00:00:00")], "a string, b string")
    got = plan.ops.peak_visits(visits.selectExpr("cast(a as timestamp_ntz) AS started_at", "cast(b as timestamp_ntz) AS ended_at"))
    assert sorted((str(r["date"]), r["peak_visits"], str(r["peak_at"])) for r in got.collect()) == [
        ("2031-03-01", 2, "2031-03-01 10:05:00"), ("2031-03-02", 1, "2031-03-02 23:59:59"), ("2031-03-03", 1, "2031-03-03 00:00:00")]
