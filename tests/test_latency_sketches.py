"""Quantiles from sketches lie within their stated rank error of all values, whatever the period."""

from collections import defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from canopy.operators import latency_sketches
from canopy.operators.logs import route_of
from canopy.plans import logs
from canopy.sources.storage import new_run_dir
from canopy.sources.tables import Tables


def near(value: float, values: list[float], share: float, error: float = 0.01) -> bool:
    """Whether the rank of ``value`` among ``values`` is at most ``error`` from ``share``."""
    below, upto = (sum(map(f, values)) / len(values) for f in (value.__gt__, value.__ge__))
    return value in values and below - error <= share <= upto + error


def test_days_and_weeks_of_the_log(spark, odd_dir):
    log = Tables(spark, odd_dir).get("request_log").where("success AND response_time IS NOT NULL AND ts IS NOT NULL")
    times = defaultdict(list)
    for r in log.select(route_of(F.col("endpoint")).alias("route"), F.to_date("ts").alias("day"), "response_time").collect():
        times[r.route, r.day].append(r.response_time)
    out = new_run_dir(spark, "test")
    got = logs.daily_latency(spark, odd_dir, out).collect()
    assert len(got) == len(times)
    for r in got:
        here = times[r.route, r.day]
        week = [x for back in range(1, 8) for x in times.get((r.route, r.day - timedelta(days=back)), [])]
        assert (r.requests, r.requests_before) == (len(here), len(week))
        assert near(r.p50_response_time, here, 0.5) and near(r.p95_response_time, here, 0.95)
        assert near(r.p95_before, week, 0.95) if week else r.p95_before is None
        assert r.slow == (r.p95_response_time > 1.5 * r.p95_before if min(len(here), len(week)) >= 20 else None)
    assert sorted(map(repr, logs.daily_latency(spark, odd_dir, out).collect())) == sorted(map(repr, got))


def test_a_busy_route_and_a_slow_day(spark):
    """200,000 made-up requests of one route, three times as slow on the last of eight days."""
    start = datetime(2024, 3, 1)
    n = F.col("id")
    seconds = F.pmod(F.xxhash64("id"), F.lit(100_000)) / 100_000 * F.when(n % 8 == 7, 3).otherwise(1)
    ts = F.lit(start) + F.make_dt_interval(days=(n % 8).cast("int"), hours=(n % 24).cast("int"))
    requests = spark.range(0, 200_000, 1, 16).select(F.lit("/farms").alias("endpoint"), F.lit(True).alias("success"), seconds.alias("response_time"), ts.alias("ts"))
    hourly = latency_sketches.hourly_latency(requests)
    days = {r.day.day: r for r in latency_sketches.daily_latency(hourly).collect()}
    assert [days[d].slow for d in range(1, 9)] == [None, *[False] * 6, True]
    assert abs(days[8].p95_response_time - 2.85) < 0.05 and abs(days[8].p95_before - 0.95) < 0.015
    (week,) = latency_sketches.latency_between(hourly, start, start + timedelta(days=7)).collect()
    assert week.requests == 175_000 and abs(week.p50_response_time - 0.5) < 0.015 and abs(week.p99_response_time - 0.99) < 0.015


def test_no_requests(spark, odd_dir):
    none = Tables(spark, odd_dir).get("request_log").limit(0)
    assert latency_sketches.daily_latency(latency_sketches.hourly_latency(none)).collect() == []
