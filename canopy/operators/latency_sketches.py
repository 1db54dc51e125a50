"""Response time quantiles of any period from small sketches of each hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.operators.logs import route_of

#: Size of a sketch. A quantile's rank is off by about half a percent at most; up to so many values are kept as they are.
K = 800


def hourly_latency(requests: DataFrame, k: int = K) -> DataFrame:
    """(route, hour, requests, sketch) of successful requests with a known response time.

    ``requests`` needs endpoint, success, response_time and ts. Every task sketches its own rows first, so a busy route
    moves one sketch for each task and hour, however many requests it had.
    """
    timed = requests.where(F.col("success") & F.col("response_time").isNotNull() & F.col("ts").isNotNull())
    hour = F.date_trunc("hour", "ts").alias("hour")
    return timed.groupBy(route_of(F.col("endpoint")).alias("route"), hour).agg(F.count("*").alias("requests"), F.kll_sketch_agg_double("response_time", k).alias("sketch"))


def merged(sketches: DataFrame, *by: Column | str, k: int = K) -> DataFrame:
    """Sketches joined into one for each value of ``by``, with the number of requests in it."""
    return sketches.groupBy(*by).agg(F.sum("requests").alias("requests"), F.kll_merge_agg_double("sketch", k).alias("sketch"))


def quantile(sketch: Column | str, share: float) -> Column:
    return F.kll_sketch_get_quantile_double(sketch, F.lit(share))


def latency_between(hourly: DataFrame, start, end) -> DataFrame:
    """Per route, requests and quantiles of the hours from ``start`` up to, not including, ``end``."""
    found = merged(hourly.where((F.col("hour") >= start) & (F.col("hour") < end)), "route")
    return found.select("route", "requests", *[quantile("sketch", q / 100).alias(f"p{q}_response_time") for q in (50, 95, 99)])


def daily_latency(hourly: DataFrame, days_before: int = 7, slower: float = 1.5, fewest: int = 20) -> DataFrame:
    """Per route and day: requests, p50, p95, and the p95 of the ``days_before`` days before it.

    A day is slow if its p95 is over ``slower`` times theirs. With fewer than ``fewest`` requests on either side
    it is NULL, and so is the p95 before if these days had no request.
    """
    daily = merged(hourly, "route", F.to_date("hour").alias("day"))
    # A day's sketch counts for each of the days after it.
    later = daily.select("route", F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", days_before))).alias("day"), "requests", "sketch")
    before = merged(later, "route", "day").select("route", "day", F.col("requests").alias("requests_before"), quantile("sketch", 0.95).alias("p95_before"))
    p50, p95 = (quantile("sketch", q).alias(f"p{int(100 * q)}_response_time") for q in (0.5, 0.95))
    joined = daily.select("route", "day", "requests", p50, p95).join(before, ["route", "day"], "left")
    enough = F.least("requests", "requests_before") >= fewest
    slow = F.when(enough & F.col("requests_before").isNotNull(), F.col("p95_response_time") > slower * F.col("p95_before"))
    return joined.select("route", "day", "requests", "p50_response_time", "p95_response_time", F.coalesce("requests_before", F.lit(0)).alias("requests_before"), "p95_before", slow.alias("slow"))
