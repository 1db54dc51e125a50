"""Latency statistics over the service's statement log and request log.

Per-endpoint quantiles are exact without gathering an endpoint's rows in one
place: positions within an endpoint come from a distributed range sort and
the needed positions are picked with an equi-join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import or_

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from canopy.functions.dates import utc_day
from canopy.functions.numbers import exact_mean, exact_sum
from canopy.functions.ranking import group_positions, with_rank

EFFICIENT_QUERIES_PER_REQUEST = 3


def query_stats(log: DataFrame, since=None, slow: float = 0.5) -> DataFrame:
    """One row: statement count, mean/min/max time (4 decimals, 0 when empty),
    slow statements (strictly above ``slow``) and how many a 50-entry buffer keeps."""
    df = log if since is None else log.where(F.col("ts") >= F.lit(since).cast("timestamp"))
    t = F.col("execution_time")
    agg = df.agg(
        F.count("*").alias("total_queries"),
        exact_mean(t).alias("a"),
        F.min(t).alias("mn"),
        F.max(t).alias("mx"),
        F.count_if(t > F.lit(float(slow))).alias("slow_queries_count"),
    )
    return agg.select(
        "total_queries",
        F.coalesce(F.round("a", 4), F.lit(0.0)).alias("avg_query_time"),
        F.coalesce(F.round("mn", 4), F.lit(0.0)).alias("min_query_time"),
        F.coalesce(F.round("mx", 4), F.lit(0.0)).alias("max_query_time"),
        "slow_queries_count",
        F.least(F.col("slow_queries_count"), F.lit(50)).cast("bigint").alias("slow_queries_retained"),
    )


def sql_preview(query: Column, width: int = 100) -> Column:
    return F.when(
        F.length(query) > width, F.concat(F.substring(query, 1, width), F.lit("..."))
    ).otherwise(query)


def slow_queries(log: DataFrame, slow: float = 0.5, last: int = 10) -> DataFrame:
    """The ``last`` most recent statements strictly slower than ``slow``, oldest first.

    The newest-first cut is a distributed top-k (each task keeps its own
    ``last`` rows), so only ``last`` rows per task are shuffled.
    """
    cand = log.where(F.col("execution_time") > F.lit(float(slow)))
    kept = cand.orderBy(F.col("ts").desc(), F.col("id").desc()).limit(int(last))
    # At most ``last`` rows remain, so one window over them is bounded.
    ranked = with_rank(kept, [], [F.col("ts"), F.col("id")], limit=int(last))
    return ranked.select(
        "rank",
        "id",
        "endpoint",
        sql_preview(F.col("query")).alias("query_preview"),
        "parameters",
        F.round("execution_time", 4).alias("execution_time"),
        "ts",
    )


def _successful_times(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("success") & F.col("response_time").isNotNull())


def request_summary(requests: DataFrame) -> DataFrame:
    """One row of request outcomes and success latency."""
    ok = F.col("success") & F.col("response_time").isNotNull()
    rt = F.when(ok, F.col("response_time"))
    agg = requests.agg(
        F.count("*").alias("total_requests"),
        F.count_if(F.coalesce(F.col("success"), F.lit(False))).alias("successful_requests"),
        exact_mean(rt).alias("a"),
        F.min(rt).alias("mn"),
        F.max(rt).alias("mx"),
    )
    return agg.select(
        "total_requests",
        "successful_requests",
        (F.col("total_requests") - F.col("successful_requests")).alias("failed_requests"),
        F.coalesce(
            F.round(F.try_divide(F.col("successful_requests") * 100.0, F.col("total_requests")), 2), F.lit(0.0)
        ).alias("success_rate"),
        F.coalesce(F.round("a", 4), F.lit(0.0)).alias("avg_response_time"),
        F.coalesce(F.round("mn", 4), F.lit(0.0)).alias("min_response_time"),
        F.coalesce(F.round("mx", 4), F.lit(0.0)).alias("max_response_time"),
    )


def request_errors(requests: DataFrame) -> DataFrame:
    return requests.where(~F.col("success")).select(
        "id", "endpoint", "status_code", F.coalesce("error", F.lit("Unknown error")).alias("error"), "ts"
    )


def exact_quantiles(values: DataFrame, key: str, value: str, row_id: str) -> DataFrame:
    """Per ``key``: n, mean, min, max, median and the exclusive-method 95th percentile.

    p95 on sorted x[1..n]: j = clamp(floor(19(n+1)/20), 1, n-1),
    d = 19(n+1) - 20j, p95 = (x[j](20-d) + x[j+1]d) / 20; n = 1 gives x[1].
    Every value gets its position within its key from a distributed range
    sort, and the few positions each key needs are picked by an equi-join,
    so no key's values are gathered or sorted in one task; ``row_id`` orders
    equal values, so that a very common one is spread over tasks too.
    """
    stats = values.groupBy(key).agg(
        F.count("*").alias("n"),
        exact_mean(F.col(value)).alias("mean"),
        F.min(value).alias("mn"),
        F.max(value).alias("mx"),
    )
    n = F.col("n")
    j = F.least(F.greatest(F.floor(19 * (n + 1) / 20), F.lit(1)), n - 1)
    stats = stats.select(
        "*",
        F.floor((n + 1) / 2).cast("bigint").alias("k1"),
        F.floor(n / 2 + 1).cast("bigint").alias("k2"),
        j.cast("bigint").alias("j"),
        (19 * (n + 1) - 20 * j).cast("double").alias("d"),
    )
    wanted = stats.select(
        key, F.explode(F.array_distinct(F.array("k1", "k2", "j", F.col("j") + 1))).alias("pos")
    )
    ranked = group_positions(values.select(key, value, row_id), [key], [F.col(value), F.col(row_id)], "pos")
    picked = ranked.join(wanted, [key, "pos"]).join(stats.select(key, "k1", "k2", "j"), key)

    def at(pos: Column) -> Column:
        return F.max(F.when(F.col("pos") == pos, F.col(value)))

    picks = picked.groupBy(key).agg(
        at(F.col("k1")).alias("x_k1"),
        at(F.col("k2")).alias("x_k2"),
        at(F.col("j")).alias("x_j"),
        at(F.col("j") + 1).alias("x_j1"),
    )
    out = stats.join(picks, key)
    median = F.when(n % 2 == 1, F.col("x_k1")).otherwise((F.col("x_k1") + F.col("x_k2")) / 2)
    p95 = F.when(n == 1, F.col("mn")).otherwise(
        (F.col("x_j") * (20 - F.col("d")) + F.col("x_j1") * F.col("d")) / 20
    )
    return out.select(key, "n", "mean", "mn", "mx", median.alias("median"), p95.alias("p95"))


def endpoint_latency(requests: DataFrame) -> DataFrame:
    """Per endpoint, successful requests: count, mean, min, max, median, p95 (4 decimals)."""
    q = exact_quantiles(_successful_times(requests).select("endpoint", "response_time", "id"), "endpoint", "response_time", "id")
    return q.select(
        "endpoint",
        F.col("n").alias("requests"),
        F.round("mean", 4).alias("avg_response_time"),
        F.round("mn", 4).alias("min_response_time"),
        F.round("mx", 4).alias("max_response_time"),
        F.round("median", 4).alias("median_response_time"),
        F.round("p95", 4).alias("p95_response_time"),
    )


def route_of(endpoint: Column) -> Column:
    """Request path with the farm slug and lot number replaced by placeholders."""
    r = F.regexp_replace(endpoint, r"^/farms/[^/]+", "/farms/{slug}")
    return F.regexp_replace(r, r"^/farms/\{slug\}/lots/[^/]+(/|$)", "/farms/{slug}/lots/{n}$1")


def approx_endpoint_latency_quantiles(requests: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per route: exact count and approximate median and p95 of successful latency.

    ``percentile_approx`` keeps a mergeable sketch per task, so the cost does
    not depend on how many requests one route has; its rank error is 1/accuracy.
    """
    ok = _successful_times(requests).select(route_of(F.col("endpoint")).alias("route"), "response_time")
    return ok.groupBy("route").agg(
        F.count("*").alias("requests"),
        F.percentile_approx("response_time", 0.5, accuracy).alias("p50_response_time"),
        F.percentile_approx("response_time", 0.95, accuracy).alias("p95_response_time"),
    )


def _query_counts(log: DataFrame, slow: float = 0.5) -> DataFrame:
    t = F.col("execution_time")
    return log.groupBy("endpoint").agg(
        F.count("*").alias("total_queries"),
        exact_mean(t).alias("avg_query_time"),
        F.count_if(t > F.lit(float(slow))).alias("slow_queries_count"),
    )


def endpoint_efficiency(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Per endpoint of the request log: response times, statements issued, slow
    statements, statements per request and a rating."""
    rq = requests.groupBy("endpoint").agg(
        F.count("*").alias("requests"),
        exact_mean(F.col("response_time")).alias("avg_response_time"),
        F.min("response_time").alias("min_response_time"),
        F.max("response_time").alias("max_response_time"),
    )
    j = rq.join(_query_counts(log), "endpoint", "left")
    qpr = F.coalesce("total_queries", F.lit(0)) / F.col("requests")
    return j.select(
        "endpoint",
        "requests",
        "avg_response_time",
        "min_response_time",
        "max_response_time",
        F.coalesce("total_queries", F.lit(0)).cast("bigint").alias("total_queries"),
        F.coalesce("avg_query_time", F.lit(0.0)).alias("avg_query_time"),
        F.coalesce("slow_queries_count", F.lit(0)).cast("bigint").alias("slow_queries_count"),
        qpr.cast("double").alias("queries_per_request"),
        F.when(qpr <= 2, "EXCELLENT").when(qpr <= 5, "GOOD").when(qpr <= 10, "MODERATE").otherwise("HIGH").alias(
            "rating"
        ),
    )


def efficiency_rollup(efficiency: DataFrame) -> DataFrame:
    """One verdict over the per-endpoint efficiency rows."""
    agg = efficiency.agg(
        F.count("*").alias("endpoints"),
        exact_mean(F.col("avg_response_time")).alias("avg_response_time"),
        F.sum("total_queries").alias("total_queries"),
        F.count_if(F.col("queries_per_request") <= EFFICIENT_QUERIES_PER_REQUEST).alias("efficient_endpoints"),
    )
    e = F.col("endpoints")
    eff = F.col("efficient_endpoints")
    return agg.select(
        "endpoints",
        F.coalesce("avg_response_time", F.lit(0.0)).alias("avg_response_time"),
        F.coalesce("total_queries", F.lit(0)).cast("bigint").alias("total_queries"),
        F.coalesce(F.try_divide(F.col("total_queries").cast("double"), e.cast("double")), F.lit(0.0)).alias(
            "avg_queries_per_endpoint"
        ),
        eff.alias("efficient_endpoints"),
        F.when(eff == e, "EXCELLENT").when(eff >= 0.8 * e, "GOOD").otherwise("NEEDS WORK").alias("verdict"),
    )


def batching_factor(endpoint: Column) -> Column:
    """How many statements per request a path would issue without batched fetching."""
    slashes = F.length(endpoint) - F.length(F.regexp_replace(endpoint, "/", ""))
    return (
        F.when(endpoint.contains("/lots") & ~endpoint.contains("trees"), 10)
        .when(endpoint.contains("/analytics"), 8)
        .when(endpoint.contains("/farms") & (slashes == 1), 5)
        .when(endpoint.contains("trees"), 25)
    )


def unbatched_estimate(efficiency: DataFrame) -> DataFrame:
    f = batching_factor(F.col("endpoint"))
    return efficiency.where(f.isNotNull()).select(
        "endpoint",
        "queries_per_request",
        f.alias("factor"),
        (F.col("queries_per_request") * f).alias("estimated_unbatched"),
    )


def performance_findings(requests: DataFrame, log: DataFrame, slow: float = 0.5) -> DataFrame:
    """One row per threshold breached: slow endpoints, slow statements, slow mean
    statement time, low success rate, chatty endpoints."""
    ok = _successful_times(requests)
    slow_ep = (
        ok.groupBy("endpoint")
        .agg(F.round(exact_mean(F.col("response_time")), 4).alias("value"))
        .where(F.col("value") > 1.0)
        .select(F.lit("slow_endpoint").alias("finding"), "endpoint", "value")
    )
    qs = log.agg(
        F.count_if(F.col("execution_time") > F.lit(float(slow))).alias("slow"),
        F.round(exact_mean(F.col("execution_time")), 4).alias("avg"),
    )
    slow_q = qs.where(F.col("slow") > 0).select(
        F.lit("slow_queries").alias("finding"), F.lit(None).cast("string").alias("endpoint"), F.col("slow").cast("double").alias("value")
    )
    high_avg = qs.where(F.col("avg") > 0.1).select(
        F.lit("high_avg_query_time").alias("finding"), F.lit(None).cast("string").alias("endpoint"), F.col("avg").alias("value")
    )
    rs = requests.agg(F.count("*").alias("n"), F.count_if(F.coalesce(F.col("success"), F.lit(False))).alias("s"))
    rate = F.round(F.col("s") * 100.0 / F.col("n"), 2)
    low = rs.where((F.col("n") > 0) & (rate < 95)).select(
        F.lit("low_success_rate").alias("finding"), F.lit(None).cast("string").alias("endpoint"), rate.alias("value")
    )
    per_ep = requests.groupBy("endpoint").agg(F.count("*").alias("requests")).join(
        log.groupBy("endpoint").agg(F.count("*").alias("queries")), "endpoint", "left"
    )
    ratio = F.coalesce("queries", F.lit(0)) / F.col("requests")
    chatty = per_ep.where(ratio > 5).select(
        F.lit("high_query_count").alias("finding"), "endpoint", ratio.cast("double").alias("value")
    )
    return slow_ep.unionByName(slow_q).unionByName(high_avg).unionByName(low).unionByName(chatty)


def latency_grades(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Good / acceptable / slow grades of mean response and statement time per endpoint."""
    rq = requests.groupBy("endpoint").agg(exact_mean(F.col("response_time")).alias("avg_response_time"))
    lq = log.groupBy("endpoint").agg(exact_mean(F.col("execution_time")).alias("avg_query_time"))
    j = rq.join(lq, "endpoint", "left").withColumn(
        "avg_query_time", F.coalesce("avg_query_time", F.lit(0.0))
    )
    r, q = F.col("avg_response_time"), F.col("avg_query_time")
    return j.select(
        "endpoint",
        "avg_response_time",
        "avg_query_time",
        F.when(r.isNull(), None).when(r < 0.5, "good").when(r > 1.0, "slow").otherwise("acceptable").alias(
            "response_grade"
        ),
        F.when(q < 0.1, "good").when(q > 0.5, "slow").otherwise("acceptable").alias("query_grade"),
    )


GRADES = ("good", "acceptable", "slow")
RATINGS = ("EXCELLENT", "GOOD", "MODERATE", "HIGH")


def performance_regressions(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Per route and UTC week (its Monday) with requests: response time, statement time and statements per
    request with their grades, and whether any grade is worse than in the route's week before.

    Weeks without requests are skipped, and an unknown grade is neither worse nor better. Both logs are
    aggregated first, so the comparison only orders a route's weeks.
    """
    keys = [route_of(F.col("endpoint")).alias("route"), F.trunc(utc_day(F.col("ts")), "week").alias("week")]
    asked = requests.groupBy(*keys).agg(F.count("*").alias("requests"), exact_mean(F.col("response_time")).alias("avg_response_time"))
    issued = log.groupBy(*keys).agg(F.count("*").alias("queries"), exact_mean(F.col("execution_time")).alias("avg_query_time"))
    weekly = asked.join(issued, ["route", "week"], "left").select(
        "route",
        "week",
        "requests",
        "avg_response_time",
        F.coalesce("avg_query_time", F.lit(0.0)).alias("avg_query_time"),
        (F.coalesce("queries", F.lit(0)) / F.col("requests")).cast("double").alias("queries_per_request"),
    )
    r, q, n = (F.col(c) for c in ("avg_response_time", "avg_query_time", "queries_per_request"))
    levels = {
        "response_grade": (F.when(r < 0.5, 0).when(r > 1.0, 2).when(r.isNotNull(), 1), GRADES),
        "query_grade": (F.when(q < 0.1, 0).when(q > 0.5, 2).otherwise(1), GRADES),
        "rating": (F.when(n <= 2, 0).when(n <= 5, 1).when(n <= 10, 2).otherwise(3), RATINGS),
    }
    by_week = Window.partitionBy("route").orderBy("week")
    worse = [F.coalesce(level > F.lag(level).over(by_week), F.lit(False)) for level, _ in levels.values()]
    named = [F.get(F.array(*map(F.lit, names)), level).alias(name) for name, (level, names) in levels.items()]
    return weekly.select(*weekly.columns, *named, reduce(or_, worse).alias("regressed"))


def running_requests(requests: DataFrame, statements: DataFrame, minutes: int = 10) -> DataFrame:
    """``statements`` (id, endpoint, ts, any other columns) with ``request_id``: the request that each belongs to, or NULL.

    That is the last started request of the same endpoint that was still running when the statement ended. A request
    runs from its ts for response_time seconds, both ends included; without a time, or with a negative one, it has no statements.

    Both logs are sorted by time within each endpoint and span of ``minutes``, a request being in every span it
    touches. One pass then keeps the requests that may still run on a stack: no request is paired with the statements of others,
    however many run at once, and a busy endpoint is spread over as many tasks as it has spans.
    """
    spans = minutes * 60_000_000
    began = F.unix_micros("ts")
    ended = began + F.round(F.col("response_time") * 1_000_000).cast("bigint")
    last = statements.agg(F.max(F.unix_micros("ts"))).first()[0] or 0  # no request runs past the last statement
    running = requests.where((F.col("response_time") >= 0) & ~F.isnan("response_time") & (began <= last)).select("endpoint", began.alias("at"), F.least(ended, F.lit(last)).alias("until"), F.col("id").alias("request_id"))
    running = running.select("*", F.explode(F.sequence(F.floor(F.col("at") / spans), F.floor(F.col("until") / spans))).alias("span"))
    issued = statements.withColumns({"at": began, "span": F.floor(began / spans)})
    # Requests have no statement id; NULL sorts first, so a statement finds those that start in the same microsecond.
    both = issued.unionByName(running, allowMissingColumns=True).repartition("endpoint", "span").sortWithinPartitions("endpoint", "span", "at", "id", "request_id")

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, stack = None, []
        for batch in batches:
            found = []
            for endpoint, span, at, until, request in zip(*(batch.column(c).to_pylist() for c in ("endpoint", "span", "at", "until", "request_id"))):
                if (endpoint, span) != place:
                    place, stack = (endpoint, span), []
                while stack and stack[-1][0] < at:
                    stack.pop()
                if request is None:
                    found.append(stack[-1][1] if stack else None)
                else:
                    stack.append((until, request))
            rows = batch.filter(pc.is_null(batch.column("request_id"))).select(columns)
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(found, pa.int64())], [*columns, "request_id"])

    columns = statements.columns
    return both.mapInArrow(match, StructType([*statements.schema.fields, StructField("request_id", LongType())]))


def request_statements(requests: DataFrame, log: DataFrame, slow: float = 0.5) -> DataFrame:
    """Per request: how many database statements it issued, their time and its share of the response time."""
    issued = running_requests(requests, log.select("id", "endpoint", "ts", "execution_time")).where(F.col("request_id").isNotNull())
    spent = issued.groupBy("request_id").agg(
        F.count("*").alias("n"), exact_sum(F.col("execution_time")).alias("s"), F.count_if(F.col("execution_time") > F.lit(float(slow))).alias("slow")
    )
    time = F.coalesce("s", F.lit(0.0))
    return requests.join(spent, F.col("id") == F.col("request_id"), "left").select(
        F.col("id").alias("request_id"),
        "endpoint",
        "ts",
        "response_time",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("statements"),
        time.alias("statement_time"),
        F.coalesce("slow", F.lit(0)).cast("bigint").alias("slow_statements"),
        F.when(F.col("response_time") != 0, time / F.col("response_time")).alias("statement_share"),
    )


def statement_pattern(query: Column) -> Column:
    """The statement without its values: those, and lists of them, become ``?``, letters lower case, and white space goes where it means nothing.

    A quote within a text is written twice, so such a text reads as several texts in a row.
    """
    word = r"\p{L}0-9_"
    values = rf"(?:'[^']*+')++|%\(\w++\)s|(?<![{word}])[0-9]++(?:\.[0-9]++)?+(?![{word}])"
    pattern = F.lower(F.regexp_replace(query, values, "?"))
    pattern = F.regexp_replace(F.regexp_replace(pattern, r"\s++", " "), rf"(?<![{word}?]) | (?![{word}?])", "")
    return F.regexp_replace(pattern, r"\?(?:,\?)++", "?")


def statement_patterns(requests: DataFrame, log: DataFrame, slow: float = 0.5, loop: int = 5) -> DataFrame:
    """Per statement pattern: count, times, slow statements, and the requests that ran it more than ``loop`` times.

    Queries are long and their patterns few, so only a digest of the pattern goes along with each statement.
    """
    t = F.col("execution_time")
    named = log.select("id", "endpoint", "ts", "execution_time", statement_pattern(F.col("query")).alias("pattern"))
    totals = named.groupBy("pattern").agg(
        F.count("*").alias("statements"),
        exact_sum(t).alias("total_time"),
        exact_mean(t).alias("avg_time"),
        F.max(t).alias("max_time"),
        F.count_if(t > F.lit(float(slow))).alias("slow_statements"),
    )
    issued = running_requests(requests, named.select("id", "endpoint", "ts", F.sha2("pattern", 256).alias("digest"))).where(F.col("request_id").isNotNull())
    loops = issued.groupBy("digest", "request_id").count().where(F.col("count") > loop).groupBy("digest").agg(F.count("*").alias("looping_requests"))
    return totals.join(loops, F.sha2("pattern", 256) == F.col("digest"), "left").select(*totals.columns, F.coalesce("looping_requests", F.lit(0)).cast("bigint").alias("looping_requests"))
