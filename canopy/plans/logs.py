"""Jobs over the statement log and the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators import latency_sketches, logs
from canopy.plans.defaults import SLOW_QUERY_SECONDS
from canopy.sources.storage import output_dir, read_back, write_once
from canopy.sources.tables import Tables, read_raw


def _requests(spark, tables_dir, *columns, where=None):
    return Tables(spark, tables_dir).get("request_log", list(columns), where)


def _statements(spark, tables_dir):
    # Statement ids are unique, so the log is used as read.
    return read_raw(spark, tables_dir, "query_log")


def query_stats_report(spark: SparkSession, tables_dir: str, since=None, slow: float = SLOW_QUERY_SECONDS) -> DataFrame:
    return logs.query_stats(_statements(spark, tables_dir), since, slow)


def slow_queries(spark: SparkSession, tables_dir: str, slow: float = SLOW_QUERY_SECONDS, last: int = 10) -> DataFrame:
    return logs.slow_queries(_statements(spark, tables_dir), slow, last)


def request_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.request_summary(_requests(spark, tables_dir, "success", "response_time"))


def request_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    failed = _requests(spark, tables_dir, "endpoint", "status_code", "success", "error", "ts", where=~F.col("success"))
    return logs.request_errors(failed)


def endpoint_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.endpoint_latency(_requests(spark, tables_dir, "endpoint", "success", "response_time"))


def approx_endpoint_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.approx_endpoint_latency_quantiles(_requests(spark, tables_dir, "endpoint", "success", "response_time"))


def daily_latency(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Response times of each route and day next to those of the week before, to see on which day a route became slow.

    The log is read once, into one sketch for each route and hour under ``out_dir/hourly_latency``. A rerun on the same log reads
    only these, and ``latency_between`` answers for any other period from them.
    """
    out_dir = output_dir(spark, "daily_latency", out_dir, tables_dir)
    write_once(latency_sketches.hourly_latency(_requests(spark, tables_dir, "endpoint", "success", "response_time", "ts")), f"{out_dir}/hourly_latency")
    return latency_sketches.daily_latency(read_back(spark, f"{out_dir}/hourly_latency"))


def endpoint_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.endpoint_efficiency(_requests(spark, tables_dir, "endpoint", "response_time"), _statements(spark, tables_dir))


def efficiency_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.efficiency_rollup(endpoint_efficiency(spark, tables_dir))


def unbatched_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.unbatched_estimate(endpoint_efficiency(spark, tables_dir))


def performance_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.performance_findings(_requests(spark, tables_dir, "endpoint", "success", "response_time"), _statements(spark, tables_dir))


def latency_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.latency_grades(_requests(spark, tables_dir, "endpoint", "response_time"), _statements(spark, tables_dir))


def performance_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Response and statement times per route and week, and the weeks that slipped to a worse grade."""
    return logs.performance_regressions(_requests(spark, tables_dir, "endpoint", "response_time", "ts"), _statements(spark, tables_dir))


# DuckDB statements of what the jobs return with default parameters.

QUERY_STATS_REPORT_SQL = """
SELECT COUNT(*) AS total_queries, COALESCE(ROUND(AVG(execution_time), 4), 0) AS avg_query_time,
       COALESCE(ROUND(MIN(execution_time), 4), 0) AS min_query_time, COALESCE(ROUND(MAX(execution_time), 4), 0) AS max_query_time,
       COUNT(*) FILTER (WHERE execution_time > 0.5) AS slow_queries_count,
       LEAST(COUNT(*) FILTER (WHERE execution_time > 0.5), 50) AS slow_queries_retained
FROM query_log
"""

SLOW_QUERIES_SQL = """
WITH k AS (SELECT * FROM query_log WHERE execution_time > 0.5 ORDER BY ts DESC, id DESC LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY ts, id) AS INTEGER) AS rank, id, endpoint,
       CASE WHEN length(query) > 100 THEN substr(query, 1, 100) || '...' ELSE query END AS query_preview,
       parameters, ROUND(execution_time, 4) AS execution_time, ts
FROM k
"""

REQUEST_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT * FROM request_log),
s AS (SELECT * FROM r WHERE success AND response_time IS NOT NULL)
SELECT (SELECT COUNT(*) FROM r) AS total_requests,
       (SELECT COUNT(*) FROM r WHERE success) AS successful_requests,
       (SELECT COUNT(*) FROM r WHERE NOT success OR success IS NULL) AS failed_requests,
       COALESCE((SELECT ROUND(COUNT(*) FILTER (WHERE success) * 100.0 / NULLIF(COUNT(*), 0), 2) FROM r), 0) AS success_rate,
       COALESCE((SELECT ROUND(AVG(response_time), 4) FROM s), 0) AS avg_response_time,
       COALESCE((SELECT ROUND(MIN(response_time), 4) FROM s), 0) AS min_response_time,
       COALESCE((SELECT ROUND(MAX(response_time), 4) FROM s), 0) AS max_response_time
"""

REQUEST_ERRORS_SQL = """
SELECT id, endpoint, status_code, COALESCE(error, 'Unknown error') AS error, ts
FROM (SELECT DISTINCT * FROM request_log) WHERE NOT success
"""

ENDPOINT_LATENCY_SQL = """
WITH s AS (SELECT endpoint, response_time AS x FROM (SELECT DISTINCT * FROM request_log) WHERE success AND response_time IS NOT NULL),
o AS (SELECT endpoint, x, row_number() OVER (PARTITION BY endpoint ORDER BY x) AS i, COUNT(*) OVER (PARTITION BY endpoint) AS n FROM s),
p AS (SELECT endpoint, n, LEAST(GREATEST(FLOOR(19 * (n + 1) / 20), 1), n - 1) AS j FROM o GROUP BY endpoint, n)
SELECT o.endpoint, o.n AS requests, ROUND(AVG(o.x), 4) AS avg_response_time, ROUND(MIN(o.x), 4) AS min_response_time,
       ROUND(MAX(o.x), 4) AS max_response_time, ROUND(MEDIAN(o.x), 4) AS median_response_time,
       ROUND(CASE WHEN o.n = 1 THEN MIN(o.x)
                  ELSE (MAX(o.x) FILTER (WHERE o.i = p.j) * (20 - (19 * (o.n + 1) - 20 * p.j))
                        + MAX(o.x) FILTER (WHERE o.i = p.j + 1) * (19 * (o.n + 1) - 20 * p.j)) / 20 END, 4) AS p95_response_time
FROM o JOIN p ON o.endpoint = p.endpoint
GROUP BY o.endpoint, o.n, p.j
"""

ENDPOINT_EFFICIENCY_SQL = """
WITH r AS (SELECT endpoint, COUNT(*) AS requests, AVG(response_time) AS avg_response_time, MIN(response_time) AS min_response_time,
                  MAX(response_time) AS max_response_time
           FROM (SELECT DISTINCT * FROM request_log) GROUP BY endpoint),
q AS (SELECT endpoint, COUNT(*) AS total_queries, AVG(execution_time) AS avg_query_time,
             COUNT(*) FILTER (WHERE execution_time > 0.5) AS slow_queries_count FROM query_log GROUP BY endpoint),
j AS (SELECT r.*, COALESCE(q.total_queries, 0) AS total_queries, COALESCE(q.avg_query_time, 0) AS avg_query_time,
             COALESCE(q.slow_queries_count, 0) AS slow_queries_count,
             COALESCE(q.total_queries, 0) / r.requests AS queries_per_request
      FROM r LEFT JOIN q ON q.endpoint = r.endpoint)
SELECT *, CASE WHEN queries_per_request <= 2 THEN 'EXCELLENT' WHEN queries_per_request <= 5 THEN 'GOOD'
               WHEN queries_per_request <= 10 THEN 'MODERATE' ELSE 'HIGH' END AS rating
FROM j
"""

EFFICIENCY_ROLLUP_SQL = (
    "WITH e AS ("
    + ENDPOINT_EFFICIENCY_SQL
    + """)
SELECT COUNT(*) AS endpoints, COALESCE(AVG(avg_response_time), 0) AS avg_response_time,
       CAST(COALESCE(SUM(total_queries), 0) AS BIGINT) AS total_queries,
       COALESCE(SUM(total_queries) / NULLIF(COUNT(*), 0), 0) AS avg_queries_per_endpoint,
       COUNT(*) FILTER (WHERE queries_per_request <= 3) AS efficient_endpoints,
       CASE WHEN COUNT(*) FILTER (WHERE queries_per_request <= 3) = COUNT(*) THEN 'EXCELLENT'
            WHEN COUNT(*) FILTER (WHERE queries_per_request <= 3) >= 0.8 * COUNT(*) THEN 'GOOD' ELSE 'NEEDS WORK' END AS verdict
FROM e
"""
)

UNBATCHED_ESTIMATE_SQL = (
    "WITH e AS ("
    + ENDPOINT_EFFICIENCY_SQL
    + """),
f AS (SELECT endpoint, queries_per_request,
             CASE WHEN contains(endpoint, '/lots') AND NOT contains(endpoint, 'trees') THEN 10
                  WHEN contains(endpoint, '/analytics') THEN 8
                  WHEN contains(endpoint, '/farms') AND length(endpoint) - length(replace(endpoint, '/', '')) = 1 THEN 5
                  WHEN contains(endpoint, 'trees') THEN 25 END AS factor
      FROM e)
SELECT endpoint, queries_per_request, CAST(factor AS INTEGER) AS factor, queries_per_request * factor AS estimated_unbatched
FROM f WHERE factor IS NOT NULL
"""
)

LATENCY_GRADES_SQL = """
WITH r AS (SELECT endpoint, AVG(response_time) AS avg_response_time FROM (SELECT DISTINCT * FROM request_log) GROUP BY endpoint),
q AS (SELECT endpoint, AVG(execution_time) AS a FROM query_log GROUP BY endpoint)
SELECT r.endpoint, r.avg_response_time, COALESCE(q.a, 0) AS avg_query_time,
       CASE WHEN r.avg_response_time IS NULL THEN NULL WHEN r.avg_response_time < 0.5 THEN 'good'
            WHEN r.avg_response_time > 1.0 THEN 'slow' ELSE 'acceptable' END AS response_grade,
       CASE WHEN COALESCE(q.a, 0) < 0.1 THEN 'good' WHEN COALESCE(q.a, 0) > 0.5 THEN 'slow' ELSE 'acceptable' END AS query_grade
FROM r LEFT JOIN q ON q.endpoint = r.endpoint
"""

PERFORMANCE_FINDINGS_SQL = """
WITH r AS (SELECT DISTINCT * FROM request_log)
SELECT 'slow_endpoint' AS finding, endpoint, ROUND(AVG(response_time), 4) AS value
FROM r WHERE success AND response_time IS NOT NULL GROUP BY endpoint HAVING ROUND(AVG(response_time), 4) > 1.0
UNION ALL
SELECT 'slow_queries', NULL, COUNT(*) FROM query_log WHERE execution_time > 0.5 HAVING COUNT(*) > 0
UNION ALL
SELECT 'high_avg_query_time', NULL, ROUND(AVG(execution_time), 4) FROM query_log HAVING ROUND(AVG(execution_time), 4) > 0.1
UNION ALL
SELECT 'low_success_rate', NULL, ROUND(COUNT(*) FILTER (WHERE success) * 100.0 / COUNT(*), 2) FROM r
HAVING COUNT(*) > 0 AND ROUND(COUNT(*) FILTER (WHERE success) * 100.0 / COUNT(*), 2) < 95
UNION ALL
SELECT 'high_query_count', rq.endpoint, COALESCE(q.n, 0) / rq.n
FROM (SELECT endpoint, COUNT(*) AS n FROM r GROUP BY endpoint) rq
LEFT JOIN (SELECT endpoint, COUNT(*) AS n FROM query_log GROUP BY endpoint) q ON q.endpoint = rq.endpoint
WHERE COALESCE(q.n, 0) / rq.n > 5
"""

PERFORMANCE_REGRESSIONS_SQL = """
WITH r AS (SELECT DISTINCT * FROM request_log),
rr AS (SELECT regexp_replace(regexp_replace(endpoint, '^/farms/[^/]+', '/farms/{slug}'), '^/farms/\\{slug\\}/lots/[^/]+', '/farms/{slug}/lots/{n}') AS route,
              CAST(date_trunc('week', ts AT TIME ZONE 'UTC') AS DATE) AS week, response_time FROM r),
qq AS (SELECT regexp_replace(regexp_replace(endpoint, '^/farms/[^/]+', '/farms/{slug}'), '^/farms/\\{slug\\}/lots/[^/]+', '/farms/{slug}/lots/{n}') AS route,
              CAST(date_trunc('week', ts AT TIME ZONE 'UTC') AS DATE) AS week, execution_time FROM query_log),
ra AS (SELECT route, week, COUNT(*) AS requests, AVG(response_time) AS a FROM rr GROUP BY route, week),
qa AS (SELECT route, week, COUNT(*) AS n, AVG(execution_time) AS a FROM qq GROUP BY route, week),
j AS (SELECT ra.route, ra.week, ra.requests, ra.a, COALESCE(qa.a, 0) AS q, COALESCE(qa.n, 0) / ra.requests AS p
      FROM ra LEFT JOIN qa ON qa.route = ra.route AND qa.week = ra.week),
g AS (SELECT *, CASE WHEN a < 0.5 THEN 0 WHEN a > 1 THEN 2 WHEN a IS NOT NULL THEN 1 END AS ga,
             CASE WHEN q < 0.1 THEN 0 WHEN q > 0.5 THEN 2 ELSE 1 END AS gq,
             CASE WHEN p <= 2 THEN 0 WHEN p <= 5 THEN 1 WHEN p <= 10 THEN 2 ELSE 3 END AS gp FROM j)
SELECT route, week, requests, a AS avg_response_time, q AS avg_query_time, p AS queries_per_request,
       ['good', 'acceptable', 'slow'][ga + 1] AS response_grade, ['good', 'acceptable', 'slow'][gq + 1] AS query_grade,
       ['EXCELLENT', 'GOOD', 'MODERATE', 'HIGH'][gp + 1] AS rating,
       COALESCE(ga > lag(ga) OVER w, false) OR COALESCE(gq > lag(gq) OVER w, false) OR COALESCE(gp > lag(gp) OVER w, false) AS regressed
FROM g WINDOW w AS (PARTITION BY route ORDER BY week)
"""


def request_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which requests spend their time in the database: each request with the statements it issued."""
    return logs.request_statements(_requests(spark, tables_dir, "endpoint", "ts", "response_time"), _statements(spark, tables_dir))


REQUEST_STATEMENTS_SQL = """
WITH r AS (SELECT DISTINCT id, endpoint, ts, response_time FROM request_log),
a AS (SELECT q.id, q.execution_time, arg_max(r.id, {'t': r.ts, 'i': r.id}) AS request_id
      FROM query_log q JOIN r ON r.endpoint = q.endpoint AND r.response_time >= 0
        AND q.ts BETWEEN r.ts AND r.ts + to_microseconds(CAST(round(r.response_time * 1000000) AS BIGINT))
      GROUP BY q.id, q.execution_time)
SELECT r.id AS request_id, r.endpoint, r.ts, r.response_time, COUNT(a.id) AS statements, COALESCE(SUM(a.execution_time), 0) AS statement_time,
       COUNT(a.id) FILTER (WHERE a.execution_time > 0.5) AS slow_statements,
       CASE WHEN r.response_time <> 0 THEN COALESCE(SUM(a.execution_time), 0) / r.response_time END AS statement_share
FROM r LEFT JOIN a ON a.request_id = r.id
GROUP BY r.id, r.endpoint, r.ts, r.response_time
"""


def statement_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements that differ only in their values, with their cost and the requests that ran them in a loop."""
    return logs.statement_patterns(_requests(spark, tables_dir, "endpoint", "ts", "response_time"), _statements(spark, tables_dir))
