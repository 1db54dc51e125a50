"""Hand-computed cases for the log statistics."""

import datetime as dt

from canopy.operators import logs


def _requests(spark, rows):
    # Made-up request timings for the test.
    ts = dt.datetime(2024, 5, 1, 12, 0, tzinfo=dt.timezone.utc)
    data = [(i, ep, 200 if ok else 500, t, ok, None, 10, ts) for i, (ep, t, ok) in enumerate(rows)]
    schema = "id bigint, endpoint string, status_code int, response_time double, success boolean, error string, data_size int, ts timestamp"
    return spark.createDataFrame(data, schema)


def test_exclusive_p95_and_median(spark):
    rows = [("/a", 1.0, True), ("/a", 2.0, True), ("/a", 3.0, True), ("/a", 10.0, True),
            ("/b", 0.25, True),
            ("/c", 0.1, True), ("/c", 0.3, True), ("/c", 9.9, False), ("/c", None, True)]
    got = {r["endpoint"]: r for r in logs.endpoint_latency(_requests(spark, rows)).collect()}
    assert set(got) == {"/a", "/b", "/c"}
    a = got["/a"]
    assert (a["requests"], a["median_response_time"], a["p95_response_time"]) == (4, 2.5, 15.25)
    assert (a["avg_response_time"], a["min_response_time"], a["max_response_time"]) == (4.0, 1.0, 10.0)
    assert (got["/b"]["median_response_time"], got["/b"]["p95_response_time"]) == (0.25, 0.25)
    # n = 2: j = 1, d = 57 - 20 = 37, p95 = (0.1 * -17 + 0.3 * 37) / 20 = 0.47, beyond the maximum
    c = got["/c"]
    assert c["requests"] == 2 and c["median_response_time"] == 0.2 and abs(c["p95_response_time"] - 0.47) < 1e-12


def test_request_summary_edges(spark):
    empty = logs.request_summary(_requests(spark, [])).first()
    assert tuple(empty) == (0, 0, 0, 0.0, 0.0, 0.0, 0.0)
    failed = logs.request_summary(_requests(spark, [("/x", 1.0, False)])).first()
    assert (failed["total_requests"], failed["failed_requests"], failed["success_rate"], failed["avg_response_time"]) == (1, 1, 0.0, 0.0)


def test_slow_statement_preview(spark):
    ts = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    long_sql = "SELECT " + "x" * 200  # made-up statement text
    rows = [(1, "/a", long_sql, None, 0.9, ts), (2, "/a", "SELECT 1", None, 0.5, ts), (3, "/a", "SELECT 2", "{}", 0.51, ts)]
    log = spark.createDataFrame(rows, "id bigint, endpoint string, query string, parameters string, execution_time double, ts timestamp")
    got = logs.slow_queries(log).orderBy("rank").collect()
    assert [r["id"] for r in got] == [1, 3]
    assert got[0]["query_preview"] == long_sql[:100] + "..." and got[1]["query_preview"] == "SELECT 2"
    stats = logs.query_stats(log).first()
    assert (stats["total_queries"], stats["slow_queries_count"], stats["slow_queries_retained"]) == (3, 2, 2)
