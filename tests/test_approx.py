"""Approximate aggregates stay inside their stated error bounds."""

from pyspark.sql import functions as F

from canopy.plans import logs


def test_latency_quantiles_inside_rank_band(spark, odd_dir):
    from canopy.operators.logs import route_of
    from canopy.sources.tables import Tables

    got = {r["route"]: r for r in logs.approx_endpoint_latency_quantiles(spark, odd_dir).collect()}
    ok = Tables(spark, odd_dir).get("request_log").where(F.col("success") & F.col("response_time").isNotNull())
    by_route = {}
    for r in ok.select(route_of(F.col("endpoint")).alias("route"), "response_time").collect():
        by_route.setdefault(r["route"], []).append(r["response_time"])
    assert set(got) == set(by_route)
    assert "/farms/{slug}/lots/{n}/trees" in got and "/farms" in got
    for route, xs in by_route.items():
        xs.sort()
        n = len(xs)
        assert got[route]["requests"] == n
        for q, col in ((0.5, "p50_response_time"), (0.95, "p95_response_time")):
            v = got[route][col]
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (route, q, v)
