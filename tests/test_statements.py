"""Statements and the requests that issued them; the log rows are made up for the tests."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from canopy.operators import logs

START = datetime(2024, 3, 1, 23, 58, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def made_up(spark):
    """Two endpoints over some minutes; many requests run at once, some for very long."""
    chance = random.Random(1)
    at = lambda: START + timedelta(microseconds=chance.randrange(0, 900_000_000, 250_000))
    times = [0.0, 0.25, 1.5, 3.0, 30.0, 700.0, 1e9, None, -1.0]
    requests = [(i, chance.choice("ab"), at(), chance.choice(times)) for i in range(400)]
    queries = ["SELECT 1 FROM a WHERE x = %(x_1)s", "select 2  from a where x='it''s'", "SELECT * FROM b WHERE id IN (1, 2, 3.5)", "SELECT * FROM b WHERE id IN (7)"]
    statements = [(i, chance.choice("abc"), chance.choice(queries), chance.choice([0.1, 0.5, 0.75]), at()) for i in range(3000)]
    return requests, statements, spark.createDataFrame(requests, "id long, endpoint string, ts timestamp, response_time double"), spark.createDataFrame(
        statements, "id long, endpoint string, query string, execution_time double, ts timestamp"
    ).repartition(4)


def owner(statement, requests):
    runs = [(ts, i) for i, endpoint, ts, time in requests if endpoint == statement[1] and time is not None and time >= 0 and ts <= statement[4] <= ts + timedelta(seconds=time)]
    return max(runs)[1] if runs else None


def test_statements_of_each_request(made_up):
    requests, statements, request_table, log = made_up
    owned = {}
    for s in statements:
        owned.setdefault(owner(s, requests), []).append(s[3])
    found = logs.request_statements(request_table, log).collect()
    assert len(found) == len(requests)
    for r in found:
        times = owned.get(r.request_id, [])
        assert (r.statements, r.slow_statements) == (len(times), sum(t > 0.5 for t in times)) and r.statement_time == pytest.approx(sum(times))
        assert r.statement_share == (pytest.approx(sum(times) / r.response_time) if r.response_time else None)


def test_patterns_and_loops(made_up):
    requests, statements, request_table, log = made_up
    patterns = ["select ? from a where x=?", "select ? from a where x=?", "select*from b where id in(?)", "select*from b where id in(?)"]
    texts = dict(zip(dict.fromkeys(s[2] for s in sorted(statements, key=lambda s: s[2])), [patterns[2], patterns[2], patterns[0], patterns[1]]))
    runs, counts = {}, {}
    for s in statements:
        counts[texts[s[2]]] = counts.get(texts[s[2]], 0) + 1
        runs.setdefault((texts[s[2]], owner(s, requests)), []).append(s)
    found = {r.pattern: r for r in logs.statement_patterns(request_table, log).collect()}
    assert {p: r.statements for p, r in found.items()} == counts
    for p, r in found.items():
        assert r.looping_requests == sum(len(v) > 5 for (q, request), v in runs.items() if q == p and request is not None) > 0


@pytest.mark.parametrize("query,pattern", [
    ("SELECT a1, b_2 FROM t3 WHERE x=-1.5 AND y = 'O''Brien, 7' ;", "select a1,b_2 from t3 where x=-? and y=?;"),
    ("INSERT INTO t VALUES (%(a)s, 'b' ,\n 3)", "insert into t values(?)"),
    ("SELECT\tst_x( g::geometry ) , 'ü' AS Größe", "select st_x(g::geometry),? as größe"),
    ("", ""),
    ("x IN (" + ", ".join(map(str, range(20000))) + ")", "x in(?)"),
    ("x = '" + "a''" * 20000 + "'", "x=?"),
])
def test_pattern(spark, query, pattern):
    assert spark.createDataFrame([(query,)], "q string").select(logs.statement_pattern(F.col("q"))).first()[0] == pattern
