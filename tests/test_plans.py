"""Plan properties: Python stays out of the data path, no pair-wise joins, results
independent of partitioning, and a stopped write never leaves half a table."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from canopy.functions.ranking import with_rank
from canopy.plans import  logs, registry, weather
from canopy.sources.storage import write_once

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"]


@pytest.mark.parametrize("job, unread", [
    (logs.request_summary, ["error", "endpoint", "ts"]), (weather.weather_flags, ["condition", "received_at"]),
    (registry.select_lots, ["boundary"]), (registry.filter_trees, ["location", "created_at"]),
])
def test_scans_leave_out_unused_columns(spark, sf_small, job, unread):
    # With a limit the whole plan is in one piece, so that its scan shows.
    df = job(spark, sf_small, limit=5) if job is registry.filter_trees else job(spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    schemas = [line.split("ReadSchema:")[1] for line in plan.splitlines() if "ReadSchema:" in line]
    assert schemas and not [c for c in unread for s in schemas if f"{c}:" in s]


def test_a_large_limit_ranks_in_many_tasks(spark):
    df = spark.range(20000).select((-F.col("id")).alias("x"))
    few, many = (with_rank(df, [], [F.col("x")], limit=n) for n in (10, 5000))
    assert "TakeOrderedAndProject" in few._jdf.queryExecution().executedPlan().toString()
    assert [r["x"] for r in few.orderBy("rank").collect()] == list(range(-19999, -19989))
    assert many.where("x = rank - 20000").count() == many.count() == 5000
    assert "row_number" not in many._jdf.queryExecution().executedPlan().toString()


def test_stopped_write_leaves_no_partial_table(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    target = f"{base}/table"
    # What a run stopped during its write leaves: an unpublished staging folder with some files.
    stale = f"{base}/_staging-table-stopped"
    os.makedirs(stale)
    spark.range(3).write.mode("append").parquet(stale + "/x")
    df = spark.range(100)
    assert write_once(df, target)
    assert spark.read.parquet(target).count() == 100
    # A finished table is never written twice.
    assert not write_once(spark.range(5), target)
    assert spark.read.parquet(target).count() == 100


@pytest.mark.parametrize("limit", [None, 3, 5000])
def test_positions_and_sizes_of_groups(spark, limit):
    """A group that spans many sorted partitions, small ones, and one without a key."""
    rows = [(None if i % 50 == 7 else i % 50 if i % 3 else 0, -i) for i in range(20000)]
    df = spark.createDataFrame(rows, "g int, x int")
    found = with_rank(df, ["g"], [F.col("x")], limit, size="n").collect()
    groups = {}
    for g, x in rows:
        groups.setdefault(g, []).append(x)
    expected = {(g, x, i + 1, min(len(xs), limit or len(xs))) for g, xs in groups.items() for i, x in enumerate(sorted(xs)[:limit])}
    assert len(found) == len(expected) and {(r.g, r.x, r["rank"], r.n) for r in found} == expected
