"""Laws the jobs promise: idempotent inserts and merges, safe reruns, incremental
refresh equal to a full recompute, and streams that resume without double counting."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from canopy.operators import catalog, maintenance, production
from canopy.plans import loading
from canopy.plans import maintenance as maint_jobs
from canopy.plans import production as prod_jobs
from canopy.sources.tables import Tables
from canopy.streaming import jobs as streams
from tests.oracle import compare, duck, spark_rows


def fresh_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def rows(df):
    return sorted(spark_rows(df)[1], key=repr)


def test_insert_if_absent_is_idempotent_and_target_wins(spark, odd_dir):
    farms = Tables(spark, odd_dir).get("farms")
    once = maintenance.insert_if_absent(farms.limit(0), farms, ["slug"])
    twice = maintenance.insert_if_absent(once, farms, ["slug"])
    assert rows(once) == rows(twice)
    assert once.groupBy("slug").count().where("count > 1").count() == 0
    # A stored row keeps its slug even when an incoming row was created earlier.
    stored = farms.orderBy("id").limit(1).withColumn("id", F.lit(-1).cast("bigint")).withColumn(
        "created_at", F.lit("2100-01-01").cast("timestamp"))
    merged = maintenance.insert_if_absent(stored, farms, ["slug"])
    slug = stored.first()["slug"]
    assert [r["id"] for r in merged.where(F.col("slug") == slug).collect()] == [-1]


def test_upsert_rerun_and_order_independence(spark, odd_dir):
    t = Tables(spark, odd_dir)
    out = fresh_dir()
    first = rows(maint_jobs.tree_updates_upsert(spark, odd_dir, out))
    assert rows(maint_jobs.tree_updates_upsert(spark, odd_dir, out)) == first
    trees, changes = t.get("trees"), t.get("tree_updates")
    merged = maintenance.apply_updates(trees, changes)
    shuffled = maintenance.apply_updates(trees, changes.repartition(7).orderBy(F.rand(3)))
    again = maintenance.apply_updates(merged, changes)
    assert rows(merged) == rows(shuffled) == rows(again)


def test_ingest_rerun_appends_nothing_twice(spark, odd_dir):
    out = fresh_dir()
    first = rows(maint_jobs.tree_records_ingest(spark, odd_dir, out))
    second = rows(maint_jobs.tree_records_ingest(spark, odd_dir, out))
    assert first == second
    appended = spark.read.parquet(f"{out}/trees_appended")
    assert appended.count() == len(first) == appended.select("tree_code").distinct().count()
    loaded_codes = Tables(spark, odd_dir).get("trees", ["tree_code"]).select("tree_code")
    assert appended.join(loaded_codes, "tree_code").count() == 0


def test_load_skips_when_target_holds_rows(spark, odd_dir):
    target = fresh_dir()
    first = rows(loading.load_plantation_tables(spark, odd_dir, target))
    files = sorted(os.listdir(f"{target}/trees.parquet"))
    second = rows(loading.load_plantation_tables(spark, odd_dir, target))
    assert first == second and sorted(os.listdir(f"{target}/trees.parquet")) == files
    q = spark.read.parquet(f"{target}/quarantine/trees")
    assert q.where(F.size("reasons") == 0).count() == 0


def test_jobs_on_loaded_tables_skip_deduplication(spark, odd_dir):
    target = fresh_dir()
    loading.load_plantation_tables(spark, odd_dir, target)
    trees = Tables(spark, target).get("trees", ["lot_id"])
    plan = trees._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Aggregate" not in plan
    assert trees.count() == trees.select("id").distinct().count()
    # The loaded folder serves as a tables folder for the registry jobs.
    loaded = prod_jobs.score_lots(spark, target).collect()
    assert len(loaded) == Tables(spark, target).get("lots").count() > 0


def test_incremental_production_equals_full(spark, odd_dir):
    t = Tables(spark, odd_dir)
    lots, trees, changes = t.get("lots"), t.get("trees"), t.get("tree_updates")
    full = production.production_metrics(lots, maintenance.apply_updates(trees, changes), prod_jobs.AS_OF).select(
        *prod_jobs.PRODUCTION_COLUMNS)
    inc = prod_jobs.production_after_updates(spark, odd_dir, fresh_dir())
    assert rows(full) == rows(inc)


def test_cascade_delete_removes_children(spark, odd_dir):
    t = Tables(spark, odd_dir)
    farms, lots, trees = t.get("farms"), t.get("lots"), t.get("trees")
    lot_of_other_farm = lots.where(F.col("farm_id") != 1).orderBy("id").first()["id"]
    kf, kl, kt = maintenance.cascade_delete(farms, lots, trees, [1], [lot_of_other_farm])
    assert kf.where("id = 1").count() == 0
    assert kl.where((F.col("farm_id") == 1) | (F.col("id") == lot_of_other_farm)).count() == 0
    gone_lots = lots.where((F.col("farm_id") == 1) | (F.col("id") == lot_of_other_farm)).select(F.col("id").alias("lot_id"))
    assert kt.where(F.col("farm_id") == 1).count() == 0 and kt.join(gone_lots, "lot_id").count() == 0
    # Everything else stays, orphans included.
    assert kt.count() == trees.where(F.col("farm_id") != 1).join(gone_lots, "lot_id", "left_anti").count()


def test_filter_conditions(spark, odd_dir):
    trees = Tables(spark, odd_dir).get("trees")
    assert catalog.filter_by(trees, {"health_status": []}).count() == 0
    assert catalog.filter_by(trees, {"variety": None}).count() == trees.count()
    top = catalog.filter_by(trees, {"farm_id": 1}, order_by="tree_code", limit=5).orderBy("rank").collect()
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5]
    assert [r["tree_code"] for r in top] == sorted(r["tree_code"] for r in top)


def _split_table(src_dir, name, parts):
    """Copy of one table as a folder of ``parts`` files, to feed a stream in steps."""
    table = pq.read_table(f"{src_dir}/{name}.parquet")
    d = fresh_dir()
    os.makedirs(f"{d}/{name}.parquet")
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    chunks = [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    return d, chunks


def test_streams_resume_without_double_counting(spark, odd_dir):
    d, chunks = _split_table(odd_dir, "security_events", 2)
    for other in ("trees", "lots"):
        os.symlink(f"{odd_dir}/{other}.parquet", f"{d}/{other}.parquet")
    out = fresh_dir()
    pq.write_table(chunks[0], f"{d}/security_events.parquet/part-0.parquet")
    streams.security_events_stream(spark, d, out)
    pq.write_table(chunks[1], f"{d}/security_events.parquet/part-1.parquet")
    streams.security_events_stream(spark, d, out)
    final = streams.security_events_stream(spark, d, out)
    compare(final, duck(odd_dir), streams.SECURITY_EVENTS_STREAM_SQL, ["farm_id"])


def test_new_checkpoint_is_a_reset(spark, odd_dir):
    d, chunks = _split_table(odd_dir, "query_log", 2)
    out = fresh_dir()
    pq.write_table(chunks[0], f"{d}/query_log.parquet/part-0.parquet")
    first = streams.query_stats_stream(spark, d, out).first()
    pq.write_table(chunks[1], f"{d}/query_log.parquet/part-1.parquet")
    resumed = streams.query_stats_stream(spark, d, out).first()
    fresh = streams.query_stats_stream(spark, d, fresh_dir()).first()
    assert first["total_queries"] == chunks[0].num_rows
    assert resumed["total_queries"] == fresh["total_queries"] == chunks[0].num_rows + chunks[1].num_rows
    assert resumed == fresh


def test_weather_alert_changes_are_emitted(spark, odd_dir):
    d, chunks = _split_table(odd_dir, "weather_readings", 2)
    os.symlink(f"{odd_dir}/lots.parquet", f"{d}/lots.parquet")
    out = fresh_dir()
    pq.write_table(chunks[0], f"{d}/weather_readings.parquet/part-0.parquet")
    streams.weather_alert_stream(spark, d, out)
    pq.write_table(chunks[1], f"{d}/weather_readings.parquet/part-1.parquet")
    final = streams.weather_alert_stream(spark, d, out)
    compare(final, duck(odd_dir), streams.WEATHER_ALERT_STREAM_SQL, ["lot_id"])
    alerts = spark.read.parquet(f"{out}/alerts")
    # Replaying the alert changes in epoch order ends at each lot's current alert flag.
    last = {}
    for r in alerts.orderBy("epoch").collect():
        last[r["lot_id"]] = r["alert"]
    current = {r["lot_id"]: r["alert"] for r in final.collect()}
    assert all(last.get(k, False) == v for k, v in current.items())


def test_alert_changes_do_not_depend_on_batches(spark):
    # Made-up readings of one lot: (id, ts, alert). The last one arrives late.
    readings = [(1, 1, True), (2, 2, False), (3, 3, True), (3, 3, True), (4, 4, False), (5, 5, True), (6, 2, True)]
    batch = spark.createDataFrame([(1, i, f"2024-01-01 00:00:0{t}", a) for i, t, a in readings], "lot_id long, reading_id long, ts string, alert boolean")
    batch = batch.withColumn("ts", F.col("ts").cast("timestamp"))

    def changes(parts):
        current, found = batch.limit(0), []
        for part in parts:
            found += [(r["reading_id"], r["alert"]) for r in streams.newer_readings(part, current).where("alert_changed").orderBy("ts").collect()]
            current = streams.newest_per_lot(current.unionByName(part))
        return found, current.first()["reading_id"]

    single = [batch.where(F.col("reading_id") == i) for i in range(1, 7)]
    assert changes([batch.where("reading_id < 6"), single[5]]) == changes(single) == ([(1, True), (2, False), (3, True), (4, False), (5, True)], 5)
