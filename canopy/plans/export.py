"""The nightly snapshot: every service endpoint for all farms, as JSON documents."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.ranking import with_rank
from canopy.operators import catalog, logs, rollups, security, weather
from canopy.operators import production as prod
from canopy.plans.defaults import AS_OF
from canopy.sources.sinks import json_documents, write_json
from canopy.sources.storage import output_dir, read_back, write_once
from canopy.sources.tables import Tables, keys_are_unique, mark_keys_unique, read_raw, table_path


def service_snapshot_export(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of=AS_OF, run_date: str | None = None, events_per_farm: int | None = None
) -> DataFrame:
    """Write each endpoint's response documents into ``out_dir/<run_date>/<endpoint>``.

    Security events are written in full unless ``events_per_farm`` cuts them.
    Returns one row per endpoint with the number of documents written.
    """
    t = Tables(spark, tables_dir)
    run_date = run_date or datetime.now(timezone.utc).strftime("%Y-%m-%d")
    out_dir = output_dir(spark, "service_snapshot_export", out_dir, tables_dir, as_of, run_date, events_per_farm)
    base = f"{out_dir}/{run_date}"
    # Every endpoint reads the registry tables: de-duplicate them once for the
    # run and mark the copies unique, so no endpoint repeats that shuffle.
    inputs = f"{base}/_inputs"
    for name in ("farms", "lots", "trees"):
        path = table_path(inputs, name)
        write_once(t.get(name), path)
        if not keys_are_unique(spark, path):
            mark_keys_unique(spark, path)
    shared = Tables(spark, inputs)
    farms = shared.get("farms")
    lots = shared.get("lots")
    trees = shared.get("trees")
    # Two endpoints report the trees of each lot: aggregate them once.
    per_lot = table_path(inputs, "trees_per_lot")
    write_once(rollups.tree_stats(trees.select("lot_id", "health_status", "maturity_index", "fungal_threat_level", "security_events_count")), per_lot)
    stats = read_back(spark, per_lot)
    written = {}

    write_json(catalog.list_farms(farms), f"{base}/farms")
    written["farms"] = f"{base}/farms"

    summary = rollups.lots_summary(farms, lots, trees, as_of, stats=stats)
    json_documents(summary, "farm_id", ["rank"], ["total_lots", "total_area", "total_trees_farm"], f"{base}/lots")
    written["lots"] = f"{base}/lots"

    metrics = prod.production_metrics(lots, trees, as_of, stats=stats)
    totals = prod.production_totals(metrics)
    analytics = with_rank(prod.production_analytics(farms, metrics, totals), ["farm_id"], [F.col("lot_number"), F.col("lot_id")])
    # A farm without lots has one row for its totals, which is not a lot.
    analytics = analytics.withColumn("rank", F.when(F.col("lot_id").isNotNull(), F.col("rank")))
    json_documents(analytics, "farm_id", ["rank"], ["total_estimated_yield", "average_quality_score", "lots_ready"], f"{base}/analytics")
    written["analytics"] = f"{base}/analytics"

    feed = security.security_feed(t.get("security_events"), trees, lots, limit=events_per_farm)
    json_documents(feed, "farm_id", ["rank"], ["total_events", "critical_events", "unresolved_events"], f"{base}/security_events")
    written["security_events"] = f"{base}/security_events"

    wr = weather.weather_report(t.get("weather_readings"), lots, as_of).withColumn("rank", F.col("lot_number"))
    json_documents(wr, "farm_id", ["rank", "lot_id"], ["favorable_lots", "alert_lots"], f"{base}/weather")
    written["weather"] = f"{base}/weather"

    listing = catalog.lot_trees(trees, lots)
    json_documents(listing, "lot_id", ["rank"], ["total_trees"], f"{base}/trees")
    written["trees"] = f"{base}/trees"

    write_json(logs.query_stats(read_raw(spark, tables_dir, "query_log")), f"{base}/query_stats")
    written["query_stats"] = f"{base}/query_stats"

    # One JSON document per line: counting lines needs no schema inference.
    parts = [read_back(spark, p, "text").agg(F.count("*").alias("documents")).select(F.lit(k).alias("endpoint"), "documents") for k, p in written.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
