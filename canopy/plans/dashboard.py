"""The all-farms dashboard: tree health, production outlook, incidents and weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.numbers import exact_sum
from canopy.operators import production as prod
from canopy.operators import security as sec
from canopy.operators import weather as wx
from canopy.operators.rollups import tree_stats
from canopy.plans.defaults import AS_OF, READY_THRESHOLD
from canopy.sources.storage import output_dir, read_back, write_once
from canopy.sources.tables import Tables


def farm_dashboard(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of=AS_OF, ready_threshold: float = READY_THRESHOLD
) -> DataFrame:
    """One row per farm; every part is a per-farm aggregate joined on the farm key."""
    t = Tables(spark, tables_dir)
    lots = t.get("lots", ["farm_id", "lot_number", "area_hectares"])
    trees = t.get("trees", ["lot_id", "health_status", "maturity_index", "fungal_threat_level"])
    stats = tree_stats(trees)
    per_lot = lots.select(F.col("id").alias("lot_id"), "farm_id", F.col("area_hectares").cast("double").alias("area")).join(
        stats, "lot_id", "left"
    )
    n = F.coalesce("tree_count", F.lit(0))
    m = F.coalesce(F.try_divide(F.col("maturity_sum").cast("double"), F.col("maturity_n").cast("double")), F.lit(0.0))
    f = F.coalesce(F.try_divide(F.col("fungal_sum").cast("double"), F.col("fungal_n").cast("double")), F.lit(0.0))
    scores = prod.score_columns(F.col("area"), n, m, f, as_of, ready_threshold)
    trees_part = per_lot.select("farm_id", n.alias("n"), F.coalesce("healthy_trees", F.lit(0)).alias("h"), scores[0], (m >= ready_threshold).alias("ready")).groupBy("farm_id").agg(
        F.count("*").alias("total_lots"),
        F.sum("n").alias("total_trees"),
        F.sum("h").alias("healthy_trees"),
        exact_sum(F.col("estimated_yield")).alias("total_estimated_yield"),
        F.count_if("ready").alias("lots_ready"),
    )
    events = sec.valid_events(
        t.get("security_events", ["tree_id", "severity", "ts", "resolved"], where=F.col("ts") <= F.lit(as_of).cast("timestamp"))
    )
    ev = sec.events_with_farm(events, t.get("trees", ["lot_id", "tree_code"]), lots)
    events_part = ev.groupBy("farm_id").agg(
        F.count("*").alias("total_events"),
        F.count_if(F.col("severity") == "critical").alias("critical_events"),
        F.count_if("unresolved").alias("unresolved_events"),
    )
    weather = wx.current_weather(t.raw("weather_readings"), lots, as_of)
    weather_part = weather.groupBy("farm_id").agg(
        F.count_if("favorable").alias("favorable_lots"), F.count_if("alert").alias("alert_lots")
    )
    farms = t.get("farms", []).select(F.col("id").alias("farm_id"))
    j = farms.join(trees_part, "farm_id", "left").join(events_part, "farm_id", "left").join(weather_part, "farm_id", "left")
    zero = F.lit(0).cast("bigint")
    out = j.select(
        "farm_id",
        *[F.coalesce(c, zero).cast("bigint").alias(c) for c in ("total_lots", "total_trees", "healthy_trees")],
        F.coalesce("total_estimated_yield", F.lit(0.0)).alias("total_estimated_yield"),
        *[
            F.coalesce(c, zero).cast("bigint").alias(c)
            for c in ("lots_ready", "total_events", "critical_events", "unresolved_events", "favorable_lots", "alert_lots")
        ],
    )
    out_dir = output_dir(spark, "farm_dashboard", out_dir, tables_dir, as_of, ready_threshold)
    write_once(out, f"{out_dir}/dashboard")
    return read_back(spark, f"{out_dir}/dashboard")


# DuckDB statement of what the job returns with default parameters.

FARM_DASHBOARD_SQL = """
WITH f AS (SELECT DISTINCT id FROM farms),
l AS (SELECT DISTINCT id, farm_id, area_hectares FROM lots),
t AS (SELECT DISTINCT id, lot_id, health_status, maturity_index, fungal_threat_level FROM trees),
pl AS (SELECT l.id, l.farm_id, CAST(l.area_hectares AS DOUBLE) AS area, COUNT(t.id) AS n,
              COUNT(t.id) FILTER (WHERE lower(trim(t.health_status)) IN ('healthy', 'excellent', 'good')) AS h,
              COALESCE(AVG(CAST(t.maturity_index AS DOUBLE)), 0) AS m
       FROM l LEFT JOIN t ON t.lot_id = l.id GROUP BY l.id, l.farm_id, l.area_hectares),
pf AS (SELECT farm_id, COUNT(*) AS total_lots, SUM(n) AS total_trees, SUM(h) AS healthy_trees,
              SUM(area * GREATEST(0, m / 100 * n * 0.5)) AS total_estimated_yield, COUNT(*) FILTER (WHERE m >= 80) AS lots_ready
       FROM pl GROUP BY farm_id),
e AS (SELECT DISTINCT id, tree_id, lower(trim(severity)) AS sev, resolved, ts FROM security_events
      WHERE ts <= TIMESTAMPTZ '2025-01-01 00:00:00+00'),
ef AS (SELECT l.farm_id, COUNT(*) AS total_events, COUNT(*) FILTER (WHERE sev = 'critical') AS critical_events,
              COUNT(*) FILTER (WHERE sev = 'critical' OR resolved IS NOT TRUE) AS unresolved_events
       FROM e JOIN (SELECT DISTINCT id, lot_id FROM trees) tt ON e.tree_id = tt.id JOIN l ON tt.lot_id = l.id
       WHERE sev IN ('low', 'medium', 'high', 'critical') GROUP BY l.farm_id),
r AS (SELECT * FROM (SELECT w.*, row_number() OVER (PARTITION BY lot_id ORDER BY ts DESC, id DESC) AS rn
                     FROM (SELECT DISTINCT * FROM weather_readings WHERE ts <= TIMESTAMPTZ '2025-01-01 00:00:00+00') w) WHERE rn = 1),
wf AS (SELECT l.farm_id,
              COUNT(*) FILTER (WHERE COALESCE(temperature BETWEEN 24 AND 30 AND humidity BETWEEN 65 AND 85 AND rainfall < 10, false)) AS favorable_lots,
              COUNT(*) FILTER (WHERE COALESCE(temperature > 35 OR temperature < 18 OR rainfall > 30 OR wind_speed > 40, false)) AS alert_lots
       FROM r JOIN l ON r.lot_id = l.id GROUP BY l.farm_id)
SELECT f.id AS farm_id, COALESCE(pf.total_lots, 0) AS total_lots, COALESCE(pf.total_trees, 0) AS total_trees,
       COALESCE(pf.healthy_trees, 0) AS healthy_trees, COALESCE(pf.total_estimated_yield, 0) AS total_estimated_yield,
       COALESCE(pf.lots_ready, 0) AS lots_ready, COALESCE(ef.total_events, 0) AS total_events,
       COALESCE(ef.critical_events, 0) AS critical_events, COALESCE(ef.unresolved_events, 0) AS unresolved_events,
       COALESCE(wf.favorable_lots, 0) AS favorable_lots, COALESCE(wf.alert_lots, 0) AS alert_lots
FROM f LEFT JOIN pf ON pf.farm_id = f.id LEFT JOIN ef ON ef.farm_id = f.id LEFT JOIN wf ON wf.farm_id = f.id
"""
