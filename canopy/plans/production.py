"""The production analytics job: score every lot and total per farm, written as tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators import maintenance as maint
from canopy.operators import production as prod
from canopy.plans.defaults import AS_OF, AS_OF_DATE, READY_THRESHOLD
from canopy.sources.storage import (
    current_version,
    input_version,
    new_run_dir,
    next_version,
    output_dir,
    publish_version,
    read_back,
    write_once,
)
from canopy.sources.tables import Tables, table_path

TREE_SCORE_COLUMNS = ["lot_id", "maturity_index", "fungal_threat_level"]


def score_lots(spark: SparkSession, tables_dir: str, as_of=AS_OF, ready_threshold=READY_THRESHOLD) -> DataFrame:
    t = Tables(spark, tables_dir)
    return prod.production_metrics(
        t.get("lots", ["farm_id", "lot_number", "area_hectares"]),
        t.get("trees", TREE_SCORE_COLUMNS),
        as_of,
        ready_threshold,
    )


def production_analytics(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    as_of=AS_OF,
    ready_threshold: float = READY_THRESHOLD,
) -> DataFrame:
    """Per-lot scores and per-farm totals, written as two tables and returned joined.

    The per-lot table is written once and both outputs are read from it, so
    ``trees`` is scanned a single time.
    """
    out_dir = output_dir(spark, "production_analytics", out_dir, tables_dir, as_of, ready_threshold)
    metrics = score_lots(spark, tables_dir, as_of, ready_threshold)
    write_once(metrics, f"{out_dir}/lot_metrics")
    stored = read_back(spark, f"{out_dir}/lot_metrics")
    write_once(prod.production_totals(stored), f"{out_dir}/farm_totals")
    totals = read_back(spark, f"{out_dir}/farm_totals")
    farms = Tables(spark, tables_dir).get("farms", [])
    return prod.production_analytics(farms, stored, totals)


def harvest_forecast(spark: SparkSession, tables_dir: str, as_of=AS_OF_DATE) -> DataFrame:
    t = Tables(spark, tables_dir)
    return prod.harvest_forecast(t.get("lots", ["farm_id", "lot_number", "area_hectares"]), t.get("trees", TREE_SCORE_COLUMNS), as_of)


def tree_age(spark: SparkSession, tables_dir: str, as_of=AS_OF_DATE) -> DataFrame:
    return prod.tree_age(Tables(spark, tables_dir).get("trees", ["planting_date", "age_years"]), as_of)


def growth_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prod.growth_profile(Tables(spark, tables_dir).get("trees", ["age_years", "maturity_index"]))


PRODUCTION_COLUMNS = ["lot_id", "tree_count", "estimated_yield", "harvest_readiness", "quality_score", "optimal_harvest_date"]


def production_after_updates(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of=AS_OF, ready_threshold: float = READY_THRESHOLD
) -> DataFrame:
    """Lot scores after merging the change feed, refreshing only the lots it touches.

    ``out_dir`` keeps the stored scores, one set for each state of lots and trees. The first run scores all lots.
    Every run then re-scores the lots that hold changed trees, copies the stored rows of the others and
    publishes both as the next version. The feed may grow between runs.
    """
    t = Tables(spark, tables_dir)
    out_dir = out_dir or new_run_dir(spark, "production_after_updates")
    state = repr((*(input_version(spark, table_path(tables_dir, name)) for name in ("lots", "trees")), as_of, ready_threshold))
    scores_dir = f"{out_dir}/{hashlib.sha256(state.encode()).hexdigest()[:16]}"
    lots = t.get("lots", ["farm_id", "lot_number", "area_hectares"])
    trees = t.get("trees", ["lot_id", "maturity_index", "fungal_threat_level", "updated_at", *maint.MEASUREMENT_COLUMNS])
    changes = t.raw("tree_updates")
    if not current_version(spark, scores_dir):
        _publish_scores(spark, prod.production_metrics(lots, trees, as_of, ready_threshold).select(*PRODUCTION_COLUMNS), scores_dir)
    stored = read_back(spark, f"{current_version(spark, scores_dir)}/lot_scores")
    changed = maint.changed_tree_ids(trees, changes)
    touched = trees.join(changed, "id", "left_semi").select("lot_id").distinct()
    merged = maint.apply_updates(trees.join(touched, "lot_id", "left_semi"), changes)
    fresh = prod.production_metrics(
        lots.join(touched.withColumnRenamed("lot_id", "id"), "id", "left_semi"), merged, as_of, ready_threshold
    ).select(*PRODUCTION_COLUMNS)
    return _publish_scores(spark, stored.join(touched, "lot_id", "left_anti").unionByName(fresh), scores_dir)


def _publish_scores(spark: SparkSession, scores: DataFrame, scores_dir: str) -> DataFrame:
    version = next_version(spark, scores_dir)
    write_once(scores, f"{version}/lot_scores")
    publish_version(spark, version)
    return read_back(spark, f"{version}/lot_scores")


def lot_yield_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated against recorded yield per lot and harvest season."""
    harvests = Tables(spark, tables_dir).get("harvests", ["lot_id", "harvest_date", "kilograms"])
    return prod.lot_yield_history(score_lots(spark, tables_dir), harvests)


def lot_yield_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None, season: int = 2024) -> DataFrame:
    """Kilograms expected of every lot in ``season``, learned from earlier seasons, next to what was picked.

    The model is saved as the tables ``trend`` and ``levels``; :func:`canopy.operators.production.predict_yields`
    predicts from them again without the harvests.
    """
    t = Tables(spark, tables_dir)
    out_dir = output_dir(spark, "lot_yield_model", out_dir, tables_dir, season)
    yields = prod.season_yields(t.get("harvests", ["lot_id", "harvest_date", "kilograms"]))
    planted = t.get("trees", ["lot_id"]).groupBy("lot_id").agg(F.count("*").alias("n"))
    lots = t.get("lots", []).withColumnRenamed("id", "lot_id").join(planted, "lot_id", "left")
    write_once(lots.select("lot_id", F.coalesce("n", F.lit(0)).alias("tree_count")), f"{out_dir}/lots")
    lots = read_back(spark, f"{out_dir}/lots")
    for name, table in zip(("trend", "levels"), prod.learn_yields(yields.where(F.col("season") < season), lots)):
        write_once(table, f"{out_dir}/{name}")
    predicted = prod.predict_yields(lots, read_back(spark, f"{out_dir}/trend"), read_back(spark, f"{out_dir}/levels"))
    recorded = yields.where(F.col("season") == season).select("lot_id", "recorded_kg")
    return predicted.join(recorded, "lot_id", "left").select("lot_id", F.lit(season).alias("season"), "recorded_kg", "predicted_kg")


# DuckDB statements of what the jobs return with default parameters, written
# as a plain join-then-group over the landing tables.

PRODUCTION_ANALYTICS_SQL = """
WITH l AS (SELECT DISTINCT id, farm_id, lot_number, area_hectares FROM lots),
t AS (SELECT DISTINCT id, lot_id, maturity_index, fungal_threat_level FROM trees),
per_lot AS (
  SELECT l.id AS lot_id, l.farm_id, l.lot_number, CAST(l.area_hectares AS DOUBLE) AS area, COUNT(t.id) AS n,
         COALESCE(AVG(CAST(t.maturity_index AS DOUBLE)), 0) AS m,
         COALESCE(AVG(CAST(t.fungal_threat_level AS DOUBLE)), 0) AS f
  FROM l LEFT JOIN t ON t.lot_id = l.id
  GROUP BY l.id, l.farm_id, l.lot_number, l.area_hectares),
scored AS (
  SELECT farm_id, lot_id, lot_number, n AS tree_count,
         area * GREATEST(0, m / 100 * n * 0.5) AS estimated_yield,
         m AS harvest_readiness,
         LEAST(100, GREATEST(0, 100 - f + 0.5 * m)) AS quality_score,
         CASE WHEN m >= 80 THEN TIMESTAMPTZ '2025-01-01 00:00:00+00' END AS optimal_harvest_date,
         m >= 80 AS ready
  FROM per_lot),
totals AS (
  SELECT farm_id, ROUND(SUM(estimated_yield), 1) AS total_estimated_yield,
         ROUND(AVG(quality_score), 1) AS average_quality_score,
         COUNT(*) FILTER (WHERE ready) AS lots_ready
  FROM scored GROUP BY farm_id)
SELECT s.farm_id, s.lot_id, s.lot_number, s.tree_count, s.estimated_yield, s.harvest_readiness, s.quality_score,
       s.optimal_harvest_date, t.total_estimated_yield, t.average_quality_score, t.lots_ready
FROM scored s JOIN totals t USING (farm_id)
UNION ALL
SELECT f.id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, 0.0, 0.0, 0
FROM (SELECT DISTINCT id FROM farms) f
WHERE f.id NOT IN (SELECT farm_id FROM l)
"""

HARVEST_FORECAST_SQL = """
WITH l AS (SELECT DISTINCT id, farm_id, lot_number FROM lots),
t AS (SELECT DISTINCT id, lot_id, maturity_index, fungal_threat_level FROM trees),
per_lot AS (
  SELECT l.id AS lot_id, l.farm_id, l.lot_number, COUNT(t.id) AS n,
         COALESCE(AVG(CAST(t.maturity_index AS DOUBLE)), 0) AS m,
         COALESCE(AVG(CAST(t.fungal_threat_level AS DOUBLE)), 0) AS f
  FROM l LEFT JOIN t ON t.lot_id = l.id GROUP BY l.id, l.farm_id, l.lot_number),
s AS (SELECT *, n * 15 * m / 100 AS y, LEAST(100, m) AS r,
             CAST(GREATEST(1, FLOOR((100 - LEAST(100, m)) / 2)) AS INTEGER) AS days FROM per_lot)
SELECT lot_id, farm_id, lot_number, ROUND(y, 1) AS estimated_yield, ROUND(0.8 * y, 1) AS yield_low,
       ROUND(1.2 * y, 1) AS yield_high, ROUND(r, 1) AS harvest_readiness,
       ROUND(LEAST(100, GREATEST(0, 100 - 0.7 * f)), 1) AS quality_score, days AS days_to_harvest,
       CASE WHEN r < 95 THEN CAST(DATE '2025-01-01' + days AS DATE) END AS harvest_date
FROM s
"""

TREE_AGE_SQL = """
WITH t AS (SELECT DISTINCT id, planting_date, age_years FROM trees),
a AS (SELECT id, planting_date, age_years,
             CAST(2025 - year(planting_date)
                  - CASE WHEN 101 < month(planting_date) * 100 + day(planting_date) THEN 1 ELSE 0 END AS INTEGER) AS age
      FROM t)
SELECT id, planting_date, age_years, age, COALESCE(age <> age_years, false) AS age_mismatch FROM a
"""

GROWTH_PROFILE_SQL = """
WITH t AS (SELECT DISTINCT id, age_years, maturity_index FROM trees),
b AS (SELECT id, age_years, CAST(maturity_index AS DOUBLE) AS mi,
             CAST(LEAST(8 * age_years, 95) AS DOUBLE) AS c, CAST(LEAST(7 * age_years, 90) AS DOUBLE) AS k FROM t)
SELECT id, age_years,
       CASE WHEN age_years IS NULL THEN NULL WHEN age_years < 5 THEN 'young' WHEN age_years > 20 THEN 'mature' ELSE 'adult' END AS age_class,
       CASE WHEN age_years IS NOT NULL THEN GREATEST(5, c - 15) END AS maturity_low,
       CASE WHEN age_years IS NOT NULL THEN LEAST(100, c + 15) END AS maturity_high,
       CASE WHEN age_years IS NOT NULL THEN GREATEST(10, k - 20) END AS canopy_low,
       CASE WHEN age_years IS NOT NULL THEN LEAST(100, k + 20) END AS canopy_high,
       CASE WHEN age_years IS NULL THEN NULL ELSE mi BETWEEN GREATEST(5, c - 15) AND LEAST(100, c + 15) END AS maturity_in_band
FROM b
"""

PRODUCTION_AFTER_UPDATES_SQL = """
WITH t AS (SELECT DISTINCT * FROM trees),
c AS (SELECT DISTINCT * FROM tree_updates),
newer AS (SELECT c.* FROM c JOIN t ON c.tree_id = t.id WHERE c.updated_at > t.updated_at),
win AS (SELECT * FROM (SELECT newer.*, row_number() OVER (PARTITION BY tree_id ORDER BY updated_at DESC, change_id DESC) AS rn
                       FROM newer) WHERE rn = 1),
m AS (SELECT t.id, t.lot_id, COALESCE(w.maturity_index, t.maturity_index) AS maturity_index,
             COALESCE(w.fungal_threat_level, t.fungal_threat_level) AS fungal_threat_level
      FROM t LEFT JOIN win w ON w.tree_id = t.id),
l AS (SELECT DISTINCT id, area_hectares FROM lots),
per_lot AS (
  SELECT l.id AS lot_id, CAST(l.area_hectares AS DOUBLE) AS area, COUNT(m.id) AS n,
         COALESCE(AVG(CAST(m.maturity_index AS DOUBLE)), 0) AS mm,
         COALESCE(AVG(CAST(m.fungal_threat_level AS DOUBLE)), 0) AS f
  FROM l LEFT JOIN m ON m.lot_id = l.id GROUP BY l.id, l.area_hectares)
SELECT lot_id, n AS tree_count, area * GREATEST(0, mm / 100 * n * 0.5) AS estimated_yield, mm AS harvest_readiness,
       LEAST(100, GREATEST(0, 100 - f + 0.5 * mm)) AS quality_score,
       CASE WHEN mm >= 80 THEN TIMESTAMPTZ '2025-01-01 00:00:00+00' END AS optimal_harvest_date
FROM per_lot
"""

LOT_YIELD_HISTORY_SQL = """
WITH l AS (SELECT DISTINCT id, farm_id, lot_number, area_hectares FROM lots),
t AS (SELECT lot_id, COUNT(*) AS n, AVG(CAST(maturity_index AS DOUBLE)) AS m
      FROM (SELECT DISTINCT id, lot_id, maturity_index FROM trees) GROUP BY lot_id),
h AS (SELECT DISTINCT * FROM harvests WHERE kilograms >= 0),
j AS (SELECT l.id AS lot_id, CAST(year(harvest_date + INTERVAL 3 MONTH) AS INTEGER) AS season, l.farm_id, l.lot_number, h.kilograms,
             CAST(l.area_hectares AS DOUBLE) * GREATEST(0, COALESCE(t.m, 0) / 100 * COALESCE(t.n, 0) * 0.5) AS estimated_yield
      FROM h JOIN l ON h.lot_id = l.id LEFT JOIN t ON t.lot_id = l.id)
SELECT lot_id, season, farm_id, lot_number, COUNT(*) AS harvests, CAST(SUM(kilograms) AS DECIMAL(20, 2)) AS recorded_kg, estimated_yield,
       CASE WHEN estimated_yield > 0 THEN CAST(SUM(kilograms) AS DOUBLE) / estimated_yield END AS recorded_ratio
FROM j GROUP BY lot_id, season, farm_id, lot_number, estimated_yield
"""


def lot_yield_benchmark(spark: SparkSession, tables_dir: str, season: int = 2024, k: int = 10) -> DataFrame:
    """Each lot's harvest per hectare next to that of its nearest lots, to find lots that fall short where the climate is alike."""
    t = Tables(spark, tables_dir)
    yields = prod.season_yields(t.get("harvests", ["lot_id", "harvest_date", "kilograms"])).where(F.col("season") == season)
    return prod.yield_benchmark(t.get("lots", ["farm_id", "area_hectares", "centroid"]), yields.select("lot_id", "recorded_kg"), k)
