"""Jobs over the registry tables: listings, lookups, hierarchy and roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators import catalog, rollups
from canopy.plans.defaults import AS_OF
from canopy.sources.sinks import json_documents, write_json
from canopy.sources.storage import output_dir, read_back, write_once
from canopy.sources.tables import Tables

# Slug of the service's largest farm, the default lookup.
DEFAULT_SLUG = "fazenda-aurora-do-vale-00001"
# A sample of conditions for the tree filter: poor or dead trees of farm 1.
DEFAULT_TREE_FILTERS = {"health_status": ["poor", "dead"], "farm_id": 1, "variety": None}

LOT_ATTRIBUTES = ["farm_id", "lot_number", "area_hectares", "tree_density", "soil_type", "elevation_meters", "planting_date", "last_harvest"]


def farm_directory_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every farm with coordinates, area and founding date, ranked by name, written
    as one JSON document per farm."""
    farms = Tables(spark, tables_dir).get("farms")
    ranked = catalog.list_farms(farms)
    out_dir = output_dir(spark, "farm_directory_export", out_dir, tables_dir)
    write_json(ranked, f"{out_dir}/farms")
    return ranked.select("id", "name", "slug", "latitude", "longitude", "total_area", "established_date", "rank")


def farm_by_slug(spark: SparkSession, tables_dir: str, slug: str = DEFAULT_SLUG) -> DataFrame:
    farms = Tables(spark, tables_dir).get("farms", ["name", "slug", "total_area_hectares"], where=F.col("slug") == F.lit(slug))
    return catalog.farm_by_slug(farms, slug)


def farms_by_ids(spark: SparkSession, tables_dir: str, farm_ids: list[int] | None = None) -> DataFrame:
    return catalog.farms_by_ids(Tables(spark, tables_dir).get("farms"), farm_ids)


def select_lots(spark: SparkSession, tables_dir: str, farm_id: int | None = None, lot_numbers=None) -> DataFrame:
    return catalog.select_lots(Tables(spark, tables_dir).get("lots", LOT_ATTRIBUTES), farm_id, lot_numbers)


def lot_tree_listing(
    spark: SparkSession, tables_dir: str, farm_id: int | None = None, lot_number: int | None = None, limit: int | None = None
) -> DataFrame:
    t = Tables(spark, tables_dir)
    trees = t.get("trees", ["lot_id", "tree_code", "variety", "health_status", "maturity_index", "height_meters", "age_years", "location"])
    return catalog.lot_trees(trees, t.get("lots", ["farm_id", "lot_number"]), farm_id, lot_number, limit)


def trees_by_codes(
    spark: SparkSession, tables_dir: str, lot_id: int | None = None, codes: list[str] | None = None, limit: int | None = None
) -> DataFrame:
    columns = ["lot_id", "tree_code", "variety", "planting_date", "age_years", "height_meters", "trunk_diameter_cm", "health_status",
               "last_inspection", "maturity_index", "fungal_threat_level", "security_events_count", "location"]
    return catalog.trees_by_codes(Tables(spark, tables_dir).get("trees", columns), lot_id, codes, limit)


def filter_trees(
    spark: SparkSession, tables_dir: str, filters: dict | None = None, order_by: str = "id", limit: int | None = None
) -> DataFrame:
    filters = DEFAULT_TREE_FILTERS if filters is None else filters
    trees = Tables(spark, tables_dir).get("trees", ["farm_id", "lot_id", "tree_code", "health_status", *filters, order_by])
    out = catalog.filter_by(trees, filters, order_by, limit)
    return out.select("id", "farm_id", "lot_id", "tree_code", "health_status", "rank")


def farm_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return catalog.farm_hierarchy(
        t.get("farms", ["slug"]), t.get("lots", ["farm_id", "lot_number"]), t.get("trees", ["lot_id", "tree_code"])
    )


def trees_by_id_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trees named by the change feed's tree ids, a key list of any length."""
    t = Tables(spark, tables_dir)
    keys = t.raw("tree_updates").select(F.col("tree_id").alias("id"))
    # The semi join runs on raw rows and copies are removed afterwards, on the matches only.
    raw = t.raw("trees").select("id", "farm_id", "lot_id", "tree_code", "updated_at")
    return catalog.match_keys(raw, keys, "id").dropDuplicates(["id"])


def farm_nested_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return catalog.nest_children(t.get("farms", []), t.get("lots", ["farm_id", "lot_number"]), t.get("trees", ["lot_id"]))


def lots_summary_export(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    as_of=AS_OF,
    min_maturity: float | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Per-lot summaries with farm totals, written as one JSON document per farm."""
    t = Tables(spark, tables_dir)
    rows = rollups.lots_summary(
        t.get("farms", []),
        t.get("lots", ["farm_id", "lot_number", "area_hectares"]),
        t.get("trees", ["lot_id", "health_status", "maturity_index", "fungal_threat_level", "security_events_count"]),
        as_of,
        min_maturity,
        limit,
    )
    out_dir = output_dir(spark, "lots_summary_export", out_dir, tables_dir, as_of, min_maturity, limit)
    write_once(rows, f"{out_dir}/rows")
    stored = read_back(spark, f"{out_dir}/rows")
    json_documents(stored, "farm_id", ["rank"], ["total_lots", "total_area", "total_trees_farm"], f"{out_dir}/farms")
    return stored


def lot_tree_metrics(spark: SparkSession, tables_dir: str, farm_id: int | None = None, lot_numbers=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    trees = t.get("trees", ["lot_id", "health_status", "maturity_index", "height_meters", "trunk_diameter_cm",
                            "fungal_threat_level", "security_events_count", "last_inspection"])
    return rollups.lot_tree_metrics(t.get("lots", LOT_ATTRIBUTES), trees, farm_id, lot_numbers)


def farm_analytics(spark: SparkSession, tables_dir: str, fanout: bool = False) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rollups.farm_analytics(
        t.get("farms", ["name", "slug", "total_area_hectares"]),
        t.get("lots", ["farm_id", "area_hectares"]),
        t.get("trees", ["lot_id", "health_status", "maturity_index", "height_meters", "fungal_threat_level",
                        "security_events_count", "last_inspection", "planting_date"]),
        fanout,
    )


def farm_summary_view(
    spark: SparkSession, tables_dir: str, variant: str = "nulls", fanout: bool = False, view_name: str = "farm_summary"
) -> DataFrame:
    """The farm summary, registered as a temporary view named ``view_name``."""
    t = Tables(spark, tables_dir)
    df = rollups.farm_summary_view(
        t.get("farms", ["name", "slug", "total_area_hectares", "location"]),
        t.get("lots", ["farm_id"]),
        t.get("trees", ["farm_id", "maturity_index", "fungal_threat_level", "security_events_count"]),
        variant,
        fanout,
    )
    df.createOrReplaceTempView(view_name)
    return spark.table(view_name)


def lot_summary_view(spark: SparkSession, tables_dir: str, view_name: str = "lot_summary") -> DataFrame:
    """The lot summary, registered as a temporary view named ``view_name``."""
    t = Tables(spark, tables_dir)
    df = rollups.lot_summary_view(
        t.get("farms", ["name"]),
        t.get("lots", ["farm_id", "lot_number", "area_hectares", "tree_density", "soil_type", "elevation_meters", "centroid", "boundary"]),
        t.get("trees", ["lot_id", "maturity_index", "fungal_threat_level", "height_meters", "security_events_count"]),
    )
    df.createOrReplaceTempView(view_name)
    return spark.table(view_name)


def lot_rollup_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.lot_rollup_nested(Tables(spark, tables_dir).get("tree_records", ["farm_id", "lot_id", "status", "metrics"]))


# DuckDB statements of what the jobs return with default parameters.

FARM_DIRECTORY_EXPORT_SQL = """
SELECT id, name, slug, location.lat AS latitude, location.lng AS longitude,
       COALESCE(CAST(total_area_hectares AS DOUBLE), 0) AS total_area,
       strftime(established_date, '%Y-%m-%d') AS established_date,
       CAST(row_number() OVER (ORDER BY name, id) AS INTEGER) AS rank
FROM (SELECT DISTINCT * FROM farms)
"""

FARM_BY_SLUG_SQL = """
SELECT DISTINCT id, name, slug, total_area_hectares FROM farms WHERE slug = 'fazenda-aurora-do-vale-00001'
"""

FARMS_BY_IDS_SQL = """
SELECT id, name, slug, total_area_hectares, established_date, contact_email, contact_phone,
       location.lat AS latitude, location.lng AS longitude,
       CAST(row_number() OVER (ORDER BY name, id) AS INTEGER) AS rank
FROM (SELECT DISTINCT * FROM farms)
"""

SELECT_LOTS_SQL = """
SELECT DISTINCT id, farm_id, lot_number, area_hectares, tree_density, soil_type, elevation_meters, planting_date, last_harvest
FROM lots
"""

LOT_TREE_LISTING_SQL = """
WITH l AS (SELECT DISTINCT id, lot_number FROM lots),
t AS (SELECT DISTINCT * FROM trees),
j AS (SELECT t.lot_id, l.lot_number, t.id AS tree_id, t.tree_code, t.variety, t.health_status,
             COALESCE(CAST(t.maturity_index AS DOUBLE), 0) AS maturity_index,
             COALESCE(CAST(t.height_meters AS DOUBLE), 0) AS height_meters, t.age_years,
             COALESCE(t.location.lat, 0) AS latitude, COALESCE(t.location.lng, 0) AS longitude
      FROM t JOIN l ON t.lot_id = l.id)
SELECT lot_id, lot_number, CAST(row_number() OVER (PARTITION BY lot_id ORDER BY tree_code, tree_id) AS INTEGER) AS rank,
       tree_id, tree_code, variety, health_status, maturity_index, height_meters, age_years, latitude, longitude,
       COUNT(*) OVER (PARTITION BY lot_id) AS total_trees
FROM j
"""

TREES_BY_CODES_SQL = """
SELECT id, lot_id, CAST(row_number() OVER (PARTITION BY lot_id ORDER BY tree_code, id) AS INTEGER) AS rank,
       tree_code, variety, planting_date, age_years, height_meters, trunk_diameter_cm, health_status, last_inspection,
       maturity_index, fungal_threat_level, security_events_count, location.lat AS latitude, location.lng AS longitude
FROM (SELECT DISTINCT * FROM trees)
"""

FILTER_TREES_SQL = """
SELECT id, farm_id, lot_id, tree_code, health_status, CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS rank
FROM (SELECT DISTINCT * FROM trees)
WHERE health_status IN ('poor', 'dead') AND farm_id = 1
"""

FARM_HIERARCHY_SQL = """
SELECT f.id AS farm_id, f.slug, l.id AS lot_id, l.lot_number, t.id AS tree_id, t.tree_code
FROM (SELECT DISTINCT id, slug FROM farms) f
LEFT JOIN (SELECT DISTINCT id, farm_id, lot_number FROM lots) l ON l.farm_id = f.id
LEFT JOIN (SELECT DISTINCT id, lot_id, tree_code FROM trees) t ON t.lot_id = l.id
"""

TREES_BY_ID_LIST_SQL = """
SELECT DISTINCT id, farm_id, lot_id, tree_code, updated_at FROM trees
WHERE id IN (SELECT tree_id FROM tree_updates)
"""

FARM_NESTED_TREE_SQL = """
WITH l AS (SELECT DISTINCT id, farm_id, lot_number FROM lots),
t AS (SELECT DISTINCT id, lot_id FROM trees),
lt AS (SELECT l.farm_id, l.id AS lot_id, l.lot_number,
              COALESCE(list(t.id ORDER BY t.id) FILTER (WHERE t.id IS NOT NULL), []) AS tree_ids
       FROM l LEFT JOIN t ON t.lot_id = l.id GROUP BY l.farm_id, l.id, l.lot_number),
fl AS (SELECT farm_id, list({'lot_id': lot_id, 'lot_number': lot_number, 'tree_ids': tree_ids} ORDER BY lot_number, lot_id) AS lots,
              COUNT(*) AS lot_count, SUM(len(tree_ids)) AS tree_count
       FROM lt GROUP BY farm_id)
SELECT f.id AS farm_id, COALESCE(fl.lots, []) AS lots, COALESCE(fl.lot_count, 0) AS lot_count,
       CAST(COALESCE(fl.tree_count, 0) AS BIGINT) AS tree_count
FROM (SELECT DISTINCT id FROM farms) f LEFT JOIN fl ON fl.farm_id = f.id
"""

LOTS_SUMMARY_EXPORT_SQL = """
WITH l AS (SELECT DISTINCT id, farm_id, lot_number, area_hectares FROM lots),
t AS (SELECT DISTINCT id, lot_id, health_status, maturity_index, fungal_threat_level, security_events_count FROM trees),
per_lot AS (
  SELECT l.farm_id, l.id AS lot_id, l.lot_number, COUNT(t.id) AS total_trees,
         COUNT(t.id) FILTER (WHERE lower(trim(t.health_status)) IN ('healthy', 'excellent', 'good')) AS healthy_trees,
         COALESCE(SUM(t.security_events_count), 0) AS security_events,
         COALESCE(AVG(CAST(t.maturity_index AS DOUBLE)), 0) AS avg_maturity,
         COALESCE(AVG(CAST(t.fungal_threat_level AS DOUBLE)), 0) AS avg_fungal_threat,
         CAST(l.area_hectares AS DOUBLE) AS area_hectares,
         TIMESTAMPTZ '2025-01-01 00:00:00+00' AS last_inspection
  FROM l LEFT JOIN t ON t.lot_id = l.id GROUP BY l.farm_id, l.id, l.lot_number, l.area_hectares),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY farm_id ORDER BY lot_number, lot_id) AS INTEGER) AS rank FROM per_lot),
tot AS (SELECT farm_id, COUNT(*) AS total_lots, SUM(area_hectares) AS total_area, SUM(total_trees) AS total_trees_farm
        FROM ranked GROUP BY farm_id)
SELECT r.farm_id, r.lot_id, r.lot_number, r.rank, r.total_trees, r.healthy_trees, r.security_events, r.avg_maturity,
       r.avg_fungal_threat, r.area_hectares, r.last_inspection, tot.total_lots, tot.total_area, tot.total_trees_farm
FROM ranked r JOIN tot USING (farm_id)
UNION ALL
SELECT f.id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, 0, 0.0, 0
FROM (SELECT DISTINCT id FROM farms) f WHERE f.id NOT IN (SELECT farm_id FROM tot)
"""

LOT_TREE_METRICS_SQL = """
WITH l AS (SELECT DISTINCT * FROM lots), t AS (SELECT DISTINCT * FROM trees)
SELECT l.id AS lot_id, l.farm_id, l.lot_number, l.area_hectares, l.tree_density, l.soil_type, l.elevation_meters,
       l.planting_date, l.last_harvest, COUNT(t.id) AS tree_count,
       COUNT(t.id) FILTER (WHERE lower(trim(t.health_status)) IN ('healthy', 'excellent', 'good')) AS healthy_trees,
       COUNT(t.id) FILTER (WHERE lower(trim(t.health_status)) IN ('poor', 'critical', 'dead')) AS unhealthy_trees,
       COALESCE(AVG(CAST(t.maturity_index AS DOUBLE)), 0) AS avg_maturity,
       COALESCE(AVG(CAST(t.height_meters AS DOUBLE)), 0) AS avg_height,
       COALESCE(AVG(CAST(t.trunk_diameter_cm AS DOUBLE)), 0) AS avg_diameter,
       COALESCE(AVG(CAST(t.fungal_threat_level AS DOUBLE)), 0) AS avg_fungal_threat,
       CAST(COALESCE(SUM(t.security_events_count), 0) AS BIGINT) AS total_security_events,
       MAX(t.last_inspection) AS last_tree_inspection
FROM l LEFT JOIN t ON t.lot_id = l.id
GROUP BY l.id, l.farm_id, l.lot_number, l.area_hectares, l.tree_density, l.soil_type, l.elevation_meters, l.planting_date, l.last_harvest
"""

FARM_ANALYTICS_SQL = """
WITH f AS (SELECT DISTINCT id, name, slug, total_area_hectares FROM farms),
l AS (SELECT DISTINCT id, farm_id, area_hectares FROM lots),
t AS (SELECT DISTINCT * FROM trees),
lot_area AS (SELECT farm_id, COUNT(*) AS total_lots, SUM(area_hectares) AS total_lot_area FROM l GROUP BY farm_id),
ft AS (SELECT l.farm_id, COUNT(t.id) AS total_trees,
              COUNT(t.id) FILTER (WHERE lower(trim(t.health_status)) IN ('healthy', 'excellent', 'good')) AS healthy_trees,
              COUNT(t.id) FILTER (WHERE lower(trim(t.health_status)) IN ('poor', 'critical', 'dead')) AS unhealthy_trees,
              AVG(CAST(t.maturity_index AS DOUBLE)) AS avg_maturity, AVG(CAST(t.height_meters AS DOUBLE)) AS avg_height,
              AVG(CAST(t.fungal_threat_level AS DOUBLE)) AS avg_fungal_threat,
              SUM(t.security_events_count) AS total_security_events, MAX(t.last_inspection) AS last_inspection,
              MIN(t.planting_date) AS oldest_planting, MAX(t.planting_date) AS newest_planting
       FROM l JOIN t ON t.lot_id = l.id GROUP BY l.farm_id)
SELECT f.id AS farm_id, f.name AS farm_name, f.slug AS farm_slug, f.total_area_hectares AS farm_area,
       COALESCE(la.total_lots, 0) AS total_lots, la.total_lot_area,
       COALESCE(ft.total_trees, 0) AS total_trees, COALESCE(ft.healthy_trees, 0) AS healthy_trees,
       COALESCE(ft.unhealthy_trees, 0) AS unhealthy_trees, COALESCE(ft.avg_maturity, 0) AS avg_maturity,
       COALESCE(ft.avg_height, 0) AS avg_height, COALESCE(ft.avg_fungal_threat, 0) AS avg_fungal_threat,
       CAST(COALESCE(ft.total_security_events, 0) AS BIGINT) AS total_security_events,
       ft.last_inspection, ft.oldest_planting, ft.newest_planting
FROM f LEFT JOIN lot_area la ON la.farm_id = f.id LEFT JOIN ft ON ft.farm_id = f.id
"""

FARM_SUMMARY_VIEW_SQL = """
WITH f AS (SELECT DISTINCT id, name, slug, total_area_hectares, location FROM farms),
lc AS (SELECT farm_id, COUNT(*) AS total_lots FROM (SELECT DISTINCT id, farm_id FROM lots) GROUP BY farm_id),
tc AS (SELECT farm_id, COUNT(*) AS total_trees, AVG(CAST(maturity_index AS DOUBLE)) AS avg_maturity,
              AVG(CAST(fungal_threat_level AS DOUBLE)) AS avg_fungal_threat, SUM(security_events_count) AS total_security_events
       FROM (SELECT DISTINCT id, farm_id, maturity_index, fungal_threat_level, security_events_count FROM trees) GROUP BY farm_id),
w AS (SELECT id,
        regexp_replace(regexp_replace(CAST(CAST(location.lng AS DECIMAL(28, 9)) AS VARCHAR), '0+$', ''), '\\.$', '') AS x,
        regexp_replace(regexp_replace(CAST(CAST(location.lat AS DECIMAL(28, 9)) AS VARCHAR), '0+$', ''), '\\.$', '') AS y
      FROM f)
SELECT f.id, f.name, f.slug, f.total_area_hectares, COALESCE(lc.total_lots, 0) AS total_lots,
       COALESCE(tc.total_trees, 0) AS total_trees, tc.avg_maturity, tc.avg_fungal_threat,
       CAST(tc.total_security_events AS BIGINT) AS total_security_events,
       'POINT(' || CASE WHEN w.x = '-0' THEN '0' ELSE w.x END || ' ' || CASE WHEN w.y = '-0' THEN '0' ELSE w.y END || ')' AS location_wkt
FROM f LEFT JOIN lc ON lc.farm_id = f.id LEFT JOIN tc ON tc.farm_id = f.id JOIN w ON w.id = f.id
"""

LOT_ROLLUP_NESTED_SQL = """
SELECT lower(trim(farm_id)) AS farm_slug, lot_id AS lot_number, COUNT(*) AS total_trees,
       COUNT(*) FILTER (WHERE lower(trim(status)) = 'healthy') AS healthy_trees,
       CAST(SUM(metrics.security_events) AS BIGINT) AS security_events,
       ROUND(AVG(metrics.maturity_index), 1) AS avg_maturity,
       ROUND(AVG(metrics.fungal_threat), 1) AS avg_fungal_threat, 1.0 AS area_hectares
FROM (SELECT DISTINCT * FROM tree_records)
GROUP BY lower(trim(farm_id)), lot_id
"""
