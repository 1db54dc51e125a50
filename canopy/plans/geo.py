"""Spatial jobs over lots, trees and farms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators import geo, overlaps, tiles
from canopy.sources.storage import output_dir, read_back, write_once
from canopy.sources.tables import Tables

# Default reference point for distances (lng, lat).
DEFAULT_POINT = (-39.0639, -14.2350)


def ingest_lot_boundaries(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every boundary; rejected ones go to a quarantine table with their reason."""
    lots = Tables(spark, tables_dir).get("lots", ["boundary"])
    parsed = geo.ingest_geometries(lots)
    out_dir = output_dir(spark, "ingest_lot_boundaries", out_dir, tables_dir)
    quarantine = parsed.where(F.col("reject_reason").isNotNull()).join(
        lots.select(F.col("id").alias("lot_id"), "boundary"), "lot_id"
    )
    write_once(quarantine.select("lot_id", "boundary", "reject_reason"), f"{out_dir}/quarantine")
    return parsed


def lot_geometries_wkt(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.lot_geometries_wkt(Tables(spark, tables_dir).get("lots", ["centroid", "boundary"]))


def tree_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.tree_coordinates(Tables(spark, tables_dir).get("trees", ["tree_code", "location"]))


def device_record_trees(spark: SparkSession, tables_dir: str, meters: float = 10.0) -> DataFrame:
    """The registered tree that each device record measured: the nearest one to its location."""
    t = Tables(spark, tables_dir)
    records = t.get("tree_records", ["location"]).select("id", F.col("location.longitude").alias("lng"), F.col("location.latitude").alias("lat"))
    trees = t.get("trees", ["location"]).select("id", "location.lng", "location.lat")
    return geo.nearest_within(records, trees, meters).withColumnsRenamed({"id": "record_id", "target_id": "tree_id"})


def lot_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.lot_areas(Tables(spark, tables_dir).get("lots", ["boundary", "area_hectares"]))


def lot_distances(spark: SparkSession, tables_dir: str, point=DEFAULT_POINT) -> DataFrame:
    return geo.lot_distances(Tables(spark, tables_dir).get("lots", ["centroid"]), point[0], point[1])


def lots_within_radius(spark: SparkSession, tables_dir: str, meters: float = 50000.0) -> DataFrame:
    t = Tables(spark, tables_dir)
    farms = t.get("farms", ["location"]).withColumnRenamed("id", "farm_id")
    return geo.lots_within_radius(farms, t.get("lots", ["centroid"]), meters, "farm_id")


def tree_lot_containment(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return geo.tree_lot_containment(t.get("trees", ["lot_id", "location"]), t.get("lots", ["boundary"]))


def trees_outside_own_lot(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return geo.trees_outside_own_lot(t.get("trees", ["farm_id", "lot_id", "location"]), t.get("lots", ["boundary"]))


def square_boundaries(spark: SparkSession, tables_dir: str, offset: float = 0.01) -> DataFrame:
    return geo.square_boundaries(Tables(spark, tables_dir).get("lots", ["centroid"]), offset)


def lot_grid(spark: SparkSession, tables_dir: str, origin=(-42.7816, -14.2350), columns: int = 4, step: float = 0.001) -> DataFrame:
    return geo.lot_grid(Tables(spark, tables_dir).get("lots", ["farm_id", "lot_number"]), origin, columns, step)


# DuckDB statements of what the jobs return with default parameters.

TREE_COORDINATES_SQL = """
SELECT DISTINCT id, tree_code, location.lat AS latitude, location.lng AS longitude FROM trees
"""

SQUARE_BOUNDARIES_SQL = """
SELECT id AS lot_id,
       [{'lng': centroid.lng - 0.01, 'lat': centroid.lat - 0.01}, {'lng': centroid.lng + 0.01, 'lat': centroid.lat - 0.01},
        {'lng': centroid.lng + 0.01, 'lat': centroid.lat + 0.01}, {'lng': centroid.lng - 0.01, 'lat': centroid.lat + 0.01},
        {'lng': centroid.lng - 0.01, 'lat': centroid.lat - 0.01}] AS ring
FROM (SELECT DISTINCT id, centroid FROM lots) WHERE centroid IS NOT NULL
"""

LOT_GRID_SQL = """
WITH g AS (SELECT id AS lot_id, farm_id, lot_number, CAST((lot_number - 1) // 4 AS INTEGER) AS grid_row,
                  CAST((lot_number - 1) % 4 AS INTEGER) AS grid_col
           FROM (SELECT DISTINCT id, farm_id, lot_number FROM lots) WHERE lot_number >= 1),
c AS (SELECT *, -42.7816 + grid_col * 0.001 AS center_lng, -14.2350 + grid_row * 0.001 AS center_lat FROM g)
SELECT lot_id, farm_id, lot_number, grid_row, grid_col, center_lng, center_lat, center_lng - 0.0005 AS min_lng,
       center_lng + 0.0005 AS max_lng, center_lat - 0.0005 AS min_lat, center_lat + 0.0005 AS max_lat
FROM c
"""


def lot_boundary_overlaps(spark: SparkSession, tables_dir: str, min_m2: float = 100.0) -> DataFrame:
    """Lots whose surveyed boundaries overlap, so that land counted twice can be surveyed again."""
    return overlaps.boundary_overlaps(Tables(spark, tables_dir).get("lots", ["farm_id", "boundary"]), min_m2)


def tree_map_tiles(spark: SparkSession, tables_dir: str, out_dir: str | None = None, min_zoom: int = 4, max_zoom: int = 18) -> DataFrame:
    """All trees summarised into map tiles for every zoom level.

    Tiles are written in a folder for each zoom level, in the order of a curve that keeps neighbours together. A map view asks for
    one level and a range of ``place`` or of tiles, so it reads few files and few row groups of those.
    """
    trees = Tables(spark, tables_dir).get("trees", ["location", "health_status", "fungal_threat_level"])
    out_dir = output_dir(spark, "tree_map_tiles", out_dir, tables_dir, min_zoom, max_zoom)
    found = tiles.tree_tiles(trees, min_zoom, max_zoom)
    placed = found.withColumn("place", tiles.tile_order(F.col("tile_x"), F.col("tile_y"), max_zoom)).repartitionByRange("zoom", "place")
    write_once(placed, f"{out_dir}/tiles", partition_by=["zoom"], sort_within=["zoom", "place"])
    return read_back(spark, f"{out_dir}/tiles").select(found.columns)


TREE_MAP_TILES_SQL = """
WITH t AS (SELECT DISTINCT id, location.lng AS lng, location.lat AS lat, lower(trim(health_status)) AS h, fungal_threat_level AS f FROM trees),
z AS (SELECT t.*, unnest(range(4, 19)) AS zoom FROM t WHERE lng BETWEEN -180 AND 180 AND lat BETWEEN -85.0511 AND 85.0511),
p AS (SELECT *, CAST(least(floor((lng + 180) / 360 * 2 ** zoom), 2 ** zoom - 1) AS INTEGER) AS tile_x,
             CAST(floor((1 - asinh(tan(radians(lat))) / pi()) / 2 * 2 ** zoom) AS INTEGER) AS tile_y FROM z)
SELECT CAST(zoom AS INTEGER) AS zoom, tile_x, tile_y, COUNT(*) AS trees, COUNT(*) FILTER (h IN ('healthy', 'excellent', 'good')) AS healthy_trees,
       COUNT(*) FILTER (h IN ('poor', 'critical', 'dead')) AS unhealthy_trees, AVG(CAST(f AS DOUBLE)) AS avg_fungal_threat
FROM p GROUP BY zoom, tile_x, tile_y
"""
