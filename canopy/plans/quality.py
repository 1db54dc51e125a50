"""Audit jobs over the landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canopy.operators import quality
from canopy.sources.schemas import KEYS
from canopy.sources.storage import output_dir, read_back, write_once
from canopy.sources.tables import Tables

LANDING_TABLES = [
    "farms",
    "lots",
    "trees",
    "tree_updates",
    "tree_records",
    "security_events",
    "weather_readings",
    "query_log",
    "request_log",
]


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.constraint_violations(t.raw("farms"), t.raw("lots"), t.raw("trees"))


def range_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    # Range rules are row-local and the output is made distinct, so raw rows serve.
    return quality.range_violations(
        t.raw("farms"), t.raw("lots"), t.raw("trees"), t.raw("tree_records"), t.raw("security_events"), t.raw("weather_readings")
    )


def data_quality_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    report = quality.data_quality_report(constraint_violations(spark, tables_dir), range_violations(spark, tables_dir))
    out_dir = output_dir(spark, "data_quality_report", out_dir, tables_dir)
    write_once(report, f"{out_dir}/report")
    return read_back(spark, f"{out_dir}/report")


def unknown_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.unknown_references(
        t.get("request_log", ["endpoint"]), t.get("farms", ["slug"]), t.get("lots", ["farm_id", "lot_number"])
    )


def table_counts(spark: SparkSession, tables_dir: str, tables: list[str] | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    names = tables or LANDING_TABLES
    return quality.table_counts({n: (t.raw(n), KEYS[n]) for n in names})


# DuckDB statements of what the jobs return.


def _not_null(table, cols):
    return "\n".join(
        f"  UNION ALL SELECT '{table}', id, 'not_null', '{c}' FROM (SELECT DISTINCT * FROM {table}) WHERE {c} IS NULL" for c in cols
    )


def _lengths(table, cols):
    return "\n".join(
        f"  UNION ALL SELECT '{table}', id, 'length', '{c}' FROM (SELECT DISTINCT * FROM {table}) WHERE length({c}) > {n}"
        for c, n in cols.items()
    )


CONSTRAINT_VIOLATIONS_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM farms), l AS (SELECT DISTINCT * FROM lots), t AS (SELECT DISTINCT * FROM trees),
v AS (
  SELECT 'farms' AS table_name, id, 'duplicate_key' AS rule, 'id' AS column_name FROM farms GROUP BY id HAVING COUNT(*) > 1
  UNION ALL SELECT 'lots', id, 'duplicate_key', 'id' FROM lots GROUP BY id HAVING COUNT(*) > 1
  UNION ALL SELECT 'trees', id, 'duplicate_key', 'id' FROM trees GROUP BY id HAVING COUNT(*) > 1
  UNION ALL SELECT 'farms', a.id, 'unique', 'slug' FROM f a JOIN f b ON a.slug = b.slug AND a.id <> b.id
  UNION ALL SELECT 'lots', a.id, 'unique', 'farm_id,lot_number' FROM l a JOIN l b
            ON a.farm_id = b.farm_id AND a.lot_number = b.lot_number AND a.id <> b.id
  UNION ALL SELECT 'trees', a.id, 'unique', 'tree_code' FROM t a JOIN t b ON a.tree_code = b.tree_code AND a.id <> b.id
{_not_null('farms', ['name', 'slug', 'location'])}
{_not_null('lots', ['farm_id', 'lot_number', 'area_hectares'])}
{_not_null('trees', ['farm_id', 'lot_id', 'tree_code', 'location'])}
  UNION ALL SELECT 'lots', id, 'foreign_key', 'farm_id' FROM l WHERE farm_id IS NOT NULL AND farm_id NOT IN (SELECT id FROM f)
  UNION ALL SELECT 'trees', id, 'foreign_key', 'farm_id' FROM t WHERE farm_id IS NOT NULL AND farm_id NOT IN (SELECT id FROM f)
  UNION ALL SELECT 'trees', id, 'foreign_key', 'lot_id' FROM t WHERE lot_id IS NOT NULL AND lot_id NOT IN (SELECT id FROM l)
  UNION ALL SELECT 'trees', t.id, 'farm_mismatch', 'farm_id' FROM t JOIN l ON t.lot_id = l.id WHERE t.farm_id <> l.farm_id
{_lengths('farms', {'name': 255, 'slug': 255, 'contact_email': 255, 'contact_phone': 50})}
{_lengths('lots', {'soil_type': 100})}
{_lengths('trees', {'variety': 100, 'tree_code': 50, 'health_status': 50})}
)
SELECT DISTINCT table_name, id, rule, column_name FROM v
"""


def _range(table, expr, column):
    return f"  UNION ALL SELECT '{table}', CAST(id AS VARCHAR), '{column}' FROM {table} WHERE {expr}"


RANGE_VIOLATIONS_SQL = "\n".join(
    [
        "WITH v(table_name, row_id, column_name) AS (SELECT 'x', 'x', 'x' WHERE false",
        _range("farms", "location.lat NOT BETWEEN -90 AND 90", "location.lat"),
        _range("farms", "location.lng NOT BETWEEN -180 AND 180", "location.lng"),
        _range("lots", "centroid.lat NOT BETWEEN -90 AND 90", "centroid.lat"),
        _range("lots", "centroid.lng NOT BETWEEN -180 AND 180", "centroid.lng"),
        _range("lots", "area_hectares <= 0", "area_hectares"),
        _range("lots", "lot_number < 1", "lot_number"),
        _range("trees", "location.lat NOT BETWEEN -90 AND 90", "location.lat"),
        _range("trees", "location.lng NOT BETWEEN -180 AND 180", "location.lng"),
        _range("trees", "maturity_index NOT BETWEEN 0 AND 100", "maturity_index"),
        _range("trees", "fungal_threat_level NOT BETWEEN 0 AND 100", "fungal_threat_level"),
        _range("trees", "age_years < 1", "age_years"),
        _range("trees", "security_events_count < 0", "security_events_count"),
        _range("tree_records", "location.latitude NOT BETWEEN -90 AND 90", "location.latitude"),
        _range("tree_records", "location.longitude NOT BETWEEN -180 AND 180", "location.longitude"),
        _range("tree_records", "lot_id < 1", "lot_id"),
        _range("tree_records", "metrics.maturity_index NOT BETWEEN 0 AND 100", "metrics.maturity_index"),
        _range("tree_records", "metrics.fungal_threat NOT BETWEEN 0 AND 100", "metrics.fungal_threat"),
        _range("tree_records", "metrics.canopy_grading NOT BETWEEN 0 AND 100", "metrics.canopy_grading"),
        _range("tree_records", "metrics.tree_density NOT BETWEEN 0 AND 100", "metrics.tree_density"),
        _range("tree_records", "metrics.tree_age < 1", "metrics.tree_age"),
        _range("tree_records", "metrics.security_events < 0", "metrics.security_events"),
        _range("tree_records", "status NOT IN ('healthy', 'diseased', 'damaged', 'mature', 'young')", "status"),
        _range("security_events", "severity NOT IN ('low', 'medium', 'high', 'critical')", "severity"),
        _range("weather_readings", "humidity NOT BETWEEN 0 AND 100", "humidity"),
        _range("weather_readings", "rainfall < 0", "rainfall"),
        _range("weather_readings", "wind_speed < 0", "wind_speed"),
        _range("weather_readings", "condition NOT IN ('sunny', 'cloudy', 'rainy', 'stormy')", "condition"),
        ")",
        "SELECT DISTINCT table_name, row_id, column_name FROM v",
    ]
)

DATA_QUALITY_REPORT_SQL = f"""
WITH c AS ({CONSTRAINT_VIOLATIONS_SQL}),
r AS ({RANGE_VIOLATIONS_SQL}),
a AS (SELECT table_name, CAST(id AS VARCHAR) AS row_id, rule, column_name FROM c
      UNION ALL SELECT table_name, row_id, 'range', column_name FROM r)
SELECT table_name, rule, column_name, COUNT(*) AS breaches, COUNT(DISTINCT row_id) AS distinct_rows FROM a
GROUP BY table_name, rule, column_name
"""

UNKNOWN_REFERENCES_SQL = """
WITH p AS (SELECT id, string_split(endpoint, '/') AS s FROM (SELECT DISTINCT id, endpoint FROM request_log)),
q AS (SELECT id, s[3] AS slug,
             CASE WHEN len(s) >= 5 AND s[4] = 'lots' AND regexp_full_match(s[5], '[0-9]+') THEN TRY_CAST(s[5] AS INTEGER) END AS lot_number
      FROM p WHERE len(s) >= 3 AND s[1] = '' AND s[2] = 'farms' AND s[3] <> ''),
fs AS (SELECT DISTINCT slug FROM farms WHERE slug IS NOT NULL),
sl AS (SELECT DISTINCT f.slug, l.lot_number FROM (SELECT DISTINCT id, slug FROM farms) f
       JOIN (SELECT DISTINCT id, farm_id, lot_number FROM lots) l ON l.farm_id = f.id)
SELECT 'farm' AS kind, slug, CAST(NULL AS INTEGER) AS lot_number, COUNT(*) AS requests
FROM q WHERE slug NOT IN (SELECT slug FROM fs) GROUP BY slug
UNION ALL
SELECT 'lot', slug, lot_number, COUNT(*) FROM q
WHERE lot_number IS NOT NULL AND slug IN (SELECT slug FROM fs)
  AND NOT EXISTS (SELECT 1 FROM sl WHERE sl.slug = q.slug AND sl.lot_number = q.lot_number)
GROUP BY slug, lot_number
"""

TABLE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, COUNT(*) AS rows, COUNT(DISTINCT {KEYS[n]}) AS distinct_ids FROM {n}" for n in LANDING_TABLES
)


# Event feeds with their identity and event-time columns.
FEEDS = {
    "tree_updates": ("change_id", "updated_at"),
    "security_events": ("id", "ts"),
    "weather_readings": ("id", "ts"),
}


def feed_arrival_report(spark: SparkSession, tables_dir: str, late_seconds: int = 86400) -> DataFrame:
    """Per event feed and UTC arrival day: rows, distinct rows, re-sent copies, rows
    arriving more than ``late_seconds`` after their event, mean and largest lag."""
    t = Tables(spark, tables_dir)
    parts = [
        quality.feed_arrivals(name, t.raw(name).select(key, event, "received_at"), key, event, late_seconds)
        for name, (key, event) in FEEDS.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


FEED_ARRIVAL_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS feed, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, SUM(copies) AS rows,
       COUNT(*) AS distinct_rows, SUM(copies) - COUNT(*) AS resent_rows,
       COUNT(*) FILTER (WHERE lag > 86400) AS late_rows, AVG(lag) AS avg_lag_seconds, MAX(lag) AS max_lag_seconds
FROM (SELECT {key}, COUNT(*) AS copies, ANY_VALUE(received_at) AS received_at,
             (epoch_us(ANY_VALUE(received_at)) - epoch_us(ANY_VALUE({event}))) / 1e6 AS lag
      FROM {name} GROUP BY {key})
GROUP BY CAST(received_at AT TIME ZONE 'UTC' AS DATE)"""
    for name, (key, event) in FEEDS.items()
)
