"""Jobs over weather readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canopy.operators import weather as wx
from canopy.plans.defaults import AS_OF
from canopy.sources.tables import Tables


MEASURES = ["lot_id", "ts", "temperature", "humidity", "rainfall", "wind_speed"]


def weather_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wx.weather_flags(Tables(spark, tables_dir).get("weather_readings", MEASURES))


def weather_report(spark: SparkSession, tables_dir: str, as_of=AS_OF, lot_numbers=None) -> DataFrame:
    """Current weather per lot; the latest reading is a ``max``, which re-sent
    copies cannot change, so readings are used without de-duplication."""
    t = Tables(spark, tables_dir)
    return wx.weather_report(t.raw("weather_readings"), t.get("lots", ["farm_id", "lot_number"]), as_of, lot_numbers)


# DuckDB statements of what the jobs return with default parameters.

WEATHER_FLAGS_SQL = """
SELECT id, lot_id, ts,
       COALESCE(temperature BETWEEN 24 AND 30 AND humidity BETWEEN 65 AND 85 AND rainfall < 10, false) AS favorable,
       COALESCE(temperature > 35 OR temperature < 18 OR rainfall > 30 OR wind_speed > 40, false) AS alert
FROM (SELECT DISTINCT * FROM weather_readings)
"""

WEATHER_REPORT_SQL = """
WITH r AS (SELECT DISTINCT * FROM weather_readings WHERE ts <= TIMESTAMPTZ '2025-01-01 00:00:00+00'),
l AS (SELECT DISTINCT id, farm_id, lot_number FROM lots),
cur AS (SELECT * FROM (SELECT r.*, row_number() OVER (PARTITION BY lot_id ORDER BY ts DESC, id DESC) AS rn FROM r) WHERE rn = 1),
j AS (SELECT l.farm_id, l.id AS lot_id, l.lot_number, c.id AS reading_id, lower(trim(c.condition)) AS condition,
             c.temperature, c.humidity, c.rainfall, c.wind_speed, c.ts,
             COALESCE(c.temperature BETWEEN 24 AND 30 AND c.humidity BETWEEN 65 AND 85 AND c.rainfall < 10, false) AS favorable,
             COALESCE(c.temperature > 35 OR c.temperature < 18 OR c.rainfall > 30 OR c.wind_speed > 40, false) AS alert
      FROM cur c JOIN l ON c.lot_id = l.id)
SELECT j.*, COUNT(*) FILTER (WHERE favorable) OVER (PARTITION BY farm_id) AS favorable_lots,
       COUNT(*) FILTER (WHERE alert) OVER (PARTITION BY farm_id) AS alert_lots
FROM j
"""


def lot_weather_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily weather per lot: temperature range, rain, wind and flagged readings."""
    t = Tables(spark, tables_dir)
    return wx.lot_weather_daily(t.get("weather_readings", MEASURES), t.get("lots", ["farm_id"]))


LOT_WEATHER_DAILY_SQL = """
SELECT r.lot_id, l.farm_id, CAST(r.ts AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS readings,
       MIN(temperature) AS min_temperature, AVG(temperature) AS avg_temperature, MAX(temperature) AS max_temperature,
       AVG(humidity) AS avg_humidity, SUM(rainfall) AS total_rainfall, MAX(wind_speed) AS max_wind_speed,
       COUNT(*) FILTER (WHERE COALESCE(temperature BETWEEN 24 AND 30 AND humidity BETWEEN 65 AND 85 AND rainfall < 10, false)) AS favorable_readings,
       COUNT(*) FILTER (WHERE COALESCE(temperature > 35 OR temperature < 18 OR rainfall > 30 OR wind_speed > 40, false)) AS alert_readings
FROM (SELECT DISTINCT * FROM weather_readings) r JOIN (SELECT DISTINCT id, farm_id FROM lots) l ON r.lot_id = l.id
GROUP BY r.lot_id, l.farm_id, CAST(r.ts AT TIME ZONE 'UTC' AS DATE)
"""


def incident_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weather last measured on the lot before each incident, to tell weather damage from other causes."""
    t = Tables(spark, tables_dir)
    readings = t.get("weather_readings", [*MEASURES, "condition"])
    return wx.incident_weather(t.get("security_events", ["tree_id", "ts"]), t.get("trees", ["lot_id"]), readings)


INCIDENT_WEATHER_SQL = """
WITH e AS (SELECT DISTINCT id, tree_id, ts FROM security_events),
p AS (SELECT e.id AS event_id, e.tree_id, e.ts, t.lot_id FROM e LEFT JOIN (SELECT DISTINCT id, lot_id FROM trees) t ON t.id = e.tree_id),
r AS (SELECT p.event_id, arg_max(w, {'t': w.ts, 'i': w.id}) AS w
      FROM p JOIN (SELECT DISTINCT * FROM weather_readings) w ON w.lot_id = p.lot_id AND w.ts <= p.ts GROUP BY p.event_id)
SELECT p.event_id, p.tree_id, p.ts, p.lot_id, r.w.id AS reading_id, r.w.ts AS reading_ts, lower(trim(r.w.condition)) AS condition,
       r.w.temperature AS temperature, r.w.humidity AS humidity, r.w.rainfall AS rainfall, r.w.wind_speed AS wind_speed,
       CASE WHEN r.w.id IS NOT NULL
            THEN COALESCE(r.w.temperature > 35 OR r.w.temperature < 18 OR r.w.rainfall > 30 OR r.w.wind_speed > 40, false) END AS alert
FROM p LEFT JOIN r ON r.event_id = p.event_id
"""


def weather_alert_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unbroken spell of alert weather on a lot, as a record for damage claims."""
    t = Tables(spark, tables_dir)
    return wx.alert_spells(t.get("weather_readings", MEASURES), t.get("lots", ["farm_id"]))


WEATHER_ALERT_SPELLS_SQL = """
WITH r AS (SELECT w.id, w.lot_id, l.farm_id, w.ts,
                  COALESCE(temperature > 35 OR temperature < 18 OR rainfall > 30 OR wind_speed > 40, false) AS alert
           FROM (SELECT DISTINCT * FROM weather_readings) w JOIN (SELECT DISTINCT id, farm_id FROM lots) l ON l.id = w.lot_id),
n AS (SELECT *, lead(ts) OVER o AS next_ts, row_number() OVER o - row_number() OVER (PARTITION BY lot_id, alert ORDER BY ts, id) AS run
      FROM r WINDOW o AS (PARTITION BY lot_id ORDER BY ts, id))
SELECT arg_min(id, {'t': ts, 'i': id}) AS first_reading_id, lot_id, farm_id, MIN(ts) AS start_ts, MAX(ts) AS end_ts, COUNT(*) AS readings,
       arg_max({'n': next_ts}, {'t': ts, 'i': id}).n AS cleared_ts
FROM n WHERE alert GROUP BY lot_id, farm_id, run
"""
