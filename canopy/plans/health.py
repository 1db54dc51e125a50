"""Jobs over tree health: its history and what to expect."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators import forecast, health, history
from canopy.operators.maintenance import MEASUREMENT_COLUMNS
from canopy.sources.storage import output_dir, read_back, saved, write_once
from canopy.sources.tables import Tables

FORECAST_START = datetime(2024, 10, 1, tzinfo=timezone.utc)


def tree_health_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly counts of trees changing health class, per lot, from the change feed."""
    t = Tables(spark, tables_dir)
    changes = t.get("tree_updates", ["tree_id", "health_status", "updated_at"])
    return health.health_transitions(changes, t.get("trees", ["lot_id"]))


def unhealthy_tree_clusters(spark: SparkSession, tables_dir: str, meters: float = 100.0) -> DataFrame:
    """Connected patches of unhealthy trees across lot and farm borders, so that an outbreak can be treated as a whole."""
    return health.unhealthy_clusters(Tables(spark, tables_dir).get("trees", ["lot_id", "location", "health_status"]), meters)


TREE_HEALTH_TRANSITIONS_SQL = """
WITH c AS (SELECT DISTINCT change_id, tree_id, health_status, updated_at FROM tree_updates WHERE health_status IS NOT NULL),
t AS (SELECT DISTINCT id, lot_id FROM trees),
o AS (SELECT c.*, t.lot_id,
             CASE WHEN lower(trim(health_status)) IN ('healthy', 'excellent', 'good') THEN 'healthy'
                  WHEN lower(trim(health_status)) IN ('poor', 'critical', 'dead') THEN 'unhealthy' ELSE 'other' END AS cls
      FROM c JOIN t ON c.tree_id = t.id),
s AS (SELECT *, lag(cls) OVER (PARTITION BY tree_id ORDER BY updated_at, change_id) AS prev FROM o)
SELECT lot_id, CAST(date_trunc('month', CAST(updated_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month, prev AS from_class,
       cls AS to_class, COUNT(*) AS transitions, COUNT(DISTINCT tree_id) AS trees
FROM s WHERE prev IS NOT NULL AND prev <> cls
GROUP BY lot_id, CAST(date_trunc('month', CAST(updated_at AT TIME ZONE 'UTC' AS DATE)) AS DATE), prev, cls
"""


def tree_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every past state of each tree with its period of validity; other jobs read it as the table ``tree_history`` in ``out_dir``.

    :func:`canopy.operators.history.as_of` gives the trees as they were known at any moment.
    """
    t = Tables(spark, tables_dir)
    values = [*MEASUREMENT_COLUMNS, "updated_at"]
    states = history.tree_history(t.get("trees", ["farm_id", "lot_id", "tree_code", *values]), t.get("tree_updates", ["tree_id", *values]))
    out_dir = output_dir(spark, "tree_history", out_dir, tables_dir)
    write_once(states, f"{out_dir}/tree_history")
    return read_back(spark, f"{out_dir}/tree_history")


TREE_HISTORY_SQL = """
WITH t AS (SELECT DISTINCT * FROM trees),
o AS (SELECT id AS tree_id, updated_at AS seen, 1 AS stored, 0 AS change_id, health_status, maturity_index, fungal_threat_level, height_meters, security_events_count, last_inspection FROM t
      UNION ALL SELECT DISTINCT tree_id, updated_at, 0, change_id, health_status, maturity_index, fungal_threat_level, height_meters, security_events_count, last_inspection
      FROM tree_updates WHERE tree_id IN (SELECT id FROM t)),
f AS (SELECT tree_id, seen, last_value(health_status IGNORE NULLS) OVER w AS health_status, last_value(maturity_index IGNORE NULLS) OVER w AS maturity_index,
             last_value(fungal_threat_level IGNORE NULLS) OVER w AS fungal_threat_level, last_value(height_meters IGNORE NULLS) OVER w AS height_meters,
             last_value(security_events_count IGNORE NULLS) OVER w AS security_events_count, last_value(last_inspection IGNORE NULLS) OVER w AS last_inspection,
             row_number() OVER (PARTITION BY tree_id, seen ORDER BY stored DESC, change_id DESC) AS latest
      FROM o WINDOW w AS (PARTITION BY tree_id ORDER BY seen, stored, change_id ROWS UNBOUNDED PRECEDING)),
m AS (SELECT *, hash(health_status, maturity_index, fungal_threat_level, height_meters, security_events_count, last_inspection) AS state FROM f WHERE latest = 1),
c AS (SELECT * FROM (SELECT *, lag(state) OVER (PARTITION BY tree_id ORDER BY seen) AS before FROM m) WHERE state IS DISTINCT FROM before)
SELECT c.tree_id, c.seen AS valid_from, lead(c.seen) OVER (PARTITION BY c.tree_id ORDER BY c.seen) AS valid_to, t.farm_id, t.lot_id, t.tree_code, c.health_status,
       c.maturity_index, c.fungal_threat_level, c.height_meters, c.security_events_count, c.last_inspection
FROM c JOIN t ON t.id = c.tree_id
"""


def fungal_threat_forecast(spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of: datetime = FORECAST_START, days: int = 90) -> DataFrame:
    """The fungal threat to expect of every tree in the ``days`` after ``as_of``, next to what was measured then.

    The model learns from the ``days`` before ``as_of`` and is saved as the table ``model`` in ``out_dir``;
    :func:`canopy.operators.forecast.predict` uses it again without training.
    """
    t = Tables(spark, tables_dir)
    trees = t.get("trees", ["lot_id", "fungal_threat_level", "updated_at"])
    known = saved(forecast.measurements(trees, t.get("tree_updates", ["tree_id", "fungal_threat_level", "updated_at"])), "forecast")
    places = trees.select(F.col("id").alias("tree_id"), "lot_id")
    out_dir = output_dir(spark, "fungal_threat_forecast", out_dir, tables_dir, as_of, days)
    span = timedelta(days=days)
    write_once(forecast.learn(known, places, as_of - span, as_of), f"{out_dir}/model")
    predicted = forecast.predict(read_back(spark, f"{out_dir}/model"), known, places, as_of)
    return predicted.join(forecast.later_means(known, as_of, as_of + span), "tree_id", "left").select("tree_id", "actual_threat", "predicted_threat")
