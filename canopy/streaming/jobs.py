"""Streaming jobs: security totals, weather alerts, statement timings, request latency.

Every job reads its feed with a fresh or existing checkpoint under
``out_dir`` and returns the current result after processing what is there.
Re-sent rows are exact copies, dropped by a streaming de-duplication on the
row id.  Rows count however late they arrive, so no watermark bounds that
state: it grows with the number of distinct ids, which is why long-running
streams should use the RocksDB state store (see ``canopy.session.RECOMMENDED``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.functions.numbers import exact_mean
from canopy.functions.text import norm_severity
from canopy.functions.timeline import with_earlier
from canopy.operators import weather as wx
from canopy.sources.storage import finished_dir, new_run_dir, write_once
from canopy.sources.tables import Tables
from canopy.streaming.runner import (
    change_log_writer,
    epoch_path,
    latest_per_key,
    read_current,
    read_log,
    run_append_to,
    run_available,
    snapshot_writer,
    stream_table,
)

def _dedupe(stream: DataFrame, key: str = "id") -> DataFrame:
    return stream.dropDuplicates([key])


TREE_TOTALS_SCHEMA = "tree_id bigint, total_events bigint, critical_events bigint, unresolved_events bigint, last_event_ts timestamp"


def security_events_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-farm event, critical and unresolved totals kept current from the event feed.

    Invalid events (unknown severity) go to a quarantine table; valid ones are totalled for each tree, and
    each epoch appends only the trees it changed. Trees find their farm when the totals are read, through the lots as they are
    then, so events that came before their tree or lot was registered count as soon as it is.
    """
    out_dir = out_dir or new_run_dir(spark, "security_events_stream")
    events = stream_table(spark, tables_dir, "security_events").withColumn("sev", norm_severity(F.col("severity")))
    run_append_to(_dedupe(events.where(F.col("sev").isNull()).drop("sev")), f"{out_dir}/checkpoints/quarantine", f"{out_dir}/quarantine")
    per_tree = (
        _dedupe(events.where(F.col("sev").isNotNull() & F.col("tree_id").isNotNull()))
        .groupBy("tree_id")
        .agg(
            F.count("*").alias("total_events"),
            F.count_if(F.col("sev") == "critical").alias("critical_events"),
            F.count_if((F.col("sev") == "critical") | F.coalesce(~F.col("resolved"), F.lit(True))).alias("unresolved_events"),
            F.max("ts").alias("last_event_ts"),
        )
    )
    run_available(per_tree, f"{out_dir}/checkpoints/tree_totals", change_log_writer(f"{out_dir}/tree_totals"), output_mode="update")
    totals = latest_per_key(read_log(spark, f"{out_dir}/tree_totals", TREE_TOTALS_SCHEMA), ["tree_id"])
    t = Tables(spark, tables_dir)
    trees, lots = t.get("trees", ["lot_id"]).withColumnRenamed("id", "tree_id"), t.get("lots", ["farm_id"]).withColumnRenamed("id", "lot_id")
    sums = [F.sum(c).alias(c) for c in ("total_events", "critical_events", "unresolved_events")]
    return totals.join(trees, "tree_id").join(lots, "lot_id").groupBy("farm_id").agg(*sums, F.max("last_event_ts").alias("last_event_ts"))


def farm_waves(events: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Waves of ``events`` (farm_id, id, tree_id, ts, critical): each comes at most the gap after the one before it on its farm."""
    ordered = with_earlier(events, "farm_id", ["ts", "id"], {"before": F.col("ts")})
    late = F.unix_micros("ts") - F.unix_micros("before") > gap_minutes * 60_000_000
    started = ordered.withColumn("started", F.when(F.col("before").isNull() | late, F.col("ts")))
    waves = with_earlier(started, "farm_id", ["ts", "id"], {"running": F.col("started")}).groupBy("farm_id", F.coalesce("started", "running").alias("start_ts"))
    return waves.agg(F.max("ts").alias("end_ts"), F.count("*").alias("events"), F.count_if("critical").alias("critical_events"), F.count_distinct("tree_id").alias("trees"))


def incident_waves_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None, gap_minutes: int = 60) -> DataFrame:
    """Waves of incidents on each farm, those that are still going on included.

    The stream appends each valid event once, and waves are formed from all events when they are read: a late event may
    join two waves, and one may come before its tree is registered. So the report is right after every micro-batch.
    """
    out_dir = out_dir or new_run_dir(spark, "incident_waves_stream")
    feed = stream_table(spark, tables_dir, "security_events").withColumn("sev", norm_severity(F.col("severity")))
    valid = _dedupe(feed.where(F.col("sev").isNotNull() & F.col("tree_id").isNotNull())).select("id", "tree_id", "ts", (F.col("sev") == "critical").alias("critical"))
    run_available(valid, f"{out_dir}/checkpoints/events", change_log_writer(f"{out_dir}/events"), output_mode="append")
    t = Tables(spark, tables_dir)
    trees, lots = t.get("trees", ["lot_id"]).withColumnRenamed("id", "tree_id"), t.get("lots", ["farm_id"]).withColumnRenamed("id", "lot_id")
    events = read_log(spark, f"{out_dir}/events", "id bigint, tree_id bigint, ts timestamp, critical boolean")
    return farm_waves(events.join(trees, "tree_id").join(lots, "lot_id").select("farm_id", "id", "tree_id", "ts", "critical"), gap_minutes)


WEATHER_SCHEMA = (
    "lot_id bigint, reading_id bigint, ts timestamp, condition string, temperature double, "
    "humidity double, rainfall double, wind_speed double, favorable boolean, alert boolean"
)


def newer_readings(batch: DataFrame, current: DataFrame) -> DataFrame:
    """Readings of ``batch`` that are newer (by ts, then reading id) than their lot's row in ``current``, each
    with ``alert_changed``: whether its alert flag differs from that of the reading before it.

    A lot without a reading before counts as not alerting. Only readings of one batch are ordered here.
    """
    known = current.select("lot_id", F.col("ts").alias("known_ts"), F.col("reading_id").alias("known_id"), F.col("alert").alias("known_alert"))
    later = (F.col("ts") > F.col("known_ts")) | ((F.col("ts") == F.col("known_ts")) & (F.col("reading_id") > F.col("known_id")))
    fresh = batch.dropDuplicates(["reading_id"]).join(known, "lot_id", "left").where(F.col("known_ts").isNull() | later)
    before = F.lag("alert").over(Window.partitionBy("lot_id").orderBy("ts", "reading_id"))
    changed = F.col("alert") != F.coalesce(before, "known_alert", F.lit(False))
    return fresh.select(*batch.columns, changed.alias("alert_changed"))


def newest_per_lot(readings: DataFrame) -> DataFrame:
    """The reading with the greatest ts of each lot, ties by greatest reading id."""
    others = [c for c in readings.columns if c not in ("lot_id", "ts", "reading_id")]
    best = readings.groupBy("lot_id").agg(F.max(F.struct("ts", "reading_id", *others)).alias("r"))
    return best.select("lot_id", "r.*").select(*readings.columns)


def weather_alert_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each lot's newest reading and flags kept current; alert-state changes go to an alert sink.

    Each epoch compares its readings with the table of the epoch before and
    writes the next one, so a late reading replaces the current one only when it
    is newer and re-sent copies change nothing.  Every change of a lot's alert
    flag, also within one epoch, is first appended to ``alerts``.  Lots are looked up when
    the table is read, so a lot that is registered after its readings has them too.
    """
    out_dir = out_dir or new_run_dir(spark, "weather_alert_stream")
    flagged = wx.with_flags(
        stream_table(spark, tables_dir, "weather_readings").select(
            "lot_id",
            F.col("id").alias("reading_id"),
            "ts",
            F.lower(F.trim(F.col("condition"))).alias("condition"),
            "temperature",
            "humidity",
            "rainfall",
            "wind_speed",
        )
    )
    table = f"{out_dir}/lots"

    def advance(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        if finished_dir(session, epoch_path(table, epoch)):
            return
        current = read_current(session, table, WEATHER_SCHEMA)
        changes = newer_readings(batch, current).where("alert_changed")
        write_once(
            changes.select("lot_id", "reading_id", "ts", "alert", F.lit(epoch).alias("epoch")), f"{out_dir}/alerts/epoch={epoch:012d}"
        )
        write_once(newest_per_lot(current.unionByName(batch)), epoch_path(table, epoch))

    run_available(flagged, f"{out_dir}/checkpoints/readings", advance, output_mode="append")
    lots = Tables(spark, tables_dir).get("lots", ["farm_id"]).withColumnRenamed("id", "lot_id")
    current = read_current(spark, table, WEATHER_SCHEMA).join(lots, "lot_id")
    return current.select("lot_id", "farm_id", *[c for c in current.columns if c not in ("lot_id", "farm_id")])


QUERY_STATS_SCHEMA = (
    "total_queries bigint, avg_query_time double, min_query_time double, max_query_time double, "
    "slow_queries_count bigint, slow_queries_retained bigint"
)


def query_stats_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None, slow: float = 0.5) -> DataFrame:
    """The statement-timing summary kept current; a new checkpoint is a reset."""
    out_dir = out_dir or new_run_dir(spark, "query_stats_stream")
    log = stream_table(spark, tables_dir, "query_log")
    t = F.col("execution_time")
    agg = log.agg(
        F.count("*").alias("total_queries"),
        F.sum(t.cast("decimal(38,12)")).alias("s"),
        F.min(t).alias("mn"),
        F.max(t).alias("mx"),
        F.count_if(t > F.lit(float(slow))).alias("slow_queries_count"),
    )

    def finish(batch: DataFrame) -> DataFrame:
        n = F.col("total_queries")
        return batch.select(
            "total_queries",
            F.coalesce(F.round(F.try_divide(F.col("s").cast("double"), n.cast("double")), 4), F.lit(0.0)).alias("avg_query_time"),
            F.coalesce(F.round("mn", 4), F.lit(0.0)).alias("min_query_time"),
            F.coalesce(F.round("mx", 4), F.lit(0.0)).alias("max_query_time"),
            "slow_queries_count",
            F.least(F.col("slow_queries_count"), F.lit(50)).cast("bigint").alias("slow_queries_retained"),
        )

    run_available(agg, f"{out_dir}/checkpoints/stats", snapshot_writer(f"{out_dir}/stats", finish))
    current = read_current(spark, f"{out_dir}/stats", QUERY_STATS_SCHEMA)
    return current


REQUEST_LATENCY_SCHEMA = (
    "endpoint string, window_start timestamp, requests bigint, successes bigint, avg_response_time double, "
    "min_response_time double, max_response_time double"
)


def request_latency_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per endpoint and UTC hour: requests, successes and success latency, every row counted.

    Update mode: each epoch appends only the (endpoint, hour) rows it changed,
    so a micro-batch costs what it reads rather than the whole history; the
    current table is the newest row per (endpoint, hour).
    """
    out_dir = out_dir or new_run_dir(spark, "request_latency_stream")
    req = _dedupe(stream_table(spark, tables_dir, "request_log"))
    ok_time = F.when(F.col("success") & F.col("response_time").isNotNull(), F.col("response_time"))
    agg = req.groupBy("endpoint", F.window("ts", "1 hour").alias("w")).agg(
        F.count("*").alias("requests"),
        F.count_if(F.coalesce(F.col("success"), F.lit(False))).alias("successes"),
        exact_mean(ok_time).alias("avg_response_time"),
        F.min(ok_time).alias("min_response_time"),
        F.max(ok_time).alias("max_response_time"),
    ).select(
        "endpoint",
        F.col("w.start").alias("window_start"),
        "requests",
        "successes",
        "avg_response_time",
        "min_response_time",
        "max_response_time",
    )
    run_available(agg, f"{out_dir}/checkpoints/hourly", change_log_writer(f"{out_dir}/hourly"), output_mode="update")
    log = read_log(spark, f"{out_dir}/hourly", REQUEST_LATENCY_SCHEMA)
    return latest_per_key(log, ["endpoint", "window_start"]).select(*[c.split(" ")[0] for c in REQUEST_LATENCY_SCHEMA.split(", ")])


# DuckDB statements of the final results over the whole tables.

SECURITY_EVENTS_STREAM_SQL = """
WITH e AS (SELECT DISTINCT id, tree_id, lower(trim(severity)) AS sev, resolved, ts FROM security_events),
j AS (SELECT l.farm_id, e.* FROM e JOIN (SELECT DISTINCT id, lot_id FROM trees) t ON e.tree_id = t.id
      JOIN (SELECT DISTINCT id, farm_id FROM lots) l ON t.lot_id = l.id
      WHERE e.sev IN ('low', 'medium', 'high', 'critical'))
SELECT farm_id, COUNT(*) AS total_events, COUNT(*) FILTER (WHERE sev = 'critical') AS critical_events,
       COUNT(*) FILTER (WHERE sev = 'critical' OR resolved IS NOT TRUE) AS unresolved_events, MAX(ts) AS last_event_ts
FROM j GROUP BY farm_id
"""

INCIDENT_WAVES_STREAM_SQL = """
WITH e AS (SELECT DISTINCT s.id, s.tree_id, s.ts, lower(trim(s.severity)) = 'critical' AS critical, l.farm_id
           FROM security_events s JOIN trees t ON t.id = s.tree_id JOIN lots l ON l.id = t.lot_id
           WHERE lower(trim(s.severity)) IN ('low', 'medium', 'high', 'critical')),
g AS (SELECT *, COALESCE(ts - lag(ts) OVER (PARTITION BY farm_id ORDER BY ts, id) > INTERVAL 1 HOUR, true) AS starts FROM e),
w AS (SELECT *, COUNT(*) FILTER (starts) OVER (PARTITION BY farm_id ORDER BY ts, id) AS wave FROM g)
SELECT farm_id, MIN(ts) AS start_ts, MAX(ts) AS end_ts, COUNT(*) AS events, COUNT(*) FILTER (critical) AS critical_events, COUNT(DISTINCT tree_id) AS trees
FROM w GROUP BY farm_id, wave
"""

WEATHER_ALERT_STREAM_SQL = """
WITH r AS (SELECT * FROM (SELECT w.*, row_number() OVER (PARTITION BY lot_id ORDER BY ts DESC, id DESC) AS rn
                          FROM (SELECT DISTINCT * FROM weather_readings) w) WHERE rn = 1)
SELECT r.lot_id, l.farm_id, r.id AS reading_id, r.ts, lower(trim(r.condition)) AS condition, r.temperature, r.humidity,
       r.rainfall, r.wind_speed,
       COALESCE(temperature BETWEEN 24 AND 30 AND humidity BETWEEN 65 AND 85 AND rainfall < 10, false) AS favorable,
       COALESCE(temperature > 35 OR temperature < 18 OR rainfall > 30 OR wind_speed > 40, false) AS alert
FROM r JOIN (SELECT DISTINCT id, farm_id FROM lots) l ON r.lot_id = l.id
"""

QUERY_STATS_STREAM_SQL = """
SELECT COUNT(*) AS total_queries, COALESCE(ROUND(AVG(execution_time), 4), 0) AS avg_query_time,
       COALESCE(ROUND(MIN(execution_time), 4), 0) AS min_query_time, COALESCE(ROUND(MAX(execution_time), 4), 0) AS max_query_time,
       COUNT(*) FILTER (WHERE execution_time > 0.5) AS slow_queries_count,
       LEAST(COUNT(*) FILTER (WHERE execution_time > 0.5), 50) AS slow_queries_retained
FROM query_log
"""

REQUEST_LATENCY_STREAM_SQL = """
SELECT endpoint, time_bucket(INTERVAL 1 HOUR, ts) AS window_start, COUNT(*) AS requests,
       COUNT(*) FILTER (WHERE success) AS successes,
       AVG(response_time) FILTER (WHERE success AND response_time IS NOT NULL) AS avg_response_time,
       MIN(response_time) FILTER (WHERE success AND response_time IS NOT NULL) AS min_response_time,
       MAX(response_time) FILTER (WHERE success AND response_time IS NOT NULL) AS max_response_time
FROM (SELECT DISTINCT * FROM request_log)
GROUP BY endpoint, time_bucket(INTERVAL 1 HOUR, ts)
"""
