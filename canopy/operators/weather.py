"""Weather rules for cocoa: favourable and alert flags, current reading per lot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.functions.dates import utc_day
from canopy.functions.numbers import exact_mean
from canopy.functions.text import norm
from canopy.functions.timeline import with_earlier
from canopy.sources.storage import saved


def favorable(temp: Column, humidity: Column, rain: Column) -> Column:
    """24-30 degC, 65-85 % humidity and under 10 mm rain; unknown counts as false."""
    return F.coalesce(temp.between(24, 30) & humidity.between(65, 85) & (rain < 10), F.lit(False))


def alert(temp: Column, rain: Column, wind: Column) -> Column:
    """Over 35 or under 18 degC, over 30 mm rain or over 40 km/h wind.

    Three-valued OR: a known true comparison wins over unknown ones.
    """
    return F.coalesce((temp > 35) | (temp < 18) | (rain > 30) | (wind > 40), F.lit(False))


def weather_flags(readings: DataFrame) -> DataFrame:
    t, h, r, w = (F.col(c) for c in ("temperature", "humidity", "rainfall", "wind_speed"))
    return readings.select("id", "lot_id", "ts", favorable(t, h, r).alias("favorable"), alert(t, r, w).alias("alert"))


READING_FIELDS = ["ts", "id", "condition", "temperature", "humidity", "rainfall", "wind_speed"]


def latest_reading(readings: DataFrame, key: str = "lot_id") -> DataFrame:
    """The reading with the greatest ts per key, ties by greater reading id.

    ``max`` over a struct ordered (ts, id) is an ordinary partial aggregate, so
    a lot with many readings costs one row per task in the shuffle.
    """
    latest = readings.groupBy(key).agg(F.max(F.struct(*READING_FIELDS)).alias("r"))
    return latest.select(
        key,
        F.col("r.id").alias("reading_id"),
        F.col("r.ts").alias("ts"),
        norm(F.col("r.condition")).alias("condition"),
        F.col("r.temperature").alias("temperature"),
        F.col("r.humidity").alias("humidity"),
        F.col("r.rainfall").alias("rainfall"),
        F.col("r.wind_speed").alias("wind_speed"),
    )


def with_flags(df: DataFrame) -> DataFrame:
    t, h, r, w = (F.col(c) for c in ("temperature", "humidity", "rainfall", "wind_speed"))
    return df.withColumn("favorable", favorable(t, h, r)).withColumn("alert", alert(t, r, w))


def current_weather(readings: DataFrame, lots: DataFrame, as_of, lot_numbers=None) -> DataFrame:
    """Per lot of a known farm lot table: the latest reading at or before ``as_of``, flagged."""
    lt = lots.select(F.col("id").alias("lot_id"), "farm_id", "lot_number")
    if lot_numbers:
        nums = [lot_numbers] if isinstance(lot_numbers, int) else list(lot_numbers)
        lt = lt.where(F.col("lot_number").isin([int(n) for n in nums]))
    r = readings.where(F.col("ts") <= F.lit(as_of).cast("timestamp"))
    cur = latest_reading(r.join(lt.select("lot_id"), "lot_id", "left_semi"))
    return with_flags(cur.join(lt, "lot_id", "inner"))


def weather_report(readings: DataFrame, lots: DataFrame, as_of, lot_numbers=None) -> DataFrame:
    """Current weather per lot with per-farm counts of favourable and alert lots."""
    cur = current_weather(readings, lots, as_of, lot_numbers)
    totals = cur.groupBy("farm_id").agg(
        F.count_if("favorable").alias("favorable_lots"), F.count_if("alert").alias("alert_lots")
    )
    return cur.join(totals, "farm_id").select(
        "farm_id",
        "lot_id",
        "lot_number",
        "reading_id",
        "condition",
        "temperature",
        "humidity",
        "rainfall",
        "wind_speed",
        "ts",
        "favorable",
        "alert",
        "favorable_lots",
        "alert_lots",
    )


def lot_weather_daily(readings: DataFrame, lots: DataFrame) -> DataFrame:
    """Per lot of a known lot and UTC day: reading count, temperature range and mean,
    mean humidity, total rain, strongest wind, and readings flagged favourable or alert."""
    t, h, r, w = (F.col(c) for c in ("temperature", "humidity", "rainfall", "wind_speed"))
    lt = lots.select(F.col("id").alias("lot_id"), "farm_id")
    return (
        readings.join(lt, "lot_id")
        .groupBy("lot_id", "farm_id", utc_day(F.col("ts")).alias("day"))
        .agg(
            F.count("*").alias("readings"),
            F.min(t).alias("min_temperature"),
            exact_mean(t).alias("avg_temperature"),
            F.max(t).alias("max_temperature"),
            exact_mean(h).alias("avg_humidity"),
            F.sum(r).alias("total_rainfall"),
            F.max(w).alias("max_wind_speed"),
            F.count_if(favorable(t, h, r)).alias("favorable_readings"),
            F.count_if(alert(t, r, w)).alias("alert_readings"),
        )
    )


def incident_weather(events: DataFrame, trees: DataFrame, readings: DataFrame) -> DataFrame:
    """Every event with the reading last taken on its tree's lot at or before it; NULLs where there is none."""
    measures = ["condition", "temperature", "humidity", "rainfall", "wind_speed"]
    asked, named = events.select(F.col("id").alias("event_id"), "tree_id", "ts"), F.col("tree_id").isNotNull()
    # Events that name no tree are many, and a join would bring all of them to one task.
    placed = asked.where(named).join(trees.select(F.col("id").alias("tree_id"), "lot_id"), "tree_id", "left")
    placed = saved(placed.unionByName(asked.where(~named), allowMissingColumns=True), "incident-weather")
    taken = readings.select("lot_id", "ts", F.lit(0).alias("kind"), "id", F.struct(F.col("id").alias("reading_id"), F.col("ts").alias("reading_ts"), *measures).alias("taken"))
    asked = placed.where(F.col("lot_id").isNotNull()).select("lot_id", "ts", F.lit(1).alias("kind"), F.col("event_id").alias("id"), "tree_id")
    # Readings come before events of the same moment, so an event finds the last one up to its own time.
    joined = with_earlier(asked.unionByName(taken, allowMissingColumns=True), "lot_id", ["ts", "kind", "id"], {"r": F.col("taken")})
    found = joined.where("kind = 1").select(F.col("id").alias("event_id"), "tree_id", "ts", "lot_id", "r.*")
    found = found.unionByName(placed.where(F.col("lot_id").isNull()), allowMissingColumns=True)
    flag = F.when(F.col("reading_id").isNotNull(), alert(F.col("temperature"), F.col("rainfall"), F.col("wind_speed")))
    return found.withColumn("condition", norm(F.col("condition"))).withColumn("alert", flag)


def alert_spells(readings: DataFrame, lots: DataFrame) -> DataFrame:
    """Unbroken runs of alert readings per known lot, with the reading that ended each.

    All alerts of a run have the same last calm reading before them, and so has the calm reading that ends it:
    grouped by that reading, a run is one row, however long it is.
    """
    flagged = readings.select("lot_id", "ts", "id", alert(F.col("temperature"), F.col("rainfall"), F.col("wind_speed")).alias("alert"))
    runs = with_earlier(flagged, "lot_id", ["ts", "id"], {"calm": F.when(~F.col("alert"), F.struct("ts", "id"))})
    in_run = lambda c: F.when(F.col("alert"), c)
    spells = runs.groupBy("lot_id", "calm").agg(
        F.min(in_run(F.struct("ts", "id")))["id"].alias("first_reading_id"),
        F.min(in_run(F.col("ts"))).alias("start_ts"),
        F.max(in_run(F.col("ts"))).alias("end_ts"),
        F.count_if("alert").alias("readings"),
        F.min(F.when(~F.col("alert"), F.col("ts"))).alias("cleared_ts"),
    )
    known = spells.where("readings > 0").join(lots.select(F.col("id").alias("lot_id"), "farm_id"), "lot_id")
    return known.select("first_reading_id", "lot_id", "farm_id", "start_ts", "end_ts", "readings", "cleared_ts")
