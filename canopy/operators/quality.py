"""Audits of the registry and feed tables: declared constraints, value ranges,
requests for unknown keys, and table counts.

Row-local rules are evaluated in one pass per table (an array of breached
rules exploded into rows); key rules are aggregates and anti joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.functions.dates import utc_day
from canopy.functions.numbers import exact_mean
from canopy.functions.text import SEVERITIES, TREE_RECORD_STATUSES, WEATHER_CONDITIONS
from canopy.sources.schemas import MAX_LENGTHS, NATURAL_KEYS, REQUIRED
from canopy.sources.storage import saved

VIOLATION_COLUMNS = ["table_name", "id", "rule", "column_name"]


def _breached(rules: list[tuple[Column, str, str]]) -> Column:
    """The (rule, column_name) of every (condition, rule, column) that holds, as an array."""
    return F.array_compact(F.array(*[F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"))) for cond, rule, col in rules]))


def _explode_rules(df: DataFrame, table: str, id_col: Column, rules: list[tuple[Column, str, str]]) -> DataFrame:
    """Rows (table, id, rule, column) for every (condition, rule, column) that holds."""
    return df.select(
        F.lit(table).alias("table_name"), id_col.alias("id"), F.explode(_breached(rules)).alias("h")
    ).select("table_name", "id", "h.rule", "h.column_name")


def audit_rows(raw: DataFrame, name: str) -> DataFrame:
    """One row per id of a registry table: its number of raw rows ``n``, its keys, and the row rules it breaches.

    It is written once, so that the key rules read these few columns and not the table again.
    """
    rules = [(F.col(c).isNull(), "not_null", c) for c in REQUIRED[name]]
    rules += [(F.length(F.col(c)) > n, "length", c) for c, n in MAX_LENGTHS[name].items()]
    keys = dict.fromkeys([*NATURAL_KEYS[name], *(c for c in ("farm_id", "lot_id") if c in raw.columns)])
    rows = raw.select("id", F.struct(*keys, _breached(rules).alias("breached")).alias("row"))
    return saved(rows.groupBy("id").agg(F.count("*").alias("n"), F.first("row").alias("row")).select("id", "n", "row.*"), "audit")


def shared_natural_keys(rows: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Ids whose natural key (all parts non-NULL) is held by another id."""
    nn = rows.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    shared = nn.groupBy(*keys).agg(F.count("*").alias("n")).where(F.col("n") > 1).select(*keys)
    return nn.join(shared, keys, "left_semi").select(
        F.lit(table).alias("table_name"), F.col("id"), F.lit("unique").alias("rule"), F.lit(",".join(keys)).alias("column_name")
    )


def _missing_parent(child: DataFrame, parent: DataFrame, table: str, fk: str) -> DataFrame:
    return (
        child.where(F.col(fk).isNotNull())
        .join(parent.select(F.col("id").alias(fk)), fk, "left_anti")
        .select(F.lit(table).alias("table_name"), "id", F.lit("foreign_key").alias("rule"), F.lit(fk).alias("column_name"))
    )


def constraint_violations(
    farms_raw: DataFrame, lots_raw: DataFrame, trees_raw: DataFrame
) -> DataFrame:
    """Breaches of primary keys, natural keys, required columns, references and
    declared text lengths, one row per (table, id, rule, column)."""
    farms, lots, trees = (audit_rows(raw, name) for raw, name in ((farms_raw, "farms"), (lots_raw, "lots"), (trees_raw, "trees")))
    parts = []
    for name, rows in (("farms", farms), ("lots", lots), ("trees", trees)):
        repeated = F.when(F.col("n") > 1, F.array(F.struct(F.lit("duplicate_key").alias("rule"), F.lit("id").alias("column_name"))))
        breached = rows.select("id", F.explode(F.concat("breached", F.coalesce(repeated, F.array()))).alias("b"))
        parts.append(breached.select(F.lit(name).alias("table_name"), "id", "b.rule", "b.column_name"))
        keys = NATURAL_KEYS[name]
        parts.append(shared_natural_keys(rows.select("id", *keys), name, keys))
    parts.append(_missing_parent(lots.select("id", "farm_id"), farms, "lots", "farm_id"))
    parts.append(_missing_parent(trees.select("id", "farm_id"), farms, "trees", "farm_id"))
    parts.append(_missing_parent(trees.select("id", "lot_id"), lots, "trees", "lot_id"))
    mismatch = (
        trees.select("id", "farm_id", "lot_id")
        .join(lots.select(F.col("id").alias("lot_id"), F.col("farm_id").alias("lot_farm_id")), "lot_id")
        .where(F.col("farm_id") != F.col("lot_farm_id"))
        .select(F.lit("trees").alias("table_name"), "id", F.lit("farm_mismatch").alias("rule"), F.lit("farm_id").alias("column_name"))
    )
    parts.append(mismatch)
    return reduce(DataFrame.unionByName, parts)


def _outside(c: Column, lo=None, hi=None, lo_strict=False) -> Column:
    cond = F.lit(False)
    if lo is not None:
        cond = cond | ((c <= lo) if lo_strict else (c < lo))
    if hi is not None:
        cond = cond | (c > hi)
    return F.coalesce(cond, F.lit(False))


def _not_in(c: Column, values: list[str]) -> Column:
    return F.coalesce(~c.isin(values), F.lit(False))


def _point_rules(col: str, lat: str = "lat", lng: str = "lng"):
    return [
        (_outside(F.col(col)[lat], -90, 90), "range", f"{col}.{lat}"),
        (_outside(F.col(col)[lng], -180, 180), "range", f"{col}.{lng}"),
    ]


def range_violations(
    farms: DataFrame,
    lots: DataFrame,
    trees: DataFrame,
    tree_records: DataFrame,
    security_events: DataFrame,
    weather_readings: DataFrame,
) -> DataFrame:
    """Values outside the bounds and value lists of the record models, one row per
    (table, row id as text, column); NULL never breaches."""
    m = "metrics"
    specs = [
        ("farms", farms, _point_rules("location")),
        (
            "lots",
            lots,
            _point_rules("centroid")
            + [
                (_outside(F.col("area_hectares"), lo=0, lo_strict=True), "range", "area_hectares"),
                (_outside(F.col("lot_number"), lo=1), "range", "lot_number"),
            ],
        ),
        (
            "trees",
            trees,
            _point_rules("location")
            + [
                (_outside(F.col("maturity_index"), 0, 100), "range", "maturity_index"),
                (_outside(F.col("fungal_threat_level"), 0, 100), "range", "fungal_threat_level"),
                (_outside(F.col("age_years"), lo=1), "range", "age_years"),
                (_outside(F.col("security_events_count"), lo=0), "range", "security_events_count"),
            ],
        ),
        (
            "tree_records",
            tree_records,
            _point_rules("location", "latitude", "longitude")
            + [
                (_outside(F.col("lot_id"), lo=1), "range", "lot_id"),
                (_outside(F.col(m)["maturity_index"], 0, 100), "range", "metrics.maturity_index"),
                (_outside(F.col(m)["fungal_threat"], 0, 100), "range", "metrics.fungal_threat"),
                (_outside(F.col(m)["canopy_grading"], 0, 100), "range", "metrics.canopy_grading"),
                (_outside(F.col(m)["tree_density"], 0, 100), "range", "metrics.tree_density"),
                (_outside(F.col(m)["tree_age"], lo=1), "range", "metrics.tree_age"),
                (_outside(F.col(m)["security_events"], lo=0), "range", "metrics.security_events"),
                (_not_in(F.col("status"), TREE_RECORD_STATUSES), "range", "status"),
            ],
        ),
        ("security_events", security_events, [(_not_in(F.col("severity"), SEVERITIES), "range", "severity")]),
        (
            "weather_readings",
            weather_readings,
            [
                (_outside(F.col("humidity"), 0, 100), "range", "humidity"),
                (_outside(F.col("rainfall"), lo=0), "range", "rainfall"),
                (_outside(F.col("wind_speed"), lo=0), "range", "wind_speed"),
                (_not_in(F.col("condition"), WEATHER_CONDITIONS), "range", "condition"),
            ],
        ),
    ]
    parts = [_explode_rules(df, name, F.col("id").cast("string"), rules) for name, df, rules in specs]
    out = reduce(DataFrame.unionByName, parts)
    return out.select("table_name", F.col("id").alias("row_id"), "column_name").distinct()


def data_quality_report(constraints: DataFrame, ranges: DataFrame) -> DataFrame:
    """Breaches and distinct offending rows per (table, rule, column)."""
    c = constraints.select("table_name", F.col("id").cast("string").alias("row_id"), "rule", "column_name")
    r = ranges.select("table_name", "row_id", F.lit("range").alias("rule"), "column_name")
    return (
        c.unionByName(r)
        .groupBy("table_name", "rule", "column_name")
        .agg(F.count("*").alias("breaches"), F.count_distinct("row_id").alias("distinct_rows"))
    )


def unknown_references(requests: DataFrame, farms: DataFrame, lots: DataFrame) -> DataFrame:
    """Slugs and lot numbers that requests named but that do not exist."""
    seg = F.split(F.col("endpoint"), "/", -1)
    is_farm_path = (F.size(seg) >= 3) & (seg.getItem(0) == "") & (seg.getItem(1) == "farms") & (seg.getItem(2) != "")
    lot_text = seg.getItem(4)
    has_lot = (F.size(seg) >= 5) & (seg.getItem(3) == "lots") & lot_text.rlike(r"^[0-9]+$")
    req = requests.where(is_farm_path).select(
        "id",
        seg.getItem(2).alias("slug"),
        F.when(has_lot, lot_text.try_cast("int")).alias("lot_number"),
    )
    slugs = farms.select("slug").where(F.col("slug").isNotNull()).distinct()
    farm_kind = (
        req.join(slugs, "slug", "left_anti")
        .groupBy("slug")
        .agg(F.count("*").alias("requests"))
        .select(F.lit("farm").alias("kind"), "slug", F.lit(None).cast("int").alias("lot_number"), "requests")
    )
    slug_lots = (
        farms.select(F.col("id").alias("farm_id"), "slug")
        .join(lots.select("farm_id", "lot_number"), "farm_id")
        .select("slug", "lot_number")
        .distinct()
    )
    lot_kind = (
        req.where(F.col("lot_number").isNotNull())
        .join(slugs, "slug", "left_semi")
        .join(slug_lots, ["slug", "lot_number"], "left_anti")
        .groupBy("slug", "lot_number")
        .agg(F.count("*").alias("requests"))
        .select(F.lit("lot").alias("kind"), "slug", "lot_number", "requests")
    )
    return farm_kind.unionByName(lot_kind)


def table_counts(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Raw rows and distinct first-column values of every table, in one job."""
    parts = [
        df.agg(F.count("*").alias("rows"), F.count_distinct(F.col(key)).alias("distinct_ids")).select(
            F.lit(name).alias("table_name"), "rows", "distinct_ids"
        )
        for name, (df, key) in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def feed_arrivals(feed: str, raw: DataFrame, key: str, event_time: str, late_seconds: int = 86400) -> DataFrame:
    """Per UTC day of arrival: rows received, distinct rows, re-sent copies, and how
    late distinct rows arrived after their event time."""
    per_id = raw.groupBy(key).agg(
        F.count("*").alias("copies"),
        F.first("received_at").alias("received_at"),
        F.first(event_time).alias("event_time"),
    )
    lag = (F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("event_time"))) / 1e6
    return (
        per_id.groupBy(utc_day(F.col("received_at")).alias("day"))
        .agg(
            F.sum("copies").alias("rows"),
            F.count("*").alias("distinct_rows"),
            F.count_if(lag > late_seconds).alias("late_rows"),
            exact_mean(lag).alias("avg_lag_seconds"),
            F.max(lag).alias("max_lag_seconds"),
        )
        .select(
            F.lit(feed).alias("feed"),
            "day",
            "rows",
            "distinct_rows",
            (F.col("rows") - F.col("distinct_rows")).alias("resent_rows"),
            "late_rows",
            "avg_lag_seconds",
            "max_lag_seconds",
        )
    )
