"""Loading the raw farm, lot and tree files into clean, validated tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.sources.schemas import REQUIRED, SCHEMAS
from canopy.sources.sinks import clustered_write
from canopy.sources.storage import finished_dir, new_run_dir, read_back, write_once
from canopy.sources.tables import keys_are_unique, mark_keys_unique, table_path

# Values of columns that a raw file may lack; an explicit NULL stays NULL.
COLUMN_DEFAULTS = {
    "lots": {"tree_density": 0},
    "trees": {
        "health_status": "healthy",
        "maturity_index": 0,
        "fungal_threat_level": 0,
        "security_events_count": 0,
    },
}

NATURAL_KEYS = {"farms": ["slug"], "lots": ["farm_id", "lot_number"], "trees": ["tree_code"]}


def typed_scan(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Raw rows under the declared schema; columns the file lacks get their defaults."""
    path = table_path(tables_dir, table)
    present = set(spark.read.parquet(path).columns)
    df = spark.read.schema(SCHEMAS[table]).parquet(path)
    cols = []
    for f in SCHEMAS[table].fields:
        default = COLUMN_DEFAULTS.get(table, {}).get(f.name)
        if f.name not in present and default is not None:
            cols.append(F.lit(default).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def _out_of(c: Column, lo=None, hi=None, lo_open=False) -> Column:
    cond = F.lit(False)
    if lo is not None:
        cond = cond | ((c <= lo) if lo_open else (c < lo))
    if hi is not None:
        cond = cond | (c > hi)
    return F.coalesce(cond, F.lit(False))


def _bad_point(p: Column) -> Column:
    return _out_of(p["lat"], -90, 90) | _out_of(p["lng"], -180, 180)


def _later_copy_of_key(rows: DataFrame, keys: list[str]) -> Column:
    return F.col("_first_id").isNotNull() & (F.col("_first_id") != F.col("id"))


def _with_key_winner(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Attach the id of the first row (created_at, then id) holding the same natural key."""
    nn = rows.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    first = nn.groupBy(*keys).agg(F.min(F.struct("created_at", "id"))["id"].alias("_first_id"))
    return rows.join(first, keys, "left")


def validate(table: str, rows: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Rows with an array of reasons (empty when the row loads)."""
    df = _with_key_winner(rows, NATURAL_KEYS[table])
    for fk, parent in parents.items():
        df = df.join(parent.select(F.col("id").alias(fk), F.lit(True).alias(f"_has_{fk}")), fk, "left")
    checks = [(F.col(c).isNull(), f"null_{c}") for c in REQUIRED[table]]
    checks.append((_later_copy_of_key(df, NATURAL_KEYS[table]), "duplicate_natural_key"))
    if table == "farms":
        checks.append((_bad_point(F.col("location")), "coordinates_out_of_range"))
    if table == "lots":
        checks += [
            (_bad_point(F.col("centroid")), "coordinates_out_of_range"),
            (_out_of(F.col("area_hectares"), lo=0, lo_open=True), "area_not_positive"),
        ]
    if table == "trees":
        checks += [
            (_bad_point(F.col("location")), "coordinates_out_of_range"),
            (_out_of(F.col("maturity_index"), 0, 100), "maturity_out_of_range"),
            (_out_of(F.col("fungal_threat_level"), 0, 100), "fungal_threat_out_of_range"),
            (_out_of(F.col("security_events_count"), lo=0), "negative_event_count"),
            (_out_of(F.col("age_years"), lo=1), "age_below_one"),
        ]
    for fk in parents:
        checks.append((F.col(fk).isNotNull() & F.col(f"_has_{fk}").isNull(), f"missing_or_rejected_parent_{fk}"))
    reasons = F.array_compact(F.array(*[F.when(c, F.lit(r)) for c, r in checks]))
    return df.select(*rows.columns, reasons.alias("reasons"))


def load_plantation_tables(
    spark: SparkSession, tables_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load farms, lots and trees into ``target_dir`` once, with a quarantine of rejected rows.

    Clean tables are written as ``<target_dir>/<table>.parquet`` in farm and
    lot ranges and marked as unique by id, so every job can read the target
    folder as its tables folder without a de-duplication shuffle.  When the target already
    holds a finished load it is left as it is; a rerun after a stop finishes
    the missing tables only.  Returns one row of counts per table, as stored with the load.
    """
    target_dir = target_dir or new_run_dir(spark, "load_plantation_tables")
    clean: dict[str, DataFrame] = {}
    parents_of = {"farms": {}, "lots": {"farm_id": "farms"}, "trees": {"farm_id": "farms", "lot_id": "lots"}}
    layout = {"farms": ["id"], "lots": ["farm_id", "id"], "trees": ["farm_id", "lot_id", "id"]}
    counts = []
    for table in ("farms", "lots", "trees"):
        path, counts_path = f"{target_dir}/{table}.parquet", f"{target_dir}/_counts/{table}"
        if not (finished_dir(spark, path) and finished_dir(spark, counts_path)):
            # The checked rows are written once; both outputs and the counts come from them.
            raw = typed_scan(spark, tables_dir, table)
            rows = raw.repartition("id").groupBy(*raw.columns).agg(F.count("*").alias("copies"))
            write_once(validate(table, rows, {fk: clean[p] for fk, p in parents_of[table].items()}), f"{target_dir}/_checked/{table}")
            stored = read_back(spark, f"{target_dir}/_checked/{table}")
            rejected = F.size("reasons") > 0
            write_once(stored.where(rejected).select(F.lit(table).alias("table_name"), "id", "reasons"), f"{target_dir}/quarantine/{table}")
            clustered_write(stored.where(~rejected).drop("reasons", "copies"), path, layout[table], layout[table])
            known = stored.agg(F.coalesce(F.sum("copies"), F.lit(0)).alias("rows_read"), F.count("*").alias("distinct_ids"), F.count_if(rejected).alias("rows_rejected"))
            loaded = known.select(F.lit(table).alias("table_name"), "rows_read", "distinct_ids", (F.col("distinct_ids") - F.col("rows_rejected")).alias("rows_loaded"), "rows_rejected")
            write_once(loaded, counts_path)
        if not keys_are_unique(spark, path):
            # Loaded rows are one per id, so jobs reading this folder skip de-duplication.
            mark_keys_unique(spark, path)
        clean[table] = read_back(spark, path)
        counts.append(read_back(spark, counts_path))
    return reduce(DataFrame.unionByName, counts)


# DuckDB statement of the load counts for a fresh target.

LOAD_PLANTATION_TABLES_SQL = """
WITH f AS (SELECT DISTINCT * FROM farms),
fw AS (SELECT slug, MIN({'c': created_at, 'i': id}).i AS first_id FROM f WHERE slug IS NOT NULL GROUP BY slug),
fok AS (SELECT f.id FROM f JOIN fw ON fw.slug = f.slug
        WHERE f.name IS NOT NULL AND f.location IS NOT NULL AND f.id = fw.first_id
          AND f.location.lat BETWEEN -90 AND 90 AND f.location.lng BETWEEN -180 AND 180),
l AS (SELECT DISTINCT * FROM lots),
lw AS (SELECT farm_id, lot_number, MIN({'c': created_at, 'i': id}).i AS first_id FROM l
       WHERE farm_id IS NOT NULL AND lot_number IS NOT NULL GROUP BY farm_id, lot_number),
lok AS (SELECT l.id FROM l JOIN lw ON lw.farm_id = l.farm_id AND lw.lot_number = l.lot_number
        WHERE l.area_hectares IS NOT NULL AND l.id = lw.first_id AND l.area_hectares > 0
          AND COALESCE(l.centroid.lat BETWEEN -90 AND 90 AND l.centroid.lng BETWEEN -180 AND 180, true)
          AND l.farm_id IN (SELECT id FROM fok)),
t AS (SELECT DISTINCT * FROM trees),
tw AS (SELECT tree_code, MIN({'c': created_at, 'i': id}).i AS first_id FROM t WHERE tree_code IS NOT NULL GROUP BY tree_code),
tok AS (SELECT t.id FROM t JOIN tw ON tw.tree_code = t.tree_code
        WHERE t.location IS NOT NULL AND t.id = tw.first_id
          AND t.location.lat BETWEEN -90 AND 90 AND t.location.lng BETWEEN -180 AND 180
          AND COALESCE(t.maturity_index BETWEEN 0 AND 100, true) AND COALESCE(t.fungal_threat_level BETWEEN 0 AND 100, true)
          AND COALESCE(t.security_events_count >= 0, true) AND COALESCE(t.age_years >= 1, true)
          AND t.farm_id IN (SELECT id FROM fok) AND t.lot_id IN (SELECT id FROM lok)),
c AS (SELECT 'farms' AS table_name, (SELECT COUNT(*) FROM farms) AS rows_read, (SELECT COUNT(DISTINCT id) FROM farms) AS distinct_ids,
             (SELECT COUNT(*) FROM fok) AS rows_loaded
      UNION ALL SELECT 'lots', (SELECT COUNT(*) FROM lots), (SELECT COUNT(DISTINCT id) FROM lots), (SELECT COUNT(*) FROM lok)
      UNION ALL SELECT 'trees', (SELECT COUNT(*) FROM trees), (SELECT COUNT(DISTINCT id) FROM trees), (SELECT COUNT(*) FROM tok))
SELECT table_name, rows_read, distinct_ids, rows_loaded, distinct_ids - rows_loaded AS rows_rejected FROM c
"""
