"""Jobs that produce new versions of the registry tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators import maintenance as maint
from canopy.sources.sinks import clustered_write
from canopy.sources.storage import (
    current_version,
    finished_dir,
    finished_parts,
    input_version,
    new_run_dir,
    next_version,
    output_dir,
    publish_version,
    read_back,
    rows_version,
    write_once,
)
from canopy.sources.schemas import TREES
from canopy.sources.tables import Tables, mark_keys_unique, table_path

UPSERT_COLUMNS = [
    "id",
    "farm_id",
    "lot_id",
    "tree_code",
    "health_status",
    "maturity_index",
    "fungal_threat_level",
    "height_meters",
    "security_events_count",
    "last_inspection",
    "created_at",
    "updated_at",
]


def tree_updates_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the change feed into trees; changes naming unknown trees are quarantined.

    The merged table is written once; a rerun on the same folder finds it
    committed and returns it unchanged.
    """
    t = Tables(spark, tables_dir)
    trees = t.get("trees")
    out_dir = output_dir(spark, "tree_updates_upsert", out_dir, tables_dir)
    write_once(maint.unknown_tree_changes(trees, t.get("tree_updates")), f"{out_dir}/quarantine")
    # The newest change per tree is a max, which re-sent copies cannot change.
    write_once(maint.apply_updates(trees, t.raw("tree_updates")), f"{out_dir}/trees")
    return read_back(spark, f"{out_dir}/trees").select(*UPSERT_COLUMNS)


def tree_records_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Device records resolved into new tree rows, appended to the trees table.

    The trees table is the loaded ``trees`` plus the batches appended under
    ``out_dir/trees_appended``; an ingest adds one batch folder holding only
    the new rows, so the loaded table is never copied.  A batch is named after
    the delivery it holds: a new delivery adds a batch, and a rerun of one
    that was published appends nothing.  Records already present as tree codes are skipped.
    """
    t = Tables(spark, tables_dir)
    out_dir = out_dir or new_run_dir(spark, "tree_records_ingest")
    appended_path = f"{out_dir}/trees_appended"
    delivery = f"batch={input_version(spark, table_path(tables_dir, 'tree_records'))}"
    batch = f"{appended_path}/{delivery}"
    if not finished_dir(spark, batch):
        current = t.get("trees", ["tree_code"])
        if appended := finished_parts(spark, appended_path):
            current = current.unionByName(spark.read.parquet(*appended).select("id", "tree_code"))
        accepted, rejected = maint.resolve_tree_records(
            t.get("tree_records"), t.get("farms", ["slug"]), t.get("lots", ["farm_id", "lot_number"]), current
        )
        write_once(rejected, f"{out_dir}/quarantine/{delivery}")
        write_once(maint.tree_rows_from_records(accepted, current), f"{out_dir}/new_rows/{delivery}")
        stored = read_back(spark, f"{out_dir}/new_rows/{delivery}")
        write_once(_as_trees(stored), batch)
    return read_back(spark, f"{out_dir}/new_rows/{delivery}")


def _as_trees(rows: DataFrame) -> DataFrame:
    """Rows made from device records in the form of the trees table; what they do not say is NULL."""
    given = {
        "id": F.col("tree_id"),
        "location": F.struct(F.col("longitude").alias("lng"), F.col("latitude").alias("lat")),
        "created_at": F.col("updated_at"),
    }
    return rows.select(
        *[
            (given.get(f.name) if f.name in given else (F.col(f.name) if f.name in rows.columns else F.lit(None)))
            .cast(f.dataType)
            .alias(f.name)
            for f in TREES.fields
        ]
    )


REGISTRY_COLUMNS = ["farm_id", "lot_id", "tree_code", *maint.MEASUREMENT_COLUMNS, "updated_at"]


def registry_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None, delivery_dir: str | None = None) -> DataFrame:
    """Bring the tree registry published under ``out_dir`` up to date with a delivery of device records and tree changes.

    ``tables_dir`` holds the tables that the registry started from, ``delivery_dir`` (by default the same folder)
    the delivery. Each run publishes a new version; ``current_version(spark, out_dir)`` names the folder
    of the last one, which holds farms, lots and trees for other jobs to read. A run that stops leaves
    the version before it in place, and a delivery that is sent again changes nothing.
    """
    t, delivery = Tables(spark, tables_dir), Tables(spark, delivery_dir or tables_dir)
    out_dir = out_dir or new_run_dir(spark, "registry_refresh")
    before, version = current_version(spark, out_dir), next_version(spark, out_dir)

    def stored(df: DataFrame, name: str) -> DataFrame:
        # The folder is new, so the table lies where it is written.
        write_once(df, f"{version}/{name}")
        return spark.read.schema(df.schema).parquet(f"{version}/{name}")

    given = t.get("trees")
    accepted, rejected = maint.resolve_tree_records(
        delivery.get("tree_records"), t.get("farms", ["slug"]), t.get("lots", ["farm_id", "lot_number"]), t.get("trees", ["tree_code"])
    )
    stored(rejected, "rejected_records")
    stored(maint.unknown_tree_changes(t.get("trees", []), delivery.get("tree_updates")), "unknown_changes")
    records, known = maint.record_values(accepted), None
    if before:
        records = records.unionByName(read_back(spark, f"{before}/records").drop("tree_id")).dropDuplicates(["tree_code"])
        known = read_back(spark, f"{before}/changes")
    # Ids follow the time of the record, so an earlier record that comes late moves the ones after it.
    records = stored(maint.assign_serial_ids(records, t.get("trees", []), [F.col("updated_at"), F.col("tree_code")], "tree_id"), "records")
    changes = stored(maint.newest_values(delivery.raw("tree_updates"), known), "changes")
    for name, table in (("farms", t.get("farms")), ("lots", t.get("lots")), ("trees", maint.apply_newest_values(given, changes).unionByName(_as_trees(records)))):
        stored(table, f"{name}.parquet")
        mark_keys_unique(spark, table_path(version, name))
    publish_version(spark, version)
    doubles = {c: F.col(c).cast("double") for c in ("maturity_index", "fungal_threat_level", "height_meters")}
    trees = Tables(spark, version).get("trees", REGISTRY_COLUMNS).withColumnRenamed("id", "tree_id").withColumns(doubles)
    # The trees table rounds measurements; the records keep them as sent.
    sent = records.select("tree_id", *[F.col(c) if c in records.columns else F.lit(None).cast(trees.schema[c].dataType).alias(c) for c in REGISTRY_COLUMNS])
    return trees.join(records.select("tree_id"), "tree_id", "left_anti").unionByName(sent)


def _insert_if_absent(spark, tables_dir, name, keys, cols, target, out_dir, job):
    # The earliest row per key is a min, which re-sent copies cannot change.
    incoming = Tables(spark, tables_dir).raw(name)
    tgt = target if target is not None else spark.createDataFrame([], incoming.schema)
    result = maint.insert_if_absent(tgt.select(*incoming.columns), incoming, keys)
    out_dir = output_dir(spark, job, out_dir, tables_dir, *(() if target is None or out_dir is None else (rows_version(target),)))
    write_once(result, f"{out_dir}/{name}")
    return read_back(spark, f"{out_dir}/{name}").select(*cols)


def insert_farms_if_absent(spark: SparkSession, tables_dir: str, target: DataFrame | None = None, out_dir: str | None = None) -> DataFrame:
    return _insert_if_absent(spark, tables_dir, "farms", ["slug"], ["id", "slug", "name", "created_at"], target, out_dir, "insert_farms_if_absent")


def insert_lots_if_absent(spark: SparkSession, tables_dir: str, target: DataFrame | None = None, out_dir: str | None = None) -> DataFrame:
    return _insert_if_absent(
        spark, tables_dir, "lots", ["farm_id", "lot_number"], ["farm_id", "lot_number", "id", "created_at"], target, out_dir, "insert_lots_if_absent"
    )


def cascade_delete_farms(
    spark: SparkSession, tables_dir: str, farm_ids=(), lot_ids=(), out_dir: str | None = None
) -> DataFrame:
    """Remove farms and lots with everything below them; writes the surviving snapshot."""
    t = Tables(spark, tables_dir)
    kept = maint.cascade_delete(t.get("farms"), t.get("lots"), t.get("trees"), farm_ids, lot_ids)
    out_dir = output_dir(spark, "cascade_delete_farms", out_dir, tables_dir, farm_ids, lot_ids)
    parts = []
    for name, df in zip(("farms", "lots", "trees"), kept):
        write_once(df, f"{out_dir}/{name}")
        parts.append(read_back(spark, f"{out_dir}/{name}").select(F.lit(name).alias("table_name"), "id"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def expand_plantings(spark: SparkSession, tables_dir: str) -> DataFrame:
    lots = Tables(spark, tables_dir).get("lots", ["tree_density"])
    return maint.expand_plantings(maint.planting_plan_from_lots(lots))


def clustered_tables_write(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The tree table rewritten in farm and lot ranges, sorted by lot and location in each file."""
    trees = Tables(spark, tables_dir).get("trees")
    out_dir = output_dir(spark, "clustered_tables_write", out_dir, tables_dir)
    path = f"{out_dir}/trees"
    clustered_write(
        trees,
        path,
        # Location and id split a lot that is too large for one file.
        cluster_by=["farm_id", "lot_id", F.col("location.lat"), F.col("location.lng"), "id"],
        sort_by=["farm_id", "lot_id", F.col("location.lat"), F.col("location.lng"), "id"],
    )
    return read_back(spark, path).select("id", "farm_id", "lot_id")


# DuckDB statements of what the jobs return with default parameters.

TREE_UPDATES_UPSERT_SQL = """
WITH t AS (SELECT DISTINCT * FROM trees),
c AS (SELECT DISTINCT * FROM tree_updates),
newer AS (SELECT c.* FROM c JOIN t ON c.tree_id = t.id WHERE c.updated_at > t.updated_at),
w AS (SELECT * FROM (SELECT newer.*, row_number() OVER (PARTITION BY tree_id ORDER BY updated_at DESC, change_id DESC) AS rn
                     FROM newer) WHERE rn = 1)
SELECT t.id, t.farm_id, t.lot_id, t.tree_code,
       COALESCE(w.health_status, t.health_status) AS health_status,
       COALESCE(w.maturity_index, t.maturity_index) AS maturity_index,
       COALESCE(w.fungal_threat_level, t.fungal_threat_level) AS fungal_threat_level,
       COALESCE(w.height_meters, t.height_meters) AS height_meters,
       COALESCE(w.security_events_count, t.security_events_count) AS security_events_count,
       COALESCE(w.last_inspection, t.last_inspection) AS last_inspection,
       t.created_at, COALESCE(w.updated_at, t.updated_at) AS updated_at
FROM t LEFT JOIN w ON w.tree_id = t.id
"""

REGISTRY_REFRESH_SQL = """
WITH t AS (SELECT DISTINCT * FROM trees),
c AS (SELECT c.* FROM (SELECT DISTINCT * FROM tree_updates) c JOIN t ON c.tree_id = t.id WHERE c.updated_at > t.updated_at),
w AS (SELECT tree_id, MAX(updated_at) AS updated_at,
             first(health_status ORDER BY updated_at DESC, change_id DESC) FILTER (health_status IS NOT NULL) AS health_status,
             first(maturity_index ORDER BY updated_at DESC, change_id DESC) FILTER (maturity_index IS NOT NULL) AS maturity_index,
             first(fungal_threat_level ORDER BY updated_at DESC, change_id DESC) FILTER (fungal_threat_level IS NOT NULL) AS fungal_threat_level,
             first(height_meters ORDER BY updated_at DESC, change_id DESC) FILTER (height_meters IS NOT NULL) AS height_meters,
             first(security_events_count ORDER BY updated_at DESC, change_id DESC) FILTER (security_events_count IS NOT NULL) AS security_events_count,
             first(last_inspection ORDER BY updated_at DESC, change_id DESC) FILTER (last_inspection IS NOT NULL) AS last_inspection
      FROM c GROUP BY tree_id),
f AS (SELECT slug, MIN(id) AS farm_id FROM farms WHERE slug IS NOT NULL GROUP BY slug),
l AS (SELECT farm_id, lot_number, MIN(id) AS lot_id FROM lots GROUP BY farm_id, lot_number),
r AS (SELECT r.*, f.farm_id AS fid, l.lot_id AS lid
      FROM (SELECT DISTINCT * FROM tree_records) r JOIN f ON f.slug = lower(trim(r.farm_id)) JOIN l ON l.farm_id = f.farm_id AND l.lot_number = r.lot_id
      WHERE r.id NOT IN (SELECT tree_code FROM t WHERE tree_code IS NOT NULL) AND metrics IS NOT NULL
        AND COALESCE(metrics.maturity_index BETWEEN 0 AND 100, true) AND COALESCE(metrics.fungal_threat BETWEEN 0 AND 100, true))
SELECT t.id AS tree_id, t.farm_id, t.lot_id, t.tree_code, COALESCE(w.health_status, t.health_status) AS health_status,
       CAST(COALESCE(w.maturity_index, t.maturity_index) AS DOUBLE) AS maturity_index,
       CAST(COALESCE(w.fungal_threat_level, t.fungal_threat_level) AS DOUBLE) AS fungal_threat_level,
       CAST(COALESCE(w.height_meters, t.height_meters) AS DOUBLE) AS height_meters,
       COALESCE(w.security_events_count, t.security_events_count) AS security_events_count,
       COALESCE(w.last_inspection, t.last_inspection) AS last_inspection, COALESCE(w.updated_at, t.updated_at) AS updated_at
FROM t LEFT JOIN w ON w.tree_id = t.id
UNION ALL
SELECT (SELECT MAX(id) FROM t) + row_number() OVER (ORDER BY last_updated, id), fid, lid, id, lower(trim(status)), metrics.maturity_index,
       metrics.fungal_threat, NULL, metrics.security_events, NULL, last_updated
FROM r
"""

INSERT_FARMS_IF_ABSENT_SQL = """
SELECT id, slug, name, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY slug ORDER BY created_at, id) AS rn FROM (SELECT DISTINCT * FROM farms))
WHERE rn = 1
"""

INSERT_LOTS_IF_ABSENT_SQL = """
SELECT farm_id, lot_number, id, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY farm_id, lot_number ORDER BY created_at, id) AS rn FROM (SELECT DISTINCT * FROM lots))
WHERE rn = 1
"""

CASCADE_DELETE_FARMS_SQL = """
SELECT DISTINCT 'farms' AS table_name, id FROM farms
UNION ALL SELECT DISTINCT 'lots', id FROM lots
UNION ALL SELECT DISTINCT 'trees', id FROM trees
"""

EXPAND_PLANTINGS_SQL = """
WITH p AS (SELECT id AS lot_id, unnest(generate_series(1, tree_density)) AS s
           FROM (SELECT DISTINCT id, tree_density FROM lots) WHERE tree_density > 0)
SELECT lot_id, CAST(s AS INTEGER) AS serial, 'L' || lot_id || '-' || printf('%04d', s) AS tree_code, s > 9999 AS overflow
FROM p
"""

CLUSTERED_TABLES_WRITE_SQL = """
SELECT DISTINCT id, farm_id, lot_id FROM trees
"""

TREE_RECORDS_INGEST_SQL = """
WITH r AS (SELECT DISTINCT * FROM tree_records),
f AS (SELECT slug, MIN(id) AS farm_id FROM (SELECT DISTINCT id, slug FROM farms) WHERE slug IS NOT NULL GROUP BY slug),
l AS (SELECT farm_id, lot_number, MIN(id) AS lot_id FROM (SELECT DISTINCT id, farm_id, lot_number FROM lots) GROUP BY farm_id, lot_number),
t AS (SELECT DISTINCT id, tree_code FROM trees),
c AS (SELECT r.*, f.farm_id AS fid, l.lot_id AS lid
      FROM r LEFT JOIN f ON f.slug = lower(trim(r.farm_id)) LEFT JOIN l ON l.farm_id = f.farm_id AND l.lot_number = r.lot_id
      WHERE r.id NOT IN (SELECT tree_code FROM t WHERE tree_code IS NOT NULL)),
a AS (SELECT * FROM c WHERE fid IS NOT NULL AND lid IS NOT NULL AND metrics IS NOT NULL
        AND COALESCE(metrics.maturity_index BETWEEN 0 AND 100, true) AND COALESCE(metrics.fungal_threat BETWEEN 0 AND 100, true))
SELECT (SELECT MAX(id) FROM t) + row_number() OVER (ORDER BY a.id) AS tree_id, fid AS farm_id, lid AS lot_id, a.id AS tree_code,
       a.location.longitude AS longitude, a.location.latitude AS latitude, a.metrics.maturity_index AS maturity_index,
       a.metrics.fungal_threat AS fungal_threat_level, a.metrics.security_events AS security_events_count,
       a.metrics.tree_age AS age_years, lower(trim(a.status)) AS health_status, a.last_updated AS updated_at
FROM a
"""
