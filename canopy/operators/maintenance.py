"""Changes to the registry tables, each producing a new snapshot.

Parquet tables have no row-level MERGE or DELETE, so every operation returns
the next version of a table as a DataFrame that a job writes to a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions.ranking import global_positions
from canopy.functions.text import norm

MEASUREMENT_COLUMNS = [
    "health_status",
    "maturity_index",
    "fungal_threat_level",
    "height_meters",
    "security_events_count",
    "last_inspection",
]


def earliest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per natural key, the row with the earliest created_at, ties by lowest id.

    ``min`` over a struct is a partial aggregate, so a key shared by many rows
    costs one row per task in the shuffle.
    """
    others = [c for c in rows.columns if c not in keys and c not in ("created_at", "id")]
    best = rows.groupBy(*keys).agg(F.min(F.struct("created_at", "id", *others)).alias("r"))
    return best.select(*keys, "r.*")


def insert_if_absent(target: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """The target plus, for each incoming key it lacks, the earliest incoming row.

    Stored rows always win; applying the same incoming rows again changes nothing.
    """
    cols = target.columns
    new = earliest_per_key(incoming.select(*cols), keys).join(target.select(*keys), keys, "left_anti")
    return target.unionByName(new.select(*cols))


def cascade_delete(
    farms: DataFrame, lots: DataFrame, trees: DataFrame, farm_ids=(), lot_ids=()
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Surviving farms, lots and trees after removing farms and lots with their children."""
    farm_ids = [int(i) for i in farm_ids]
    lot_ids = [int(i) for i in lot_ids]
    farm_gone = F.col("farm_id").isin(farm_ids) if farm_ids else F.lit(False)
    lot_gone = F.col("id").isin(lot_ids) if lot_ids else F.lit(False)
    kept_farms = farms.where(~F.col("id").isin(farm_ids)) if farm_ids else farms
    removed_lots = lots.where(F.coalesce(lot_gone | farm_gone, F.lit(False))).select(F.col("id").alias("lot_id"))
    kept_lots = lots.join(removed_lots.withColumnRenamed("lot_id", "id"), "id", "left_anti")
    kept_trees = trees.where(~F.coalesce(farm_gone, F.lit(False))).join(removed_lots, "lot_id", "left_anti")
    return kept_farms, kept_lots, kept_trees


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per tree, the change with the greatest updated_at, ties by greatest change_id."""
    return changes.groupBy("tree_id").agg(
        F.max(F.struct("updated_at", "change_id", *MEASUREMENT_COLUMNS)).alias("w")
    )


def apply_updates(trees: DataFrame, changes: DataFrame) -> DataFrame:
    """Trees merged with their newest change.

    Only a change later than the tree's own updated_at applies.  The newest
    change overall qualifies exactly when any change does, so changes are
    reduced to one row per tree before the single join with ``trees``.
    Non-NULL changed values replace the tree's; created_at is kept.
    """
    w = latest_changes(changes)
    j = trees.join(w.withColumnRenamed("tree_id", "id"), "id", "left")
    applies = F.coalesce(F.col("w.updated_at") > F.col("updated_at"), F.lit(False))
    cols = []
    for c in trees.columns:
        if c in MEASUREMENT_COLUMNS:
            cols.append(F.when(applies, F.coalesce(F.col(f"w.{c}"), F.col(c))).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.when(applies, F.col("w.updated_at")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def changed_tree_ids(trees: DataFrame, changes: DataFrame) -> DataFrame:
    """Ids of trees that a change actually updates."""
    w = latest_changes(changes)
    return (
        trees.select("id", "updated_at")
        .join(w.withColumnRenamed("tree_id", "id"), "id")
        .where(F.col("w.updated_at") > F.col("updated_at"))
        .select("id")
    )


def unknown_tree_changes(trees: DataFrame, changes: DataFrame) -> DataFrame:
    return changes.join(trees.select(F.col("id").alias("tree_id")), "tree_id", "left_anti")


def expand_plantings(plan: DataFrame, chunk: int = 10000) -> DataFrame:
    """One tree row per planted tree: (lot_id, prefix, n) -> n serial codes prefix + %04d.

    Large counts are cut into chunks first, so one huge entry spreads over
    many rows before the final explode.
    """
    n = F.coalesce(F.col("n"), F.lit(0))
    starts = plan.where(n > 0).select(
        "lot_id",
        "prefix",
        n.alias("n"),
        F.explode(F.sequence(F.lit(1), n, F.lit(int(chunk)))).alias("start"),
    )
    serials = starts.select(
        "lot_id",
        "prefix",
        F.explode(F.sequence(F.col("start"), F.least(F.col("start") + (chunk - 1), F.col("n")))).alias("serial"),
    )
    return serials.select(
        "lot_id",
        "serial",
        F.concat(F.col("prefix"), F.format_string("%04d", F.col("serial"))).alias("tree_code"),
        (F.col("serial") > 9999).alias("overflow"),
    )


def planting_plan_from_lots(lots: DataFrame) -> DataFrame:
    """A plan of one entry per lot: prefix 'L<lot id>-' and its tree density as count."""
    return lots.select(
        F.col("id").alias("lot_id"),
        F.concat(F.lit("L"), F.col("id").cast("string"), F.lit("-")).alias("prefix"),
        F.coalesce(F.col("tree_density"), F.lit(0)).alias("n"),
    )


def resolve_tree_records(records: DataFrame, farms: DataFrame, lots: DataFrame, trees: DataFrame):
    """Device records resolved to farm and lot, split into (accepted, rejected).

    Records whose id is already a tree code are skipped.  A record is rejected
    when its farm slug or lot number does not resolve, its metrics are missing
    or maturity / fungal threat lie outside 0..100.
    """
    farm_by_slug = farms.where(F.col("slug").isNotNull()).groupBy("slug").agg(F.min("id").alias("farm_id"))
    lot_by_number = lots.groupBy("farm_id", "lot_number").agg(F.min("id").alias("lot_key"))
    existing = trees.select(F.col("tree_code").alias("id")).where(F.col("id").isNotNull())
    r = records.join(existing, "id", "left_anti").withColumn("slug", norm(F.col("farm_id"))).drop("farm_id")
    r = r.join(farm_by_slug, "slug", "left")
    r = r.join(
        lot_by_number.withColumnRenamed("lot_number", "lot_id"), ["farm_id", "lot_id"], "left"
    )
    m = F.col("metrics")

    def out_of(c):
        return F.coalesce((c < 0) | (c > 100), F.lit(False))

    reason = (
        F.when(F.col("farm_id").isNull(), "unknown_farm")
        .when(F.col("lot_key").isNull(), "unknown_lot")
        .when(m.isNull(), "missing_metrics")
        .when(out_of(m["maturity_index"]), "maturity_out_of_range")
        .when(out_of(m["fungal_threat"]), "fungal_threat_out_of_range")
    )
    r = r.withColumn("reject_reason", reason)
    accepted = r.where(F.col("reject_reason").isNull())
    rejected = r.where(F.col("reject_reason").isNotNull()).select(
        "id", F.col("slug").alias("farm_slug"), F.col("lot_id").alias("lot_number"), "reject_reason"
    )
    return accepted, rejected


def assign_serial_ids(rows: DataFrame, target: DataFrame, order_by: list, id_col: str = "new_id") -> DataFrame:
    """``rows`` with serial ids continuing after the largest ``id`` of ``target``, in ``order_by`` order.

    Positions come from a distributed range sort, so no single task numbers
    all rows; only the current largest id (one number) reaches the driver.
    """
    max_id = target.agg(F.max("id")).first()[0] or 0
    pos = global_positions(rows, order_by, "_k")
    return pos.withColumn(id_col, F.lit(int(max_id)) + F.col("_k")).drop("_k")


def tree_rows_from_records(accepted: DataFrame, trees: DataFrame) -> DataFrame:
    """New tree rows with serial ids after the current largest tree id, in record id order."""
    rows = record_values(accepted)
    return assign_serial_ids(rows, trees, [F.col("tree_code")], "tree_id").select("tree_id", *rows.columns)


def record_values(accepted: DataFrame) -> DataFrame:
    """What accepted device records say of their trees."""
    m = F.col("metrics")
    return accepted.select(
        "farm_id",
        F.col("lot_key").alias("lot_id"),
        F.col("id").alias("tree_code"),
        F.col("location.longitude").alias("longitude"),
        F.col("location.latitude").alias("latitude"),
        m["maturity_index"].alias("maturity_index"),
        m["fungal_threat"].alias("fungal_threat_level"),
        m["security_events"].alias("security_events_count"),
        m["tree_age"].alias("age_years"),
        norm(F.col("status")).alias("health_status"),
        F.col("last_updated").alias("updated_at"),
    )


def newest_values(changes: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Per tree, each measurement's newest non-NULL change as (updated_at, change_id, value), and the greatest updated_at.

    ``known`` is an earlier result to continue from. Maxima do not depend on how the changes were
    split into deliveries, on their order or on repeats.
    """
    stamped = [F.when(F.col(c).isNotNull(), F.struct("updated_at", "change_id", F.col(c).alias("value"))).alias(c) for c in MEASUREMENT_COLUMNS]
    rows = changes.where("tree_id IS NOT NULL").select("tree_id", "updated_at", *stamped)
    if known is not None:
        rows = rows.unionByName(known)
    return rows.groupBy("tree_id").agg(*[F.max(c).alias(c) for c in ("updated_at", *MEASUREMENT_COLUMNS)])


def apply_newest_values(trees: DataFrame, newest: DataFrame) -> DataFrame:
    """``trees`` with the values of :func:`newest_values` that are later than the tree's own updated_at."""
    j = trees.alias("t").join(newest.alias("n"), F.col("t.id") == F.col("n.tree_id"), "left")
    later = lambda stamp: stamp > F.col("t.updated_at")
    value = {c: F.when(later(F.col(f"n.{c}.updated_at")), F.col(f"n.{c}.value")).otherwise(F.col(f"t.{c}")) for c in MEASUREMENT_COLUMNS}
    value["updated_at"] = F.when(later(F.col("n.updated_at")), F.col("n.updated_at")).otherwise(F.col("t.updated_at"))
    return j.select(*[value.get(c, F.col(f"t.{c}")).alias(c) for c in trees.columns])
