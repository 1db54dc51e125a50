"""Tree health over time, from the change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.functions.dates import utc_day
from canopy.functions.ranking import global_positions
from canopy.functions.text import HEALTHY_STATUSES, UNHEALTHY_STATUSES, norm
from canopy.operators.geo import proximity_clusters


def health_class(status: Column) -> Column:
    """'healthy', 'unhealthy' or 'other' (fair, unknown and anything else)."""
    s = norm(status)
    return F.when(s.isin(HEALTHY_STATUSES), "healthy").when(s.isin(UNHEALTHY_STATUSES), "unhealthy").otherwise("other")


def previous_in_sequence(df: DataFrame, key: str, order_by: list[Column], cols: list[str]) -> DataFrame:
    """Each row with the ``cols`` of the row before it in its ``key`` sequence (NULL for the first).

    Rows get global positions in (key, order) order; the previous row of the
    same key is the one at position - 1, found by an equi-join on the
    position.  Both sides shuffle on the position, so a key with a very long
    sequence is spread over all tasks instead of sorted in one.
    """
    pos = global_positions(df, [F.col(key), *order_by], "_pos")
    prev = pos.select(
        (F.col("_pos") + 1).alias("_pos"), F.col(key).alias("_prev_key"), *[F.col(c).alias(f"prev_{c}") for c in cols]
    )
    j = pos.join(prev, "_pos", "left")
    same = F.col("_prev_key") == F.col(key)
    return j.select(
        *[F.col(c) for c in df.columns],
        *[F.when(same, F.col(f"prev_{c}")).alias(f"prev_{c}") for c in cols],
    )


def health_transitions(changes: DataFrame, trees: DataFrame) -> DataFrame:
    """Per lot, UTC month and (from, to) health class: changes of class between a tree's
    consecutive health observations in the change feed, and how many trees made them."""
    obs = (
        changes.where(F.col("health_status").isNotNull())
        .join(trees.select(F.col("id").alias("tree_id"), "lot_id"), "tree_id")
        .select("tree_id", "lot_id", "change_id", "updated_at", health_class(F.col("health_status")).alias("cls"))
    )
    seq = previous_in_sequence(obs, "tree_id", [F.col("updated_at"), F.col("change_id")], ["cls"])
    moved = seq.where(F.col("prev_cls").isNotNull() & (F.col("prev_cls") != F.col("cls")))
    return moved.groupBy(
        "lot_id",
        F.trunc(utc_day(F.col("updated_at")), "month").alias("month"),
        F.col("prev_cls").alias("from_class"),
        F.col("cls").alias("to_class"),
    ).agg(F.count("*").alias("transitions"), F.count_distinct("tree_id").alias("trees"))


def unhealthy_clusters(trees: DataFrame, meters: float) -> DataFrame:
    """Unhealthy trees with the patch they belong to: trees at most ``meters`` from another of the patch, whatever their lot.

    Trees without a valid location are left out.
    """
    sick = trees.where(health_class(F.col("health_status")) == "unhealthy").select("id", "lot_id", "location.lng", "location.lat")
    found = sick.select("id", "lot_id").join(proximity_clusters(sick.select("id", "lng", "lat"), meters), "id")
    # Counting per lot first keeps a large patch from gathering in one task.
    lots = found.groupBy("cluster_id", "lot_id").agg(F.count("*").alias("n"))
    sizes = lots.groupBy("cluster_id").agg(F.sum("n").alias("cluster_trees"), F.count("lot_id").alias("cluster_lots"))
    return found.join(sizes, "cluster_id").select(F.col("id").alias("tree_id"), "lot_id", "cluster_id", "cluster_trees", "cluster_lots")
