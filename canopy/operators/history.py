"""Past states of trees, from the registry and its change feed."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions.timeline import with_earlier
from canopy.operators.maintenance import MEASUREMENT_COLUMNS


def tree_history(trees: DataFrame, changes: DataFrame) -> DataFrame:
    """Every state of each tree with the time it began and, unless it still holds, the time the next one did.

    A stored row and all changes of a tree are observations, each at its own updated_at; a NULL says nothing. Of several
    at one moment the stored row wins, then the greatest change_id. A new state begins where a value differs from the last known one.
    """
    seen = changes.select("tree_id", F.col("updated_at").alias("at"), F.struct(F.lit(0).alias("stored"), "change_id").alias("rank"), *MEASUREMENT_COLUMNS).unionByName(
        trees.select(F.col("id").alias("tree_id"), F.col("updated_at").alias("at"), F.struct(F.lit(1).alias("stored"), F.lit(None).cast("long").alias("change_id")).alias("rank"), *MEASUREMENT_COLUMNS)
    )
    moments = seen.groupBy("tree_id", "at").agg(*[F.max(F.when(F.col(c).isNotNull(), F.struct("rank", F.col(c).alias("value"))))["value"].alias(c) for c in MEASUREMENT_COLUMNS])
    before = {f"before_{c}": F.col(c) for c in MEASUREMENT_COLUMNS} | {"seen_before": F.lit(True)}
    known = with_earlier(moments, "tree_id", ["at"], before, "at", days=30)
    changed = [F.col(c).isNotNull() & ~F.col(c).eqNullSafe(F.col(f"before_{c}")) for c in MEASUREMENT_COLUMNS]
    states = known.where(F.col("seen_before").isNull() | reduce(or_, changed)).select("tree_id", "at", *[F.coalesce(c, f"before_{c}").alias(c) for c in MEASUREMENT_COLUMNS])
    states = with_earlier(states, "tree_id", ["at"], {"valid_to": F.col("at")}, "at", backwards=True, days=30)
    return states.join(trees.select(F.col("id").alias("tree_id"), "farm_id", "lot_id", "tree_code"), "tree_id").select(
        "tree_id", F.col("at").alias("valid_from"), "valid_to", "farm_id", "lot_id", "tree_code", *MEASUREMENT_COLUMNS
    )


def as_of(history: DataFrame, moment) -> DataFrame:
    """The trees as they were known at ``moment``."""
    at = F.lit(moment).cast("timestamp")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
