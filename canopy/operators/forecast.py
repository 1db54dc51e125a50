"""Fungal threat that trees will have, learned from how past measurements foretold later ones."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIGNS = ("last", "own", "lot")


def measurements(trees: DataFrame, changes: DataFrame) -> DataFrame:
    """(tree_id, at, change_id, threat): every known fungal threat of a registered tree; the stored row has no change_id."""
    given = [F.col("updated_at").alias("at"), F.col("fungal_threat_level").cast("double").alias("threat")]
    stored = trees.select(F.col("id").alias("tree_id"), F.lit(None).cast("long").alias("change_id"), *given)
    fed = changes.select("tree_id", "change_id", *given).join(trees.select(F.col("id").alias("tree_id")), "tree_id", "left_semi")
    return stored.unionByName(fed).where(F.col("threat").isNotNull())


def signs(known: DataFrame, trees: DataFrame, usual: float) -> DataFrame:
    """Per tree (tree_id, lot_id), how far its last measurement, its mean and its lot's mean lie above ``usual``.

    A tree without measurements takes those of its lot, a lot without any is usual.
    """
    own = known.groupBy("tree_id").agg(F.max(F.struct("at", "change_id", "threat"))["threat"].alias("last"), F.sum("threat").alias("sum"), F.count("*").alias("n"))
    placed = trees.join(own, "tree_id", "left")
    lots = placed.groupBy("lot_id").agg((F.try_divide(F.sum("sum"), F.sum("n")) - usual).alias("lot"))
    joined = placed.join(lots.withColumnRenamed("lot_id", "of"), F.col("lot_id") == F.col("of"), "left").withColumn("lot", F.coalesce("lot", F.lit(0.0)))
    return joined.select("tree_id", F.coalesce(F.col("last") - usual, "lot").alias("last"), F.coalesce(F.col("sum") / F.col("n") - usual, "lot").alias("own"), "lot")


def usual_threat(known: DataFrame) -> float:
    """Mean of all measurements; the middle of the scale if there are none."""
    mean = known.agg(F.avg("threat")).first()[0]
    return 50.0 if mean is None else mean


def later_means(known: DataFrame, begin, end) -> DataFrame:
    """(tree_id, actual_threat): mean of each tree's measurements from ``begin`` until before ``end``."""
    return known.where((F.col("at") >= begin) & (F.col("at") < end)).groupBy("tree_id").agg(F.avg("threat").alias("actual_threat"))


def learn(known: DataFrame, trees: DataFrame, begin, end) -> DataFrame:
    """One row of weights (last, own, lot): how much of each sign before ``begin`` was still there between ``begin`` and ``end``.

    Least squares over all trees that were measured then. The sums of products are all that reaches the driver.
    """
    before = known.where(F.col("at") < begin)
    usual = usual_threat(before)
    rows = signs(before, trees, usual).join(later_means(known, begin, end), "tree_id").withColumn("then", F.col("actual_threat") - usual)
    names = (*SIGNS, "then")
    sums = rows.agg(*[F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0)) for i, a in enumerate(names) for b in names[i:]]).first()
    products = np.zeros((4, 4))
    products[np.triu_indices(4)] = sums
    products = products + np.triu(products, 1).T
    # A little weight on the tree's own mean decides where the signs say the same.
    weights = np.linalg.solve(products[:3, :3] + np.eye(3), products[:3, 3] + np.array([0.0, 1.0, 0.0]))
    return known.sparkSession.createDataFrame([tuple(map(float, weights))], ", ".join(f"{s} double" for s in SIGNS))


def predict(weights: DataFrame, known: DataFrame, trees: DataFrame, moment) -> DataFrame:
    """(tree_id, predicted_threat) of every tree for the time after ``moment``, from what was measured before it."""
    before = known.where(F.col("at") < moment)
    usual, weight = usual_threat(before), weights.first()
    expected = F.lit(usual) + sum(F.col(s) * weight[s] for s in SIGNS)
    return signs(before, trees, usual).select("tree_id", F.greatest(F.lit(0.0), F.least(F.lit(100.0), expected)).alias("predicted_threat"))
