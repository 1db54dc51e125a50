"""Yield, quality and harvest-readiness scoring per lot, plus tree age rules.

The scoring reads one per-lot aggregate of ``trees`` (partial aggregation
before the shuffle) joined to ``lots``; farm totals re-aggregate the per-lot
scores and join back on the farm key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.functions.numbers import exact_mean, exact_sum
from canopy.operators.nearest import nearest_rows
from canopy.operators.rollups import _mean, tree_stats


def _lot_scores_base(lots: DataFrame, trees: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    stats = tree_stats(trees) if stats is None else stats
    j = lots.select(F.col("id").alias("lot_id"), "farm_id", "lot_number", "area_hectares").join(
        stats, "lot_id", "left"
    )
    return j.select(
        "lot_id",
        "farm_id",
        "lot_number",
        F.col("area_hectares").cast("double").alias("area"),
        F.coalesce("tree_count", F.lit(0)).cast("bigint").alias("tree_count"),
        F.coalesce(_mean("maturity_sum", "maturity_n"), F.lit(0.0)).alias("m"),
        F.coalesce(_mean("fungal_sum", "fungal_n"), F.lit(0.0)).alias("f"),
    )


def score_columns(area: Column, n: Column, m: Column, f: Column, as_of, ready_threshold: float):
    """The scoring rule: yield, readiness, quality and the harvest date."""
    return [
        (area * F.greatest(F.lit(0.0), m / 100 * n * 0.5)).alias("estimated_yield"),
        m.alias("harvest_readiness"),
        F.least(F.lit(100.0), F.greatest(F.lit(0.0), 100 - f + 0.5 * m)).alias("quality_score"),
        F.when(m >= F.lit(float(ready_threshold)), F.lit(as_of).cast("timestamp"))
        .otherwise(F.lit(None).cast("timestamp"))
        .alias("optimal_harvest_date"),
    ]


def production_metrics(lots: DataFrame, trees: DataFrame, as_of, ready_threshold: float = 80.0, stats: DataFrame | None = None) -> DataFrame:
    """Per lot: tree count, estimated yield, readiness, quality score and harvest date.

    An empty lot has yield 0, readiness 0 and quality 100. ``stats`` is the
    :func:`tree_stats` of ``trees`` per lot, where a caller has it already.
    """
    if not 0 <= float(ready_threshold) <= 100:
        raise ValueError("ready_threshold must be within 0..100")
    base = _lot_scores_base(lots, trees, stats)
    return base.select(
        "lot_id",
        "farm_id",
        "lot_number",
        "tree_count",
        *score_columns(F.col("area"), F.col("tree_count"), F.col("m"), F.col("f"), as_of, ready_threshold),
        (F.col("m") >= F.lit(float(ready_threshold))).alias("ready"),
    )


def production_totals(metrics: DataFrame) -> DataFrame:
    """Per farm: total yield and plain mean quality (1 decimal), lots ready."""
    return metrics.groupBy("farm_id").agg(
        F.round(exact_sum(F.col("estimated_yield")), 1).alias("total_estimated_yield"),
        F.round(exact_mean(F.col("quality_score")), 1).alias("average_quality_score"),
        F.count_if("ready").alias("lots_ready"),
    )


def production_analytics(
    farms: DataFrame, metrics: DataFrame, totals: DataFrame
) -> DataFrame:
    """One row per lot with its farm's totals; a farm without lots gets one row
    with NULL lot columns and zero totals."""
    lot_rows = metrics.join(totals, "farm_id", "left").select(
        "farm_id",
        "lot_id",
        "lot_number",
        "tree_count",
        "estimated_yield",
        "harvest_readiness",
        "quality_score",
        "optimal_harvest_date",
        "total_estimated_yield",
        "average_quality_score",
        "lots_ready",
    )
    empty = (
        farms.select(F.col("id").alias("farm_id"))
        .join(totals.select("farm_id"), "farm_id", "left_anti")
        .select(
            "farm_id",
            F.lit(0.0).alias("total_estimated_yield"),
            F.lit(0.0).alias("average_quality_score"),
            F.lit(0).cast("bigint").alias("lots_ready"),
        )
    )
    return lot_rows.unionByName(empty, allowMissingColumns=True).select(*lot_rows.columns)


def tree_age(trees: DataFrame, as_of) -> DataFrame:
    """Completed years from planting to ``as_of`` next to the stored age."""
    as_of_d = F.lit(as_of).cast("date")
    p = F.col("planting_date")
    years = F.year(as_of_d) - F.year(p)
    before = (F.month(as_of_d) < F.month(p)) | (
        (F.month(as_of_d) == F.month(p)) & (F.dayofmonth(as_of_d) < F.dayofmonth(p))
    )
    age = F.when(p.isNotNull(), years - F.when(before, 1).otherwise(0))
    return trees.select(
        "id",
        "planting_date",
        "age_years",
        age.cast("int").alias("age"),
        F.coalesce(age != F.col("age_years"), F.lit(False)).alias("age_mismatch"),
    )


def growth_profile(trees: DataFrame) -> DataFrame:
    """Age class, expected maturity and canopy bands, and whether maturity is in band."""
    age = F.col("age_years")
    c = F.least(8 * age, F.lit(95)).cast("double")
    k = F.least(7 * age, F.lit(90)).cast("double")
    m_low = F.greatest(F.lit(5.0), c - 15)
    m_high = F.least(F.lit(100.0), c + 15)
    known = age.isNotNull()
    mi = F.col("maturity_index").cast("double")
    return trees.select(
        "id",
        "age_years",
        F.when(~known, None).when(age < 5, "young").when(age > 20, "mature").otherwise("adult").alias("age_class"),
        F.when(known, m_low).alias("maturity_low"),
        F.when(known, m_high).alias("maturity_high"),
        F.when(known, F.greatest(F.lit(10.0), k - 20)).alias("canopy_low"),
        F.when(known, F.least(F.lit(100.0), k + 20)).alias("canopy_high"),
        F.when(known, (mi >= m_low) & (mi <= m_high)).alias("maturity_in_band"),
    )


def harvest_forecast(lots: DataFrame, trees: DataFrame, as_of) -> DataFrame:
    """Second scoring model: yield with +-20% bounds, readiness, quality, days to harvest."""
    base = _lot_scores_base(lots, trees)
    n, m, f = F.col("tree_count"), F.col("m"), F.col("f")
    y = n * 15 * m / 100
    readiness = F.least(F.lit(100.0), m)
    days = F.greatest(F.lit(1), F.floor((100 - readiness) / 2).cast("int"))
    return base.select(
        "lot_id",
        "farm_id",
        "lot_number",
        F.round(y, 1).alias("estimated_yield"),
        F.round(0.8 * y, 1).alias("yield_low"),
        F.round(1.2 * y, 1).alias("yield_high"),
        F.round(readiness, 1).alias("harvest_readiness"),
        F.round(F.least(F.lit(100.0), F.greatest(F.lit(0.0), 100 - 0.7 * f)), 1).alias("quality_score"),
        days.alias("days_to_harvest"),
        F.when(readiness < 95, F.date_add(F.lit(as_of).cast("date"), days)).alias("harvest_date"),
    )


def season_yields(harvests: DataFrame) -> DataFrame:
    """Per lot and season: number of harvests and kilograms picked.

    A season is a cocoa year, October to September, named by the year it ends in. Harvests without a
    weight or with a negative one are left out.
    """
    day = F.col("harvest_date")
    season = F.year(day) + F.when(F.month(day) >= 10, 1).otherwise(0)
    return (
        harvests.where(F.col("kilograms") >= 0)
        .groupBy("lot_id", season.alias("season"))
        .agg(F.count("*").alias("harvests"), F.sum("kilograms").cast("decimal(20,2)").alias("recorded_kg"))
    )


def lot_yield_history(metrics: DataFrame, harvests: DataFrame) -> DataFrame:
    """Kilograms picked per known lot and season next to the yield that ``metrics`` estimates for the lot."""
    estimate = F.col("estimated_yield")
    return season_yields(harvests).join(metrics, "lot_id").select(
        "lot_id",
        "season",
        "farm_id",
        "lot_number",
        "harvests",
        "recorded_kg",
        "estimated_yield",
        F.when(estimate > 0, F.col("recorded_kg").cast("double") / estimate).alias("recorded_ratio"),
    )


#: A lot's own seasons count against this many seasons of a usual lot with as many trees.
USUAL_SEASONS = 0.5


def learn_yields(yields: DataFrame, tree_counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What past seasons (lot_id, recorded_kg) say about lots (lot_id, tree_count): the trend and each lot's level.

    The trend is one row: the straight line that gives a season's kilograms by a lot's number of
    trees. A level is the number of a lot's seasons and what they yielded in all.
    """
    kg, trees = F.col("recorded_kg").cast("double"), F.col("tree_count").cast("double")
    known = yields.join(tree_counts, "lot_id")
    slope = F.regr_slope(kg, trees)
    trend = known.agg(
        F.coalesce(slope, F.lit(0.0)).alias("kg_per_tree"),
        F.coalesce(F.when(slope.isNotNull(), F.regr_intercept(kg, trees)), F.avg(kg), F.lit(0.0)).alias("kg_per_lot"),
    )
    return trend, known.groupBy("lot_id").agg(F.count("*").alias("seasons"), F.sum(kg).alias("kilograms"))


def predict_yields(tree_counts: DataFrame, trend: DataFrame, levels: DataFrame) -> DataFrame:
    """(lot_id, predicted_kg) of a season for every lot: its own level, drawn towards the trend the fewer seasons it has."""
    line = trend.first()  # a single row
    usual = F.greatest(F.lit(0.0), F.lit(line["kg_per_lot"]) + F.lit(line["kg_per_tree"]) * F.col("tree_count"))
    seasons, kilograms = F.coalesce("seasons", F.lit(0)), F.coalesce("kilograms", F.lit(0.0))
    expected = (kilograms + USUAL_SEASONS * usual) / (seasons + USUAL_SEASONS)
    return tree_counts.join(levels, "lot_id", "left").select("lot_id", expected.alias("predicted_kg"))


def yield_benchmark(lots: DataFrame, yields: DataFrame, k: int = 10) -> DataFrame:
    """Kilograms per hectare of each lot in ``yields`` (lot_id, recorded_kg) next to the mean of its ``k`` nearest lots."""
    at = F.col("centroid")
    valid = (F.col("area_hectares") > 0) & at["lat"].between(-90, 90) & at["lng"].between(-180, 180)
    taking_part = yields.join(lots.where(valid).withColumnRenamed("id", "lot_id"), "lot_id")
    per_hectare = F.col("recorded_kg").cast("double") / F.col("area_hectares").cast("double")
    found = nearest_rows(taking_part.select(F.col("lot_id").alias("id"), at["lng"].alias("lng"), at["lat"].alias("lat"), per_hectare.alias("value")), k)
    n = F.size("nearest")
    mean = F.when(n > 0, F.aggregate("nearest", F.lit(0.0), lambda total, r: total + r["value"]) / n)
    return found.join(lots.select(F.col("id"), "farm_id"), "id").select(
        F.col("id").alias("lot_id"),
        "farm_id",
        F.col("value").alias("kg_per_hectare"),
        n.alias("neighbours"),
        (F.array_max(F.transform("nearest", lambda r: r["distance_m"])) / 1000).alias("farthest_km"),
        mean.alias("neighbours_kg_per_hectare"),
        F.when(mean != 0, F.col("value") / mean).alias("ratio"),
    )
