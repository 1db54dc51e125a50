"""Roll-ups over the farm -> lot -> tree hierarchy.

Trees are aggregated per lot *before* any join (partial aggregation map-side,
then one shuffle of per-lot partial rows), and farm figures are re-aggregated
from the per-lot sums and counts.  So each operator scans ``trees`` once and a
lot or farm holding a large share of the trees costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions.numbers import exact_sum
from canopy.functions.ranking import with_rank
from canopy.functions.text import is_healthy, is_unhealthy, norm
from canopy.functions.geodesy import ellipsoid_area
from canopy.functions.wkt import point_wkt, with_parsed_polygon


def _mean(sum_col: str, n_col: str):
    return F.try_divide(F.col(sum_col).cast("double"), F.col(n_col).cast("double"))


def tree_stats(trees: DataFrame, key: str = "lot_id") -> DataFrame:
    """Per ``key``: counts, decimal sums and non-NULL counts of the measurements
    that ``trees`` carries (callers project only the columns they need)."""
    have = set(trees.columns)
    aggs = [F.count("*").alias("tree_count")]
    if "health_status" in have:
        aggs += [
            F.count_if(is_healthy(F.col("health_status"))).alias("healthy_trees"),
            F.count_if(is_unhealthy(F.col("health_status"))).alias("unhealthy_trees"),
        ]
    for col, name in [
        ("maturity_index", "maturity"),
        ("fungal_threat_level", "fungal"),
        ("height_meters", "height"),
        ("trunk_diameter_cm", "diameter"),
    ]:
        if col in have:
            aggs += [F.sum(col).alias(f"{name}_sum"), F.count(col).alias(f"{name}_n")]
    if "security_events_count" in have:
        aggs.append(F.sum(F.col("security_events_count").cast("bigint")).alias("events_sum"))
    if "last_inspection" in have:
        aggs.append(F.max("last_inspection").alias("last_inspection"))
    if "planting_date" in have:
        aggs += [
            F.min("planting_date").alias("oldest_planting"),
            F.max("planting_date").alias("newest_planting"),
        ]
    return trees.groupBy(key).agg(*aggs)


def lots_summary(
    farms: DataFrame,
    lots: DataFrame,
    trees: DataFrame,
    as_of,
    min_maturity: float | None = None,
    limit: int | None = None,
    stats: DataFrame | None = None,
) -> DataFrame:
    """Per-lot tree summaries with per-farm totals over the returned lots.

    Lots are kept when ``min_maturity`` is unset or 0 or their mean maturity
    reaches it, then each farm keeps its first ``limit`` lots by lot number.
    A farm without kept lots gives one row with NULL lot columns and zero totals.
    ``stats`` is the :func:`tree_stats` of ``trees`` per lot, where a caller has it already.
    """
    if limit is not None and not 1 <= int(limit) <= 100:
        raise ValueError("limit must be within 1..100")
    if min_maturity is not None and not 0 <= float(min_maturity) <= 100:
        raise ValueError("min_maturity must be within 0..100")
    stats = tree_stats(trees) if stats is None else stats
    rows = lots.select(F.col("id").alias("lot_id"), "farm_id", "lot_number", "area_hectares").join(
        stats, "lot_id", "left"
    )
    rows = rows.select(
        "farm_id",
        "lot_id",
        "lot_number",
        F.coalesce("tree_count", F.lit(0)).cast("bigint").alias("total_trees"),
        F.coalesce("healthy_trees", F.lit(0)).cast("bigint").alias("healthy_trees"),
        F.coalesce("events_sum", F.lit(0)).cast("bigint").alias("security_events"),
        F.coalesce(_mean("maturity_sum", "maturity_n"), F.lit(0.0)).alias("avg_maturity"),
        F.coalesce(_mean("fungal_sum", "fungal_n"), F.lit(0.0)).alias("avg_fungal_threat"),
        F.col("area_hectares").cast("double").alias("area_hectares"),
        F.lit(as_of).cast("timestamp").alias("last_inspection"),
    )
    if min_maturity:
        rows = rows.where(F.col("avg_maturity") >= F.lit(float(min_maturity)))
    rows = with_rank(rows, ["farm_id"], [F.col("lot_number"), F.col("lot_id")], limit)
    totals = rows.groupBy("farm_id").agg(
        F.count("*").alias("total_lots"),
        exact_sum(F.col("area_hectares")).alias("total_area"),
        F.sum("total_trees").alias("total_trees_farm"),
    )
    lot_rows = rows.join(totals, "farm_id", "left")
    empty_farms = (
        farms.select(F.col("id").alias("farm_id"))
        .join(totals.select("farm_id"), "farm_id", "left_anti")
        .select(
            "farm_id",
            F.lit(0).cast("bigint").alias("total_lots"),
            F.lit(0.0).alias("total_area"),
            F.lit(0).cast("bigint").alias("total_trees_farm"),
        )
    )
    cols = [
        "farm_id",
        "lot_id",
        "lot_number",
        "rank",
        "total_trees",
        "healthy_trees",
        "security_events",
        "avg_maturity",
        "avg_fungal_threat",
        "area_hectares",
        "last_inspection",
        "total_lots",
        "total_area",
        "total_trees_farm",
    ]
    return lot_rows.select(*cols).unionByName(empty_farms, allowMissingColumns=True).select(*cols)


def lot_tree_metrics(
    lots: DataFrame, trees: DataFrame, farm_id: int | None = None, lot_numbers=None
) -> DataFrame:
    """Per lot: attributes, tree / healthy / unhealthy counts, four means (0 when none),
    event total (0 when none) and the latest tree inspection (NULL when none)."""
    sel = lots
    if farm_id is not None:
        sel = sel.where(F.col("farm_id") == F.lit(int(farm_id)))
    if lot_numbers:
        nums = [lot_numbers] if isinstance(lot_numbers, int) else list(lot_numbers)
        sel = sel.where(F.col("lot_number").isin([int(n) for n in nums]))
    stats = tree_stats(trees)
    j = sel.withColumnRenamed("id", "lot_id").join(stats, "lot_id", "left")
    return j.select(
        "lot_id",
        "farm_id",
        "lot_number",
        "area_hectares",
        "tree_density",
        "soil_type",
        "elevation_meters",
        "planting_date",
        "last_harvest",
        F.coalesce("tree_count", F.lit(0)).cast("bigint").alias("tree_count"),
        F.coalesce("healthy_trees", F.lit(0)).cast("bigint").alias("healthy_trees"),
        F.coalesce("unhealthy_trees", F.lit(0)).cast("bigint").alias("unhealthy_trees"),
        F.coalesce(_mean("maturity_sum", "maturity_n"), F.lit(0.0)).alias("avg_maturity"),
        F.coalesce(_mean("height_sum", "height_n"), F.lit(0.0)).alias("avg_height"),
        F.coalesce(_mean("diameter_sum", "diameter_n"), F.lit(0.0)).alias("avg_diameter"),
        F.coalesce(_mean("fungal_sum", "fungal_n"), F.lit(0.0)).alias("avg_fungal_threat"),
        F.coalesce("events_sum", F.lit(0)).cast("bigint").alias("total_security_events"),
        F.col("last_inspection").alias("last_tree_inspection"),
    )


def farm_analytics(farms: DataFrame, lots: DataFrame, trees: DataFrame, fanout: bool = False) -> DataFrame:
    """Per farm: lots and lot area, tree health counts, tree-weighted means, events,
    latest inspection and planting range, over trees found through the farm's lots.

    ``fanout`` weights each lot's area by max(its tree count, 1), as a join of lots
    to trees before grouping would.
    """
    stats = tree_stats(trees)
    per_lot = lots.select(F.col("id").alias("lot_id"), "farm_id", "area_hectares").join(
        stats, "lot_id", "left"
    )
    weight = F.greatest(F.coalesce("tree_count", F.lit(0)), F.lit(1)) if fanout else F.lit(1)
    per_farm = per_lot.groupBy("farm_id").agg(
        F.count("*").alias("total_lots"),
        F.sum(F.col("area_hectares").cast("decimal(18,2)") * weight).cast("decimal(20,2)").alias("total_lot_area"),
        F.sum("tree_count").alias("total_trees"),
        F.sum("healthy_trees").alias("healthy_trees"),
        F.sum("unhealthy_trees").alias("unhealthy_trees"),
        F.sum("maturity_sum").alias("maturity_sum"),
        F.sum("maturity_n").alias("maturity_n"),
        F.sum("height_sum").alias("height_sum"),
        F.sum("height_n").alias("height_n"),
        F.sum("fungal_sum").alias("fungal_sum"),
        F.sum("fungal_n").alias("fungal_n"),
        F.sum("events_sum").alias("events_sum"),
        F.max("last_inspection").alias("last_inspection"),
        F.min("oldest_planting").alias("oldest_planting"),
        F.max("newest_planting").alias("newest_planting"),
    )
    f = farms.select(
        F.col("id").alias("farm_id"),
        F.col("name").alias("farm_name"),
        F.col("slug").alias("farm_slug"),
        F.col("total_area_hectares").alias("farm_area"),
    )
    j = f.join(per_farm, "farm_id", "left")
    return j.select(
        "farm_id",
        "farm_name",
        "farm_slug",
        "farm_area",
        F.coalesce("total_lots", F.lit(0)).cast("bigint").alias("total_lots"),
        "total_lot_area",
        F.coalesce("total_trees", F.lit(0)).cast("bigint").alias("total_trees"),
        F.coalesce("healthy_trees", F.lit(0)).cast("bigint").alias("healthy_trees"),
        F.coalesce("unhealthy_trees", F.lit(0)).cast("bigint").alias("unhealthy_trees"),
        F.coalesce(_mean("maturity_sum", "maturity_n"), F.lit(0.0)).alias("avg_maturity"),
        F.coalesce(_mean("height_sum", "height_n"), F.lit(0.0)).alias("avg_height"),
        F.coalesce(_mean("fungal_sum", "fungal_n"), F.lit(0.0)).alias("avg_fungal_threat"),
        F.coalesce("events_sum", F.lit(0)).cast("bigint").alias("total_security_events"),
        "last_inspection",
        "oldest_planting",
        "newest_planting",
    )


VIEW_VARIANTS = ("nulls", "zeros", "rounded")


def farm_summary_view(
    farms: DataFrame, lots: DataFrame, trees: DataFrame, variant: str = "nulls", fanout: bool = False
) -> DataFrame:
    """The farm summary view: lots and the farm's own trees aggregated separately,
    then joined, so counts are true totals unless ``fanout`` asks for the
    per-lot multiplication a join of both children would produce."""
    if variant not in VIEW_VARIANTS:
        raise ValueError(f"variant must be one of {VIEW_VARIANTS}")
    lot_counts = lots.groupBy("farm_id").agg(F.count("*").alias("total_lots"))
    tstats = tree_stats(trees, key="farm_id")
    j = (
        farms.select(F.col("id"), "name", "slug", "total_area_hectares", "location")
        .join(lot_counts.withColumnRenamed("farm_id", "id"), "id", "left")
        .join(tstats.withColumnRenamed("farm_id", "id"), "id", "left")
    )
    total_lots = F.coalesce("total_lots", F.lit(0)).cast("bigint")
    mult = F.greatest(total_lots, F.lit(1)) if fanout else F.lit(1)
    avg_m = _mean("maturity_sum", "maturity_n")
    avg_f = _mean("fungal_sum", "fungal_n")
    events = F.col("events_sum") * mult
    if variant == "zeros":
        avg_m = F.coalesce(avg_m, F.lit(0.0))
        avg_f = F.coalesce(avg_f, F.lit(0.0))
        events = F.coalesce(events, F.lit(0))
    elif variant == "rounded":
        avg_m, avg_f = F.round(avg_m, 2), F.round(avg_f, 2)
    return j.select(
        "id",
        "name",
        "slug",
        "total_area_hectares",
        total_lots.alias("total_lots"),
        (F.coalesce("tree_count", F.lit(0)) * mult).cast("bigint").alias("total_trees"),
        avg_m.alias("avg_maturity"),
        avg_f.alias("avg_fungal_threat"),
        events.cast("bigint").alias("total_security_events"),
        point_wkt(F.col("location")).alias("location_wkt"),
    )


def lot_summary_view(farms: DataFrame, lots: DataFrame, trees: DataFrame) -> DataFrame:
    """The lot summary view: lots of known farms with farm name, tree aggregates
    (NULL when none), centroid WKT and boundary area on the ellipsoid."""
    stats = tree_stats(trees)
    f = farms.select(F.col("id").alias("farm_id"), F.col("name").alias("farm_name"))
    j = lots.join(f, "farm_id", "inner").join(stats.withColumnRenamed("lot_id", "id"), "id", "left")
    j = with_parsed_polygon(j, "boundary", "_ring", "_reason")
    return j.select(
        "id",
        "farm_id",
        "farm_name",
        "lot_number",
        "area_hectares",
        "tree_density",
        "soil_type",
        "elevation_meters",
        F.coalesce("tree_count", F.lit(0)).cast("bigint").alias("tree_count"),
        _mean("maturity_sum", "maturity_n").alias("avg_maturity"),
        _mean("fungal_sum", "fungal_n").alias("avg_fungal_threat"),
        _mean("height_sum", "height_n").alias("avg_height"),
        F.col("events_sum").cast("bigint").alias("security_events"),
        point_wkt(F.col("centroid")).alias("centroid_wkt"),
        ellipsoid_area(F.col("_ring")).alias("boundary_area_sq_meters"),
    )


def lot_rollup_nested(records: DataFrame) -> DataFrame:
    """Lot summary from device tree records grouped by farm slug and lot number."""
    m = F.col("metrics")
    return (
        records.groupBy(norm(F.col("farm_id")).alias("farm_slug"), F.col("lot_id").alias("lot_number"))
        .agg(
            F.count("*").alias("total_trees"),
            F.count_if(norm(F.col("status")) == "healthy").alias("healthy_trees"),
            F.sum(m["security_events"].cast("bigint")).alias("security_events"),
            F.sum(m["maturity_index"].cast("decimal(38,12)")).alias("m_sum"),
            F.count(m["maturity_index"]).alias("m_n"),
            F.sum(m["fungal_threat"].cast("decimal(38,12)")).alias("f_sum"),
            F.count(m["fungal_threat"]).alias("f_n"),
        )
        .select(
            "farm_slug",
            "lot_number",
            "total_trees",
            "healthy_trees",
            F.col("security_events").cast("bigint").alias("security_events"),
            F.round(_mean("m_sum", "m_n"), 1).alias("avg_maturity"),
            F.round(_mean("f_sum", "f_n"), 1).alias("avg_fungal_threat"),
            F.lit(1.0).alias("area_hectares"),
        )
    )
