"""Lookups and listings over the farm, lot and tree registry.

All inputs are the distinct rows of their tables.  Optional filters that are
not given are left out of the plan, so Catalyst pushes only the real ones to
the Parquet scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.functions.ranking import with_rank


def list_farms(farms: DataFrame) -> DataFrame:
    """The service's farm list: coordinates, area as a number (NULL -> 0), ISO founding date,
    ranked by name in code-point order, ties by id."""
    out = farms.select(
        "id",
        "name",
        "slug",
        F.col("location.lat").alias("latitude"),
        F.col("location.lng").alias("longitude"),
        F.coalesce(F.col("total_area_hectares").cast("double"), F.lit(0.0)).alias("total_area"),
        F.date_format("established_date", "yyyy-MM-dd").alias("established_date"),
    )
    return with_rank(out, [], [F.col("name").asc_nulls_last(), F.col("id")])


def farm_by_slug(farms: DataFrame, slug: str) -> DataFrame:
    """Farms whose slug equals ``slug`` exactly; re-registrations all come back."""
    return farms.where(F.col("slug") == F.lit(slug)).select(
        "id", "name", "slug", "total_area_hectares"
    )


def farms_by_ids(farms: DataFrame, farm_ids: list[int] | None = None) -> DataFrame:
    """Farms with contact details and coordinates; NULL or an empty list means all."""
    df = farms
    if farm_ids:
        df = df.where(F.col("id").isin([int(i) for i in farm_ids]))
    out = df.select(
        "id",
        "name",
        "slug",
        "total_area_hectares",
        "established_date",
        "contact_email",
        "contact_phone",
        F.col("location.lat").alias("latitude"),
        F.col("location.lng").alias("longitude"),
    )
    return with_rank(out, [], [F.col("name").asc_nulls_last(), F.col("id")])


LOT_COLUMNS = [
    "id",
    "farm_id",
    "lot_number",
    "area_hectares",
    "tree_density",
    "soil_type",
    "elevation_meters",
    "planting_date",
    "last_harvest",
]


def select_lots(lots: DataFrame, farm_id: int | None = None, lot_numbers=None) -> DataFrame:
    """Lots by natural key: a farm and one lot number or a list (empty list = no filter)."""
    df = lots
    if farm_id is not None:
        df = df.where(F.col("farm_id") == F.lit(int(farm_id)))
    if lot_numbers is not None:
        nums = [lot_numbers] if isinstance(lot_numbers, int) else list(lot_numbers)
        if nums:
            df = df.where(F.col("lot_number").isin([int(n) for n in nums]))
    return df.select(*LOT_COLUMNS)


def lot_trees(
    trees: DataFrame,
    lots: DataFrame,
    farm_id: int | None = None,
    lot_number: int | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Trees of each lot ordered by code, measurements with NULL -> 0 (age kept),
    an optional per-lot limit, and the number of rows returned per lot."""
    if limit is not None and not 1 <= int(limit) <= 1000:
        raise ValueError("limit must be within 1..1000")
    sel_lots = lots
    if farm_id is not None:
        sel_lots = sel_lots.where(F.col("farm_id") == F.lit(int(farm_id)))
    if lot_number is not None:
        sel_lots = sel_lots.where(F.col("lot_number") == F.lit(int(lot_number)))
    sel_lots = sel_lots.select(F.col("id").alias("lot_id"), "lot_number")
    t = trees.select(
        F.col("id").alias("tree_id"),
        "lot_id",
        "tree_code",
        "variety",
        "health_status",
        F.coalesce(F.col("maturity_index").cast("double"), F.lit(0.0)).alias("maturity_index"),
        F.coalesce(F.col("height_meters").cast("double"), F.lit(0.0)).alias("height_meters"),
        "age_years",
        F.coalesce(F.col("location.lat"), F.lit(0.0)).alias("latitude"),
        F.coalesce(F.col("location.lng"), F.lit(0.0)).alias("longitude"),
    )
    joined = t.join(sel_lots, "lot_id", "inner")
    return with_rank(joined, ["lot_id"], [F.col("tree_code"), F.col("tree_id")], limit, size="total_trees").select(
        "lot_id",
        "lot_number",
        "rank",
        "tree_id",
        "tree_code",
        "variety",
        "health_status",
        "maturity_index",
        "height_meters",
        "age_years",
        "latitude",
        "longitude",
        "total_trees",
    )


TREE_DETAIL_COLUMNS = [
    "id",
    "lot_id",
    "tree_code",
    "variety",
    "planting_date",
    "age_years",
    "height_meters",
    "trunk_diameter_cm",
    "health_status",
    "last_inspection",
    "maturity_index",
    "fungal_threat_level",
    "security_events_count",
]


def trees_by_codes(
    trees: DataFrame,
    lot_id: int | None = None,
    codes: list[str] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Full tree measurements for one lot (or every lot), optional exact code list,
    ranked by code then id within the lot, optional per-lot limit; NULLs kept."""
    df = trees
    if lot_id is not None:
        df = df.where(F.col("lot_id") == F.lit(int(lot_id)))
    if codes:
        df = df.where(F.col("tree_code").isin(list(codes)))
    out = df.select(
        *TREE_DETAIL_COLUMNS,
        F.col("location.lat").alias("latitude"),
        F.col("location.lng").alias("longitude"),
    )
    ranked = with_rank(out, ["lot_id"], [F.col("tree_code"), F.col("id")], limit)
    return ranked.select("id", "lot_id", "rank", *TREE_DETAIL_COLUMNS[2:], "latitude", "longitude")


def condition_for(column: str, value) -> Column | None:
    """One filter condition: scalar -> equality, list -> membership, None -> skipped.

    An empty list matches nothing; NULL in the column never matches.
    """
    if value is None:
        return None
    c = F.col(column)
    if isinstance(value, (list, tuple, set, frozenset)):
        vals = list(value)
        if not vals:
            return F.lit(False)
        return c.isin(vals)
    return c == F.lit(value)


def filter_by(
    df: DataFrame,
    filters: dict,
    order_by: str = "id",
    limit: int | None = None,
    key: str = "id",
) -> DataFrame:
    """AND of column conditions, ranked by ``order_by`` (NULLs last, ties by key)."""
    conds = [c for c in (condition_for(k, v) for k, v in filters.items()) if c is not None]
    out = df
    if conds:
        out = out.where(reduce(lambda a, b: a & b, conds))
    order = [F.col(order_by).asc_nulls_last()]
    if order_by != key:
        order.append(F.col(key))
    return with_rank(out, [], order, limit)


def farm_hierarchy(farms: DataFrame, lots: DataFrame, trees: DataFrame) -> DataFrame:
    """farm -> lot -> tree rows, keeping farms without lots and lots without trees.

    A tree is found through its lot, so it appears under its lot's farm.  The
    outer joins are written as inner joins plus anti joins against distinct
    keys: the large side (trees) then stays where adaptive execution can split
    a lot or farm holding a large share of the rows.
    """
    f = farms.select(F.col("id").alias("farm_id"), "slug")
    lt = lots.select(F.col("id").alias("lot_id"), "farm_id", "lot_number")
    t = trees.select(F.col("id").alias("tree_id"), "lot_id", "tree_code")
    with_trees = t.join(lt, "lot_id")
    lots_with_trees = t.select("lot_id").distinct()
    without_trees = lt.join(lots_with_trees, "lot_id", "left_anti").select(
        "lot_id", "farm_id", "lot_number", F.lit(None).cast("bigint").alias("tree_id"), F.lit(None).cast("string").alias("tree_code")
    )
    lot_rows = with_trees.select("lot_id", "farm_id", "lot_number", "tree_id", "tree_code").unionByName(without_trees)
    with_lots = lot_rows.join(f, "farm_id")
    farms_with_lots = lt.select("farm_id").distinct()
    without_lots = f.join(farms_with_lots, "farm_id", "left_anti").select(
        "farm_id",
        "slug",
        F.lit(None).cast("bigint").alias("lot_id"),
        F.lit(None).cast("int").alias("lot_number"),
        F.lit(None).cast("bigint").alias("tree_id"),
        F.lit(None).cast("string").alias("tree_code"),
    )
    cols = ["farm_id", "slug", "lot_id", "lot_number", "tree_id", "tree_code"]
    return with_lots.select(*cols).unionByName(without_lots.select(*cols))


def match_keys(df: DataFrame, keys: DataFrame, on: str, key_column: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``on`` value is in a key table of any size (semi join).

    Repeated keys return a row once; the join shuffles (or broadcasts, when
    adaptive execution finds the key side small) instead of building IN lists.
    """
    k = keys.select(F.col(key_column or on).alias(on))
    return df.join(k, on, "left_semi")


def nest_children(farms: DataFrame, lots: DataFrame, trees: DataFrame) -> DataFrame:
    """Each farm with its lots and each lot with its tree ids, empty arrays when childless."""
    tree_ids = trees.groupBy("lot_id").agg(F.array_sort(F.collect_list("id")).alias("tree_ids"))
    lot_rows = (
        lots.select(F.col("id").alias("lot_id"), "farm_id", "lot_number")
        .join(tree_ids, "lot_id", "left")
        .select(
            "farm_id",
            F.struct(
                "lot_id",
                "lot_number",
                F.coalesce("tree_ids", F.array().cast("array<bigint>")).alias("tree_ids"),
            ).alias("lot"),
        )
    )
    nested = lot_rows.groupBy("farm_id").agg(
        F.array_sort(
            F.collect_list("lot"),
            lambda a, b: F.when(a["lot_number"] < b["lot_number"], -1)
            .when(a["lot_number"] > b["lot_number"], 1)
            .when(a["lot_id"] < b["lot_id"], -1)
            .when(a["lot_id"] > b["lot_id"], 1)
            .otherwise(0),
        ).alias("lots")
    )
    empty = F.array().cast("array<struct<lot_id:bigint,lot_number:int,tree_ids:array<bigint>>>")
    out = farms.select(F.col("id").alias("farm_id")).join(nested, "farm_id", "left")
    lots_col = F.coalesce("lots", empty)
    return out.select(
        "farm_id",
        lots_col.alias("lots"),
        F.size(lots_col).cast("bigint").alias("lot_count"),
        F.aggregate(lots_col, F.lit(0).cast("bigint"), lambda acc, l: acc + F.size(l["tree_ids"])).alias(
            "tree_count"
        ),
    )
