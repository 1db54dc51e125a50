"""Map tiles: trees summarised on the usual grid of web maps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.functions.text import is_healthy, is_unhealthy
from canopy.sources.storage import saved

#: The square web map ends at this latitude.
LARGEST_LATITUDE = 85.0511


def tile_of(lng: Column, lat: Column, zoom: int) -> tuple[Column, Column]:
    """Column and row of the tile that holds a point."""
    tiles, phi = 1 << zoom, F.radians(lat)
    x = F.floor((lng + 180) / 360 * tiles)
    y = F.floor((1 - F.asinh(F.tan(phi)) / F.pi()) / 2 * tiles)
    inside = lambda cell: F.greatest(F.lit(0), F.least(cell, F.lit(tiles - 1))).cast("int")
    return inside(x), inside(y)


def tile_order(x: Column, y: Column, bits: int) -> Column:
    """Place of a tile on a Z-shaped curve through all tiles, so that tiles near each other on the map mostly stand near each other."""
    bit = lambda c, i, to: F.shiftleft(F.shiftright(c.cast("long"), i).bitwiseAND(F.lit(1).cast("long")), to)
    place = F.lit(0).cast("long")
    for i in range(bits):
        place = place.bitwiseOR(bit(x, i, 2 * i)).bitwiseOR(bit(y, i, 2 * i + 1))
    return place


def tree_tiles(trees: DataFrame, min_zoom: int = 4, max_zoom: int = 18) -> DataFrame:
    """Trees, their health and mean fungal threat per zoom level and tile.

    Trees are counted once, on the deepest level; all others add up its tiles, since a tile holds four of the next level.
    """
    lng, lat = F.col("location.lng"), F.col("location.lat")
    x, y = tile_of(lng, lat, max_zoom)
    on_map = trees.where(lat.between(-LARGEST_LATITUDE, LARGEST_LATITUDE) & lng.between(-180, 180))
    status, threat = F.col("health_status"), F.col("fungal_threat_level")
    deepest = on_map.groupBy(x.alias("x"), y.alias("y")).agg(
        F.count("*").alias("trees"), F.count_if(is_healthy(status)).alias("healthy"), F.count_if(is_unhealthy(status)).alias("unhealthy"), F.sum(threat).alias("threat"), F.count(threat).alias("known")
    )
    zooms = F.explode(F.sequence(F.lit(min_zoom), F.lit(max_zoom))).alias("zoom")
    up = F.lit(max_zoom) - F.col("zoom")
    shifted = [F.call_function("shiftright", F.col(axis), up).alias(f"tile_{axis}") for axis in "xy"]
    tiles = saved(deepest, "tiles").select("*", zooms).groupBy("zoom", *shifted).agg(*[F.sum(c).alias(c) for c in ("trees", "healthy", "unhealthy", "threat", "known")])
    mean = F.try_divide(F.col("threat").cast("double"), F.col("known").cast("double"))
    return tiles.select("zoom", "tile_x", "tile_y", "trees", F.col("healthy").alias("healthy_trees"), F.col("unhealthy").alias("unhealthy_trees"), mean.alias("avg_fungal_threat"))
