"""The nearest rows to each row, however far away they are."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions.geodesy import earth_centred, geodesic_distance_m, squared_line
from canopy.functions.ranking import with_rank
from canopy.sources.storage import saved

#: No two places are further apart on the ellipsoid.
HALF_WAY_ROUND = 20_040_000.0
#: Places that one task searches around.
PLACES_PER_TASK = 5_000


def nearest_rows(points: DataFrame, k: int, first_m: float = 500.0, growth: float = 4.0) -> DataFrame:
    """``points`` (id, lng, lat, value) with ``nearest``: the ``k`` other rows nearest to each, as a list of (distance_m, id, value), nearest first.

    Equal distances go to the lowest id; there are fewer than ``k`` if the table has no more rows. Coordinates must be valid degrees.

    The search goes in growing rings: all places look within ``first_m``, then those that found too few within ``growth`` times as
    much, and so on. Few places can lie in reach of a row and still lack neighbours, so no ring needs many pairs. They
    meet in cubes of a grid through the earth, which has no seam at 180 degrees. Rows of one place search once, and only
    the lowest ids of a place can be among the nearest of anyone. The tables are small next to the pairs that they make, so the
    number of places says over how many tasks a ring is spread.
    """
    axes, wanted = ["cx", "cy", "cz"], k + 1  # a row finds itself too
    points = saved(points.select("id", (F.col("lng") + 0.0).alias("lng"), (F.col("lat") + 0.0).alias("lat"), "value"), "nearest")
    targets = with_rank(points, ["lng", "lat"], [F.col("id")], limit=wanted).select("id", "value", F.col("lng").alias("to_lng"), F.col("lat").alias("to_lat"))
    searching, rings, radius = saved(points.select("lng", "lat").distinct(), "nearest"), [], min(first_m, HALF_WAY_ROUND)
    distance = geodesic_distance_m(F.col("lng"), F.col("lat"), F.col("to_lng"), F.col("to_lat"))
    targets = saved(targets.select("*", *[m.alias(f"to_{a}") for a, m in zip("xyz", earth_centred(F.col("to_lng"), F.col("to_lat")))]), "nearest")
    while places := searching.count():
        reach, tasks = 1.001 * radius, 1 + places // PLACES_PER_TASK
        cube = lambda metres: F.floor(metres / (2 * reach))
        placed = targets.select("*", *[cube(F.col(f"to_{a}")).alias(axis) for a, axis in zip("xyz", axes)])
        sought = searching.select("*", *[m.alias(a) for a, m in zip("xyz", earth_centred(F.col("lng"), F.col("lat")))])
        for a, axis in zip("xyz", axes):
            sought = sought.select("*", F.explode(F.sequence(cube(F.col(a) - reach), cube(F.col(a) + reach))).alias(axis))
        pairs = sought.repartition(tasks, *axes).join(placed.repartition(tasks, *axes), axes)
        # A straight line is never longer than the distance, so all rows within the radius are here, and few others.
        near = pairs.where(squared_line(*([F.col(side + a) for a in "xyz"] for side in ("", "to_"))) <= radius**2)
        near = with_rank(near.select("lng", "lat", distance.alias("distance_m"), "id", "value"), ["lng", "lat"], [F.col("distance_m"), F.col("id")], limit=wanted)
        found = near.groupBy("lng", "lat").agg(F.array_sort(F.collect_list(F.struct("distance_m", "id", "value"))).alias("found"))
        last = radius >= HALF_WAY_ROUND
        rings.append(saved(found if last else found.where(F.get("found", F.lit(wanted - 1))["distance_m"] <= radius), "nearest"))
        if last:
            break
        searching = saved(searching.join(rings[-1], ["lng", "lat"], "left_anti"), "nearest")
        radius = min(radius * growth, HALF_WAY_ROUND)
    if not rings:
        return points.withColumn("nearest", F.array().cast("array<struct<distance_m: double, id: bigint, value: double>>"))
    others = F.slice(F.filter("found", lambda r: r["id"] != F.col("me")), 1, k)
    joined = points.withColumnRenamed("id", "me").join(reduce(DataFrame.union, rings), ["lng", "lat"])
    return joined.select(F.col("me").alias("id"), "lng", "lat", "value", others.alias("nearest"))
