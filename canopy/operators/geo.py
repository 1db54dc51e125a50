"""Spatial jobs on WGS 84 coordinates: WKT in and out, areas, distances,
radius search and point-in-polygon containment.

The two spatial joins never compare all pairs.  Each side gets grid-cell keys
and the join is an ordinary equi-join on the cell:

* radius search: a lot centroid lies in exactly one cell; a search point
  covers the cells of its search box, so a pair meets in one cell at most;
* containment: a tree lies in one cell of each grid level; a polygon covers
  the cells of its bounding box on the one level where it covers few cells,
  so huge polygons do not explode into millions of cells.

Exact geometry then runs on the candidates only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.functions.geodesy import (
    MIN_METRES_PER_DEGREE_LAT,
    SHORT_DISTANCE,
    SMALLEST_RADIUS,
    earth_centred,
    ellipsoid_area,
    geodesic_distance_m,
    line_of_distance,
    squared_line,
    strictly_inside_xy,
)
from canopy.functions.wkt import point_wkt, polygon_wkt, with_parsed_polygon
from canopy.operators.components import connected_components
from canopy.sources.storage import saved


def ingest_geometries(lots: DataFrame) -> DataFrame:
    """Boundary text parsed into a typed closed ring, or a reason it cannot be used."""
    parsed = with_parsed_polygon(lots.select("id", "boundary"), "boundary")
    return parsed.select(F.col("id").alias("lot_id"), "ring", "reject_reason")


def lot_geometries_wkt(lots: DataFrame) -> DataFrame:
    """Centroid and accepted boundary as canonical WKT."""
    parsed = with_parsed_polygon(lots.select("id", "centroid", "boundary"), "boundary")
    return parsed.select(
        F.col("id").alias("lot_id"),
        point_wkt(F.col("centroid")).alias("centroid_wkt"),
        polygon_wkt(F.col("ring")).alias("boundary_wkt"),
    )


def tree_coordinates(trees: DataFrame) -> DataFrame:
    return trees.select(
        "id", "tree_code", F.col("location.lat").alias("latitude"), F.col("location.lng").alias("longitude")
    )


def lot_areas(lots: DataFrame) -> DataFrame:
    """Ellipsoidal area of the accepted boundary next to the declared area, in m^2."""
    parsed = with_parsed_polygon(lots.select("id", "boundary", "area_hectares"), "boundary")
    return parsed.select(
        F.col("id").alias("lot_id"),
        ellipsoid_area(F.col("ring")).alias("area_m2"),
        (F.col("area_hectares").cast("double") * 10000).alias("declared_m2"),
    )


def lot_distances(lots: DataFrame, lng: float, lat: float) -> DataFrame:
    """Kilometres from each lot centroid to one point."""
    c = F.col("centroid")
    return lots.where(c.isNotNull()).select(
        F.col("id").alias("lot_id"),
        (geodesic_distance_m(c["lng"], c["lat"], F.lit(float(lng)), F.lit(float(lat))) / 1000).alias("distance_km"),
    )


def square_boundaries(lots: DataFrame, offset: float = 0.01) -> DataFrame:
    """Closed square ring SW, SE, NE, NW, SW at +-``offset`` degrees around each centroid."""
    x, y, d = F.col("centroid.lng"), F.col("centroid.lat"), F.lit(float(offset))

    def pt(a, b):
        return F.struct(a.alias("lng"), b.alias("lat"))

    ring = F.array(pt(x - d, y - d), pt(x + d, y - d), pt(x + d, y + d), pt(x - d, y + d), pt(x - d, y - d))
    return lots.where(F.col("centroid").isNotNull()).select(F.col("id").alias("lot_id"), ring.alias("ring"))


def lot_grid(lots: DataFrame, origin=(-42.7816, -14.2350), columns: int = 4, step: float = 0.001) -> DataFrame:
    """Lots laid out on a fixed grid by lot number: cell centre and bounds."""
    lng0, lat0 = (float(v) for v in origin)
    n = F.col("lot_number") - 1
    row = F.floor(n / columns).cast("int")
    col = F.pmod(n, F.lit(int(columns))).cast("int")
    cx = F.lit(lng0) + col * step
    cy = F.lit(lat0) + row * step
    h = step / 2
    return lots.where(F.col("lot_number") >= 1).select(
        F.col("id").alias("lot_id"),
        "farm_id",
        "lot_number",
        row.alias("grid_row"),
        col.alias("grid_col"),
        cx.alias("center_lng"),
        cy.alias("center_lat"),
        (cx - h).alias("min_lng"),
        (cx + h).alias("max_lng"),
        (cy - h).alias("min_lat"),
        (cy + h).alias("max_lat"),
    )


def _valid_point(p: Column) -> Column:
    return p.isNotNull() & (F.abs(p["lat"]) <= 90) & (F.abs(p["lng"]) <= 180)


# Pairs that one task of the radius search compares, and lots among which a crowded cell is split once.
PAIRS_PER_TASK = 2_000_000
LOTS_PER_PART = 20_000


def lots_within_radius(points: DataFrame, lots: DataFrame, meters: float = 50000.0, point_id: str = "farm_id") -> DataFrame:
    """All (point, lot) pairs with the lot centroid within ``meters`` of the point.

    Grid cells are square in degrees, sized to the search radius.  A point's
    search box is widened in longitude by its latitude and wraps across 180
    degrees; near a pole it covers the whole parallel band.

    Dense regions have very many pairs though both tables are small, so the pairs are counted first and
    dealt to as many tasks as they need; the lots of one cell are split among several.
    """
    cell = 1.01 * float(meters) / MIN_METRES_PER_DEGREE_LAT
    n_lat = int(math.ceil(180.0 / cell))
    # A whole number of columns, so that the last one ends where the first begins.
    n_lng = max(1, int(360.0 // cell))
    width = 360.0 / n_lng

    def lat_cell(lat):
        return F.least(F.greatest(F.floor((lat + 90) / cell), F.lit(0)), F.lit(n_lat - 1)).cast("int")

    def lng_cell(lng):
        return F.pmod(F.floor((lng + 180) / width).cast("bigint"), F.lit(n_lng)).cast("int")

    c = F.col("centroid")
    lot_cells = lots.where(_valid_point(c)).select(
        F.col("id").alias("lot_id"),
        c["lng"].alias("lot_lng"),
        c["lat"].alias("lot_lat"),
        lat_cell(c["lat"]).alias("cy"),
        lng_cell(c["lng"]).alias("cx"),
        *[m.alias(f"lot_{a}") for a, m in zip("xyz", earth_centred(c["lng"], c["lat"]))],
    )
    p = F.col("location")
    pts = points.where(_valid_point(p)).select(
        F.col(point_id).alias("pid"),
        p["lng"].alias("plng"),
        p["lat"].alias("plat"),
        *[m.alias(f"p{a}") for a, m in zip("xyz", earth_centred(p["lng"], p["lat"]))],
    )
    # Half-width of the search box: latitude from the radius, longitude widened
    # by 1/cos of the box's most polar latitude (whole band near a pole).
    dlat = cell
    far_lat = F.least(F.abs(F.col("plat")) + dlat, F.lit(90.0))
    sin_ratio = F.try_divide(F.lit(math.sin(math.radians(dlat))), F.cos(F.radians(far_lat)))
    dlng = F.when(sin_ratio.isNull() | (sin_ratio >= 1), F.lit(180.0)).otherwise(
        F.degrees(F.asin(sin_ratio)) * 1.01 + cell * 0.01
    )
    cy_lo = lat_cell(F.col("plat") - dlat)
    cy_hi = lat_cell(F.col("plat") + dlat)
    full = dlng >= 180.0
    x_lo = F.floor((F.col("plng") - dlng + 180) / width).cast("bigint")
    x_hi = F.floor((F.col("plng") + dlng + 180) / width).cast("bigint")
    xs = F.when(full | (x_hi - x_lo + 1 >= n_lng), F.sequence(F.lit(0).cast("bigint"), F.lit(n_lng - 1).cast("bigint"))).otherwise(
        F.sequence(x_lo, x_hi)
    )
    pcells = (
        pts.select("*", F.explode(F.sequence(cy_lo, cy_hi)).alias("cy"))
        .select("*", F.explode(F.array_distinct(F.transform(xs, lambda x: F.pmod(x, F.lit(n_lng)).cast("int")))).alias("cx"))
    )
    lot_cells, pcells = saved(lot_cells, "radius"), saved(pcells, "radius")
    crowd = lot_cells.groupBy("cy", "cx").agg(F.count("*").alias("lots"))
    sizes = pcells.join(crowd, ["cy", "cx"]).agg(F.sum("lots")).first()
    tasks = 1 + (sizes[0] or 0) // PAIRS_PER_TASK
    parts = 1 + lot_cells.count() // LOTS_PER_PART
    keys = ["cy", "cx", "part"]
    lot_cells = lot_cells.withColumn("part", F.pmod(F.xxhash64("lot_id"), F.lit(parts)))
    pcells = pcells.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))))
    cand = pcells.repartition(tasks, *keys).join(lot_cells.repartition(tasks, *keys), keys)
    line = squared_line(*([F.col(f"{side}{a}") for a in "xyz"] for side in ("p", "lot_")))
    d = geodesic_distance_m(F.col("plng"), F.col("plat"), F.col("lot_lng"), F.col("lot_lat"))
    short = meters <= SHORT_DISTANCE
    near = cand.where(line <= (line_of_distance(meters) if short else float(meters)) ** 2)
    found = near.select(F.col("pid").alias(point_id), "lot_id", (d / 1000).alias("distance_km"))
    return found if short else found.where(F.col("distance_km") <= float(meters) / 1000)


def nearest_within(points: DataFrame, targets: DataFrame, meters: float) -> DataFrame:
    """For every row of ``points`` (id, lng, lat) the nearest of ``targets`` (id, lng, lat) at most ``meters`` away.

    Returns id, target_id (the lowest id where distances are equal) and distance_m, both NULL when none is near
    or the point is not valid. Places are compared once however many rows share them. They meet in cubes of a grid
    through the earth, which has no seam at 180 degrees and no narrow cells at the poles: a target lies in one
    cube, and a search reaches two along each axis at most.
    """
    reach = 1.001 * max(float(meters), 0.01)
    axes = ["cx", "cy", "cz"]
    cube = lambda metres: F.floor(metres / (2 * reach))
    valid = (F.abs("lat") <= 90) & (F.abs("lng") <= 180)
    places = targets.where(valid).groupBy("lng", "lat").agg(F.min("id").alias("target_id"))
    placed = places.select(F.col("lng").alias("to_lng"), F.col("lat").alias("to_lat"), "target_id", *[cube(m).alias(a) for a, m in zip(axes, earth_centred(F.col("lng"), F.col("lat")))])
    sought = points.where(valid).select("lng", "lat").distinct()
    for axis, metres in zip(axes, earth_centred(F.col("lng"), F.col("lat"))):
        sought = sought.select("*", F.explode(F.sequence(cube(metres - reach), cube(metres + reach))).alias(axis))
    distance = geodesic_distance_m(F.col("lng"), F.col("lat"), F.col("to_lng"), F.col("to_lat"))
    near = sought.join(placed, axes).select("lng", "lat", F.struct(distance.alias("distance_m"), "target_id").alias("found"))
    nearest = near.groupBy("lng", "lat").agg(F.min("found").alias("found")).where(F.col("found.distance_m") <= float(meters))
    return points.join(nearest, ["lng", "lat"], "left").select("id", "found.target_id", "found.distance_m")


def proximity_clusters(points: DataFrame, meters: float) -> DataFrame:
    """(id, cluster_id) for every valid row of ``points`` (id, lng, lat): rows at most ``meters`` apart are linked, and
    cluster_id is the lowest id reachable by links.

    Points meet in cubes of a grid through the earth, which has no seam at 180 degrees. All points of a cube are linked, so
    clusters are found among cubes. Two cubes need one link: most get it from the boxes around their cells (an eighth
    of a cube wide), and only cells that may lie on either side of the limit compare their places one by one.
    Crowded places thus cost no more pairs than sparse ones.
    """
    if not meters > 0:
        raise ValueError("meters must be above 0")
    # A line this long between two points never belongs to a way above ``meters`` along the surface.
    near = 2 * SMALLEST_RADIUS * math.sin(min(meters / (2 * SMALLEST_RADIUS), math.pi / 2))
    edge = near / math.sqrt(3)
    reach, axes = math.ceil(meters / edge), range(3)
    cell, cube = [f"cell{i}" for i in axes], [f"cube{i}" for i in axes]
    placed = points.where((F.abs("lat") <= 90) & (F.abs("lng") <= 180)).select("id", "lng", "lat", *[m.alias(f"m{i}") for i, m in enumerate(earth_centred(F.col("lng"), F.col("lat")))])
    placed = placed.select("*", *[F.floor(F.col(f"m{i}") * 8 / edge).alias(cell[i]) for i in axes])
    placed = saved(placed.select("*", *[F.shiftright(cell[i], 3).alias(cube[i]) for i in axes]), "clusters")
    cubes = saved(placed.groupBy(*cube).agg(F.min("id").alias("node")), "clusters")
    boxes = placed.groupBy(*cube, *cell).agg(*[f(f"m{i}").alias(f"{name}{i}") for i in axes for name, f in (("low", F.min), ("high", F.max))])
    boxes = saved(boxes.join(cubes, cube), "clusters")

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select([F.col(c).alias(f"{name}_{c}") for c in df.columns])

    # Cubes in reach of each other share a block; a block is as wide as the reach and one cube more.
    block = lambda i, shift: F.floor((F.col(cube[i]) + shift) / (reach + 1))
    blocks = [f"block{i}" for i in axes]
    home = side(cubes, "b").select("*", *[F.floor(F.col(f"b_{cube[i]}") / (reach + 1)).alias(blocks[i]) for i in axes])
    search = cubes
    for i in axes:
        search = search.select("*", F.explode(F.sequence(block(i, -reach), block(i, reach))).alias(blocks[i]))
    close = [F.abs(F.col(cube[i]) - F.col(f"b_{cube[i]}")) <= reach for i in axes]
    pairs = search.join(home, blocks).where((F.col("node") < F.col("b_node")) & close[0] & close[1] & close[2]).select(F.col("node").alias("a_node"), "b_node")
    pairs = pairs.join(side(boxes, "a"), "a_node").join(side(boxes, "b"), "b_node")
    gaps = [F.greatest(F.lit(0.0), F.col(f"a_low{i}") - F.col(f"b_high{i}"), F.col(f"b_low{i}") - F.col(f"a_high{i}")) for i in axes]
    spans = [F.greatest(F.col(f"a_high{i}") - F.col(f"b_low{i}"), F.col(f"b_high{i}") - F.col(f"a_low{i}")) for i in axes]
    length = lambda parts: F.sqrt(sum(p * p for p in parts))
    ends = [f"{s}_{c}" for s in "ab" for c in cell]
    pairs = saved(pairs.where(length(gaps) <= meters).select("a_node", "b_node", *ends, (length(spans) <= near).alias("sure")), "clusters")
    sure = pairs.where("sure").select("a_node", "b_node").distinct()
    places = placed.select("lng", "lat", *cell).distinct()
    unsure = pairs.join(sure, ["a_node", "b_node"], "left_anti").join(side(places, "a"), ends[:3]).join(side(places, "b"), ends[3:])
    linked = unsure.where(geodesic_distance_m(F.col("a_lng"), F.col("a_lat"), F.col("b_lng"), F.col("b_lat")) <= float(meters))
    links = sure.union(linked.select("a_node", "b_node").distinct()).toDF("a", "b")
    named = cubes.join(connected_components(links).withColumnRenamed("node", "n"), F.col("node") == F.col("n"), "left")
    return placed.join(named.select(*cube, F.coalesce("component", "node").alias("cluster_id")), cube).select("id", "cluster_id")


# Grid levels for containment: cell edge in degrees per level.
CONTAINMENT_LEVELS = [0.001, 0.01, 0.1, 1.0, 10.0, 360.0]
MAX_CELLS_PER_AXIS = 4


def accepted_rings(lots: DataFrame) -> DataFrame:
    """Lots whose boundary is accepted, with their ring and bounding box; written once, since parsing costs more than reading."""
    parsed = with_parsed_polygon(lots.select(F.col("id").alias("lot_id"), "boundary"), "boundary")
    rings = parsed.select("lot_id", "ring").where(F.col("ring").isNotNull())
    rings = rings.select(
        "lot_id",
        "ring",
        F.transform("ring", lambda p: p["lng"]).alias("xs"),
        F.transform("ring", lambda p: p["lat"]).alias("ys"),
    ).withColumn("bb", F.struct(
        F.array_min("xs").alias("min_lng"), F.array_max("xs").alias("max_lng"),
        F.array_min("ys").alias("min_lat"), F.array_max("ys").alias("max_lat"),
    ))
    return saved(rings, "rings")


def level_of_box(bb: Column) -> Column:
    """Smallest grid level on which the box spans at most a few cells per axis."""
    span = F.greatest(bb["max_lng"] - bb["min_lng"], bb["max_lat"] - bb["min_lat"])
    expr = F.lit(len(CONTAINMENT_LEVELS) - 1)
    for i in reversed(range(len(CONTAINMENT_LEVELS) - 1)):
        expr = F.when(span <= CONTAINMENT_LEVELS[i] * (MAX_CELLS_PER_AXIS - 1), F.lit(i)).otherwise(expr)
    return expr


def _cell_size(level: Column) -> Column:
    return F.element_at(F.array(*[F.lit(s) for s in CONTAINMENT_LEVELS]), level + 1)


def ring_candidates(points: DataFrame, rings: DataFrame, point_key: str) -> DataFrame:
    """Pairs of (point, ring) that share a grid cell, each pair once.

    ``points`` has ``point_key``, ``lng``, ``lat``; ``rings`` has ``lot_id``,
    the ring's coordinate arrays ``xs`` and ``ys``, and its box ``bb``.  Points get one cell on every level that some ring
    uses; the set of levels is a handful of integers.
    """
    r = rings.withColumn("level", level_of_box(F.col("bb")))
    size = _cell_size(F.col("level"))
    r = r.select(
        "lot_id",
        "xs",
        "ys",
        "level",
        F.explode(F.sequence(F.floor(F.col("bb.min_lng") / size).cast("bigint"), F.floor(F.col("bb.max_lng") / size).cast("bigint"))).alias("gx"),
        F.col("bb"),
        size.alias("size"),
    ).select(
        "lot_id",
        "xs",
        "ys",
        "bb",
        "level",
        "gx",
        F.explode(F.sequence(F.floor(F.col("bb.min_lat") / F.col("size")).cast("bigint"), F.floor(F.col("bb.max_lat") / F.col("size")).cast("bigint"))).alias("gy"),
    )
    levels = [row[0] for row in r.select("level").distinct().collect()]
    if not levels:
        levels = [0]
    lv = F.explode(F.array(*[F.lit(int(v)) for v in sorted(levels)]))
    p = points.select("*", lv.alias("level"))
    size = _cell_size(F.col("level"))
    p = p.select(
        "*",
        F.floor(F.col("lng") / size).cast("bigint").alias("gx"),
        F.floor(F.col("lat") / size).cast("bigint").alias("gy"),
    )
    cand = p.join(r, ["level", "gx", "gy"])
    # Cheap box test first; the ring test below is an interpreted higher-order function.
    in_box = (
        (F.col("lng") > F.col("bb.min_lng")) & (F.col("lng") < F.col("bb.max_lng"))
        & (F.col("lat") > F.col("bb.min_lat")) & (F.col("lat") < F.col("bb.max_lat"))
    )
    return cand.where(in_box).drop("bb")


def tree_lot_containment(trees: DataFrame, lots: DataFrame) -> DataFrame:
    """Every (tree, lot) with the tree strictly inside the lot's accepted ring."""
    pts = trees.where(F.col("location").isNotNull()).select(
        F.col("id").alias("tree_id"),
        F.col("lot_id").alias("own_lot_id"),
        F.col("location.lng").alias("lng"),
        F.col("location.lat").alias("lat"),
    )
    cand = ring_candidates(pts, accepted_rings(lots), "tree_id")
    inside = cand.where(strictly_inside_xy(F.col("lng"), F.col("lat"), F.col("xs"), F.col("ys")))
    return inside.select(
        "tree_id", "lot_id", F.coalesce(F.col("lot_id") == F.col("own_lot_id"), F.lit(False)).alias("own_lot")
    )


def trees_outside_own_lot(trees: DataFrame, lots: DataFrame) -> DataFrame:
    """Trees of lots with an accepted boundary that are not strictly inside it,
    and whether another lot's ring contains them."""
    rings = accepted_rings(lots)
    t = trees.select(
        F.col("id").alias("tree_id"),
        "farm_id",
        "lot_id",
        F.col("location.lng").alias("lng"),
        F.col("location.lat").alias("lat"),
    )
    own = t.join(rings.select("lot_id", "xs", "ys"), "lot_id", "inner")
    own_inside = F.coalesce(strictly_inside_xy(F.col("lng"), F.col("lat"), F.col("xs"), F.col("ys")), F.lit(False))
    outside = own.where(~own_inside).select("tree_id", "farm_id", "lot_id", "lng", "lat")
    pts = outside.select("tree_id", F.col("lot_id").alias("own_lot_id"), "lng", "lat")
    cand = ring_candidates(pts, rings, "tree_id")
    others = (
        cand.where((F.col("lot_id") != F.col("own_lot_id")) & strictly_inside_xy(F.col("lng"), F.col("lat"), F.col("xs"), F.col("ys")))
        .select("tree_id")
        .distinct()
        .withColumn("inside_other_lot", F.lit(True))
    )
    return outside.join(others, "tree_id", "left").select(
        "tree_id", "farm_id", "lot_id", F.coalesce("inside_other_lot", F.lit(False)).alias("inside_other_lot")
    )
