"""Spatial rules: WKT parsing and printing, areas, distances and the grid joins."""

import math
from decimal import Decimal
import random

import pytest
from pyspark.sql import functions as F

from canopy.functions.geodesy import WGS84_A, WGS84_F, geodesic_distance_m, strictly_inside
from canopy.functions.wkt import polygon_wkt, with_parsed_polygon, wkt_number
from canopy.operators import geo
from canopy.sources.tables import Tables

# Made-up boundary texts, one per parsing outcome.
BOUNDARIES = [
    (1, "POLYGON((0 0, 1 0, 1 1, 0 1, 0 0))", None, 5),
    (2, "SRID=4326;polygon ((0 0,1 0,1 1,0 0))", None, 4),
    (3, "  POLYGON(( -39.5 -14.25 ,  -39.4 -14.25, -39.4 -14.2, -39.5 -14.25 ))  ", None, 4),
    (4, None, "null", None),
    (5, "POLYGON EMPTY", "empty", None),
    (6, "SRID=3857;POLYGON((0 0, 1 0, 1 1, 0 0))", "srid", None),
    (7, "POLYGON((0 0, 3 0, 3 3, 0 0), (1 1, 2 1, 2 2, 1 1))", "holes", None),
    (8, "POLYGON((0 0, 1 0, 1 1, 0 1))", "unclosed", None),
    (9, "POLYGON((0 0, 1 1, 0 0))", "too_few_points", None),
    (10, "POLYGON((0 0, 200 0, 1 1, 0 0))", "out_of_range", None),
    (11, "POLYGON((0 0, 1 0, 1", "malformed", None),
    (12, "not a polygon", "malformed", None),
    (13, "POLYGON((0 0, 1 x, 1 1, 0 0))", "malformed", None),
    (14, "POLYGON((0 95, 1 0, 1 1, 0 95))", "out_of_range", None),
]


def test_boundary_parsing(spark):
    df = spark.createDataFrame([(i, t) for i, t, _, _ in BOUNDARIES], "id bigint, boundary string")
    got = {r["id"]: r for r in with_parsed_polygon(df, "boundary").collect()}
    for i, _, reason, n in BOUNDARIES:
        assert got[i]["reject_reason"] == reason, (i, got[i]["reject_reason"])
        if reason is None:
            ring = got[i]["ring"]
            assert len(ring) == n
            assert (ring[0]["lng"], ring[0]["lat"]) == (ring[-1]["lng"], ring[-1]["lat"])
        else:
            assert got[i]["ring"] is None


def test_wkt_numbers(spark):
    vals = [-14.0, 0.0001, 1e-10, -39.3125, 123.4567891234, -0.0, 5.0, 1e-9, 99.9999999996]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(wkt_number(F.col("x"))).collect()]
    assert got == ["-14", "0.0001", "0", "-39.3125", "123.456789123", "0", "5", "0.000000001", "100"]


def test_ring_round_trip(spark, sf_small):
    lots = Tables(spark, sf_small).get("lots", ["boundary"])
    first = with_parsed_polygon(lots, "boundary").where(F.col("ring").isNotNull())
    again = with_parsed_polygon(first.select("id", F.col("ring").alias("r0"), polygon_wkt(F.col("ring")).alias("txt")), "txt")
    bad = again.where(~(F.col("ring") == F.col("r0")) | F.col("ring").isNull()).count()
    assert first.count() > 0 and bad == 0


def rectangle_area(x0, x1, y0, y1, strips=2000):
    """Area between meridians and parallels on the ellipsoid, summed up over thin strips."""
    e2, total = WGS84_F * (2 - WGS84_F), 0.0
    for i in range(strips):
        phi = math.radians(y0 + (y1 - y0) * (i + 0.5) / strips)
        w = 1 - e2 * math.sin(phi) ** 2
        total += WGS84_A * math.cos(phi) / w**0.5 * WGS84_A * (1 - e2) / w**1.5
    return total * math.radians(x1 - x0) * math.radians(y1 - y0) / strips


def test_lot_area_of_rectangles(spark):
    cases = {1: (7.5, 7.5031, 4.25, 4.2517), 2: (-71.002, -71.0, 44.5, 44.504), 3: (100.0, 103.0, -2.0, 1.5), 4: (-0.01, 0.02, 59.99, 60.0)}
    rows = [(i, f"POLYGON(({x0} {y0}, {x1} {y0}, {x1} {y1}, {x0} {y1}, {x0} {y0}))", Decimal("1.00")) for i, (x0, x1, y0, y1) in cases.items()]
    lots = spark.createDataFrame(rows, "id bigint, boundary string, area_hectares decimal(8,2)")
    got = {r["lot_id"]: r["area_m2"] for r in geo.lot_areas(lots).collect()}
    assert got == {i: pytest.approx(rectangle_area(*case), rel=1e-6) for i, case in cases.items()}


def vincenty(lon1, lat1, lon2, lat2):
    """Reference geodesic distance (Vincenty's inverse formula), metres."""
    a, f = WGS84_A, WGS84_F
    b = a * (1 - f)
    L = math.radians(lon2 - lon1)
    U1 = math.atan((1 - f) * math.tan(math.radians(lat1)))
    U2 = math.atan((1 - f) * math.tan(math.radians(lat2)))
    sinU1, cosU1, sinU2, cosU2 = math.sin(U1), math.cos(U1), math.sin(U2), math.cos(U2)
    lam = L
    for _ in range(200):
        sl, cl = math.sin(lam), math.cos(lam)
        sin_s = math.hypot(cosU2 * sl, cosU1 * sinU2 - sinU1 * cosU2 * cl)
        if sin_s == 0:
            return 0.0
        cos_s = sinU1 * sinU2 + cosU1 * cosU2 * cl
        s = math.atan2(sin_s, cos_s)
        sin_a = cosU1 * cosU2 * sl / sin_s
        cos2a = 1 - sin_a**2
        c2sm = cos_s - 2 * sinU1 * sinU2 / cos2a if cos2a else 0.0
        C = f / 16 * cos2a * (4 + f * (4 - 3 * cos2a))
        prev = lam
        lam = L + (1 - C) * f * sin_a * (s + C * sin_s * (c2sm + C * cos_s * (-1 + 2 * c2sm**2)))
        if abs(lam - prev) < 1e-13:
            break
    u2 = cos2a * (a * a - b * b) / (b * b)
    A = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    B = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    ds = B * sin_s * (c2sm + B / 4 * (cos_s * (-1 + 2 * c2sm**2) - B / 6 * c2sm * (-3 + 4 * sin_s**2) * (-3 + 4 * c2sm**2)))
    return b * A * (s - ds)


def test_distance_against_vincenty(spark):
    rnd = random.Random(7)
    pairs = []
    for _ in range(400):
        x1, y1 = rnd.uniform(-75, -30), rnd.uniform(-35, 10)
        span = rnd.choice([0.001, 0.1, 2.0, 20.0])
        pairs.append((x1, y1, x1 + rnd.uniform(-span, span), max(-89.0, min(89.0, y1 + rnd.uniform(-span, span)))))
    pairs.append((-39.0, -14.0, -39.0, -14.0))
    df = spark.createDataFrame(pairs, "x1 double, y1 double, x2 double, y2 double")
    d = df.select("*", geodesic_distance_m(F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")).alias("d"),
                  geodesic_distance_m(F.col("x2"), F.col("y2"), F.col("x1"), F.col("y1")).alias("back")).collect()
    for r in d:
        want = vincenty(r["x1"], r["y1"], r["x2"], r["y2"])
        assert abs(r["d"] - want) <= 1e-5 * max(want, 1e-9) + 1e-6, (r, want)
        assert abs(r["d"] - r["back"]) <= 1e-9 * max(want, 1.0)


def test_point_in_ring_rules(spark):
    # A unit square and a concave "C" shape; points on edges or vertices are outside.
    square = "POLYGON((0 0, 1 0, 1 1, 0 1, 0 0))"
    concave = "POLYGON((0 0, 3 0, 3 1, 1 1, 1 2, 3 2, 3 3, 0 3, 0 0))"
    cases = [
        (square, 0.5, 0.5, True), (square, 1.0, 0.5, False), (square, 0.0, 0.0, False), (square, 0.5, 1.0, False),
        (square, 1.5, 0.5, False), (square, 0.999999, 0.000001, True),
        (concave, 2.0, 1.5, False), (concave, 0.5, 1.5, True), (concave, 2.0, 0.5, True), (concave, 1.0, 1.5, False),
    ]
    df = spark.createDataFrame([(i, w, x, y) for i, (w, x, y, _) in enumerate(cases)], "id bigint, boundary string, x double, y double")
    got = {r["id"]: r["inside"] for r in with_parsed_polygon(df, "boundary").select("id", strictly_inside(F.col("x"), F.col("y"), F.col("ring")).alias("inside")).collect()}
    for i, (_, _, _, want) in enumerate(cases):
        assert got[i] == want, (i, cases[i])


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_containment_grid_equals_brute_force(spark, sample):
    from tests.conftest import data_root

    t = Tables(spark, f"{data_root()}/{sample}")
    trees, lots = t.get("trees", ["lot_id", "location"]), t.get("lots", ["boundary"])
    grid = {(r[0], r[1]) for r in geo.tree_lot_containment(trees, lots).select("tree_id", "lot_id").collect()}
    rings = geo.accepted_rings(lots)
    brute = (
        trees.select(F.col("id").alias("tree_id"), F.col("location.lng").alias("x"), F.col("location.lat").alias("y"))
        .crossJoin(rings.select("lot_id", "ring"))
        .where(strictly_inside(F.col("x"), F.col("y"), F.col("ring")))
    )
    want = {(r[0], r[1]) for r in brute.select("tree_id", "lot_id").collect()}
    assert grid == want and len(want) > 0


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_outside_own_lot_equals_brute_force(spark, sample):
    from tests.conftest import data_root

    t = Tables(spark, f"{data_root()}/{sample}")
    trees, lots = t.get("trees", ["farm_id", "lot_id", "location"]), t.get("lots", ["boundary"])
    got = {(r[0], r[1]) for r in geo.trees_outside_own_lot(trees, lots).select("tree_id", "inside_other_lot").collect()}
    inside = {(r[0], r[1]) for r in geo.tree_lot_containment(trees, lots).select("tree_id", "lot_id").collect()}
    accepted = {r[0] for r in geo.accepted_rings(lots).select("lot_id").collect()}
    want = set()
    for r in trees.select("id", "lot_id").collect():
        if r["lot_id"] in accepted and (r["id"], r["lot_id"]) not in inside:
            want.add((r["id"], any(tid == r["id"] and lid != r["lot_id"] for tid, lid in inside)))
    assert got == want


@pytest.mark.parametrize("meters", [50000.0, 300000.0, 2000.0])
def test_radius_grid_equals_brute_force(spark, odd_dir, meters):
    t = Tables(spark, odd_dir)
    farms = t.get("farms", ["location"]).withColumnRenamed("id", "farm_id")
    lots = t.get("lots", ["centroid"])
    grid = {(r[0], r[1]) for r in geo.lots_within_radius(farms, lots, meters).select("farm_id", "lot_id").collect()}
    ok = lambda p: p.isNotNull() & (F.abs(p["lat"]) <= 90) & (F.abs(p["lng"]) <= 180)
    pairs = (
        farms.where(ok(F.col("location"))).select("farm_id", F.col("location.lng").alias("x1"), F.col("location.lat").alias("y1"))
        .crossJoin(lots.where(ok(F.col("centroid"))).select(F.col("id").alias("lot_id"), F.col("centroid.lng").alias("x2"), F.col("centroid.lat").alias("y2")))
        .collect()
    )
    want, edge = set(), set()
    for r in pairs:
        d = vincenty(r["x1"], r["y1"], r["x2"], r["y2"])
        if abs(d - meters) <= 1e-5 * meters:
            edge.add((r["farm_id"], r["lot_id"]))
        elif d <= meters:
            want.add((r["farm_id"], r["lot_id"]))
    assert want - grid == set() and grid - want <= edge


def test_nearest_place_against_all_pairs(spark):
    rng = random.Random(5)
    centres = [(-39.06, -14.23), (179.99999, 10.0), (0.0, 89.99995), (-180.0, -45.0)]

    def places(n, first):
        made = [(first + i, (c[0] + rng.uniform(-3e-4, 3e-4) + 180) % 360 - 180, min(90.0, c[1] + rng.uniform(-3e-4, 3e-4)))
                for i, c in enumerate(rng.choices(centres, k=n))]
        return [*made, (first + n, *made[0][1:]), (first + n + 1, None, 3.0), (first + n + 2, 5.0, 91.0), (first + n + 3, -181.0, 4.0)]

    points, targets = places(150, 0), places(150, 1000)
    targets += [(2000, *points[3][1:]), (1999, *points[3][1:])]
    p, t = (spark.createDataFrame(x, "id long, lng double, lat double") for x in (points, targets))
    pairs = p.where("abs(lat) <= 90 AND abs(lng) <= 180").crossJoin(t.where("abs(lat) <= 90 AND abs(lng) <= 180").toDF("to", "x", "y"))
    best = {}
    for r in pairs.select("id", "to", geodesic_distance_m(F.col("lng"), F.col("lat"), F.col("x"), F.col("y")).alias("d")).where("d <= 12").collect():
        best[r["id"]] = min(best.get(r["id"], (math.inf, 0)), (r["d"], r["to"]))
    got = {r["id"]: r for r in geo.nearest_within(p, t, 12).collect()}
    assert len(got) == len(points) and 30 < len(best) < len(points)
    for i, r in got.items():
        assert (r["distance_m"], r["target_id"]) == (pytest.approx(best[i][0]), best[i][1]) if i in best else r["target_id"] is None and r["distance_m"] is None
    assert got[3]["target_id"] == 1999


@pytest.mark.parametrize("meters", [3.0, 40.0, 2000.0, 9e6])
def test_clusters_against_all_pairs(spark, meters):
    rng = random.Random(int(meters))
    centres = [(-39.06, -14.23), (179.99999, 10.0), (0.0, 89.99995), (-39.0606, -14.2303)]
    made = [(i, (c[0] + rng.gauss(0, 2e-4) + 180) % 360 - 180, min(90.0, c[1] + rng.gauss(0, 2e-4))) for i, c in enumerate(rng.choices(centres, k=250), 1)]
    points = [*made, (300, *made[5][1:]), (0, *made[7][1:]), (301, None, 3.0), (302, 5.0, 91.0)]
    p = spark.createDataFrame(points, "id long, lng double, lat double")
    valid = p.where("abs(lat) <= 90 AND abs(lng) <= 180")
    d = geodesic_distance_m(F.col("lng"), F.col("lat"), F.col("x"), F.col("y"))
    root = {r["id"]: r["id"] for r in valid.collect()}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for r in valid.crossJoin(valid.toDF("to", "x", "y")).where(d <= meters).select("id", "to").collect():
        a, b = sorted((find(r["id"]), find(r["to"])))
        root[b] = a
    assert {r["id"]: r["cluster_id"] for r in geo.proximity_clusters(p, meters).collect()} == {i: find(i) for i in root}


@pytest.mark.parametrize("meters", [40_000.0, 600_000.0])
def test_crowded_radius_search_is_spread_over_tasks(spark, monkeypatch, meters):
    monkeypatch.setattr(geo, "PAIRS_PER_TASK", 1000, raising=False)
    monkeypatch.setattr(geo, "LOTS_PER_PART", 100, raising=False)
    points = spark.range(50).selectExpr("id AS farm_id", "struct(-39.0D AS lng, -14.0D - id / 1000 AS lat) AS location")
    lots = spark.range(500).selectExpr("id", "struct(-39.0D AS lng, -14.0D + id / 1000 AS lat) AS centroid")
    found = geo.lots_within_radius(points, lots, meters).withColumn("task", F.spark_partition_id()).collect()
    # A thousandth of a degree of latitude is 110.6 m here.
    assert len({(r.farm_id, r.lot_id) for r in found}) == len(found) == sum((f + l) * 110.64 <= meters for f in range(50) for l in range(500))
    assert len({r.task for r in found}) >= 5
