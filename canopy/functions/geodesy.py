"""Measures on the WGS 84 ellipsoid and planar containment, as column expressions.

* Area: shoelace sum in equal-area (authalic) coordinates.
* Distance: Lambert's closed-form formula for the ellipsoid (reduced latitudes,
  haversine central angle plus a first-order flattening term); its error is a
  few parts per million at continental distances.
* Containment: the even-odd crossing rule in degrees, points on an edge or a
  vertex are outside.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS 84 semi-major axis (m), flattening and first eccentricity squared.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_E2 = 0.00669437999014
WGS84_E = math.sqrt(WGS84_E2)
# Smallest radius of curvature (m): north-south at the equator.
SMALLEST_RADIUS = WGS84_A * (1 - WGS84_E2)
MEAN_RADIUS = 6371008.8
SHORT_DISTANCE = 500_000.0
# Smallest metres per degree of latitude (at the equator), used for search boxes.
MIN_METRES_PER_DEGREE_LAT = 110574.0


def _q(lat_rad: Column) -> Column:
    s = F.sin(lat_rad)
    return (1 - WGS84_E2) * (s / (1 - WGS84_E2 * s * s) + F.atanh(WGS84_E * s) / WGS84_E)


def ellipsoid_area(ring: Column) -> Column:
    """Area in m^2 of a closed ring of (lng, lat) degrees; NULL for a NULL ring."""
    edges = F.aggregate(
        F.sequence(F.lit(0), F.size(ring) - 2),
        F.lit(0.0),
        lambda acc, i: acc
        + (F.radians(ring.getItem(i + 1)["lng"]) - F.radians(ring.getItem(i)["lng"]))
        * (_q(F.radians(ring.getItem(i)["lat"])) + _q(F.radians(ring.getItem(i + 1)["lat"])))
        / 2,
    )
    return F.when(ring.isNotNull(), (WGS84_A * WGS84_A / 2) * F.abs(edges))


def geodesic_distance_m(lng1: Column, lat1: Column, lng2: Column, lat2: Column) -> Column:
    """Distance in metres between two points on the WGS 84 ellipsoid (Lambert).

    Select it, and filter pairs by :func:`squared_line` before: a filter works out each of its many shared terms anew.
    """
    b1 = F.atan((1 - WGS84_F) * F.tan(F.radians(lat1)))
    b2 = F.atan((1 - WGS84_F) * F.tan(F.radians(lat2)))
    dlat = b2 - b1
    dlng = F.radians(lng2) - F.radians(lng1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(b1) * F.cos(b2) * F.pow(F.sin(dlng / 2), 2)
    sigma = 2 * F.asin(F.sqrt(F.least(F.greatest(h, F.lit(0.0)), F.lit(1.0))))
    p = (b1 + b2) / 2
    q = (b2 - b1) / 2
    sin_s = F.sin(sigma)
    x = F.try_divide((sigma - sin_s) * F.pow(F.sin(p) * F.cos(q), 2), F.pow(F.cos(sigma / 2), 2))
    # Both numerators are 0 where the points are the same, and so is the distance.
    y = F.try_divide((sigma + sin_s) * F.pow(F.cos(p) * F.sin(q), 2), F.greatest(F.pow(F.sin(sigma / 2), 2), F.lit(1e-300)))
    return WGS84_A * (sigma - WGS84_F / 2 * (x + y))


def earth_centred(lng: Column, lat: Column) -> list[Column]:
    """Cartesian x, y and z in metres of a point on the WGS 84 ellipsoid; straight lines never exceed distances along it."""
    phi, lam = F.radians(lat), F.radians(lng)
    normal = WGS84_A / F.sqrt(1 - WGS84_E2 * F.pow(F.sin(phi), 2))
    return [normal * F.cos(phi) * F.cos(lam), normal * F.cos(phi) * F.sin(lam), normal * (1 - WGS84_E2) * F.sin(phi)]


def squared_line(a: list[Column], b: list[Column]) -> Column:
    """Square of the straight line in metres between two points given by :func:`earth_centred`."""
    return sum((p - q) * (p - q) for p, q in zip(a, b))


def line_of_distance(metres: float) -> float:
    """The straight line between two points ``metres`` apart; up to :data:`SHORT_DISTANCE` it is right to 5 millionths anywhere."""
    return 2 * MEAN_RADIUS * math.sin(min(metres / (2 * MEAN_RADIUS), math.pi / 2))


def strictly_inside(lng: Column, lat: Column, ring: Column) -> Column:
    """Point strictly inside a closed ring by the even-odd rule; edges are outside."""
    return strictly_inside_xy(lng, lat, F.transform(ring, lambda p: p["lng"]), F.transform(ring, lambda p: p["lat"]))


def strictly_inside_xy(lng: Column, lat: Column, xs: Column, ys: Column) -> Column:
    """As :func:`strictly_inside`, over the ring's longitudes ``xs`` and latitudes ``ys``.

    Crossings are counted with ``filter`` and the boundary test is ``exists``,
    so no per-edge state is carried between steps.
    """
    edges = F.sequence(F.lit(0), F.size(xs) - 2)

    def coords(i):
        return F.get(xs, i), F.get(ys, i), F.get(xs, i + 1), F.get(ys, i + 1)

    def crosses(i):
        xi, yi, xj, yj = coords(i)
        return ((yi > lat) != (yj > lat)) & (lng < F.try_divide((xj - xi) * (lat - yi), yj - yi) + xi)

    def on_edge(i):
        xi, yi, xj, yj = coords(i)
        cross = (xj - xi) * (lat - yi) - (yj - yi) * (lng - xi)
        return (
            (cross == 0)
            & (lng >= F.least(xi, xj)) & (lng <= F.greatest(xi, xj))
            & (lat >= F.least(yi, yj)) & (lat <= F.greatest(yi, yj))
        )

    odd = F.size(F.filter(edges, crosses)) % 2 == 1
    return odd & ~F.exists(edges, on_edge)
