"""Where polygons of a table overlap, and by how much."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions.geodesy import WGS84_A, WGS84_E, WGS84_E2
from canopy.operators.geo import CONTAINMENT_LEVELS, level_of_box, accepted_rings


def shared_area(*rings: np.ndarray) -> float:
    """Area in m^2 on the WGS 84 ellipsoid inside all ``rings`` (closed, rows of lng and lat in degrees) by the even-odd rule.

    The plane is cut into strips at the latitude of every corner and crossing. No edges cross within a strip, so from west to
    east they bound trapezoids, whose areas are summed up. Rings may be concave, cross themselves or touch.
    """
    edges = np.concatenate([np.column_stack([ring[:-1], ring[1:], np.full(len(ring) - 1, which)]) for which, ring in enumerate(rings)])
    edges = edges[edges[:, 1] != edges[:, 3]]  # level edges bound no trapezoid from the side
    if not len(edges):
        return 0.0
    upward = edges[:, 1] < edges[:, 3]
    x0, y0, x1, y1 = np.where(upward, edges[:, :4].T, edges[:, [2, 3, 0, 1]].T)
    which, slope = edges[:, 4].astype(int), (x1 - x0) / (y1 - y0)
    # Latitudes where two edges cross: both are written as x = x0 + slope * (y - y0).
    apart = slope[:, None] - slope[None]
    at_zero = x0 - slope * y0
    with np.errstate(divide="ignore", invalid="ignore"):
        cross = (at_zero[None] - at_zero[:, None]) / apart
    within = (cross > np.maximum(y0[:, None], y0[None])) & (cross < np.minimum(y1[:, None], y1[None]))
    cuts = np.unique(np.concatenate([y0, y1, cross[within]]))
    sine = np.sin(np.radians(cuts))
    equal_area = (1 - WGS84_E2) * (sine / (1 - WGS84_E2 * sine * sine) + np.arctanh(WGS84_E * sine) / WGS84_E)
    total = 0.0
    for low, high, height in zip(cuts[:-1], cuts[1:], np.diff(equal_area)):
        here = np.flatnonzero((y0 <= low) & (y1 >= high))
        sides = x0[here, None] + slope[here, None] * (np.array([low, high]) - y0[here, None])
        order = np.argsort(sides.sum(1), kind="stable")
        sides, owner = sides[order], which[here][order]
        inside = np.logical_and.reduce([np.cumsum(owner == ring) % 2 == 1 for ring in range(len(rings))])[:-1]
        total += height * np.diff(sides.sum(1))[inside].sum() / 2
    return float(total * np.pi / 180 * WGS84_A**2 / 2)


def boundary_overlaps(lots: DataFrame, min_m2: float = 100.0) -> DataFrame:
    """Pairs of lots whose accepted boundaries share at least ``min_m2``, with the shared area and its part of each lot.

    A boundary lies in the few grid cells that its box covers, on the grid level that fits it and on each coarser one. A pair is
    found on the level of the larger box, in the one cell that holds the lowest corner both boxes share.
    """
    rings = accepted_rings(lots).withColumn("home", level_of_box(F.col("bb")))
    sizes = F.array(*map(F.lit, CONTAINMENT_LEVELS))
    placed = rings.select("lot_id", "bb", "home", F.posexplode(sizes).alias("level", "size")).where("level >= home")
    for axis in ("lng", "lat"):
        cells = F.sequence(F.floor(F.col(f"bb.min_{axis}") / F.col("size")), F.floor(F.col(f"bb.max_{axis}") / F.col("size")))
        placed = placed.select("*", F.explode(cells).alias(f"cell_{axis}"))
    cell = ["level", "size", "cell_lng", "cell_lat"]
    large = placed.where("level = home").select(*cell, F.col("lot_id").alias("a"), F.col("bb").alias("a_box"))
    other = placed.select(*cell, F.col("lot_id").alias("b"), F.col("bb").alias("b_box"), (F.col("level") == F.col("home")).alias("same_level"))
    # Two lots that are at home on one level meet twice; the one with the lower id counts as the larger.
    found = large.join(other, cell).where((F.col("a") != F.col("b")) & (~F.col("same_level") | (F.col("a") < F.col("b"))))
    for axis in ("lng", "lat"):
        low = F.greatest(f"a_box.min_{axis}", f"b_box.min_{axis}")
        found = found.where((low < F.least(f"a_box.max_{axis}", f"b_box.max_{axis}")) & (F.floor(low / F.col("size")) == F.col(f"cell_{axis}")))
    pairs = found.select(F.least("a", "b").alias("lot_a"), F.greatest("a", "b").alias("lot_b"))
    shapes = rings.select("lot_id", "xs", "ys").join(lots.select(F.col("id").alias("lot_id"), "farm_id"), "lot_id")
    for side in "ab":
        pairs = pairs.join(shapes.select([F.col(c).alias(f"{'lot' if c == 'lot_id' else 'farm' if c == 'farm_id' else c}_{side}") for c in shapes.columns]), f"lot_{side}")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                a, b = (np.column_stack([row[f"xs_{side}"], row[f"ys_{side}"]]) for side in "ab")
                shared = shared_area(a, b)
                if shared >= min_m2:
                    out.append({**{c: row[c] for c in ("lot_a", "lot_b", "farm_a", "farm_b")}, "overlap_m2": shared, "share_a": shared / shared_area(a), "share_b": shared / shared_area(b)})
            yield pa.RecordBatch.from_pylist(out, pa.schema([(c, pa.int64()) for c in ("lot_a", "lot_b", "farm_a", "farm_b")] + [(c, pa.float64()) for c in ("overlap_m2", "share_a", "share_b")]))

    return pairs.mapInArrow(measure, "lot_a long, lot_b long, farm_a long, farm_b long, overlap_m2 double, share_a double, share_b double")
