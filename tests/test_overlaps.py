"""Areas shared by made-up boundaries."""

import math

import numpy as np
import pytest

from canopy.operators.overlaps import boundary_overlaps, shared_area


def box(x, y, width, height=None):
    height = height or width
    return np.array([(x, y), (x + width, y), (x + width, y + height), (x, y + height), (x, y)], float)


def test_shared_areas():
    unit = shared_area(box(0, 0, 0.001))
    same = lambda found, units: found == pytest.approx(units * unit, rel=1e-4, abs=1e-6)
    assert unit == pytest.approx(110.574 * 111.320, rel=1e-4)
    assert same(shared_area(box(0, 0, 0.002), box(0.001, 0.001, 0.002)), 1)
    assert same(shared_area(box(0, 0, 0.002), box(0.002, 0, 0.002)), 0)  # a common side
    assert same(shared_area(box(0, 0, 0.003), box(0.001, 0.001, 0.001)), 1)  # one inside the other
    assert same(shared_area(box(0, 0, 0.002), box(0, 0, 0.002)[::-1]), 4)
    u = np.array([(0, 0), (3, 0), (3, 3), (2, 3), (2, 1), (1, 1), (1, 3), (0, 3), (0, 0)]) / 1000
    assert same(shared_area(u), 7) and same(shared_area(u, box(0, 0.002, 0.003, 0.001)), 2)
    bow = np.array([(0, 0), (2, 2), (2, 0), (0, 2), (0, 0)]) / 1000  # crosses itself
    assert same(shared_area(bow), 2) and same(shared_area(bow, box(0, 0, 0.001, 0.002)), 1)


def test_shared_area_against_points():
    """Random rings, crossed by themselves or not, against the share of points inside both."""
    chance = np.random.default_rng(4)
    x, y = np.meshgrid((np.arange(700) + 0.5) / 700, (np.arange(700) + 0.5) / 700)

    def inside(ring):
        odd = np.zeros_like(x, bool)
        for (ax, ay), (bx, by) in zip(ring[:-1], ring[1:]):
            if ay != by:
                odd ^= ((ay > y) != (by > y)) & (x < (bx - ax) * (y - ay) / (by - ay) + ax)
        return odd

    for corners in (3, 4, 5, 9, 14):
        a, b = (np.vstack([r, r[:1]]) for r in chance.random((2, corners, 2)))
        share = (inside(a) & inside(b)).mean() * shared_area(box(0, 0, 1))
        assert shared_area(a / 1, b / 1) == pytest.approx(share, rel=0.03, abs=2e-4 * shared_area(box(0, 0, 1)))


def test_overlaps_equal_all_pairs(spark):
    chance = np.random.default_rng(8)
    rings = {i: box(*(chance.random(2) * 0.02 - 0.01), *(10.0 ** -chance.uniform(1.5, 4, 2))) for i in range(60)}
    rings |= {100: box(-3, -3, 6), 101: box(2, 2, 3), 102: box(-180, -90, 360, 180)}
    text = lambda ring: "POLYGON((" + ", ".join(f"{x!r} {y!r}" for x, y in ring.tolist()) + "))"
    rows = [(i, i % 3, text(r)) for i, r in rings.items()] + [(500, 1, None), (501, 1, "POLYGON EMPTY")]
    found = {(r.lot_a, r.lot_b): r for r in boundary_overlaps(spark.createDataFrame(rows, "id long, farm_id long, boundary string")).collect()}
    for a in rings:
        for b in rings:
            if a < b:
                area = shared_area(rings[a], rings[b])
                assert ((a, b) in found) == (area >= 100)
                if area >= 100:
                    r = found[a, b]
                    assert r.overlap_m2 == pytest.approx(area) and r.share_b == pytest.approx(area / shared_area(rings[b])) and (r.farm_a, r.farm_b) == (a % 3, b % 3)
    assert len(found) > 100 and not any(math.isnan(r.share_a) for r in found.values())
