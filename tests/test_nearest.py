"""Nearest rows against all pairs, and the jobs built on past seasons and measurements."""

import numpy as np
import pytest

from canopy.operators import nearest
from canopy.operators.nearest import nearest_rows
from canopy.plans import health, production


@pytest.mark.parametrize("k", [1, 4, 60])
def test_nearest_rows_equal_all_pairs(spark, k):
    chance = np.random.default_rng(2)
    places = [(0.0, 0.0), (179.9999, 10.0), (-179.9999, 10.0), (50.0, 90.0), (-120.0, 89.9), (10.0, -45.0)]
    rows = [(x + s * dx, max(-90.0, min(90.0, y + s * dy))) for x, y in places for s in (1e-4, 0.01) for dx, dy in chance.normal(size=(4, 2))]
    rows = [(float((x + 180) % 360 - 180), float(y)) for x, y in rows] + [(20.0, 20.0)] * 12  # a place with many rows
    table = spark.createDataFrame([(i, x, y, float(i)) for i, (x, y) in enumerate(rows)], "id long, lng double, lat double, value double")
    found = {r.id: r.nearest for r in nearest_rows(table, k).collect()}
    everything = {r.id: r.nearest for r in nearest_rows(table, len(rows), first_m=3e7).collect()}
    assert len(found) == len(rows) and all(len(n) == len(rows) - 1 for n in everything.values())
    for i, nearest in everything.items():
        assert [(n.id, n.value) for n in found[i]] == [(n.id, float(n.id)) for n in nearest[:k]]
        assert [n.distance_m for n in found[i]] == sorted(n.distance_m for n in nearest)[:k]
    straight = lambda a, b: np.linalg.norm(np.subtract(*[(np.cos(np.radians(y)) * np.cos(np.radians(x)), np.cos(np.radians(y)) * np.sin(np.radians(x)), np.sin(np.radians(y))) for x, y in (a, b)]))
    for i, nearest in found.items():
        best = min(straight(rows[i], r) for j, r in enumerate(rows) if j != i)
        assert straight(rows[i], rows[nearest[0].id]) == pytest.approx(best, rel=0.01, abs=1e-9)


def test_pairs_are_chosen_before_distances_are_worked_out(spark, monkeypatch):
    plans, save = [], nearest.saved
    monkeypatch.setattr(nearest, "saved", lambda df, job: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or save(df, job))
    monkeypatch.setattr(nearest, "PLACES_PER_TASK", 10)
    table = spark.range(100).selectExpr("id", "id / 1000 AS lng", "0.0D AS lat", "1.0D AS value")
    assert nearest_rows(table, 2).count() == 100
    rings = [plan for plan in plans if "ATAN" in plan]
    assert rings and not any("ATAN" in line for plan in rings for line in plan.splitlines() if "Filter" in line or "Join" in line)
    assert all("RepartitionByExpression" in plan for plan in rings) and any(", 11" in plan for plan in rings)


def test_yield_benchmark(spark, odd_dir):
    rows = production.lot_yield_benchmark(spark, odd_dir, k=3).collect()
    own = {r.lot_id: r.kg_per_hectare for r in rows}
    assert len(own) == len(rows) > 4 and all(r.neighbours == 3 and r.farthest_km >= 0 for r in rows)
    assert all(min(own.values()) <= r.neighbours_kg_per_hectare <= max(own.values()) for r in rows)


def test_forecast_beats_the_mean(spark, odd_dir):
    rows = health.fungal_threat_forecast(spark, odd_dir).collect()
    assert len(rows) == len({r.tree_id for r in rows}) and all(0 <= r.predicted_threat <= 100 for r in rows)
    measured = [r for r in rows if r.actual_threat is not None]
    error = lambda guess: np.mean([abs(r.actual_threat - guess(r)) for r in measured])
    mean = np.mean([r.predicted_threat for r in rows])
    assert error(lambda r: r.predicted_threat) < 0.7 * error(lambda r: mean)
