"""Clusters against plain integer arithmetic on made-up vectors."""

from hashlib import sha256
from math import floor, isfinite

import numpy as np
import pytest

from canopy.llm import clusters


def plain(rows, k, rounds, size):
    kept = [(i, tuple(floor(64 * x) for x in v)) for i, v in rows if v is not None and len(v) == size and all(x is not None and isfinite(x) for x in v)]
    centres = [v for _, v in sorted(kept, key=lambda r: (sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:k]]
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min(range(len(centres)), key=lambda c: (distance(v, centres[c]), c))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v), []).append(v)
        for c, own in groups.items():
            centres[c] = tuple(sum(x) // len(own) for x in zip(*own))
    found = [(i, nearest(v), distance(v, centres[nearest(v)])) for i, v in kept]
    inertia = {c: sum(d for _, own, d in found if own == c) for _, c, _ in found}
    return sorted((i, c, d, inertia[c], sum(inertia.values()), sha256(",".join(map(str, centres[c])).encode()).hexdigest()) for i, c, d in found)


@pytest.mark.parametrize("size,k", [(2, 16), (8, 5), (8, 500)])
def test_clusters_equal_plain_arithmetic(spark, size, k):
    chance = np.random.default_rng(size * k)
    # Coarse values give many equal distances.
    rows = [(i, (chance.integers(-6, 7, size) / 64 * (1 + i % 2)).tolist()) for i in range(300)]
    rows += [(7, rows[7][1]), (901, None), (902, []), (903, [float("nan")] * size), (904, [None] * size), (905, [0.0] * (size + 1)), (906, [float("-inf")] * size), (907, [1e5] * size), (-3, [0.0] * size)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, cluster string").repartition(5)
    assert sorted(map(tuple, clusters.cluster(table, k, size=size).collect())) == plain(rows, k, 3, size)


def test_no_vectors(spark):
    assert clusters.cluster(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")).count() == 0
