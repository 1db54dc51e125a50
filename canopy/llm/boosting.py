"""Small gradient-boosted trees, fitted on any number of examples across tasks and applied inside tasks."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.common import map_batches

#: Feature values are told apart by up to this many bounds a feature.
CUTS = 16
#: Distinct examples a task, so that tasks are not many more than the work is worth: each level of each tree runs all of them.
TASK_EXAMPLES = 50_000
#: Gradients are multiples of this, so that their sums are exact and do not depend on how the examples are dealt to tasks.
STEP = 2.0**-24


def packed(rows: list[list[int]]) -> list[bytes]:
    """Feature values of each example as 16-bit integers in a binary value, which Spark can group by; larger ones count as the largest."""
    return [row.tobytes() for row in np.minimum(np.array(rows, np.int64), np.iinfo("<i2").max).astype("<i2")]


def unpacked(rows: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(rows), "<i2").reshape(len(rows), -1)


@dataclass
class BoostedTrees:
    """Binary classifier. All trees split to full depth; a node's split is (feature, bound), and larger values go right."""

    depth: int = 3
    start: float = 0.0
    features: list[np.ndarray] = field(default_factory=list)
    bounds: list[np.ndarray] = field(default_factory=list)
    leaves: list[np.ndarray] = field(default_factory=list)

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.start)
        for features, bounds, leaves in zip(self.features, self.bounds, self.leaves):
            total += leaves[node_at(rows, features, bounds, self.depth) - len(features)]
        return total

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(rows), -700, 700)))

    @classmethod
    def fit(cls, examples: DataFrame, trees: int = 40, depth: int = 3, rate: float = 0.3) -> BoostedTrees:
        """Fit on all ``examples``: features (see :func:`packed`), truth (boolean) and n, the number of such examples; there must be some.

        The examples stay in their tasks. For each level of a tree the tasks add up the gradients by node, feature
        and bin; only these sums, whose number does not depend on that of the examples, go to the driver, which chooses the splits.
        """
        cuts = quantiles(examples)
        real, n, distinct = examples.agg(F.sum(F.when(F.col("truth"), F.col("n")).otherwise(0)), F.sum("n"), F.count("*")).first()
        share = np.clip(real / n, 1e-3, 1 - 1e-3)
        model = cls(depth, float(np.log(share / (1 - share))))

        def binned(rows: dict[str, list]) -> dict[str, list]:
            values = unpacked(rows["features"])
            bins = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, values.T)], 1).astype(np.uint8)
            return {"bins": [b.tobytes() for b in bins], "truth": rows["truth"], "n": rows["n"]}

        def block(rows: dict[str, list]) -> dict[str, list]:
            return {"bins": [b"".join(rows["bins"])], "truth": [np.array(rows["truth"], float).tobytes()], "n": [np.array(rows["n"], float).tobytes()]}

        alike = map_batches(examples.select("features", "truth", "n"), binned, "bins binary, truth boolean, n long").groupBy("bins", "truth").agg(F.sum("n").alias("n"))
        blocks = map_batches(alike.coalesce(1 + distinct // TASK_EXAMPLES), block, "bins binary, truth binary, n binary").rdd.persist(StorageLevel.MEMORY_AND_DISK)
        for _ in range(trees):
            features, bounds, leaves = np.zeros(2**depth - 1, np.int64), np.full(2**depth - 1, np.inf), np.zeros(2**depth)
            for level in range(depth):
                # Sums of gradient and weight up to each cut, by node and feature.
                g, h = blocks.map(gradient_sums(model, features, bounds, level, len(cuts))).treeReduce(np.add).cumsum(3)
                all_g, all_h = g[:, :, -1:], h[:, :, -1:]
                gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
                for i, best in enumerate(gain[:, :, :-1].reshape(len(gain), -1).argmax(1)):
                    node, (f, cut) = 2**level - 1 + i, divmod(int(best), CUTS)
                    if gain[i, f, cut] > 1e-6:
                        features[node], bounds[node] = f, cut
                    else:
                        f, cut = 0, CUTS
                    if level == depth - 1:
                        leaves[2 * i] = rate * g[i, f, cut] / (h[i, f, cut] + 1)
                        leaves[2 * i + 1] = rate * (g[i, f, -1] - g[i, f, cut]) / (h[i, f, -1] - h[i, f, cut] + 1)
            model.features.append(features)
            model.bounds.append(bounds)
            model.leaves.append(leaves)
        blocks.unpersist()
        # From bins to values.
        model.bounds = [np.array([cuts[f][int(b)] if b < CUTS else np.inf for f, b in zip(*tree)]) for tree in zip(model.features, model.bounds)]
        return model


def node_at(rows: np.ndarray, features: np.ndarray, bounds: np.ndarray, level: int) -> np.ndarray:
    """The node of a tree that each row comes to after ``level`` splits."""
    node = np.zeros(len(rows), np.int64)
    for _ in range(level):
        node = 2 * node + 1 + (rows[np.arange(len(rows)), features[node]] > bounds[node])
    return node


def gradient_sums(model: BoostedTrees, features: np.ndarray, bounds: np.ndarray, level: int, width: int):
    """A function that sums gradients and weights of a block of examples by node of the ``level``, feature and bin."""

    def sums(block) -> np.ndarray:
        rows = np.frombuffer(block.bins, np.uint8).reshape(-1, width)
        truth, n = np.frombuffer(block.truth), np.frombuffer(block.n)
        chance = model.probability(rows)
        node = node_at(rows, features, bounds, level) - (2**level - 1)
        cell = (node[:, None] * width + np.arange(width)) * (CUTS + 1) + rows
        parts = (np.round(x / STEP) * STEP * n for x in (truth - chance, chance * (1 - chance)))
        return np.stack([np.bincount(cell.ravel(), np.repeat(x, width), 2**level * width * (CUTS + 1)) for x in parts]).reshape(2, 2**level, width, CUTS + 1)

    return sums


def quantiles(examples: DataFrame) -> list[np.ndarray]:
    """Up to ``CUTS`` values of each feature that part all ``examples`` evenly. Features have few distinct values: 16-bit integers."""

    def counts(rows: dict[str, list]) -> dict[str, list]:
        out = {"feature": [], "value": [], "n": []}
        for f, column in enumerate(unpacked(rows["features"]).T):
            values, at = np.unique(column, return_inverse=True)
            out["feature"] += [f] * len(values)
            out["value"] += values.tolist()
            out["n"] += np.bincount(at, rows["n"]).astype(int).tolist()
        return out

    found = map_batches(examples.select("features", "n"), counts, "feature int, value int, n long").groupBy("feature", "value").agg(F.sum("n").alias("n"))
    feature, value, n = np.array(sorted(map(tuple, found.collect())), np.int64).T
    cuts = []
    for f in range(feature[-1] + 1):
        upto = np.cumsum(n[feature == f])
        ranks = np.arange(CUTS) * (upto[-1] - 1) // CUTS
        cuts.append(np.unique(value[feature == f][np.searchsorted(upto, ranks, side="right")]))
    return cuts
