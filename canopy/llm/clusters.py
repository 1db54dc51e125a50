"""Clusters integer vectors around centroids with exact arithmetic, so that every run gives the same clusters."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.common import parts
from canopy.sources.storage import saved

#: Components stay below this size, so that the squared distance of two vectors of 64 components fits in 63 bits.
LARGEST = 1 << 27


class Tournament:
    """Finds the nearest of several centroids by linear sign tests.

    Between centroids a and b lies the plane of points equally far from both. With the integer normal 2(b - a) and
    threshold |b|^2 - |a|^2, a vector is nearer to b exactly if its product with the normal is above the threshold. A
    test of the champion against each later centroid in turn leaves the nearest one; zero keeps the champion, which has the smaller number.
    """

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        squares = (centroids * centroids).sum(1)
        self.normals = 2 * (centroids[None] - centroids[:, None])  # [a, b]
        self.thresholds = squares[None] - squares[:, None]

    def assign(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of each vector, and the exact squared distance to it."""
        champion = np.zeros(len(vectors), np.int64)
        for challenger in range(1, len(self.centroids)):
            # Few centroids are champions at a time, so that each normal meets its vectors in one product.
            for c in np.unique(champion):
                own = np.flatnonzero(champion == c)
                champion[own[vectors[own] @ self.normals[c, challenger] > self.thresholds[c, challenger]]] = challenger
        apart = vectors - self.centroids[champion]
        return champion, (apart * apart).sum(1)


def integer_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """(vec_id, vector): each component x of ``embedding`` as floor(scale * x).

    Vectors of another length, and those with a null, a non-finite or a too large component, are left out.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    fits = F.forall(scaled, lambda x: F.coalesce((x > -LARGEST) & (x < LARGEST), F.lit(False)))
    kept = vectors.where((F.size("embedding") == size) & fits)
    return kept.select(F.col("vec_id").cast("long"), F.transform(scaled, lambda x: F.floor(x).cast("int")).alias("vector"))


def _matrices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for part in parts(batch):
            yield part.column(0), part.column(1).flatten().to_numpy().reshape(-1, size).astype(np.int64)


def sums(vectors: DataFrame, tournament: Tournament, size: int) -> dict[int, tuple[int, list[int]]]:
    """Number of vectors of each centroid that has any, and their sum; each task adds up its own first."""
    centroids = len(tournament.centroids)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(centroids, np.int64), np.zeros((centroids, size), np.int64)
        for _, rows in _matrices(batches, size):
            nearest, _ = tournament.assign(rows)
            for c in np.unique(nearest):
                own = rows[nearest == c]
                counts[c] += len(own)
                totals[c] += own.sum(0)
        out = [(c, d, int(totals[c, d]), int(counts[c])) for c in np.flatnonzero(counts).tolist() for d in range(size)]
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(list(zip(*out)) or [()] * 4, (pa.int32(), pa.int32(), pa.int64(), pa.int64()))], ["cluster", "d", "total", "n"])

    found = vectors.mapInArrow(add, "cluster int, d int, total long, n long").groupBy("cluster", "d").agg(F.sum(F.col("total").cast("decimal(38,0)")), F.sum("n"))
    out: dict[int, tuple[int, list[int]]] = {}
    for cluster, d, total, n in found.collect():
        out.setdefault(cluster, (n, [0] * size))[1][d] = int(total)
    return out


def cluster(vectors: DataFrame, centroids: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """Cluster ``vectors`` (vec_id, embedding) in ``rounds`` rounds of assignment and new centroids, then assign once more.

    Works on the vectors of :func:`integer_vectors`. The first centroids are those whose ``seed:vec_id`` has the
    smallest SHA-256; with fewer vectors there are fewer of them. A vector goes to the nearest centroid, of equally near ones to the
    smaller number. A new centroid is the rounded-down mean of its vectors; one without vectors stays.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia (distances added up over the cluster and
    over all) and centroid_sha256 (of the last centroid's components, joined by commas). Repeated rows count as often as they
    occur. No usable vectors give no rows. The driver holds the centroids only.
    """
    spark = vectors.sparkSession
    kept = saved(integer_vectors(vectors, size, scale), "clusters")
    first = kept.orderBy(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256), "vector").limit(centroids).collect()
    schema = "vec_id long, cluster int, distance long"
    columns = f"{schema}, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return spark.createDataFrame([], columns)
    tournament = Tournament(np.array([row.vector for row in first], np.int64))
    for _ in range(rounds):
        moved = tournament.centroids.copy()
        for c, (n, total) in sums(kept, tournament, size).items():
            moved[c] = [x // n for x in total]
        tournament = Tournament(moved)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, rows in _matrices(batches, size):
            nearest, distance = tournament.assign(rows)
            yield pa.RecordBatch.from_arrays([ids, pa.array(nearest, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = saved(kept.mapInArrow(assign, schema), "clusters")
    inertia = {row.cluster: row.inertia for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    texts = [",".join(map(str, c)) for c in tournament.centroids.tolist()]
    totals = [(c, own, sum(inertia.values()), sha256(texts[c].encode()).hexdigest()) for c, own in inertia.items()]
    # One row for each centroid.
    known = F.broadcast(spark.createDataFrame(totals, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"))
    return assigned.join(known, "cluster").select(*[c.split()[0] for c in columns.split(", ")])
