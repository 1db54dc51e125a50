"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.sources.storage import saved


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, component) for every node of ``edges`` (a long, b long); component is the smallest node reachable.

    Alternating large-star and small-star steps rewire edges towards the smallest neighbour until each
    component is a star. A step holds no more edges than the graph; its minima are aggregated
    before the shuffle, and its joins are plain equi-joins, which Spark splits where a hub is hot.
    Loops and repeated edges are ignored, and so are edges with a null end. No edges give no rows.
    """
    edges = saved(edges.select("a", "b").where("a <> b").distinct(), "components")
    before = None
    for _ in range(max_rounds):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        # Every edge now runs from a larger node to a smaller one.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
        edges = saved(small.where("a <> b").distinct(), "components")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
        before = now
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
