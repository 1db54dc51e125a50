"""Merkle manifest of a dataset: one digest vouches for all rows, and a short proof ties each row to it.

A tree is kept as an append log: each node is written when the last leaf below it was, so the nodes of any subtree
stand in a row and a node's place follows from its level and index alone. Rows that are appended later leave
all complete nodes where they are.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.functions.ranking import global_positions
from canopy.llm.common import map_batches
from canopy.sources.storage import saved

#: One builder writes the nodes of this many levels above its leaves, so of at most 4096 leaves.
BUILDER_LEVELS = 12


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(*columns: Column) -> Column:
    """Digest of a row: each value in ``columns`` as text with its length in bytes before it, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def place(level: int, index: int, leaves: int) -> int:
    """Where the log of a tree with ``leaves`` leaves holds the node ``index`` of ``level`` (0: the leaves).

    The last leaf below the node has the number ``last``. Before it, the log has the ``last`` leaves and the nodes
    that they completed, which are ``last`` less its one-bits; after it come its ancestors, one for each level.
    """
    last = min((index + 1) << level, leaves) - 1
    return 2 * last - last.bit_count() + level


def write_log(leaves: list[str], levels: int) -> list[str]:
    """All nodes of a tree of ``levels`` levels above its leaves, in the order in which they are complete."""
    log, count = [], len(leaves)
    for i, leaf in enumerate(leaves):
        log.append(leaf)
        for level in range(1, levels + 1):
            index = i >> level
            if (i + 1) % (1 << level) and i + 1 < count:
                break
            children = range(2 * index, min(2 * index + 2, ((count - 1) >> (level - 1)) + 1))
            log.append(digest(*(log[place(level - 1, child, count)] for child in children)))
    return log


def siblings(log: list[str], leaf: int, leaves: int, levels: int) -> list[str]:
    """The way from a leaf to the root of its log: at each level ``<`` or ``>`` (the sibling stands before or after it) and the sibling's digest, or an empty text where there is none."""
    way = []
    for level in range(levels):
        index = leaf >> level
        other = index ^ 1
        way.append("" if other << level >= leaves else "<>"[other > index] + log[place(level, other, leaves)])
    return way


def fold(leaf: str, way: list[str]) -> str:
    """The root that follows from a leaf and its way."""
    for step in way:
        leaf = digest(step[1:], leaf) if step[:1] == "<" else digest(leaf, step[1:])
    return leaf


def _segments(nodes: DataFrame, levels: int, extra: tuple[str, ...] = ()) -> DataFrame:
    """The logs of aligned runs of ``nodes`` (tree, at, leaves, digest, ``extra``), each written by one builder, of ``levels`` levels at most.

    Returns tree, block, leaves (of the whole tree), levels (of the log), log, root (of the run) and the ``extra`` columns as lists, in order.
    A tree of more than one run has the runs' roots as the leaves of its next levels.
    """
    runs = nodes.groupBy("tree", F.shiftright("at", levels).alias("block")).agg(
        F.first("leaves").alias("leaves"), F.array_sort(F.collect_list(F.struct("at", "digest", *extra))).alias("run")
    )
    columns = ["tree", "block", "leaves", *extra]

    def build(rows: dict[str, list]) -> dict[str, list]:
        heights = [min(levels, (leaves - 1).bit_length()) for leaves in rows["leaves"]]
        logs = list(map(write_log, rows["digest"], heights))
        return {c: rows[c] for c in columns} | {"levels": heights, "log": logs, "root": [log[-1] for log in logs]}

    lists = runs.select("tree", "block", "leaves", *[F.col(f"run.{c}").alias(c) for c in ["digest", *extra]])
    types = {f.name: f.dataType.simpleString() for f in lists.schema}
    return saved(map_batches(lists, build, ", ".join(f"{c} {types[c]}" for c in columns) + ", levels int, log array<string>, root string"), "manifest")


def _over(segments: DataFrame, most: int, levels: int) -> DataFrame:
    """(tree, block, above, top): the way from each segment's root to that of its tree, and the latter. ``most``: leaves of the largest tree."""
    runs = segments.select("tree", "block", "leaves", "root")
    if most <= 1 << levels:
        return runs.select("tree", "block", F.array().cast("array<string>").alias("above"), F.col("root").alias("top"))
    runs = runs.select("tree", F.col("block").alias("at"), F.shiftright(F.col("leaves") + ((1 << levels) - 1), levels).alias("leaves"), F.col("root").alias("digest"))
    return _ways(runs, -(-most >> levels), levels).select("tree", F.col("at").alias("block"), F.col("way").alias("above"), "top")


def _ways(nodes: DataFrame, most: int, levels: int) -> DataFrame:
    """(tree, at, way, top): the way of each of ``nodes`` (tree, at, leaves, digest) to the root of its tree, and that root."""

    def walk(rows: dict[str, list]) -> dict[str, list]:
        out: dict[str, list] = {"tree": [], "at": [], "way": [], "top": []}
        for tree, block, leaves, height, log, above, top in zip(*(rows[c] for c in ("tree", "block", "leaves", "levels", "log", "above", "top"))):
            first = block << levels
            count = min(leaves - first, 1 << levels)
            for i in range(count):
                for name, value in zip(out, (tree, first + i, siblings(log, i, count, height) + above, top)):
                    out[name].append(value)
        return out

    segments = _segments(nodes, levels)
    return map_batches(segments.join(_over(segments, most, levels), ["tree", "block"]), walk, "tree long, at long, way array<string>, top string")


def _checked(rows: dict[str, list]) -> dict[str, list]:
    names = ("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")
    out: dict[str, list] = {name: [] for name in names}
    for height, log, ids, found, above, subroot, root in zip(*(rows[c] for c in ("levels", "log", "doc_id", "found", "above", "subroot", "top"))):
        for i, (doc_id, now) in enumerate(zip(ids, found)):
            way = siblings(log, i, len(ids), height) + above
            folded = fold(now, way)
            values = (doc_id, log[place(0, i, len(ids))], subroot, root, digest(*(step[1:] for step in way)), folded, folded == root)
            for name, value in zip(names, values):
                out[name].append(value)
    return out


def prove(leaves: DataFrame, levels: int = BUILDER_LEVELS) -> DataFrame:
    """Build the manifest of ``leaves`` (doc_id, part, leaf, found) and check each row against it.

    ``leaf`` is the digest that the manifest holds, ``found`` that of the row as it is found now. The rows of each
    ``part`` (null is a part too) form a tree, in ascending order of doc_id; the parts' roots, in bytewise order
    of part with null first, form the tree above. Pairs of nodes are hashed together, a last single one alone.
    Each builder writes ``levels`` levels of a tree.

    Returns doc_id, leaf, subroot (of the part), root, proof_sha256 (digest of the siblings from leaf to root),
    folded_root (from ``found`` and the siblings) and verified. Null ids come first, and repeated rows are leaves of
    their own. An empty table gives no rows.
    """
    kept = saved(leaves.select(F.col("doc_id").cast("long"), "part", "leaf", "found"), "manifest")
    ordered = global_positions(kept, [F.col("part").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("leaf"), F.col("found")])
    # A part's tree is named by the position of its first leaf.
    parts = saved(ordered.groupBy(F.col("part").alias("of")).agg(F.min("position").alias("tree"), F.count("*").alias("leaves")), "manifest")
    placed = ordered.join(parts, ordered.part.eqNullSafe(parts.of)).select("tree", (F.col("position") - F.col("tree")).alias("at"), "leaves", F.col("leaf").alias("digest"), "doc_id", "found")
    most, count = parts.agg(F.coalesce(F.max("leaves"), F.lit(0)), F.count("*")).first()
    segments = _segments(placed, levels, ("doc_id", "found"))
    over = saved(_over(segments, most, levels), "manifest")

    subroots = over.select("tree", F.col("top").alias("digest")).distinct()
    subroots = saved(global_positions(subroots, [F.col("tree")]).withColumn("position", F.col("position") - 1), "manifest")
    nodes = subroots.select(F.lit(0).cast("long").alias("tree"), F.col("position").alias("at"), F.lit(count).cast("long").alias("leaves"), "digest")
    further = _ways(nodes, count, levels).select(F.col("at").alias("position"), F.col("way").alias("further"), F.col("top").alias("root_of_all"))
    further = further.join(subroots.select("position", "tree"), "position").drop("position")
    # The logs are joined once and by run, since one tree can hold most of them.
    over = over.join(further, "tree").select("tree", "block", F.concat("above", "further").alias("above"), F.col("top").alias("subroot"), F.col("root_of_all").alias("top"))
    whole = segments.join(over, ["tree", "block"])
    return map_batches(whole, _checked, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
