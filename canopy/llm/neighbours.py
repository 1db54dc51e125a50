"""Near-duplicate embeddings by NN-descent."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.sources.storage import saved
from canopy.operators.components import connected_components

#: Vectors that are compared with each other at once.
BLOCK = 1024
EDGES = "a long, b long, cosine double"


def unit_rows(column: pa.Array) -> np.ndarray:
    """An Arrow list column of equally long vectors as rows of length one, in double precision."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)
    rows /= np.abs(rows).max(1, keepdims=True, initial=1e-300)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def spanning_pairs(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer pairs of rows than there are rows, which join all that the symmetric matrix ``linked`` joins."""
    left, a, b = np.ones(len(linked), bool), [], []
    for root in range(len(linked)):
        reached = [root] if left[root] else []
        left[root] = False
        while reached:
            at = reached.pop()
            new = np.flatnonzero(linked[at] & left).tolist()
            left[new] = False
            a += [at] * len(new)
            b += new
            reached += new
    return np.array(a, np.int64), np.array(b, np.int64)


def first_lists(vectors: DataFrame, orders: int, seed: int, k: int, threshold: float, floor: float) -> DataFrame:
    """Edges (a, b, cosine) to start from: up to ``k`` for each vector from each of ``orders`` orders, and links that join groups.

    A list can be full of links within one dense group. So that links to other groups are not lost with it, all
    vectors that are compared at once and joined by links of at least ``threshold`` are joined by edges too.

    Each order sorts the vectors by the sides of random hyperplanes on which they lie, so near ones tend to stand
    close together. Each vector is compared with the ``BLOCK`` or more before and after it; a task works through its range of the
    order, and ranges are cut by id as well, so that many equal places are split too.
    """

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = None
        for batch in batches:
            if batch.num_rows:
                rows = unit_rows(batch.column("x"))
                planes = np.random.default_rng(seed).normal(size=(rows.shape[1], orders * 32)) if planes is None else planes
                bits = (rows @ planes > 0).reshape(len(rows), orders, 32)
                yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "x": batch.column("x"), "places": pa.array((bits @ (1 << np.arange(31, -1, -1))).tolist(), pa.list_(pa.int64()))})

    def best(cosine: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> list[np.ndarray]:
        if cosine.shape[1] > k:
            pick = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        else:
            pick = np.broadcast_to(np.arange(cosine.shape[1]), cosine.shape)
        value = np.take_along_axis(cosine, pick, 1)
        row, place = np.nonzero(value >= floor)
        return [rows[row], columns[pick[row, place]], value[row, place]]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        old_ids, old, old_linked = np.zeros(0, np.int64), None, None
        for batch in batches:
            ids, rows = batch.column("id").to_numpy(), unit_rows(batch.column("x")) if batch.num_rows else None
            for at in range(0, len(ids), BLOCK):
                new_ids, new = ids[at : at + BLOCK], rows[at : at + BLOCK]
                inner = new @ new.T
                np.fill_diagonal(inner, -1)
                found, both_ids, both, linked = [best(inner, new_ids, new_ids)], new_ids, new, inner >= threshold
                new_linked = linked
                if old is not None:
                    across = new @ old.T
                    found += [best(across, new_ids, old_ids), best(across.T, old_ids, new_ids)]
                    both_ids, both = np.concatenate([new_ids, old_ids]), np.concatenate([new, old])
                    linked = np.block([[new_linked, across >= threshold], [across.T >= threshold, old_linked]])
                left, right = spanning_pairs(linked)
                found.append([both_ids[left], both_ids[right], (both[left] * both[right]).sum(1)])
                a, b, cosine = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_pydict({"a": np.minimum(a, b), "b": np.maximum(a, b), "cosine": cosine})
                old_ids, old, old_linked = new_ids, new, new_linked

    element = vectors.schema["x"].dataType.simpleString()
    placed = saved(vectors.select("id", "x").mapInArrow(sides, f"id long, x {element}, places array<bigint>"), "neighbours")
    each = placed.select("id", "x", F.posexplode("places").alias("order", "place"))
    key = ["order", "place", "id"]
    return each.repartitionByRange(*key).sortWithinPartitions(*key).select("id", "x").mapInArrow(compare, EDGES).where("a <> b").groupBy("a", "b").agg(F.max("cosine").alias("cosine"))


def cosines(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with their cosine."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cosine = (unit_rows(batch.column("x")) * unit_rows(batch.column("y"))).sum(1)
                yield pa.RecordBatch.from_pydict({"a": batch.column("a"), "b": batch.column("b"), "cosine": cosine})

    side = lambda id_, x: vectors.select(F.col("id").alias(id_), F.col("x").alias(x))
    return pairs.join(side("a", "x"), "a").join(side("b", "y"), "b").select("a", "b", "x", "y").mapInArrow(measure, EDGES)


def descend(edges: DataFrame, vectors: DataFrame, threshold: float, floor: float, k: int, rounds: int = 8) -> DataFrame:
    """Refine the graph: neighbours of a neighbour are likely neighbours, so they are compared, until no new link is found.

    Each vector joins its ``k`` best neighbours. Where a list is full of links, it is saturated and more may lie beyond it, so
    k doubles each round. Two vectors that are both linked to a third are in one component already, and
    :func:`count_links` compares them; here a step over a weaker neighbour must be involved.
    """
    for turn in range(rounds):
        both = edges.select(F.col("a").alias("v"), F.col("b").alias("u"), "cosine").union(edges.select("b", "a", "cosine"))
        rank = F.row_number().over(Window.partitionBy("v").orderBy(F.desc("cosine"), "u"))
        lists = both.withColumn("rank", rank).where(F.col("rank") <= k << turn)
        far = lists.where(F.col("cosine") < threshold).select("v", F.col("u").alias("w"))
        pairs = lists.join(far, "v").where("u <> w").select(F.least("u", "w").alias("a"), F.greatest("u", "w").alias("b")).distinct()
        new = saved(cosines(pairs.join(edges, ["a", "b"], "left_anti"), vectors).where(F.col("cosine") >= floor), "neighbours")
        if not new.where(F.col("cosine") >= threshold).take(1):
            return edges
        edges = saved(edges.union(new), "neighbours")
    return edges


def count_links(members: DataFrame, threshold: float, block: int = BLOCK, centres: int = 8) -> DataFrame:
    """(id, n_links) within the components of ``members`` (id, component, weight, x): exact, and no pair leaves a task.

    A saturated list cannot hold all links of its vector, but its component does. Components of up to ``block`` vectors share
    groups, in which all are compared. In larger ones the angles to a few ``centres`` settle most pairs, so that a dense
    group of any size is counted without comparing its vectors: those within half the linking angle of one centre
    are all linked with each other, and a vector is linked with all or none of another centre's group if it is near or far enough.
    It is compared only with groups that it touches, and with the vectors that belong to no centre.
    """
    limit, slack = math.acos(threshold), 1e-6
    sizes = members.groupBy("component").agg(F.count("*").alias("size"))
    sized = members.join(sizes, "component")
    chunks = lambda n: F.ceil(F.col(n) / block).cast("int")
    dealt = lambda n: F.pmod(F.xxhash64("id"), chunks(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), chunks(n) - 1))

    large = sized.where(F.col("size") > block)
    rank = F.row_number().over(Window.partitionBy("component").orderBy(F.xxhash64("id"), "id"))
    middles = large.withColumn("rank", rank).where(F.col("rank") <= centres).withColumn("chunk", every("size"))
    both = large.withColumn("rank", F.lit(0)).withColumn("chunk", dealt("size")).unionByName(middles)

    def place(group: pa.Table) -> pa.Table:
        x, rank = unit_rows(group["x"]), group["rank"].to_numpy()
        order = np.argsort(rank, kind="stable")
        member, middle = np.flatnonzero(rank == 0), order[(rank == 0).sum() :]
        angles = np.arccos(np.clip(x[member] @ x[middle].T, -1, 1))
        own = np.where(angles.min(1, initial=9) <= limit / 2 - slack, angles.argmin(1), -1) if len(member) else member
        return group.take(member).select(["id", "component", "weight", "x"]).append_column("own", pa.array(own, pa.int32())).append_column("angles", pa.array(list(angles), pa.list_(pa.float64())))

    element = members.schema["x"].dataType.simpleString()
    placed = saved(both.groupBy("component", "chunk").applyInArrow(place, f"id long, component long, weight long, x {element}, own int, angles array<double>"), "neighbours")
    groups = placed.groupBy("component", F.col("own").alias("other")).agg(F.sum("weight").alias("links"), F.count("*").alias("there"), F.max(F.array_min("angles")).alias("reach"))
    angle, grouped = F.get("angles", F.col("other")), F.col("other") >= 0
    seen = placed.join(groups, "component")
    sure = grouped & ((F.col("own") == F.col("other")) | (angle + F.col("reach") <= limit - slack))
    never = grouped & (angle - F.col("reach") > limit + slack)
    settled = seen.where(sure).select("id", (F.col("links") - F.when(F.col("own") == F.col("other"), F.col("weight")).otherwise(0)).alias("n"))
    unsure = seen.where(~sure & ~never)
    asked = unsure.groupBy("component", "other", "there").agg(F.count("*").alias("here"))

    row = ["id", "component", "weight", "x", "other", "left", "right", "asks", "answers"]
    asking = unsure.join(asked, ["component", "other", "there"]).withColumns({"left": dealt("here"), "right": every("there"), "asks": F.lit(True), "answers": F.lit(False)})
    answering = placed.withColumnRenamed("own", "other").join(asked, ["component", "other"]).withColumns({"left": every("here"), "right": dealt("there"), "asks": F.lit(False), "answers": F.lit(True)})
    small = sized.where(F.col("size") <= block).withColumns({"other": F.lit(-2), "left": F.lit(0), "right": F.lit(0), "asks": F.lit(True), "answers": F.lit(True)})
    bundle = F.pmod(F.xxhash64("component"), F.lit(members.count() // block + 1))
    met = small.select(bundle.alias("bundle"), *row).union(asking.select("component", *row)).union(answering.select("component", *row))

    def count(group: pa.Table) -> pa.Table:
        x, ids, component, weight = unit_rows(group["x"]), *(group[c].to_numpy() for c in ("id", "component", "weight"))
        left, right = (np.flatnonzero(group[c].to_numpy(zero_copy_only=False)) for c in ("asks", "answers"))
        found = np.zeros(len(left), np.int64)
        for at in range(0, len(left), BLOCK):
            here = left[at : at + BLOCK]
            linked = (x[here] @ x[right].T >= threshold) & (component[here][:, None] == component[right]) & (ids[here][:, None] != ids[right])
            found[at : at + BLOCK] = linked @ weight[right]
        return pa.table({"id": ids[left], "n": found})

    compared = met.groupBy("bundle", "other", "left", "right").applyInArrow(count, "id long, n long")
    return compared.union(settled).groupBy("id").agg(F.sum("n").alias("n_links"))


def true_links(vectors: DataFrame, queries: list, threshold: float) -> dict[int, int]:
    """Links of each of a few ``queries`` (id, x), compared with all vectors."""
    ids, asked = np.array([q.id for q in queries]), unit_rows(pa.array([q.x for q in queries]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(ids), np.int64)
        for batch in batches:
            if batch.num_rows:
                linked = (unit_rows(batch.column("x")) @ asked.T >= threshold) & (batch.column("id").to_numpy()[:, None] != ids)
                total += batch.column("weight").to_numpy() @ linked
        yield pa.RecordBatch.from_pydict({"id": ids, "n": total})

    found = vectors.select("id", "x", "weight").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return {r.id: r.n for r in found.collect()}


def mean_recall(found: dict[int, int], truth: dict[int, int]) -> float:
    """The share of its links that was found for a vector, on average over the vectors with links; each counts the same."""
    shares = [found.get(i, 0) / n for i, n in truth.items() if n]
    return sum(shares) / len(shares) if shares else 1.0


def usable(x: Column) -> Column:
    """Whether a vector has a direction: not null, not zero, and all components finite."""
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(x, lambda v: v != 0), F.lit(False))


def near_duplicates(embeddings: DataFrame, threshold: float = 0.9, recall: float = 0.95, k: int = 10, audited: int = 256) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``embeddings`` (vec_id, embedding, any other columns).

    Vectors with a cosine of at least ``threshold`` are linked. n_links counts the other vectors linked directly, component_id is
    the smallest vec_id reachable by links, and kept marks the vector that has this id. Equal vectors are compared as one.
    A neighbour graph is started from sorted orders, refined by neighbours of neighbours, cut at the threshold, and
    counted within its components. Then ``audited`` vectors are compared with all others: while less than
    ``recall`` of a vector's links was found on average, more orders and longer lists are added, and if the last try
    misses it too, a RuntimeError is raised. Links found are exact.

    Vectors that are null, zero, hold null or non-finite components, or have another length than most, link with nothing. Rows
    with a null vec_id are left out. Repeated rows link with each other like other equal vectors.
    """
    rows = embeddings.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long"), F.col("embedding").alias("x"))
    good = rows.where(usable(F.col("x")))
    usual = good.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), "n").first()
    alone = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if usual is None:
        return alone
    key = F.struct(F.xxhash64("x"), F.xxhash64("x", F.lit(1)))  # 128 bits stand for the vector
    keyed = saved(rows.withColumn("key", F.when(usable(F.col("x")) & (F.size("x") == usual.n), key)), "neighbours")
    groups = saved(keyed.where("key IS NOT NULL").groupBy("key").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight")), "neighbours")
    firsts = keyed.where("key IS NOT NULL").select("key", F.col("vec_id").alias("id"), "x").join(groups, ["key", "id"])
    vectors = saved(firsts.select("id", "x", "weight").dropDuplicates(["id"]), "neighbours")
    total, floor = vectors.count(), threshold - 0.15
    asked = vectors.orderBy(F.xxhash64("id", F.lit("audit"))).limit(audited).select("id", "x").collect()
    truth = true_links(vectors, asked, threshold)

    # A pair at the threshold shares the leading sides that set its block apart with this chance in one order.
    chance = (1 - math.acos(threshold) / math.pi) ** max(0.0, math.log2(total / BLOCK))
    orders = max(4, math.ceil(math.log(0.02) / math.log(1 - min(chance, 0.9))))
    edges = None
    for seed in range(5):
        more = first_lists(vectors, orders << seed, seed, k << seed, threshold, floor)
        edges = descend(saved(edges.union(more).groupBy("a", "b").agg(F.max("cosine").alias("cosine")) if edges else more, "neighbours"), vectors, threshold, floor, k << seed)
        linked = connected_components(edges.where(F.col("cosine") >= threshold)).withColumnRenamed("node", "id")
        members = saved(linked.join(vectors, "id"), "neighbours")
        links = saved(count_links(members, threshold).join(linked, "id"), "neighbours")
        found = {r.id: r.n_links for r in links.where(F.col("id").isin(list(truth))).collect()}
        if (reached := mean_recall(found, truth)) >= recall:
            break
    else:
        raise RuntimeError(f"only {reached:.3f} of the links of a vector were found on average, {recall} are asked for")
    known = groups.join(links, "id", "left").select("key", (F.coalesce("n_links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    joined = keyed.select("vec_id", "key").join(known, "key", "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
