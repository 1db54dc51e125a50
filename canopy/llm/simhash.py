"""Near-duplicate documents by SimHash fingerprints, joined as a binary trie with itself."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.common import map_batches
from canopy.operators.components import connected_components
from canopy.sources.storage import saved

BLOCK, STEP = 16, 8


def fingerprint(text: str | None, words: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer.

    A-Z are lower-cased, words are split at ASCII white space, and repeated shingles count each time.
    A text with fewer words is one shingle; without words the fingerprint is 0.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    if len(tokens) <= words:
        shingles = [b" ".join(tokens)]
    else:
        whole, ends = b" ".join(tokens), np.cumsum([len(t) + 1 for t in tokens]).tolist()
        shingles = [whole[a : b - 1] for a, b in zip([0, *ends], ends[words - 1 :])]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for start in range(0, len(shingles), 1 << 16):
        hashes = np.array([digest(s, 42) for s in shingles[start : start + (1 << 16)]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(shingles), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """(doc_id, fp) of every row of ``docs`` (doc_id, text)."""
    return map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"),
        lambda rows: {"doc_id": rows["doc_id"], "fp": [fingerprint(t, words) for t in rows["text"]]},
        "doc_id long, fp long",
    )


def close_pairs(fps: DataFrame, distance: int = 2) -> DataFrame:
    """(a, b), a < b by trie order, for all distinct fingerprints of ``fps`` (fp long) that differ in at most ``distance`` (0 to 3) bits.

    The fingerprints form a binary trie that is joined with itself from the root down: a pair of nodes
    carries the bits in which its prefixes differ, and only children within the error budget go on.
    Near the root almost all node pairs would survive. Therefore the four 16-bit blocks are also put in
    other orders: of two fingerprints within the budget some blocks are equal, and the order that
    has these first reaches the pair with no error spent. So the upper levels of each trie need
    only equal prefixes, and the budget is spent below. A node has at most 256 children a step, so no
    key gathers an unbounded group, and nodes with one fingerprint are left out at once.
    """
    equal = 4 - distance
    if not 1 <= equal <= 4:
        raise ValueError("distance must be 0 to 3")
    block = [F.shiftrightunsigned("fp", 48 - BLOCK * i).bitwiseAND(0xFFFF) for i in range(4)]
    orders = []
    for n, first in enumerate(combinations(range(4), equal)):
        order = [*first, *(i for i in range(4) if i not in first)]
        value = F.lit(0).cast("long")
        for place, i in enumerate(order):
            value = value.bitwiseOR(F.shiftleft(block[i], 48 - BLOCK * place))
        orders.append(F.struct(F.lit(n).alias("trie"), value.alias("value")))
    free = 64 - BLOCK * equal
    leaves = fps.select("fp").distinct().select("fp", F.explode(F.array(*orders)).alias("o")).select("fp", "o.*")
    node = lambda bits: F.shiftrightunsigned("value", bits) if bits else F.col("value")
    shared = leaves.groupBy("trie", node(free).alias("node")).count().where("count > 1").select("trie", "node")
    leaves = saved(leaves.withColumn("node", node(free)).join(shared, ["trie", "node"]).select("trie", "value", "fp"), "simhash")
    pairs = leaves.select("trie", node(free).alias("x"), node(free).alias("y"), F.lit(0).alias("spent")).distinct()
    for bits in range(free - STEP, -1, -STEP):
        children = leaves.select("trie", F.shiftrightunsigned(node(bits), STEP).alias("parent"), node(bits).alias("child")).distinct()
        left = children.select("trie", F.col("parent").alias("x"), F.col("child").alias("p"))
        right = children.select("trie", F.col("parent").alias("y"), F.col("child").alias("q"))
        spent = F.col("spent") + F.bit_count(F.col("p").bitwiseXOR(F.col("q")).bitwiseAND((1 << STEP) - 1))
        # A pair of equal nodes meets each pair of its children twice; one of the two is enough.
        once = (F.col("x") != F.col("y")) | (F.col("p") <= F.col("q"))
        pairs = pairs.join(left, ["trie", "x"]).join(right, ["trie", "y"]).where((spent <= distance) & once).select("trie", F.col("p").alias("x"), F.col("q").alias("y"), spent.alias("spent"))
    name = lambda side, to: leaves.select("trie", F.col("value").alias(side), F.col("fp").alias(to))
    found = pairs.where("x <> y").join(name("x", "a"), ["trie", "x"]).join(name("y", "b"), ["trie", "y"])
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text, any other columns).

    Documents whose fingerprints differ in at most ``distance`` bits are linked; component_id is the
    smallest doc_id reachable by links, the document's own included. Exact copies collapse to one
    fingerprint before any join. A null text counts as an empty one, and all texts without words are
    linked. A null doc_id stays null and never names a component that has another id. No rows give no rows.
    """
    prints = saved(fingerprints(docs, words), "simhash")
    smallest = saved(prints.groupBy("fp").agg(F.min("doc_id").alias("least")), "simhash")
    linked = connected_components(close_pairs(smallest, distance)).withColumnRenamed("node", "fp")
    linked = saved(linked.join(smallest, "fp"), "simhash")
    joined = linked.groupBy("component").agg(F.min("least").alias("component_id")).join(linked.select("component", "fp"), "component")
    names = smallest.join(joined, "fp", "left").select("fp", F.coalesce("component_id", "least").alias("component_id"))
    return prints.join(names, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with only the document of the smallest doc_id of each group of near-duplicates, once each.

    Rows with a null doc_id are kept: nothing tells which of them is meant.
    """
    keep = near_duplicates(docs, words, distance).where("doc_id = component_id").select("doc_id").distinct()
    named = docs.join(keep, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(docs.columns).union(docs.where("doc_id IS NULL"))
