"""The manifest against a plain tree that hashes level by level."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from canopy.llm import manifest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain(leaves):
    """Root and, for each leaf, the siblings from leaf to root."""
    level, ways, at = list(leaves), [[] for _ in leaves], list(range(len(leaves)))
    while len(level) > 1:
        for way, i in zip(ways, at):
            if i ^ 1 < len(level):
                way.append(level[i ^ 1])
        at = [i // 2 for i in at]
        level = [h(*level[i : i + 2]) for i in range(0, len(level), 2)]
    return level[0], ways


def test_log_is_written_as_nodes_are_complete():
    for count in (1, 2, 3, 5, 8, 13, 21):
        leaves, levels = [h(str(i)) for i in range(count)], (count - 1).bit_length()
        log = manifest.write_log(leaves, levels)
        root, ways = plain(leaves)
        places = sorted(manifest.place(level, i, count) for level in range(levels + 1) for i in range(((count - 1) >> level) + 1))
        assert log[-1] == root and places == list(range(len(log)))
        for i in range(count):
            way = manifest.siblings(log, i, count, levels)
            assert [step[1:] for step in way if step] == ways[i] and manifest.fold(leaves[i], way) == root
    # Complete nodes stay in place when leaves are appended.
    assert manifest.write_log([h(str(i)) for i in range(16)], 4)[:15] == manifest.write_log([h(str(i)) for i in range(8)], 3)


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_manifest_of_a_table(spark, levels):
    parts = {None: [None, 3, 3], "": [7], "de": list(range(100, 137)), "Ärger": list(range(5)), "z": [-1, 5]}
    rows = [(i, part, "x", "root") for part, ids in parts.items() for i in ids]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, root string")
    leaf = manifest.leaf_digest(F.col("doc_id"), F.col("lang"), F.col("text"))
    changed = F.col("doc_id") % 5 == 1
    found = manifest.prove(docs.select("doc_id", F.col("lang").alias("part"), leaf.alias("leaf"), F.when(changed, F.sha2("text", 256)).otherwise(leaf).alias("found")), levels).collect()

    text = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    order = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = {p: plain([h(text(i), text(p), text("x")) for i in parts[p]]) for p in order}
    root, above = plain([trees[p][0] for p in order])
    wanted = []
    for p, way in zip(order, above):
        for i, own in zip(parts[p], trees[p][1]):
            wanted.append((h(text(i), text(p), text("x")), trees[p][0], root, h(*own, *way), i is None or i % 5 != 1))
    assert sorted((r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in found) == sorted(wanted)
    assert all((r.folded_root == r.root) == r.verified for r in found)


def test_empty_table(spark):
    assert manifest.prove(spark.createDataFrame([], "doc_id long, part string, leaf string, found string")).count() == 0
