"""Sharding, embeddings and page verdicts against plain versions on small rows that the tests make up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from canopy.llm import hosts, neighbours, sharding


def test_shards_move_rows_only_into_new_ones(spark):
    rows = spark.createDataFrame([(i if i % 10 else None, "same", i % 3) for i in range(3000)], "id long, text string, shard int")
    before = None
    for shards in (1, 2, 5, 6):
        found = sharding.assign(rows, "id", shards, parts=7).collect()
        assert len(found) == 3000
        for shard in range(shards):
            slots = sorted(r.slot for r in found if r.shard == shard)
            assert slots == list(range(len(slots)))
        now = {r.id: r.shard for r in found}
        if shards == 6:
            moved = [i for i in now if now[i] != before[i]]
            assert all(now[i] == 5 for i in moved) and 0.1 < len(moved) / len(now) < 0.24
        before = now
    assert sharding.assign(rows.limit(0), "id", 4).count() == 0


@pytest.mark.parametrize("near", [0.02, 0.06])
def test_links_match_all_pairs(spark, near):
    chance = np.random.default_rng(5)
    centres = chance.normal(size=(60, 16))
    rows = np.concatenate([centres, *(centres[:n] + near * 4 * chance.normal(size=(n, 16)) for n in (50, 20, 20, 5)), *(centres[:1] + 0.01 * chance.normal(size=(1, 16)) for _ in range(1500))])
    vectors = [(i, r.tolist(), "x") for i, r in enumerate(rows)]
    odd = [(9001, None, "x"), (9002, [0.0] * 16, "x"), (9003, [float("nan")] * 16, "x"), (9004, [None] * 16, "x"), (9005, [1.0], "x"), (9006, vectors[3][1], "x")]
    found = {r.vec_id: r for r in neighbours.near_duplicates(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>, component string")).collect()}
    everything = np.vstack([rows, rows[3]])
    everything /= np.linalg.norm(everything, axis=1)[:, None]
    links = (everything @ everything.T >= 0.9).sum(1) - 1
    assert [found[i].n_links for i in [*range(len(rows)), 9006]] == links.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(9001, 9006))
    assert found[9006].component_id <= 3 and not found[9006].kept
    assert neighbours.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_dense_groups_are_linked_with_each_other(spark):
    chance = np.random.default_rng(2)
    pairs = np.linalg.qr(chance.normal(size=(64, 64)))[0].reshape(32, 2, 64)[:10]
    # Two groups of 30 near-copies each, with a cosine of 0.93 between them, ten times; and one large group.
    rows = [x + 0.001 * chance.normal(size=64) for a, b in pairs for x in (a, 0.93 * a + (1 - 0.93**2) ** 0.5 * b) for _ in range(30)]
    rows += [np.ones(64) + 0.001 * chance.normal(size=64) for _ in range(1200)]
    vectors = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(rows)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in neighbours.near_duplicates(vectors).collect()}
    assert all(found[i].n_links == 59 and found[i].component_id == i // 60 * 60 for i in range(600))


def test_links_of_large_components_equal_all_pairs(spark):
    """One component of dense groups, vectors between them and repeated weights, one of two groups, and small ones."""
    chance = np.random.default_rng(8)
    centre = chance.normal(size=(2, 12))
    rows, component = [], []
    for name, middle in enumerate(centre):
        steps = [0.02] * 300 + [0.35] * 120 + [0.9] * 20
        rows += [middle + s * chance.normal(size=12) for s in steps]
        rows += [middle + centre[1 - name] * 0.4 + 0.05 * chance.normal(size=12) for _ in range(150)]
        component += [name] * 590
    rows += [chance.normal(size=12) * 1e200 for _ in range(40)]
    component += [10 + i // 4 for i in range(40)]
    x, component = np.array(rows), np.array(component)
    weight = chance.integers(1, 4, len(x))
    members = spark.createDataFrame([(i, int(c), int(w), r.tolist()) for i, (c, w, r) in enumerate(zip(component, weight, x))], "id long, component long, weight long, x array<double>")
    unit = x / np.abs(x).max(1)[:, None]
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.9) & (component[:, None] == component)
    np.fill_diagonal(linked, False)
    for block in (64, 2000):
        found = {r.id: r.n_links for r in neighbours.count_links(members, 0.9, block).collect()}
        assert [found[i] for i in range(len(x))] == (linked @ weight).tolist()


def test_recall_counts_every_vector_the_same():
    assert neighbours.mean_recall({1: 1000, 2: 0}, {1: 1000, 2: 1, 3: 1, 4: 0}) == pytest.approx(1 / 3)
    assert neighbours.mean_recall({}, {1: 0}) == 1


def test_page_verdicts(spark):
    rules = {"net/": "allow", "bad.net/x/": "block"}
    link = lambda *to: "".join(f'<a HREF="https://{t}/p">' for t in to)
    pages = [
        (1, "https://A.good.net/a?q#f", link("friend.example")),
        (2, "http://bad.net/x/1", link("friend.example")),
        (3, "http://friend.example", ""),
        (4, "http://ring.example/?x=://y", link("bad.net")),
        (5, "http://alone.example/a#b", None),
        (6, None, link("bad.net")),
        (7, "no address", ""),
        (8, "http://notnet/x/", ""),
    ]
    found = {r.page_id: r for r in hosts.judge(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert [(found[i].host, found[i].path) for i in (1, 3, 4, 5, 6, 7)] == [("a.good.net", "/a"), ("friend.example", ""), ("ring.example", "/"), ("alone.example", "/a"), ("", ""), ("", "")]
    assert [found[i].rule for i in (1, 2, 3, 8)] == ["net/", "bad.net/x/", None, None]
    assert [found[i].verdict for i in range(1, 9)] == ["allow", "block", "allow", "block", "allow", "allow", "allow", "allow"]
    assert found[3].trust > found[3].distrust == 0 and found[4].distrust > 0


def test_trust_and_distrust_have_one_scale(spark):
    """A host with 99 allowed pages and the only blocked one keeps its other pages; ranks equal those of a plain PageRank."""
    links = {"big": ["near", "far"], "near": ["far"], "far": ["bad"], "bad": ["big"], "lone": ["bad"]}
    page = lambda host, path: f"https://{host}.example/{path}"
    rows = [page("big", f"ok/{i}") for i in range(99)] + [page("big", "no/1")] + [page("big", f"other/{i}") for i in range(3)] + [page("bad", f"no/{i}") for i in range(9)]
    rows += [page(h, "x") for h in ("near", "far", "bad", "lone", "none")]
    html = lambda url: "".join(f'<a href="//{t}.example/">' for t in links.get(url[8:].split(".")[0], []))
    pages = [(i, url, html(url), 0.5) for i, url in enumerate(rows + rows[-3:])]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, share double")
    found = hosts.judge(table, {"example/": "allow"} | {"big.example/other": "block"}).count()
    assert found == len(pages)
    rules = {"big.example/ok/": "allow", "big.example/no/": "block", "bad.example/no/": "block"}
    found = {r.page_id: r for r in hosts.judge(table, rules).collect()}
    seeds = {"trust": {"big": 99 / 109}, "distrust": {"big": 1 / 109, "bad": 9 / 109}}
    names = [*links, "none"]
    for kind, seed in seeds.items():
        edges = [(a, b, sum(r.startswith(f"https://{a}.") for r in rows + rows[-3:])) for a, to in links.items() for b in to]
        if kind == "distrust":
            edges = [(b, a, n) for a, b, n in edges]
        rank = {h: 0.15 * seed.get(h, 0) for h in names}
        for _ in range(200):
            out = {h: sum(n for a, _, n in edges if a == h) for h in names}
            rank = {h: 0.15 * seed.get(h, 0) + 0.85 * sum(rank[a] * n / out[a] for a, b, n in edges if b == h) for h in names}
        for i, (_, url, _, _) in enumerate(pages):
            assert found[i][kind] == pytest.approx(rank[url[8:].split(".")[0]], abs=2e-3)
    verdicts = {pages[i][1]: r.verdict for i, r in found.items()}
    assert verdicts[page("big", "other/0")] == "allow" and verdicts[page("big", "no/1")] == "block"
    assert verdicts[page("lone", "x")] == "block" and verdicts[page("none", "x")] == "allow"
    assert hosts.judge(table.limit(0), rules).count() == 0


def test_shards_of_many(spark):
    """The short walk and the full one agree, and an input column named part stays."""
    rows = spark.range(4000).select("id", F.lit("kept").alias("part"))
    few, many = (sharding.assign(rows, "id", n).collect() for n in (15, 3000))
    assert {r.part for r in many} == {"kept"} and max(r.shard for r in many) > 2900

    def plain(key, shards, numbers):
        at, jump = 0, 1
        while (goal := int((at + 1) / numbers(key, jump))) < shards:
            at, jump = goal, jump + 1
        return at

    numbers = {(r.id, r.j): r.x for r in spark.range(60).crossJoin(spark.range(1, 61).toDF("j")).select("id", "j", ((F.xxhash64("id", F.col("j").cast("int")).bitwiseAND((1 << 31) - 1) + 1) / float(1 << 31)).alias("x")).collect()}
    for shards, found in ((15, few), (3000, many)):
        assert all(r.shard == plain(r.id, shards, lambda k, j: numbers[k, j]) for r in found if r.id < 60)
