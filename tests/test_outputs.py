"""Jobs whose results SQL cannot state directly: checked against independent
computations, round trips and properties of what they write."""

import json
import math
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from canopy.functions.geodesy import WGS84_A, WGS84_E2
from canopy.functions.wkt import with_parsed_polygon
from canopy.plans import export, geo, maintenance, production, registry
from canopy.sources.tables import Tables
from tests.oracle import compare, duck
from tests.test_geo import vincenty


def fresh_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def area_of(ring):
    """Ellipsoidal ring area, computed in plain Python."""
    e = math.sqrt(WGS84_E2)

    def q(lat):
        s = math.sin(math.radians(lat))
        return (1 - WGS84_E2) * (s / (1 - WGS84_E2 * s * s) + math.atanh(e * s) / e)

    acc = 0.0
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        acc += (math.radians(x2) - math.radians(x1)) * (q(y1) + q(y2)) / 2
    return WGS84_A**2 / 2 * abs(acc)


def test_lot_distances_job(spark, odd_dir):
    got = {r["lot_id"]: r["distance_km"] for r in geo.lot_distances(spark, odd_dir).collect()}
    lots = Tables(spark, odd_dir).get("lots", ["centroid"]).where(F.col("centroid").isNotNull()).collect()
    assert set(got) == {r["id"] for r in lots}
    for r in lots:
        want = vincenty(r["centroid"]["lng"], r["centroid"]["lat"], *geo.DEFAULT_POINT) / 1000
        assert abs(got[r["id"]] - want) <= 1e-5 * want + 1e-9


def test_lot_areas_job(spark, odd_dir):
    got = {r["lot_id"]: r for r in geo.lot_areas(spark, odd_dir).collect()}
    parsed = with_parsed_polygon(Tables(spark, odd_dir).get("lots", ["boundary", "area_hectares"]), "boundary").collect()
    assert set(got) == {r["id"] for r in parsed}
    for r in parsed:
        g = got[r["id"]]
        if r["ring"] is None:
            assert g["area_m2"] is None
        else:
            want = area_of([(p["lng"], p["lat"]) for p in r["ring"]])
            assert math.isclose(g["area_m2"], want, rel_tol=1e-6)
        assert g["declared_m2"] == float(r["area_hectares"]) * 10000


def test_lot_geometries_round_trip(spark, odd_dir):
    out = geo.lot_geometries_wkt(spark, odd_dir)
    rings = {r["lot_id"]: r["ring"] for r in geo.ingest_lot_boundaries(spark, odd_dir, fresh_dir()).collect()}
    again = with_parsed_polygon(out.select("lot_id", "boundary_wkt"), "boundary_wkt").collect()
    for r in again:
        if rings[r["lot_id"]] is None:
            assert r["boundary_wkt"] is None
        else:
            assert [(p["lng"], p["lat"]) for p in r["ring"]] == [(p["lng"], p["lat"]) for p in rings[r["lot_id"]]]
            assert "E" not in r["boundary_wkt"] and ", " in r["boundary_wkt"]
    cents = {r["id"]: r["centroid"] for r in Tables(spark, odd_dir).get("lots", ["centroid"]).collect()}
    for r in out.collect():
        c = cents[r["lot_id"]]
        if c is None:
            assert r["centroid_wkt"] is None
        else:
            x, y = r["centroid_wkt"][len("POINT("):-1].split(" ")
            assert abs(float(x) - c["lng"]) < 1e-9 and abs(float(y) - c["lat"]) < 1e-9


def test_boundary_quarantine_written(spark, odd_dir):
    out = fresh_dir()
    parsed = geo.ingest_lot_boundaries(spark, odd_dir, out)
    q = spark.read.parquet(f"{out}/quarantine")
    assert q.count() == parsed.where(F.col("reject_reason").isNotNull()).count() > 0


def test_lot_summary_view(spark, odd_dir):
    view = registry.lot_summary_view(spark, odd_dir)
    assert spark.table("lot_summary").count() == view.count()
    areas = {r["lot_id"]: r["area_m2"] for r in geo.lot_areas(spark, odd_dir).collect()}
    for r in view.select("id", "boundary_area_sq_meters").collect():
        assert r[1] == areas[r[0]] or (r[1] is None and areas[r[0]] is None)
    sql = """
    WITH f AS (SELECT DISTINCT id, name FROM farms), l AS (SELECT DISTINCT * FROM lots),
    t AS (SELECT DISTINCT id, lot_id, maturity_index, fungal_threat_level, height_meters, security_events_count FROM trees)
    SELECT l.id, l.farm_id, f.name AS farm_name, l.lot_number, l.area_hectares, l.tree_density, l.soil_type, l.elevation_meters,
           COUNT(t.id) AS tree_count, AVG(CAST(t.maturity_index AS DOUBLE)) AS avg_maturity,
           AVG(CAST(t.fungal_threat_level AS DOUBLE)) AS avg_fungal_threat, AVG(CAST(t.height_meters AS DOUBLE)) AS avg_height,
           CAST(SUM(t.security_events_count) AS BIGINT) AS security_events
    FROM l JOIN f ON l.farm_id = f.id LEFT JOIN t ON t.lot_id = l.id
    GROUP BY l.id, l.farm_id, f.name, l.lot_number, l.area_hectares, l.tree_density, l.soil_type, l.elevation_meters
    """
    compare(view.drop("centroid_wkt", "boundary_area_sq_meters"), duck(odd_dir), sql, ["id"])


def _json_rows(path):
    rows = []
    for name in os.listdir(path):
        if name.startswith("part-"):
            with open(os.path.join(path, name)) as fh:
                rows += [json.loads(line) for line in fh if line.strip()]
    return rows


def test_farm_directory_documents(spark, odd_dir):
    out = fresh_dir()
    df = registry.farm_directory_export(spark, odd_dir, out)
    docs = _json_rows(f"{out}/farms")
    assert len(docs) == df.count()
    assert all("established_date" in d for d in docs)  # NULL fields are kept
    assert any(d["established_date"] is None for d in docs)
    assert sorted(d["rank"] for d in docs) == list(range(1, len(docs) + 1))


def test_lot_summary_documents(spark, odd_dir):
    out = fresh_dir()
    rows = registry.lots_summary_export(spark, odd_dir, out)
    docs = _json_rows(f"{out}/farms")
    assert len(docs) == rows.select("farm_id").distinct().count()
    for d in docs:
        ranks = [r["rank"] for r in d["rows"]]
        assert ranks == sorted(ranks) and len(ranks) == d["total_lots"]
        for r in d["rows"]:
            assert r["last_inspection"].startswith("2025-01-01T00:00:00")


def test_snapshot_export_writes_every_endpoint(spark, odd_dir):
    out = fresh_dir()
    counts = {r["endpoint"]: r["documents"] for r in export.service_snapshot_export(spark, odd_dir, out, run_date="2025-01-01").collect()}
    farms = Tables(spark, odd_dir).get("farms").count()
    assert counts["farms"] == farms and counts["query_stats"] == 1
    assert set(counts) == {"farms", "lots", "analytics", "security_events", "weather", "trees", "query_stats"}
    written = lambda name, column: {r["lot_id"]: r[column] for d in _json_rows(f"{out}/2025-01-01/{name}") for r in d["rows"]}
    direct = lambda rows, column: {r["lot_id"]: r[column] for r in rows.where("lot_id IS NOT NULL").collect()}
    assert written("lots", "healthy_trees") == direct(registry.lots_summary_export(spark, odd_dir, fresh_dir()), "healthy_trees")
    assert written("analytics", "quality_score") == direct(production.production_analytics(spark, odd_dir), "quality_score")


def test_clustered_layout_skips_files(spark, sf_small):
    out = fresh_dir()
    # Small inputs are otherwise coalesced into one file; keep 8 ranges to see the layout.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        maintenance.clustered_tables_write(spark, sf_small, out)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    path = f"{out}/trees"
    files = [f for f in os.listdir(path) if f.endswith(".parquet")]
    assert len(files) > 1
    spans, ranges, sizes = [], [], []
    for f in files:
        t = pq.read_table(os.path.join(path, f), columns=["farm_id", "lot_id", "location", "id"])
        places = [(p["lat"], p["lng"]) for p in t["location"].to_pylist()]
        full = list(zip(t["farm_id"].to_pylist(), t["lot_id"].to_pylist(), places, t["id"].to_pylist()))
        assert full == sorted(full)
        ranges.append((full[0], full[-1]))
        sizes.append(len(full))
        first = (t["farm_id"][0].as_py(), t["lot_id"][0].as_py())
        last = (t["farm_id"][-1].as_py(), t["lot_id"][-1].as_py())
        keys = list(zip(t["farm_id"].to_pylist(), t["lot_id"].to_pylist()))
        assert keys == sorted(keys)  # sorted by farm and lot inside each file
        spans.append((first, last))
    # Files hold disjoint ranges of farm, lot, location and id. So a lookup of one lot opens at most two
    # files, and one more for each file that the lot fills by itself.
    ranges.sort()
    assert all(last < first for (_, last), (first, _) in zip(ranges, ranges[1:]))
    written = spark.read.parquet(path)
    rows = {(r["farm_id"], r["lot_id"]): r["count"] for r in written.groupBy("farm_id", "lot_id").count().collect()}
    for key in {k for span in spans for k in span}:
        assert sum(lo <= key <= hi for lo, hi in spans) <= 2 + rows[key] // min(sizes)
    assert written.count() == written.select("id").distinct().count() == Tables(spark, sf_small).get("trees").count()
