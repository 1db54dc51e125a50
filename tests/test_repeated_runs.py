"""Jobs that run again on one folder: with other input or parameters they give new results."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from canopy.functions.wkt import with_parsed_polygon, wkt_number
from canopy.operators.geo import lots_within_radius
from canopy.plans import export, loading, maintenance, production, registry
from canopy.sources.storage import current_version, finished_dir, finished_parts, next_version, read_back, write_once
from canopy.sources.tables import Tables
from canopy.streaming import jobs as streams


def fresh_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def tables_with(source_dir, **changed):
    """A folder like ``source_dir`` with some tables replaced."""
    d = fresh_dir()
    for name in os.listdir(source_dir):
        table = name.removesuffix(".parquet")
        if table in changed:
            pq.write_table(changed[table], f"{d}/{name}")
        else:
            os.symlink(f"{source_dir}/{name}", f"{d}/{name}")
    return d


def test_other_parameters_give_a_new_result(spark, odd_dir):
    out = fresh_dir()
    full = registry.lots_summary_export(spark, odd_dir, out)
    cut = registry.lots_summary_export(spark, odd_dir, out, limit=1)
    fresh = registry.lots_summary_export(spark, odd_dir, fresh_dir(), limit=1)
    assert cut.count() == fresh.count() < full.count()
    assert registry.lots_summary_export(spark, odd_dir, out).count() == full.count()


def test_second_delivery_is_appended(spark, odd_dir):
    records, out = pq.read_table(f"{odd_dir}/tree_records.parquet"), fresh_dir()
    half = len(records) // 2
    first = maintenance.tree_records_ingest(spark, tables_with(odd_dir, tree_records=records[:half]), out).count()
    second = maintenance.tree_records_ingest(spark, tables_with(odd_dir, tree_records=records[half:]), out)
    appended = spark.read.parquet(f"{out}/trees_appended")
    assert first > 0 and second.count() > 0
    assert appended.count() == first + second.count() == appended.select("id").distinct().count() == appended.select("tree_code").distinct().count()


def test_registry_does_not_depend_on_deliveries(spark, odd_dir):
    rows = lambda df: sorted(map(repr, df.collect()))
    at_once = rows(maintenance.registry_refresh(spark, odd_dir))
    records = pq.read_table(f"{odd_dir}/tree_records.parquet").sort_by("last_updated")
    changes, out = pq.read_table(f"{odd_dir}/tree_updates.parquet"), fresh_dir()
    first = tables_with(odd_dir, tree_records=records[: len(records) // 2], tree_updates=changes[len(changes) // 3 :])
    second = tables_with(odd_dir, tree_records=records[len(records) // 2 :], tree_updates=changes[: len(changes) // 3])
    assert rows(maintenance.registry_refresh(spark, odd_dir, out, first)) != at_once
    for delivery in (second, first):
        assert rows(maintenance.registry_refresh(spark, odd_dir, out, delivery)) == at_once
    published = current_version(spark, out)
    os.makedirs(next_version(spark, out))  # what a stopped run leaves
    assert current_version(spark, out) == published
    assert production.tree_age(spark, published).count() == len(at_once)


def test_scores_follow_a_growing_feed(spark, odd_dir):
    changes, out = pq.read_table(f"{odd_dir}/tree_updates.parquet"), fresh_dir()
    rows = lambda df: {r["lot_id"]: r for r in df.collect()}
    d = tables_with(odd_dir, tree_updates=changes[:5])
    early = rows(production.production_after_updates(spark, d, out))
    pq.write_table(changes, f"{d}/tree_updates.parquet")
    late, scored_anew = rows(production.production_after_updates(spark, d, out)), rows(production.production_after_updates(spark, odd_dir))
    assert late.keys() == scored_anew.keys() and early != late
    for lot, row in scored_anew.items():
        assert tuple(late[lot])[:-1] == pytest.approx(tuple(row)[:-1]) and late[lot]["optimal_harvest_date"] == row["optimal_harvest_date"]


def test_streams_count_rows_that_come_before_their_tree_or_lot(spark, odd_dir):
    rows = lambda df: sorted(map(repr, df.collect()))
    for job, feed, registry_table in ((streams.security_events_stream, "security_events", "trees"), (streams.security_events_stream, "security_events", "lots"), (streams.weather_alert_stream, "weather_readings", "lots")):
        known, arrived, out = pq.read_table(f"{odd_dir}/{registry_table}.parquet"), pq.read_table(f"{odd_dir}/{feed}.parquet"), fresh_dir()
        d, half = tables_with(odd_dir, **{registry_table: known[: len(known) // 2]}), len(arrived) // 2
        os.remove(f"{d}/{feed}.parquet")
        os.mkdir(f"{d}/{feed}.parquet")
        pq.write_table(arrived[:half], f"{d}/{feed}.parquet/part-0.parquet")
        early = rows(job(spark, d, out))
        pq.write_table(known, f"{d}/{registry_table}.parquet")
        pq.write_table(arrived[half:], f"{d}/{feed}.parquet/part-1.parquet")
        assert early != rows(job(spark, d, out)) == rows(job(spark, odd_dir))
        if feed == "security_events":
            quarantine = spark.read.parquet(f"{out}/quarantine")
            assert quarantine.count() == quarantine.select("id").distinct().count()


def test_targets_in_memory_do_not_replace_each_other(spark, odd_dir):
    incoming, out = Tables(spark, odd_dir).raw("farms"), fresh_dir()
    stored = [incoming.limit(1).withColumns({"id": F.lit(-n).cast("long"), "slug": F.lit(f"stored-{n}")}).collect() for n in (1, 2)]
    for _ in range(2):
        for n, row in enumerate(stored, 1):
            found = {r.id for r in maintenance.insert_farms_if_absent(spark, odd_dir, spark.createDataFrame(row, incoming.schema), out).where("id < 0").collect()}
            assert found == {-n}


def test_half_written_tables_are_never_read(spark):
    path = f"{fresh_dir()}/table"
    spark.range(5).write.parquet(path)
    os.remove(f"{path}/_SUCCESS")  # what a stopped run leaves
    assert finished_dir(spark, path) is None
    assert write_once(spark.range(7), path) and not write_once(spark.range(9), path)
    assert read_back(spark, path).count() == 7 and len(finished_parts(spark, os.path.dirname(path))) == 1


def test_counts_of_a_load_stay(spark, odd_dir, sf_small):
    target = fresh_dir()
    first = sorted(loading.load_plantation_tables(spark, odd_dir, target).collect())
    assert sorted(loading.load_plantation_tables(spark, sf_small, target).collect()) == first


def test_export_of_a_farm_without_lots(spark, odd_dir):
    lots = pq.read_table(f"{odd_dir}/lots.parquet")
    d, out = tables_with(odd_dir, lots=lots.filter([x != 1 for x in lots["farm_id"].to_pylist()])), fresh_dir()
    export.service_snapshot_export(spark, d, out, run_date="2025-01-01")
    farm = spark.read.json(f"{out}/2025-01-01/analytics").where("farm_id = 1").first()
    assert farm["rows"] == []


def test_radius_join_across_the_date_line(spark):
    point = "struct<lng: double, lat: double>"
    places = [(i, (lng, lat)) for i, (lng, lat) in enumerate([(179.7, 0.5), (-179.7, 0.5), (180.0, -0.2), (-180.0, 0.0), (179.0, 0.1), (-178.9, 0.4)])]
    farms, lots = spark.createDataFrame(places, f"farm_id long, location {point}"), spark.createDataFrame(places, f"id long, centroid {point}")
    for metres in (20000.0, 50000.0, 77000.0, 130000.0, 260000.0):
        found = {(r[0], r[1]) for r in lots_within_radius(farms, lots, metres).select("farm_id", "lot_id").collect()}
        # A radius that spans the globe compares everything.
        everything = lots_within_radius(farms, lots, 21e6)
        wanted = {(r["farm_id"], r["lot_id"]) for r in everything.collect() if r[everything.columns[2]] * 1000 <= metres}
        assert found == wanted


def test_boundary_with_any_white_space_and_plain_numbers(spark):
    df = spark.createDataFrame([("\t POLYGON\n(\t(\n0 0,\t1 0 ,1\t1, 0 0\n)\r\n)\n",)], "text string")
    assert with_parsed_polygon(df, "text").first()["reject_reason"] is None
    numbers = spark.createDataFrame([(0.0,), (1e-7,), (-12.5,), (-1e-12,), (100.0,)], "x double")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert [r[0] for r in numbers.select(wkt_number(F.col("x"))).collect()] == ["0", "0.0000001", "-12.5", "0", "100"]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
