"""Hand-computed cases for the scoring, weather and incident rules, on made-up rows."""

import datetime as dt
from decimal import Decimal

from canopy.operators import production, weather
from canopy.plans.defaults import AS_OF

LOTS = "id bigint, farm_id bigint, lot_number int, area_hectares decimal(8,2)"
TREES = "id bigint, lot_id bigint, maturity_index decimal(5,2), fungal_threat_level decimal(5,2)"


def test_production_scores(spark):
    lots = spark.createDataFrame([(1, 10, 1, Decimal("2.00")), (2, 10, 2, Decimal("1.50")), (3, 10, 3, Decimal("4.00"))], LOTS)
    trees = spark.createDataFrame(
        [(1, 1, Decimal("90.00"), Decimal("10.00")), (2, 1, Decimal("70.00"), None),
         (3, 3, None, Decimal("50.00"))],  # lot 3: no maturity known; lot 2: no trees
        TREES,
    )
    got = {r["lot_id"]: r for r in production.production_metrics(lots, trees, AS_OF).collect()}
    one = got[1]  # m = 80, f = 10, n = 2: yield = 2 * (0.8 * 2 * 0.5) = 1.6, quality = min(100, 100 - 10 + 40) = 100
    assert one["tree_count"] == 2 and abs(one["estimated_yield"] - 1.6) < 1e-12
    assert one["quality_score"] == 100.0 and one["optimal_harvest_date"] is not None and one["ready"]
    two = got[2]  # empty lot: yield 0, readiness 0, quality 100
    assert (two["tree_count"], two["estimated_yield"], two["harvest_readiness"], two["quality_score"]) == (0, 0.0, 0.0, 100.0)
    three = got[3]  # m = 0, f = 50: quality 50, not ready
    assert three["quality_score"] == 50.0 and three["optimal_harvest_date"] is None
    totals = production.production_totals(production.production_metrics(lots, trees, AS_OF)).first()
    assert totals["total_estimated_yield"] == 1.6 and totals["average_quality_score"] == 83.3 and totals["lots_ready"] == 1


def test_weather_flags_with_unknowns(spark):
    rows = [
        (1, 1, 25.0, 70.0, 5.0, 50.0),    # favourable and, through the wind, an alert
        (2, 1, 25.0, None, 5.0, 10.0),    # humidity unknown: not favourable, no alert
        (3, 1, None, 70.0, 40.0, None),   # rain alone raises the alert
        (4, 1, None, None, None, None),   # nothing known: both false
        (5, 1, 17.9, 70.0, 0.0, 0.0),     # cold alert
    ]
    ts = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(*r, ts) for r in rows], "id bigint, lot_id bigint, temperature double, humidity double, rainfall double, wind_speed double, ts timestamp")
    got = {r["id"]: (r["favorable"], r["alert"]) for r in weather.weather_flags(df).collect()}
    assert got == {1: (True, True), 2: (False, False), 3: (False, True), 4: (False, False), 5: (False, True)}


def test_tree_age_birthdays(spark):
    rows = [(1, dt.date(2012, 2, 29), 12), (2, dt.date(2024, 1, 1), 1), (3, dt.date(2024, 1, 2), 0), (4, None, 3), (5, dt.date(2026, 6, 1), None)]
    df = spark.createDataFrame(rows, "id bigint, planting_date date, age_years int")
    got = {r["id"]: (r["age"], r["age_mismatch"]) for r in production.tree_age(df, dt.date(2025, 1, 1)).collect()}
    assert got == {1: (12, False), 2: (1, False), 3: (0, False), 4: (None, False), 5: (-2, False)}
    leap = spark.createDataFrame([(1, dt.date(2012, 2, 29), 0)], "id bigint, planting_date date, age_years int")
    assert production.tree_age(leap, dt.date(2013, 2, 28)).first()["age"] == 0
    assert production.tree_age(leap, dt.date(2013, 3, 1)).first()["age"] == 1


def test_farm_summary_variants(spark):
    from canopy.operators import rollups

    point = (-39.3125, -14.648)
    farms = spark.createDataFrame(
        [(1, "A", "a", Decimal("10.00"), point), (2, "B", "b", None, (0.0001, -14.0))],
        "id bigint, name string, slug string, total_area_hectares decimal(10,2), location struct<lng:double,lat:double>",
    )
    lots = spark.createDataFrame([(11, 1), (12, 1)], "id bigint, farm_id bigint")
    trees = spark.createDataFrame(
        [(101, 1, Decimal("10.005"), Decimal("1.00"), 2), (102, 1, Decimal("20.00"), None, None)],
        "id bigint, farm_id bigint, maturity_index decimal(5,2), fungal_threat_level decimal(5,2), security_events_count int",
    )
    nulls = {r["id"]: r for r in rollups.farm_summary_view(farms, lots, trees).collect()}
    assert nulls[1]["location_wkt"] == "POINT(-39.3125 -14.648)" and nulls[2]["location_wkt"] == "POINT(0.0001 -14)"
    assert nulls[2]["avg_maturity"] is None and nulls[2]["total_security_events"] is None and nulls[2]["total_trees"] == 0
    zeros = {r["id"]: r for r in rollups.farm_summary_view(farms, lots, trees, "zeros").collect()}
    assert zeros[2]["avg_maturity"] == 0.0 and zeros[2]["total_security_events"] == 0
    fan = {r["id"]: r for r in rollups.farm_summary_view(farms, lots, trees, fanout=True).collect()}
    assert fan[1]["total_trees"] == 4 and fan[1]["total_security_events"] == 4 and fan[2]["total_trees"] == 0
    rounded = {r["id"]: r for r in rollups.farm_summary_view(farms, lots, trees, "rounded").collect()}
    assert rounded[1]["avg_maturity"] == 15.01


def test_farm_analytics_weights_lot_area_by_trees(spark, sf_small):
    from canopy.operators import rollups
    from canopy.sources.tables import Tables

    t = Tables(spark, sf_small)
    farms, lots, trees = (t.get(name).collect() for name in ("farms", "lots", "trees"))
    counts = {lot["id"]: sum(tree["lot_id"] == lot["id"] for tree in trees) for lot in lots}
    for fanout in (False, True):
        got = {r["farm_id"]: r["total_lot_area"] for r in rollups.farm_analytics(t.farms, t.lots, t.trees, fanout).collect()}
        for farm in farms:
            own = [lot for lot in lots if lot["farm_id"] == farm["id"]]
            area = sum(lot["area_hectares"] * (max(counts[lot["id"]], 1) if fanout else 1) for lot in own)
            assert (got[farm["id"]] or 0) == area


def test_absent_columns_get_their_defaults(spark, tmp_path):
    from canopy.plans.loading import COLUMN_DEFAULTS, typed_scan

    for table, defaults in COLUMN_DEFAULTS.items():
        spark.range(2).write.parquet(str(tmp_path / f"{table}.parquet"))
        row = typed_scan(spark, str(tmp_path), table).first()
        assert defaults and all(row[column] == value for column, value in defaults.items())


def test_unknown_references_paths(spark):
    from canopy.operators import quality

    # Made-up request paths and registry rows for the test.
    ts = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    paths = ["/farms/known/lots/1/trees", "/farms/known/lots/9/trees", "/farms/known/lots/9", "/farms/Known/lots",
             "/farms/", "/farms", "/health", "/farms/known/lots/x1/trees", "/farms/ghost/lots/2/trees"]
    req = spark.createDataFrame([(i, p) for i, p in enumerate(paths)], "id bigint, endpoint string")
    farms = spark.createDataFrame([(1, "known"), (2, None)], "id bigint, slug string")
    lots = spark.createDataFrame([(10, 1, 1)], "id bigint, farm_id bigint, lot_number int")
    got = {(r["kind"], r["slug"], r["lot_number"]): r["requests"] for r in quality.unknown_references(req, farms, lots).collect()}
    assert got == {("lot", "known", 9): 2, ("farm", "Known", None): 1, ("farm", "ghost", None): 1}


def test_constraint_rules(spark):
    from canopy.operators import quality

    # Made-up registry rows: a re-sent farm, a shared slug, a missing name, an overlong phone,
    # an orphan lot, a tree whose farm differs from its lot's and a tree of an unknown lot.
    fschema = "id bigint, name string, slug string, location struct<lng:double,lat:double>, contact_email string, contact_phone string"
    farms = spark.createDataFrame(
        [(1, "A", "a", (0.0, 0.0), None, None), (1, "A", "a", (0.0, 0.0), None, None), (2, None, "a", (1.0, 1.0), None, "9" * 51)],
        fschema,
    )
    lots = spark.createDataFrame([(10, 1, 1, Decimal("1.00"), None), (11, 99, 1, Decimal("1.00"), None)],
                                 "id bigint, farm_id bigint, lot_number int, area_hectares decimal(8,2), soil_type string")
    tschema = "id bigint, farm_id bigint, lot_id bigint, tree_code string, location struct<lng:double,lat:double>, variety string, health_status string"
    trees = spark.createDataFrame([(100, 2, 10, "T1", (0.0, 0.0), None, None), (101, 1, 77, "T2", (0.0, 0.0), None, None)], tschema)
    got = {tuple(r) for r in quality.constraint_violations(farms, lots, trees).collect()}
    assert got == {
        ("farms", 1, "duplicate_key", "id"), ("farms", 1, "unique", "slug"), ("farms", 2, "unique", "slug"),
        ("farms", 2, "not_null", "name"), ("farms", 2, "length", "contact_phone"),
        ("lots", 11, "foreign_key", "farm_id"), ("trees", 100, "farm_mismatch", "farm_id"),
        ("trees", 101, "foreign_key", "lot_id"),
    }
