"""Yield predictions: better than a plain mean, and blind to the predicted season."""

import datetime as dt

from pyspark.sql import functions as F

from canopy.operators import production
from canopy.plans.production import lot_yield_model
from canopy.sources.tables import Tables
from tests.conftest import data_root


def test_predictions_beat_the_mean_of_earlier_seasons(spark):
    tables_dir = f"{data_root()}/sf0.01"
    found = lot_yield_model(spark, tables_dir)
    t = Tables(spark, tables_dir)
    assert found.count() == t.get("lots", []).count() == found.where("predicted_kg >= 0").count()
    mean = production.season_yields(t.get("harvests")).where("season < 2024").agg(F.avg("recorded_kg").cast("double")).first()[0]
    error = found.where("recorded_kg IS NOT NULL").agg(F.avg(F.abs(F.col("recorded_kg") - F.col("predicted_kg"))), F.avg(F.abs(F.col("recorded_kg") - mean))).first()
    assert error[0] <= 0.8 * error[1]


def test_seasons_begin_in_october_and_need_a_weight(spark):
    rows = [(1, 7, dt.date(2023, 9, 30), 5), (2, 7, dt.date(2023, 10, 1), 2), (3, 7, dt.date(2024, 9, 30), 0), (4, 7, dt.date(2024, 1, 1), -1), (5, 7, dt.date(2024, 1, 1), None)]
    harvests = spark.createDataFrame(rows, "id long, lot_id long, harvest_date date, kilograms int").withColumn("kilograms", F.col("kilograms").cast("decimal(10,2)"))
    assert sorted((r["season"], r["harvests"], float(r["recorded_kg"])) for r in production.season_yields(harvests).collect()) == [(2023, 1, 5.0), (2024, 2, 2.0)]


def test_no_past_seasons_predict_nothing(spark):
    lots = spark.createDataFrame([(1, 10), (2, 0)], "lot_id long, tree_count long")
    trend, levels = production.learn_yields(spark.createDataFrame([], "lot_id long, recorded_kg decimal(20,2)"), lots)
    assert [r["predicted_kg"] for r in production.predict_yields(lots, trend, levels).collect()] == [0.0, 0.0]
