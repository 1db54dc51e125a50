"""Values taken over from earlier rows, in tasks of bounded size."""

from pyspark.sql import functions as F

from canopy.functions import timeline


def test_rows_are_spread_over_as_many_tasks_as_they_need(spark, monkeypatch):
    monkeypatch.setattr(timeline, "ROWS_PER_TASK", 100, raising=False)
    rows = spark.range(2000).selectExpr("id % 7 AS place", "id", "timestamp_seconds(id * 3600) AS ts", "if(id % 3 = 0, id, null) AS seen")
    found = timeline.with_earlier(rows, "place", ["ts", "id"], {"before": F.col("seen")}).withColumn("task", F.spark_partition_id()).collect()
    assert len(found) == 2000 and len({r.task for r in found}) > 15
    assert all(r.before == max((i for i in range(r.id % 7, r.id, 7) if i % 3 == 0), default=None) for r in found)
