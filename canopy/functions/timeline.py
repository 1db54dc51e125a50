"""Values that a row takes over from earlier rows of the same key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.functions.dates import MICROS_PER_DAY
from canopy.sources.storage import saved

#: Rows that one task sorts at a time.
ROWS_PER_TASK = 500_000


def with_earlier(df: DataFrame, key: str, order_by: list[str], values: dict[str, Column], ts: str = "ts", backwards: bool = False, days: int = 1) -> DataFrame:
    """``df`` with each of ``values``: the last one that is not NULL in the rows of the same ``key`` before this row.

    ``order_by`` (columns without NULLs that tell rows of a key apart, the time ``ts`` first) orders the rows, ``backwards`` from the
    latest to the earliest. Rows are ordered within spans of ``days``, and only the last values of a span are carried to later
    ones, so a key with very many rows is spread over many tasks. Their number grows with the rows, which are written once and
    counted, so the memory of a task does not. ``key`` must not be NULL.
    """
    way, last = (F.desc, F.min) if backwards else (F.asc, F.max)
    spanned = saved(df.withColumn("_span", F.floor(F.unix_micros(ts) / (days * MICROS_PER_DAY))), "timeline")
    tasks = 1 + spanned.count() // ROWS_PER_TASK
    span = Window.partitionBy(key, "_span").orderBy(*map(way, order_by)).rowsBetween(Window.unboundedPreceding, -1)
    near = spanned.repartition(tasks, key, "_span").select("*", *[F.last(v, ignorenulls=True).over(span).alias(f"_near_{name}") for name, v in values.items()])
    # The last value of a span that is not NULL is an extreme over the order, so it is aggregated before the shuffle.
    ends = spanned.groupBy(key, "_span").agg(*[last(F.when(v.isNotNull(), F.struct(*order_by, v.alias("_value"))))["_value"].alias(name) for name, v in values.items()])
    spans = Window.partitionBy(key).orderBy(way("_span")).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(key, "_span", *[F.last(name, ignorenulls=True).over(spans).alias(f"_far_{name}") for name in values])
    return near.join(carried.repartition(tasks, key, "_span"), [key, "_span"]).select(*df.columns, *[F.coalesce(f"_near_{name}", f"_far_{name}").alias(name) for name in values])
