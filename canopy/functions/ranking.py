"""Positions in an order, per group or overall, with a unique tie-breaker.

Every ordered output carries its position as a ``rank`` column, so the order
survives any later shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_rank(
    df: DataFrame,
    partition_by: list[str],
    order_by: list[Column],
    limit: int | None = None,
    name: str = "rank",
    size: str | None = None,
) -> DataFrame:
    """``df`` with a 1-based position ``name`` per group, optionally cut to ``limit``.

    ``size`` names a further column with the number of rows returned for the group.

    With a small limit, a ``row_number`` window is used: Spark plans the cut as a
    per-partition group limit before the shuffle, so no task receives more
    than ``limit`` rows per group from each input partition.  Without a limit, or
    with one for which Spark does not plan that cut, a window would sort a whole
    group in one task, so positions come from a distributed range sort instead
    (:func:`group_positions`).  The rows are the same either way.
    """
    if limit is None or int(limit) >= int(df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        ranked = group_positions(df, partition_by, order_by, name, size).withColumn(name, F.col(name).cast("int"))
        if limit is None:
            return ranked
        cut = ranked.where(F.col(name) <= F.lit(int(limit)))
        return cut.withColumn(size, F.least(size, F.lit(int(limit)).cast("bigint"))) if size else cut
    w = Window.partitionBy(*partition_by).orderBy(*order_by) if partition_by else Window.orderBy(*order_by)
    cut = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= F.lit(int(limit)))
    return cut.withColumn(size, F.count("*").over(Window.partitionBy(*partition_by))) if size else cut


def group_positions(df: DataFrame, partition_by: list[str], order_by: list[Column], name: str = "position", size: str | None = None) -> DataFrame:
    """1-based position within each group, computed without gathering a group in one task.

    Rows are sorted by (group, order) over all tasks. One aggregate counts the rows of each group in each sorted
    partition; a row's position is its distance from the group's first row there plus the group's rows in
    earlier partitions. Where there are groups, ``size`` names a further column with the number of rows in each.
    """
    if not partition_by:
        return global_positions(df, order_by, name)
    tagged = _sorted_rows(df, [*(F.col(c).asc_nulls_first() for c in partition_by), *order_by])
    part = F.shiftright(_TAG, _LOCAL_BITS)
    pieces = tagged.groupBy(*partition_by, part.alias("_part")).agg(F.count("*").alias("_rows"), F.min(_TAG).alias("_first"))
    group = Window.partitionBy(*partition_by)
    earlier = F.sum("_rows").over(group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.withColumn("_before", F.coalesce(earlier, F.lit(0))).withColumn("_size", F.sum("_rows").over(group))
    keys = {c: f"_group_{c}" for c in partition_by}
    same = [F.col(c).eqNullSafe(F.col(key)) for c, key in keys.items()] + [part == F.col("_part")]
    joined = tagged.join(pieces.withColumnsRenamed(keys), same).select(*tagged.columns, "_first", "_before", "_size")
    placed = joined.withColumn(name, F.col(_TAG) - F.col("_first") + F.col("_before") + 1)
    if size:
        placed = placed.withColumn(size, F.col("_size"))
    return placed.drop(_TAG, "_first", "_before", "_size")


_LOCAL_BITS = 33
_TAG = "_canopy_mid"


def _sorted_rows(df: DataFrame, order_by: list[Column]) -> DataFrame:
    """The rows in a total order, each tagged with its (partition, index) there.

    They are written once as a table in the session's shared folder and read back, so all later
    passes see the same partitioning and the sort runs once.
    """
    from canopy.sources.storage import new_run_dir, read_back, write_once

    path = new_run_dir(df.sparkSession, "positions")
    write_once(df.repartitionByRange(*order_by).sortWithinPartitions(*order_by).withColumn(_TAG, F.monotonically_increasing_id()), path)
    return read_back(df.sparkSession, path)


def global_positions(df: DataFrame, order_by: list[Column], name: str = "position") -> DataFrame:
    """1-based position of every row in a total order, without a single-task window.

    Rows are range-partitioned and sorted within partitions, so a row's
    position is its index inside its partition plus the sizes of all earlier
    partitions; the offset table has one row per partition.
    """
    tagged = _sorted_rows(df, order_by)
    part = F.shiftright(_TAG, _LOCAL_BITS)
    local = F.col(_TAG) - F.shiftleft(part, _LOCAL_BITS)
    sizes = tagged.groupBy(part.alias("_p")).agg(F.count("*").alias("_n"))
    offsets = sizes.select(
        "_p",
        (F.sum("_n").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    out = tagged.withColumn("_p", part).join(F.broadcast(offsets), "_p")
    return out.withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + local + 1).cast("bigint")).drop(
        "_p", "_off", _TAG
    )
