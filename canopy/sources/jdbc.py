"""Parallel reads of the registry tables from a relational database.

Each table is read in ``num_partitions`` ranges of its integer id, one
connection per range, with geometry selected as WKT text by the caller's query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def id_bounds(spark: SparkSession, url: str, table: str, properties: dict) -> tuple[int, int]:
    """Smallest and largest id, read with one small query (one row reaches the driver)."""
    q = f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) b"
    row = spark.read.jdbc(url, q, properties=properties).first()
    # Databases differ in the case they return column names in.
    values = {k.lower(): v for k, v in row.asDict().items()}
    return int(values["lo"] or 0), int(values["hi"] or 0)


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    num_partitions: int = 64,
    bounds: tuple[int, int] | None = None,
    fetch_size: int = 10000,
) -> DataFrame:
    """Read ``table`` split into ``num_partitions`` id ranges read in parallel."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    lo, hi = bounds if bounds is not None else id_bounds(spark, url, table, props)
    return spark.read.jdbc(
        url,
        table,
        column="id",
        lowerBound=lo,
        upperBound=max(hi, lo + 1),
        numPartitions=num_partitions,
        properties=props,
    )
