"""Typed scans of the landing tables.

Every table is one Parquet dataset ``<tables_dir>/<name>.parquet``.  Reads use
the declared schema, so column pruning and filters reach the Parquet scan.
Export batches are sometimes re-sent, so rows sharing an identity column are
exact copies; :func:`distinct_rows` keeps one of each.  Tables written by the
validated load carry a marker saying their keys are unique, and reads of them
skip that shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from canopy.sources.schemas import KEYS, SCHEMAS
from canopy.sources.storage import finished_dir, hadoop_path, path_exists


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """All raw rows of a landing table, repeated rows included."""
    path = table_path(tables_dir, name)
    # A landing table may come without the marker of a finished one.
    return spark.read.schema(SCHEMAS[name]).parquet(finished_dir(spark, path) or path)


def distinct_rows(df: DataFrame, key: str) -> DataFrame:
    """One row per identity value.

    Copies share every column, so removing exact duplicates keeps one row per
    key.  Rows are hash-partitioned on the key (copies of a key are a handful
    of rows, never a hot group) and de-duplicated with a hash aggregate in
    the same stage; the result stays partitioned by the key, so a later join
    or grouping on it needs no second shuffle.
    """
    return df.repartition(key).distinct()


def read_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    columns: list[str] | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Distinct rows of a landing table, optionally filtered and only some columns.

    Copies are identical, so a row filter gives the same result before or
    after de-duplication; applying it first (and projecting first) keeps the
    de-duplication shuffle as small as the query, and lets the filter reach
    the Parquet scan.
    """
    df = read_raw(spark, tables_dir, name)
    if where is not None:
        df = df.where(where)
    key = KEYS[name]
    if columns is not None:
        cols = list(dict.fromkeys([key, *columns]))
        df = df.select(*cols)
    if keys_are_unique(spark, table_path(tables_dir, name)):
        return df
    return distinct_rows(df, key)


UNIQUE_KEYS_MARKER = "_keys_unique"


def keys_are_unique(spark: SparkSession, path: str) -> bool:
    """True for a table folder whose writer guaranteed one row per key (a loaded, clean table)."""
    return path_exists(spark, f"{finished_dir(spark, path) or path.rstrip('/')}/{UNIQUE_KEYS_MARKER}")


def mark_keys_unique(spark: SparkSession, path: str) -> None:
    """Record in a table folder that its rows are unique by key, so readers skip de-duplication."""
    fs, marker = hadoop_path(spark, f"{finished_dir(spark, path)}/{UNIQUE_KEYS_MARKER}")
    fs.create(marker, False).close()


class Tables:
    """Lazy access to the distinct rows of every landing table in one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.tables_dir, name)

    def get(self, name: str, columns: list[str] | None = None, where: Column | None = None) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name, columns, where)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.get(name)
        raise AttributeError(name)
