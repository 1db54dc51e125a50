"""Session settings the jobs are tuned for.

Jobs run in whatever session they are given; :func:`configure` only fills in
settings that are not already set, so a cluster's own choices win.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    # Re-plan joins and partition counts at run time from real sizes: small
    # join sides are broadcast only after their size is measured, and skewed
    # join partitions are split.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Post-shuffle partitions are coalesced towards this size, and scans split
    # Parquet files at it: large enough for few tasks, small enough to fit a core's memory.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256MB",
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (de-duplication by id grows with the ids) in RocksDB on
    # local disk rather than in executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def configure(spark: SparkSession, overrides: dict | None = None) -> SparkSession:
    """Apply the recommended settings the cluster did not set, then ``overrides``."""
    explicit = {k for k, _ in spark.sparkContext.getConf().getAll()}
    for k, v in RECOMMENDED.items():
        if k not in explicit and spark.conf.isModifiable(k):
            spark.conf.set(k, v)
    for k, v in (overrides or {}).items():
        spark.conf.set(k, v)
    return spark
