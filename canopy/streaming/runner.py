"""Running a streaming aggregation to a versioned table.

Each micro-batch writes to ``<out>/epochs/epoch=<n>``: either its complete
result (small results such as per-farm totals; the current result is the
newest epoch) or, in update mode, only the keys it changed (the current
result is the newest row per key over all epochs).  A replayed epoch after a
failure finds its folder published and skips it, so output is written
exactly once per epoch.  Progress and aggregation state live in the checkpoint
folder, so a restarted query resumes where it stopped and a fresh checkpoint
starts a fresh count.
"""

from __future__ import annotations

import re
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.sources.schemas import SCHEMAS
from canopy.sources.storage import finished_dir, finished_parts, hadoop_path, write_once


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landing table read as a stream of its files, under the declared schema.

    ``<tables_dir>/<name>.parquet`` may be a folder that receives new files
    (each new file is new input) or a single file.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    fs, hpath = hadoop_path(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def epoch_path(out_dir: str, epoch: int) -> str:
    return f"{out_dir.rstrip('/')}/epochs/epoch={epoch:012d}"


def finished_epochs(spark: SparkSession, out_dir: str) -> dict[int, str]:
    """The folder of each finished epoch, by its number."""
    folders = finished_parts(spark, f"{out_dir.rstrip('/')}/epochs")
    return {int(re.search(r"epoch=(\d+)[^/]*$", folder)[1]): folder for folder in folders}


def read_current(spark: SparkSession, out_dir: str, schema: str | None = None) -> DataFrame:
    epochs = finished_epochs(spark, out_dir)
    if not epochs:
        if schema is None:
            raise RuntimeError(f"no committed result under {out_dir}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(epochs[max(epochs)])


def snapshot_writer(out_dir: str, finish: Callable[[DataFrame], DataFrame] | None = None, after=None):
    """foreachBatch function writing each epoch's complete result once."""

    def write(batch: DataFrame, epoch: int) -> None:
        path = epoch_path(out_dir, epoch)
        if finished_dir(batch.sparkSession, path):
            return
        df = finish(batch) if finish else batch
        write_once(df, path)
        if after is not None:
            after(batch.sparkSession, epoch)

    return write


def change_log_writer(out_dir: str, after=None):
    """foreachBatch function appending each epoch's changed rows, tagged with the epoch.

    Used with update output mode: an epoch writes only the keys it changed,
    so the cost of a micro-batch follows its input, not the size of the result.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        path = epoch_path(out_dir, epoch)
        write_once(batch, path)
        if after is not None:
            after(batch.sparkSession, epoch)

    return write


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """The newest logged row per key (highest epoch), as a distributed aggregate."""
    others = [c for c in log.columns if c not in keys and c != "epoch"]
    best = log.groupBy(*keys).agg(F.max(F.struct("epoch", *others)).alias("r"))
    return best.select(*keys, *[F.col(f"r.{c}").alias(c) for c in others])


def read_log(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """All logged rows with their epoch (from the epoch folder names)."""
    epochs = finished_epochs(spark, out_dir)
    if not epochs:
        return spark.createDataFrame([], schema + ", epoch bigint")
    log = spark.read.option("basePath", f"{out_dir.rstrip('/')}/epochs").parquet(*epochs.values())
    return log.withColumn("epoch", F.regexp_extract(F.col("epoch").cast("string"), r"^\d+", 0).cast("bigint"))


def run_available(query: DataFrame, checkpoint: str, batch_fn, output_mode: str = "complete", name: str | None = None) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    w = query.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    q = w.foreachBatch(batch_fn).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def run_append_to(query: DataFrame, checkpoint: str, path: str) -> None:
    """Append the stream's rows to a Parquet table (exactly once through the file sink log)."""
    q = (
        query.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", path)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
