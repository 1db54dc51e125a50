"""Where jobs write, and how they write so that a rerun is safe.

Outputs live under the shared folder that the cluster names in
``spark.checkpoint.dir``; every run takes a fresh sub-folder, so nothing that
an earlier run wrote is ever removed or overwritten.  A table counts once its
success marker is there, which Spark writes after all data files, so a reader
sees a whole table or none, on object stores as well.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUCCESS_MARKER = "_SUCCESS"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    A local-mode session without one (a laptop or a test) gets a fresh
    temporary folder, set as its checkpoint folder; on a cluster the setting
    is required, since a machine-local folder is not shared by executors.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir
    sc = spark.sparkContext
    ctx_dir = sc.getCheckpointDir()
    if ctx_dir:
        return ctx_dir
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="canopy-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; name a folder that every executor can reach"
    )


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark).rstrip('/')}/canopy/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    This cuts the plan's lineage: a lost executor costs the running tasks and not the work before,
    and Spark knows the size of what it reads, so it broadcasts only what is small.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def input_version(spark: SparkSession, path: str) -> str:
    """Identifies what a folder of tables (or one table) holds now by its files' names, sizes and times of change.

    Spark lists the files, in parallel where they are many, and reads none of them.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    known = F.xxhash64("path", "modificationTime", "length")
    return _fingerprint(files.agg(F.count("*"), F.bit_xor(known), F.sum(known.cast("decimal(38,0)"))))


def rows_version(df: DataFrame) -> str:
    """Identifies the rows of ``df``, whatever their order and wherever they come from."""
    # As text, columns of any type can be hashed.
    known = F.xxhash64(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), {"ignoreNullFields": "false"}))
    return _fingerprint(df.agg(F.count("*"), F.bit_xor(known), F.sum(known.cast("decimal(38,0)"))))


def _fingerprint(sums: DataFrame) -> str:
    return hashlib.sha256(repr(tuple(sums.first())).encode()).hexdigest()[:16]


def output_dir(spark: SparkSession, job: str, out_dir: str | None, tables_dir: str, *parameters) -> str:
    """The folder for one run's results: a fresh one, or one in ``out_dir`` that belongs to this input and these parameters.

    The first run writes to ``out_dir`` itself and leaves its version there. A rerun with the same input and
    parameters gets the same folder and keeps what is finished; any other run gets the sub-folder
    ``version-<its version>``, so that it never returns an earlier run's results.
    """
    if out_dir is None:
        return new_run_dir(spark, job)
    version = hashlib.sha256(repr((job, input_version(spark, tables_dir), parameters)).encode()).hexdigest()[:16]
    base = out_dir.rstrip("/")
    for folder in (base, f"{base}/version-{version}"):
        fs, marker = hadoop_path(spark, f"{folder}/_versions")
        if not fs.exists(marker):
            _, own = hadoop_path(spark, f"{folder}/_versions/{version}")
            fs.mkdirs(own)
            return folder
        if path_exists(spark, f"{folder}/_versions/{version}"):
            return folder
    raise RuntimeError(f"{out_dir} holds a damaged version folder")


def hadoop_path(spark: SparkSession, path: str):
    """(FileSystem, Path) for ``path`` through Spark's Hadoop configuration."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a finished table exists at ``path`` (its success marker is there)."""
    return path_exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def _attempts(path: str) -> Iterator[str]:
    """Where a table of ``path`` may lie: there, or beside it if runs before were stopped while they wrote."""
    yield path.rstrip("/")
    for n in count(1):
        yield f"{path.rstrip('/')}-again-{n}"


def finished_dir(spark: SparkSession, path: str) -> str | None:
    """The folder of the finished table of ``path``; None if there is none."""
    for folder in _attempts(path):
        if is_committed(spark, folder):
            return folder
        if not path_exists(spark, folder):
            return None


def finished_parts(spark: SparkSession, path: str) -> list[str]:
    """The folders of all finished tables that lie in ``path``, found in one listing."""
    fs, pattern = hadoop_path(spark, f"{path.rstrip('/')}/*/{SUCCESS_MARKER}")
    return sorted(str(status.getPath().getParent()) for status in fs.globStatus(pattern) or ())


def write_once(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    sort_within: list | None = None,
    options: dict | None = None,
) -> bool:
    """Write ``df`` as the table of ``path`` unless a finished one is already there.

    What a stopped run left at ``path`` is neither read nor removed: the table is
    then written beside it, where :func:`read_back` finds it.  Returns True when
    this call wrote the table.
    """
    spark = df.sparkSession
    for folder in _attempts(path):
        if is_committed(spark, folder):
            return False
        if not path_exists(spark, folder):
            break
    writer_df = df.sortWithinPartitions(*sort_within) if sort_within else df
    writer = writer_df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(folder)
    return True


def read_back(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The finished table of ``path``."""
    return spark.read.format(fmt).load(finished_dir(spark, path) or path)


def current_version(spark: SparkSession, base: str) -> str | None:
    """The folder that was last published under ``base``; None before the first."""
    fs, markers = hadoop_path(spark, f"{base.rstrip('/')}/_published")
    if not fs.exists(markers):
        return None
    return f"{base.rstrip('/')}/{max(status.getPath().getName() for status in fs.listStatus(markers))}"


def next_version(spark: SparkSession, base: str) -> str:
    """A fresh folder for the version after the published one; readers ignore it until :func:`publish_version`."""
    current = current_version(spark, base)
    number = int(current.rpartition("/")[2].partition("-")[0]) + 1 if current else 1
    return f"{base.rstrip('/')}/{number:09d}-{uuid.uuid4().hex[:12]}"


def publish_version(spark: SparkSession, version: str) -> None:
    """Make a finished folder of :func:`next_version` the current one.

    This creates one empty file and renames nothing, so it is a single step on object stores too.
    """
    base, _, name = version.rpartition("/")
    fs, marker = hadoop_path(spark, f"{base}/_published/{name}")
    fs.create(marker, False).close()
