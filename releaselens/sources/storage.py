"""Where jobs keep their outputs and progress, and how tables are replaced.

Outputs and streaming checkpoints live in the shared folder the cluster names
in `spark.checkpoint.dir`.  A session without that setting gets a fresh local
folder only when it runs in local mode; on a cluster the setting is required,
because a machine-local folder would not survive the loss of an executor.

A stored table is a set of snapshots.  Each run writes a new snapshot folder,
and readers take the newest one that Spark marked complete (`_SUCCESS`).  So a
rerun replaces the table for every reader at once, a failed run never shows a
half-written table, and nothing is deleted.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"
SNAPSHOT = "snapshot="


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (a fresh local one in local mode)."""
    found = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir"
    )
    if found:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(found)
        return found.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="releaselens-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def run_id() -> str:
    """A name that sorts by creation time and is unique across runs."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/releaselens/{job}/{run_id()}"


def table_dir(spark: SparkSession, table: str) -> str:
    """The folder of a table that later runs replace, under the shared folder."""
    return f"{shared_dir(spark)}/releaselens/tables/{table}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of a folder, sorted; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of a path, as Spark reports file paths."""
    fs, p = _fs(spark, path)
    return str(fs.makeQualified(p).toUri().toString()).rstrip("/")


def write_snapshot(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Write a new complete snapshot of a table and return its folder.

    With partition columns, rows are first rebalanced on them: adaptive
    execution splits a partition value that holds too many rows and merges
    small ones, so a hot value does not end up in one task and a cold one does
    not scatter into many tiny files.
    """
    target = f"{table_dir.rstrip('/')}/{SNAPSHOT}{run_id()}"
    writer_df = df
    if partition_by:
        writer_df = df.hint("rebalance", *partition_by)
    writer = writer_df.write.format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    return target


def latest_snapshot(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the newest complete snapshot, or None."""
    root = table_dir.rstrip("/")
    for name in reversed(child_dirs(spark, root)):
        if name.startswith(SNAPSHOT) and exists(spark, f"{root}/{name}/{SUCCESS}"):
            return f"{root}/{name}"
    return None


def read_snapshot(spark: SparkSession, table_dir: str) -> DataFrame:
    path = latest_snapshot(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no complete snapshot under {table_dir}")
    return spark.read.parquet(path)
