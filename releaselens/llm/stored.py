"""Intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from releaselens.sources.storage import run_dir

CLEANUP = "spark.sql.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written to a new folder and read from there, so that no executor's loss costs them.

    Spark drops the shuffle files behind them as soon as they are written, which keeps a job of many steps
    from filling the disks.
    """
    spark = rows.sparkSession
    folder, before = run_dir(spark, name), spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        rows.write.parquet(folder)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.parquet(folder)


def unused(rows: DataFrame, name: str) -> str:
    """The name, with as many underscores before it as it takes to be no column of the rows."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
