"""Readers for the stored tables, always with the declared schema.

Columns are selected by name and cast to the declared types, so a stored copy
with extra columns or wider types yields the same frame, and the projection
reaches the Parquet scan (only the columns an analysis uses are read).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from releaselens.schema import FEED_SCHEMA, RELEASE_SCHEMA, REPORT_SCHEMA

RELEASES = "game_releases"
FEED = "release_feed"
REPORTS = "sales_reports"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def typed(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType) -> DataFrame:
    return typed(spark.read.parquet(table_path(tables_dir, name)), schema)


def read_releases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The release table with all 14 export columns, cover link included."""
    return read_table(spark, tables_dir, RELEASES, RELEASE_SCHEMA)


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw export lines: file name, 1-based line number and text."""
    return read_table(spark, tables_dir, FEED, FEED_SCHEMA)


def read_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly per-region unit reports as stored (arrival order)."""
    return read_table(spark, tables_dir, REPORTS, REPORT_SCHEMA)
