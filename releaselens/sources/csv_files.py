"""Typed reads of well-formed comma-separated release exports with Spark's CSV reader.

Use this for clean exports; `releaselens.sources.feed` parses dirty export lines
with exact rules.  The declared schema binds fields by position (header names
are ignored), unreadable numbers and dates become NULL, short rows are padded
and long rows cut, as Spark's permissive mode does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from releaselens.schema import RELEASE_SCHEMA


def read_release_csv(spark: SparkSession, path: str, keep_img: bool = False, **options) -> DataFrame:
    """Release rows from CSV files with a header line; extra reader options pass through."""
    reader = spark.read.schema(RELEASE_SCHEMA).option("header", True).option("enforceSchema", True)
    df = reader.options(**options).csv(path)
    return df if keep_img else df.drop("img")
