"""Column names, column groups and declared schemas of the three inputs.

The release table mirrors the 14-column export of a game catalogue: one row per
title on a console.  Sales are in millions of copies.  Every column may be NULL
and nothing is deduplicated, so every analysis states its own null policy with
the column groups below instead of dropping rows wholesale.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Columns of the export, in file order.  Fields bind by position, never by name.
EXPORT_COLUMNS = [
    "img",
    "title",
    "console",
    "genre",
    "publisher",
    "developer",
    "critic_score",
    "total_sales",
    "na_sales",
    "jp_sales",
    "pal_sales",
    "other_sales",
    "release_date",
    "last_update",
]

DATE_COLUMNS = ["release_date", "last_update"]

# The four regional sales columns.
REGIONS = ["na_sales", "jp_sales", "pal_sales", "other_sales"]
# The five sales columns, total first.
SALES = ["total_sales"] + REGIONS
# The six measures: the score and the five sales columns.
MEASURES = ["critic_score"] + SALES

# The loaded table: the export without the cover link.
LOADED_COLUMNS = [c for c in EXPORT_COLUMNS if c != "img"]
# Columns a forecast needs filled: all loaded columns but last_update.
FORECAST_COLUMNS = [c for c in LOADED_COLUMNS if c != "last_update"]

DOUBLE_COLUMNS = set(MEASURES)


def _field(name: str) -> StructField:
    if name in DOUBLE_COLUMNS:
        return StructField(name, DoubleType(), True)
    if name in DATE_COLUMNS:
        return StructField(name, DateType(), True)
    return StructField(name, StringType(), True)


RELEASE_SCHEMA = StructType([_field(c) for c in EXPORT_COLUMNS])

# Typed rows loaded from export files, keyed by file and line.
LOADED_FEED_SCHEMA = StructType(
    [StructField("source_file", StringType(), True), StructField("line_no", LongType(), True)]
    + [_field(c) for c in LOADED_COLUMNS]
)

FEED_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), True),
        StructField("line_no", LongType(), True),
        StructField("line", StringType(), True),
    ]
)

REPORT_SCHEMA = StructType(
    [
        StructField("report_id", LongType(), True),
        StructField("title", StringType(), True),
        StructField("console", StringType(), True),
        StructField("region", StringType(), True),
        StructField("week_ending", DateType(), True),
        StructField("units", LongType(), True),
        StructField("reported_at", TimestampType(), True),
    ]
)
