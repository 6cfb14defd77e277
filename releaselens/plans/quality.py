"""Data-quality jobs on the release table: missing values, copies, stale rows,
totals that disagree with their regions and titles spelled several ways."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from releaselens.functions.columns import complete, present, safe_pct, usable
from releaselens.functions.titles import with_normal_form
from releaselens.schema import (
    DOUBLE_COLUMNS,
    EXPORT_COLUMNS,
    FORECAST_COLUMNS,
    LOADED_COLUMNS,
    MEASURES,
    REGIONS,
)


def release_null_profile(df: DataFrame, columns=None) -> DataFrame:
    """Per column: NULL, NaN and filled counts, from one aggregate over the table."""
    columns = list(columns or EXPORT_COLUMNS)
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for i, c in enumerate(columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"null_{i}"))
        if c in DOUBLE_COLUMNS:
            aggs.append(F.count_if(F.isnan(c)).alias(f"nan_{i}"))
    wide = df.agg(*aggs)
    entries = ", ".join(
        f"'{c}', null_{i}, {f'nan_{i}' if c in DOUBLE_COLUMNS else 'CAST(0 AS BIGINT)'}"
        for i, c in enumerate(columns)
    )
    long = wide.select("row_count", F.expr(f"stack({len(columns)}, {entries}) as (column_name, null_count, nan_count)"))
    return long.select(
        "column_name",
        "null_count",
        "nan_count",
        (F.col("row_count") - F.col("null_count") - F.col("nan_count")).alias("filled_count"),
        "row_count",
    )


def duplicate_release_rows(df: DataFrame) -> DataFrame:
    """Every set of identical rows occurring at least twice, with its number of copies.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN; the count is
    combined map-side, so a heavily repeated row costs one counter per task.
    """
    cols = list(df.columns)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def dedup_releases(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns, values unchanged."""
    return df.dropDuplicates()


def region_total_mismatch(df: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Rows whose stored total differs from the sum of its four regions by more than rounding."""
    rows = df.where(usable("total_sales") & usable("na_sales") & usable("jp_sales")
                    & usable("pal_sales") & usable("other_sales"))
    region_sum = F.round(F.col("na_sales") + F.col("jp_sales") + F.col("pal_sales") + F.col("other_sales"), 2)
    out = rows.select("title", "console", "release_date", "total_sales", region_sum.alias("region_sum"))
    out = out.withColumn("difference", F.round(F.col("total_sales") - F.col("region_sum"), 2))
    return out.where(F.abs("difference") > tolerance)


def title_case_variants(df: DataFrame) -> DataFrame:
    """Normal forms of titles that are spelled in at least two exact ways.

    Titles are first reduced to distinct raw titles with their row counts, so
    the Python normalisation runs once per distinct title, not once per row,
    and only for titles with characters outside ASCII.
    """
    raw = df.where(F.col("title").isNotNull()).groupBy("title").agg(F.count(F.lit(1)).alias("rows"))
    normed = with_normal_form(raw, {"norm_title": "title"})
    out = normed.groupBy("norm_title").agg(
        F.count(F.lit(1)).alias("variant_count"),
        F.sum("rows").alias("row_count"),
        F.sort_array(F.collect_list("title")).alias("variants"),
    )
    return out.where(F.col("variant_count") >= 2)


def stale_release_rows(df: DataFrame, max_age_days: int = 365) -> DataFrame:
    """Per console, rows whose last update is missing or older than the age limit.

    The age is measured from the newest update in the table, a scalar subquery.
    """
    newest = df.agg(F.max("last_update")).scalar()
    stale = F.col("last_update").isNull() | (F.datediff(newest, F.col("last_update")) > max_age_days) | newest.isNull()
    agg = df.groupBy("console").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(stale).alias("stale_rows"),
    )
    return agg.select("console", "rows", "stale_rows", safe_pct("stale_rows", "rows").alias("stale_pct"))


def complete_row_counts(df: DataFrame) -> DataFrame:
    """Per console, how many rows each null policy lets an analysis use."""
    return df.groupBy("console").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(present(REGIONS)).alias("regions_present"),
        F.count_if(complete(MEASURES, MEASURES)).alias("measures_complete"),
        F.count_if(complete(FORECAST_COLUMNS, MEASURES)).alias("complete_12"),
        F.count_if(complete(LOADED_COLUMNS, MEASURES)).alias("complete_13"),
    )


def sales_columns_by_suffix(df: DataFrame, suffix: str = "sales") -> DataFrame:
    """The title and the columns whose name ends in a suffix, in table order."""
    return df.select("title", df.colRegex(f"`^.*{suffix}$`"))

