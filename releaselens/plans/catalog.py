"""Catalogue views: console life cycles, release calendars, multi-platform titles,
publisher and developer mixes, year-by-year growth and running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from releaselens.functions.columns import (
    complete,
    epoch_seconds,
    like_text,
    next_release,
    release_year,
    round3,
    safe_pct,
    split_flag,
    usable,
)
from releaselens.operators.ranking import asc, share_within
from releaselens.schema import FORECAST_COLUMNS, MEASURES


def _dated(df: DataFrame) -> DataFrame:
    return df.where(F.col("release_date").isNotNull())


def console_lifecycle(df: DataFrame) -> DataFrame:
    """First and last release, size and sales of each console's catalogue."""
    agg = df.groupBy("console").agg(
        F.min("release_date").alias("first_release"),
        F.max("release_date").alias("last_release"),
        F.count(F.lit(1)).alias("release_rows"),
        F.count_distinct("title").alias("titles"),
        round3(F.sum("total_sales")).alias("total_sales"),
    )
    span = (F.year("last_release") - F.year("first_release") + 1).cast("int")
    return agg.withColumn("active_years", span)


def yearly_release_counts_by_console(df: DataFrame) -> DataFrame:
    """Releases, distinct titles and scored releases per console and year."""
    return _dated(df).groupBy("console", release_year().cast("long").alias("year")).agg(
        F.count(F.lit(1)).alias("releases"),
        F.count_distinct("title").alias("titles"),
        F.count_if(usable("critic_score")).alias("scored"),
    )


def release_month_seasonality(df: DataFrame) -> DataFrame:
    """Releases and sales by calendar month of release, over all years."""
    agg = _dated(df).groupBy(F.month("release_date").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("releases"),
        round3(F.sum("total_sales")).alias("total_sales"),
        F.count_if(usable("total_sales")).alias("sold_rows"),
    )
    out = agg.withColumn("avg_sales", F.try_divide(F.col("total_sales"), F.col("sold_rows")))
    out = share_within(out.withColumn("_r", F.col("releases").cast("double")), "_r", [])
    return out.select("month", "releases", "total_sales", "sold_rows", "avg_sales", "share_pct")


def publisher_genre_mix(df: DataFrame, min_rows: int = 20) -> DataFrame:
    """The share of each publisher's releases in each genre, for publishers with enough rows."""
    agg = df.groupBy("publisher", "genre").agg(F.count(F.lit(1)).alias("release_rows"))
    per_pub = Window.partitionBy("publisher")
    out = agg.withColumn("_pub_rows", F.sum("release_rows").over(per_pub))
    out = out.where(F.col("_pub_rows") >= min_rows)
    return out.select("publisher", "genre", "release_rows", safe_pct("release_rows", "_pub_rows").alias("share_pct"))


def publisher_console_share(df: DataFrame) -> DataFrame:
    """Each publisher's share of every console's sales, over rows with a total."""
    agg = df.where(usable("total_sales")).groupBy("console", "publisher").agg(round3(F.sum("total_sales")).alias("sales"))
    return share_within(agg, "sales", ["console"]).select("console", "publisher", "sales", "share_pct")


def multi_platform_titles(df: DataFrame, min_consoles: int = 3) -> DataFrame:
    """Titles on at least `min_consoles` consoles, with the consoles and combined sales."""
    rows = df.where(F.col("title").isNotNull() & F.col("console").isNotNull())
    agg = rows.groupBy("title").agg(
        F.count_distinct("console").alias("consoles"),
        F.sort_array(F.collect_set("console")).alias("console_list"),
        F.min("release_date").alias("first_release"),
        round3(F.sum("total_sales")).alias("total_sales"),
    )
    return agg.where(F.col("consoles") >= min_consoles)


def sales_rollup_console_genre(df: DataFrame) -> DataFrame:
    """Sales and releases per console and genre, per console, and overall (a rollup)."""
    agg = df.rollup("console", "genre").agg(
        round3(F.sum("total_sales")).alias("total_sales"),
        F.count(F.lit(1)).alias("release_rows"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("console_genre"))
        .when(F.col("_gid") == 1, F.lit("console"))
        .otherwise(F.lit("all"))
    )
    return agg.select(level.alias("level"), "console", "genre", "total_sales", "release_rows")


def genre_yearly_growth(df: DataFrame) -> DataFrame:
    """Each genre's sales per year beside the year before, with the change in percent.

    The window runs per genre over its yearly totals, a few rows per genre.
    """
    agg = _dated(df).groupBy("genre", release_year().cast("long").alias("year")).agg(
        F.coalesce(round3(F.sum("total_sales")), F.lit(0.0)).alias("sales"),
        F.count(F.lit(1)).alias("releases"),
    )
    w = Window.partitionBy("genre").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("sales").over(w))
    out = agg.withColumn("prev_sales", prev)
    growth = F.try_divide((F.col("sales") - F.col("prev_sales")) * F.lit(100.0), F.col("prev_sales"))
    return out.select("genre", "year", "sales", "releases", "prev_sales", growth.alias("growth_pct"))


def cumulative_sales_by_year(df: DataFrame) -> DataFrame:
    """Sales and releases per release year with running totals since the first year.

    The running window covers the yearly totals, one row per calendar year.
    """
    agg = _dated(df).groupBy(release_year().cast("long").alias("year")).agg(
        F.coalesce(round3(F.sum("total_sales")), F.lit(0.0)).alias("sales"),
        F.count(F.lit(1)).alias("releases"),
    )
    w = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return agg.select(
        "year",
        "sales",
        F.sum("sales").over(w).alias("cumulative_sales"),
        "releases",
        F.sum("releases").over(w).cast("long").alias("cumulative_releases"),
    )


def release_gaps_by_title(df: DataFrame) -> DataFrame:
    """The gap in days between consecutive releases of the same title.

    Equal rows are counted first, so that a title's window holds each of its
    consoles and dates once.  Every further copy follows its twin by 0 days.
    """
    rows = df.where(F.col("title").isNotNull() & F.col("release_date").isNotNull())
    counted = rows.groupBy("title", "console", "release_date").agg(F.count(F.lit(1)).alias("_n"))
    by_date = Window.partitionBy("title").orderBy("release_date", asc("console"))
    before = counted.withColumn("_before", F.lag("release_date").over(by_date))
    copies = before.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n"))))
    previous = F.when(F.col("_copy") == 1, F.col("_before")).otherwise(F.col("release_date"))
    return (
        copies.withColumn("prev_release_date", previous)
        .where(F.col("prev_release_date").isNotNull())
        .select(
            "title",
            "console",
            "release_date",
            "prev_release_date",
            F.datediff("release_date", "prev_release_date").cast("int").alias("gap_days"),
        )
    )


def developer_publisher_pairs(df: DataFrame) -> DataFrame:
    """Developer and publisher pairings, for developers that worked with several publishers."""
    rows = df.where(F.col("developer").isNotNull() & F.col("publisher").isNotNull())
    agg = rows.groupBy("developer", "publisher").agg(
        F.count(F.lit(1)).alias("release_rows"),
        F.count_distinct("title").alias("titles"),
        round3(F.sum("total_sales")).alias("total_sales"),
        F.year(F.min("release_date")).cast("int").alias("first_year"),
        F.year(F.max("release_date")).cast("int").alias("last_year"),
    )
    out = agg.withColumn("publisher_count", F.count(F.lit(1)).over(Window.partitionBy("developer")))
    return out.where(F.col("publisher_count") >= 2)


def series_summary_by_console(df: DataFrame, phrase: str) -> DataFrame:
    """A series' releases per console, with dates, sales, mean score and forecastable rows."""
    rows = df.where(like_text("title", phrase))
    return rows.groupBy("console").agg(
        F.count(F.lit(1)).alias("releases"),
        F.count_distinct("title").alias("titles"),
        F.min("release_date").alias("first_release"),
        F.max("release_date").alias("last_release"),
        round3(F.sum("total_sales")).alias("total_sales"),
        F.try_divide(round3(F.sum("critic_score")), F.count("critic_score")).alias("avg_score"),
        F.count_if(complete(FORECAST_COLUMNS, MEASURES)).alias("forecastable"),
    )


def release_time_features(df: DataFrame) -> DataFrame:
    """Calendar year, epoch seconds and the date 365 days later of every dated release."""
    return _dated(df).select(
        "title",
        "console",
        "release_date",
        release_year().cast("int").alias("release_year"),
        epoch_seconds("release_date").alias("epoch_seconds"),
        next_release("release_date").alias("next_release_date"),
    )


def train_test_split(df: DataFrame, seed: str = "-42") -> DataFrame:
    """A repeatable, partition-independent 80/20 split flag for every row."""
    return df.select("title", "console", "release_date", split_flag(seed).alias("is_train"))
