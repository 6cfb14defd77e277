"""Jobs over the weekly sales-report stream.

Reports arrive as files of rows (report_id, title, console, region,
week_ending, units, reported_at).  A report may be delivered twice as an
identical row, corrected later under a new report_id, or arrive months late.

A *figure* is the current value of one key (title, console, lower-cased
region, week_ending): the report with the greatest reported_at, ties to the
greatest report_id.  Because that rule is a maximum, it does not depend on
arrival order, repeats or replays, so a stateful streaming aggregate keeps it
exactly, and restarts from the checkpoint cannot double count.

A report is on time when it arrives before 00:00 UTC of week_ending + 29
days.  All time arithmetic is on epoch seconds and day numbers, so the session
time zone never changes a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from releaselens.operators.ranking import asc, desc, top_per_group
from releaselens.schema import REPORT_SCHEMA
from releaselens.streaming.sinks import (
    BatchLog,
    newest_per_key,
    run_until_caught_up,
    start_append_query,
    start_update_query,
)

FIGURE_KEY = ["title", "console", "region", "week_ending"]
LATENESS_DAYS = 28
SECONDS_PER_DAY = 86400

FIGURE_SCHEMA = StructType(
    [
        StructField("title", StringType(), True),
        StructField("console", StringType(), True),
        StructField("region", StringType(), True),
        StructField("week_ending", DateType(), True),
        StructField("units", LongType(), True),
        StructField("report_id", LongType(), True),
        StructField("reported_at", TimestampType(), True),
    ]
)
WEEKLY_COUNT_SCHEMA = StructType(
    [
        StructField("week_ending", DateType(), True),
        StructField("approx_titles", LongType(), False),
        StructField("reports", LongType(), False),
    ]
)


def report_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The report files under a folder (any depth) as a stream, with the declared schema."""
    reader = spark.readStream.schema(REPORT_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def on_time(lateness_days: int = LATENESS_DAYS) -> Column:
    """reported_at before 00:00 UTC of week_ending + lateness_days + 1."""
    deadline = (F.unix_date("week_ending").cast("long") + lateness_days + 1) * SECONDS_PER_DAY
    return F.unix_seconds("reported_at") < deadline


def with_figure_key(reports: DataFrame) -> DataFrame:
    return reports.withColumn("region", F.lower("region"))


def current_figures(reports: DataFrame) -> DataFrame:
    """Each key's report with the greatest (reported_at, report_id).

    On a stream this is a stateful aggregate: the state holds one figure per
    key, and update mode emits only the keys a micro-batch changed.
    """
    best = F.max_by(F.struct("units", "report_id", "reported_at"), F.struct("reported_at", "report_id"))
    agg = with_figure_key(reports).groupBy(*FIGURE_KEY).agg(best.alias("f"))
    return agg.select(*FIGURE_KEY, "f.units", "f.report_id", "f.reported_at")


# ------------------------------------------------------------------ stream jobs


def dedup_reports(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """Append every report_id once to a table, however late a repeat arrives.

    The seen report_ids live in the query's state store, so a restart from the
    checkpoint neither drops nor repeats a report.
    """
    stream = report_stream(spark, source_dir, files_per_batch).dropDuplicates(["report_id"])
    run_until_caught_up(start_append_query(stream, out_dir, checkpoint))
    return spark.read.parquet(out_dir)


def quarantine_late_reports(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Append each late report once to a quarantine table, with how many days late it was."""
    stream = report_stream(spark, source_dir, files_per_batch).where(~on_time())
    stream = stream.dropDuplicates(["report_id"]).withColumn(
        "lateness_days", F.datediff(utc_day("reported_at"), F.col("week_ending")).cast("int")
    )
    run_until_caught_up(start_append_query(stream, out_dir, checkpoint))
    return spark.read.parquet(out_dir)


def upsert_figures(spark: SparkSession, source_dir: str, log_dir: str, checkpoint: str,
                   on_time_only: bool = False, files_per_batch: int | None = None) -> None:
    """Keep the current figure of every key in a table, upserted as reports arrive.

    An older report arriving after a newer one loses inside the aggregate and
    changes nothing; with `on_time_only`, late reports never enter.
    """
    stream = report_stream(spark, source_dir, files_per_batch)
    if on_time_only:
        stream = stream.where(on_time())
    run_until_caught_up(start_update_query(current_figures(stream), BatchLog(log_dir), checkpoint))


def read_figures(spark: SparkSession, log_dir: str) -> DataFrame:
    """The figure table: each key's newest value across all committed batches."""
    log = BatchLog(log_dir).read(spark, FIGURE_SCHEMA)
    return newest_per_key(log, FIGURE_KEY, order=["reported_at", "report_id"]).select(
        "title", "console", "region", "week_ending", "units", "report_id", "reported_at"
    )


def compact_figures(spark: SparkSession, log_dir: str) -> None:
    """Fold the figure table's batches into one snapshot of current figures."""
    BatchLog(log_dir).compact(spark, FIGURE_SCHEMA, FIGURE_KEY, order=["reported_at", "report_id"])


def count_weekly_titles(spark: SparkSession, source_dir: str, log_dir: str, checkpoint: str,
                        rsd: float = 0.01, files_per_batch: int | None = None) -> DataFrame:
    """Approximate distinct titles and exact distinct reports per week, as a stream.

    Repeated deliveries are dropped by report_id first (they repeat a title, so
    the title estimate is unchanged); each week keeps a HyperLogLog sketch in
    state.  The table holds each week's newest totals.
    """
    stream = report_stream(spark, source_dir, files_per_batch).dropDuplicates(["report_id"])
    weekly = stream.groupBy("week_ending").agg(
        F.approx_count_distinct("title", rsd).alias("approx_titles"),
        F.count(F.lit(1)).alias("reports"),
    )
    run_until_caught_up(start_update_query(weekly, BatchLog(log_dir), checkpoint))
    log = BatchLog(log_dir).read(spark, WEEKLY_COUNT_SCHEMA)
    return newest_per_key(log, ["week_ending"]).select("week_ending", "approx_titles", "reports")


# ------------------------------------------------------------ views of figures


def weekly_region_units(figures: DataFrame) -> DataFrame:
    """Units per week and region from current figures; titles with a figure that week."""
    return figures.groupBy("week_ending", "region").agg(
        F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
        F.count_distinct("title", "console").alias("titles"),
    )


def rolling_four_week_units(figures: DataFrame, weeks: int = 4) -> DataFrame:
    """Units per region over sliding windows of `weeks` weeks ending on each Saturday.

    Each figure is copied to the `weeks` windows that contain it, then summed
    per window: a fixed fan-out with no join and no sort.
    """
    kept = figures.where(F.col("units").isNotNull())
    offsets = F.explode(F.array(*[F.lit(7 * k) for k in range(weeks)]))
    spread = kept.select("region", "week_ending", "units", offsets.alias("_shift"))
    spread = spread.withColumn("window_end", F.date_add("week_ending", F.col("_shift")))
    return spread.groupBy("region", "window_end").agg(
        F.sum("units").cast("long").alias("units_4w"),
        F.count_distinct("week_ending").alias("weeks_with_data"),
    )


def weekly_top_titles(figures: DataFrame, top_n: int = 10) -> DataFrame:
    """The best-selling (title, console) pairs of each week over all regions."""
    pairs = (
        figures.where(F.col("units").isNotNull())
        .groupBy("week_ending", "title", "console")
        .agg(F.sum("units").cast("long").alias("units"))
    )
    top = top_per_group(pairs, ["week_ending"], [desc("units"), asc("title"), asc("console")], top_n)
    return top.select("week_ending", "rank", "title", "console", "units")


def chart_runs(figures: DataFrame, max_gap_days: int = 28) -> DataFrame:
    """Spells of reported weeks per (title, console), split by gaps over `max_gap_days`.

    The window runs per (title, console) over its distinct weeks, at most one
    row per calendar week, however many reports a pair has.
    """
    from pyspark.sql import Window

    weekly = (
        figures.where(F.col("units") > 0)
        .groupBy("title", "console", "week_ending")
        .agg(F.sum("units").cast("long").alias("units"))
    )
    w = Window.partitionBy("title", "console").orderBy("week_ending")
    gap = F.datediff("week_ending", F.lag("week_ending").over(w))
    starts = weekly.withColumn("_new", F.when(gap.isNull() | (gap > max_gap_days), 1).otherwise(0))
    runs = starts.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("title", "console", "_run").agg(
        F.min("week_ending").alias("run_start"),
        F.max("week_ending").alias("run_end"),
        F.count(F.lit(1)).alias("weeks"),
        F.sum("units").cast("long").alias("units"),
    ).drop("_run")


def unmatched_report_titles(reports: DataFrame, releases: DataFrame) -> DataFrame:
    """Reported (title, console) pairs with no release row, compared exactly.

    Reports are summed before the join, so a pair with many reports costs it one row.
    """
    reported = reports.dropDuplicates(["report_id"]).groupBy("title", "console").agg(
        F.count(F.lit(1)).alias("reports"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
        F.min("week_ending").alias("first_week"),
        F.max("week_ending").alias("last_week"),
    )
    catalogue = releases.select("title", "console").where(
        F.col("title").isNotNull() & F.col("console").isNotNull()
    ).distinct()
    return reported.join(catalogue, ["title", "console"], "left_anti")


def units_vs_release_sales(figures: DataFrame, releases: DataFrame) -> DataFrame:
    """Reported units per (title, console, region) beside the release table's regional sales.

    Both sides are aggregated to one row per key before the join, so a title
    with many rows or reports costs one row on each side.  Units become
    millions to compare with the release table; `gap` is release sales minus
    reported millions.  Only pairs present in both tables appear.
    """
    reported = (
        figures.where(F.col("units").isNotNull())
        .groupBy("title", "console", "region")
        .agg(F.sum("units").alias("_units"))
    )
    regions = {"na": "na_sales", "jp": "jp_sales", "pal": "pal_sales", "other": "other_sales"}
    per_pair = releases.where(F.col("title").isNotNull() & F.col("console").isNotNull()).groupBy(
        "title", "console"
    ).agg(*[F.round(F.sum(c), 3).alias(r) for r, c in regions.items()])
    pairs = ", ".join(f"'{r}', {r}" for r in regions)
    long = per_pair.select("title", "console", F.expr(f"stack({len(regions)}, {pairs}) as (region, release_sales)"))
    joined = long.join(reported, ["title", "console", "region"])
    millions = F.round(F.col("_units") / F.lit(1e6), 3)
    return joined.select(
        "title",
        "console",
        "region",
        "release_sales",
        millions.alias("reported_millions"),
        F.round(F.col("release_sales") - millions, 3).alias("gap"),
    )
