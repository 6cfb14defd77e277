"""Tables that each batch of reports is merged into: regional totals, and weeks once they are final.

Both keep the current figures beside them.  A batch's reports are reduced to one figure per key and compared with
the stored figures of the same weeks.  Figures that are new or replace an older one are written together with the
units that they replace, and only what depends on them is worked out again.

Every step reads what earlier batches wrote and writes its own part once.  So a batch that is repeated after a
failure or restart finds the same state and changes nothing twice, and no state is held in memory.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from releaselens.streaming.reports import (
    FIGURE_KEY,
    FIGURE_SCHEMA,
    LATENESS_DAYS,
    SECONDS_PER_DAY,
    current_figures,
    on_time,
    report_stream,
    weekly_region_units,
)
from releaselens.streaming.sinks import BatchLog, newest_per_key, run_until_caught_up, start_batch_query

PAIR = ["title", "console"]
UNITS = {region: f"{region}_units" for region in ("na", "jp", "pal", "other")}
CHANGED_SCHEMA = StructType([*FIGURE_SCHEMA.fields, StructField("replaced_units", LongType())])
TOTALS_SCHEMA = StructType(
    [StructField(c, StringType()) for c in PAIR]
    + [StructField(c, LongType()) for c in UNITS.values()]
    + [StructField("last_week", DateType())]
)
WEEK_SCHEMA = StructType(
    [StructField("week_ending", DateType()), StructField("region", StringType())]
    + [StructField(c, LongType()) for c in ("units", "titles")]
)
PROGRESS_SCHEMA = StructType([StructField("seconds", LongType())])


def _joined(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join of `left` and `right`, as l and r, on keys that may be null."""
    left, right = left.alias("l"), right.alias("r")
    same = reduce(Column.__and__, (F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys))
    return left.join(right, same, "left")


class FigureTable:
    """Current figures under a folder."""

    def __init__(self, path: str):
        self.log = BatchLog(path)

    def read(self, spark: SparkSession, before: float = math.inf) -> DataFrame:
        log = self.log.read(spark, FIGURE_SCHEMA, before=before)
        return newest_per_key(log, FIGURE_KEY, order=["reported_at", "report_id"])

    def merge(self, reports: DataFrame, batch_id: int) -> DataFrame:
        """Store the figures that the reports change, and return them."""
        spark = reports.sparkSession
        new = current_figures(reports)
        weeks = [row[0] for row in reports.select("week_ending").distinct().collect()]  # one for each calendar week
        old = self.read(spark, batch_id).where(F.col("week_ending").isin(weeks) | F.isnull("week_ending"))
        order = ["reported_at", "report_id"]
        newer = F.struct(*(F.col(f"l.{c}") for c in order)) > F.struct(*(F.col(f"r.{c}") for c in order))
        known = old.withColumn("known", F.lit(True))
        changed = _joined(new, known, FIGURE_KEY).where(F.isnull("r.known") | newer)
        self.log.write(changed.select("l.*", F.col("r.units").alias("replaced_units")), batch_id)
        return self.log.read(spark, CHANGED_SCHEMA, first=batch_id, before=batch_id + 1)


# ------------------------------------------------------------------ totals


def _merge_totals(totals: BatchLog, changed: DataFrame, batch_id: int) -> None:
    """Write new totals of the titles and consoles that have a changed figure."""
    gained = F.coalesce("units", F.lit(0)) - F.coalesce("replaced_units", F.lit(0))
    sums = [F.sum(F.when(F.col("region") == r, gained).otherwise(0)).alias(c) for r, c in UNITS.items()]
    changes = changed.groupBy(*PAIR).agg(*sums, F.max("week_ending").alias("last_week"))
    old = newest_per_key(totals.read(changed.sparkSession, TOTALS_SCHEMA, before=batch_id), PAIR)
    added = [(F.col(f"l.{c}") + F.coalesce(f"r.{c}", F.lit(0))).alias(c) for c in UNITS.values()]
    last = F.greatest("l.last_week", "r.last_week").alias("last_week")
    totals.write(_joined(changes, old, PAIR).select("l.title", "l.console", *added, last), batch_id)


def upsert_report_totals(
    spark: SparkSession, source_dir: str, root: str, checkpoint: str, files_per_batch: int | None = None
) -> None:
    """Merge all reports that have arrived into the totals table under `root`.

    A corrected figure is taken back from its title's and console's totals before the new one is added.
    """
    figures, totals = FigureTable(f"{root}/figures"), BatchLog(f"{root}/totals")

    def merge(batch: DataFrame, batch_id: int) -> None:
        _merge_totals(totals, figures.merge(batch, batch_id), batch_id)

    run_until_caught_up(start_batch_query(report_stream(spark, source_dir, files_per_batch), merge, checkpoint))


def read_report_totals(spark: SparkSession, root: str) -> DataFrame:
    """One row per title and console: units per region and in all, and the newest reported week."""
    rows = newest_per_key(BatchLog(f"{root}/totals").read(spark, TOTALS_SCHEMA), PAIR)
    total = sum(F.col(c) for c in UNITS.values())
    return rows.select(*PAIR, *UNITS.values(), total.alias("total_units"), "last_week")


def with_release_match(totals: DataFrame, releases: DataFrame) -> DataFrame:
    """The totals with `matched`: whether a release row has exactly that title and console."""
    catalogue = releases.select(*PAIR).dropna().distinct().withColumn("matched", F.lit(True))
    return totals.join(catalogue, PAIR, "left").fillna({"matched": False})


# ------------------------------------------------------------------ final weeks


def _closing(week: str = "week_ending") -> Column:
    """The second from which reports on a week are late."""
    return (F.unix_date(week).cast("long") + LATENESS_DAYS + 1) * SECONDS_PER_DAY


def _seconds_reached(spark: SparkSession, progress: BatchLog, before: float = math.inf) -> int:
    reached = progress.read(spark, PROGRESS_SCHEMA, before=before).agg(F.max("seconds")).first()[0]
    return -(1 << 60) if reached is None else reached


def close_weeks(spark: SparkSession, source_dir: str, root: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Merge all reports that have arrived, and write each week's units per region once it is final.

    A week is final when a report made after its last on-time moment has arrived.  Should reports arrive so much out
    of order that a figure of a final week still changes, that week is written again and readers see the new rows.
    """
    figures, weeks, progress = FigureTable(f"{root}/figures"), BatchLog(f"{root}/weeks"), BatchLog(f"{root}/progress")

    def merge(batch: DataFrame, batch_id: int) -> None:
        before = _seconds_reached(spark, progress, batch_id)
        progress.write(batch.agg(F.max(F.unix_seconds("reported_at")).alias("seconds")), batch_id)
        reached = _seconds_reached(spark, progress, batch_id + 1)
        changed = figures.merge(batch.where(on_time()), batch_id).select("week_ending").distinct()
        again = [row[0] for row in changed.where(_closing() <= before).collect()]  # calendar weeks
        due = (_closing() <= reached) & ((_closing() > before) | F.col("week_ending").isin(again))
        weeks.write(weekly_region_units(figures.read(spark, batch_id + 1).where(due)), batch_id)

    run_until_caught_up(start_batch_query(report_stream(spark, source_dir, files_per_batch), merge, checkpoint))


def read_final_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Units and titles per week and region of all final weeks, as they were written."""
    return newest_per_key(BatchLog(f"{root}/weeks").read(spark, WEEK_SCHEMA), ["week_ending", "region"])


def read_weeks(spark: SparkSession, root: str) -> DataFrame:
    """The final weeks, and those still open as far as they have been reported."""
    reached = _seconds_reached(spark, BatchLog(f"{root}/progress"))
    still_open = FigureTable(f"{root}/figures").read(spark).where(F.isnull("week_ending") | (_closing() > reached))
    return read_final_weeks(spark, root).unionByName(weekly_region_units(still_open))
