"""How reported weekly units go with release dates, whatever the spelling of titles and consoles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from releaselens.functions.columns import safe_pct
from releaselens.functions.titles import with_normal_form
from releaselens.streaming.reports import current_figures

LAUNCH_DAYS = 28


def normal_figures(reports: DataFrame) -> DataFrame:
    """Current figures of titles and consoles in normal form; the newest report counts over all spellings.

    Spellings are reduced to one figure a week each before they are normalised.
    """
    names = {"_title": "title", "_console": "console"}
    spelled = with_normal_form(current_figures(reports), names).drop("title", "console")
    return current_figures(spelled.withColumnsRenamed({new: old for new, old in names.items()}))


def first_releases(releases: DataFrame) -> DataFrame:
    """The earliest release date of each title and console in normal form."""
    dated = releases.select("title", "console", "release_date").dropna()
    first = dated.groupBy("title", "console").agg(F.min("release_date").alias("release_date"))
    normal = with_normal_form(first, {"_title": "title", "_console": "console"})
    return normal.groupBy(F.col("_title").alias("title"), F.col("_console").alias("console")).agg(
        F.min("release_date").alias("release_date")
    )


def launch_performance(reports: DataFrame, releases: DataFrame) -> DataFrame:
    """Units of each release's first four weeks against all its reported units.

    Only releases whose launch lies within the reported weeks are compared.  Both sides have one row per title
    and console, or per week of these, before they meet.
    """
    covered = reports.agg(
        F.date_sub(F.min("week_ending"), 6).alias("first"), F.date_sub(F.max("week_ending"), LAUNCH_DAYS - 1).alias("last")
    )
    launched = first_releases(releases).join(F.broadcast(covered), F.col("release_date").between(F.col("first"), F.col("last")))
    weekly = normal_figures(reports).groupBy("title", "console", "week_ending").agg(
        F.coalesce(F.sum("units"), F.lit(0)).alias("units")
    )
    at_launch = F.datediff("week_ending", "release_date").between(0, LAUNCH_DAYS - 1)
    found = weekly.join(launched.drop("first", "last"), ["title", "console"]).groupBy("title", "console", "release_date").agg(
        F.sum(F.when(at_launch, F.col("units")).otherwise(0)).cast("long").alias("launch_units"),
        F.sum("units").cast("long").alias("total_units"),
    )
    return found.withColumn("launch_pct", safe_pct("launch_units", "total_units"))
