"""Weekly units of selling titles, some weeks ahead, from how earlier sales faded.

A title's sales fade from week to week, fast after its launch and slowly later on.  How fast is learned from all
titles together: for each age and each number of weeks ahead, the rate is the units sold then by what was sold
before, weeks without sales included.  A title's forecast is its own recent level times the rate of its age.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from releaselens.sources.storage import checkpointed

WEEKS_AHEAD = 4
LEVEL_WEEKS = 4  # weeks whose mean is a title's recent level
AGE_BANDS = 7  # each twice as long as the one before: week 0, weeks 1-2, weeks 3-6, ...
PRIOR_EXAMPLES = 20  # weight of the rate over all ages, in weeks seen at an age


def weekly_units(figures: DataFrame) -> DataFrame:
    """Units of each title and console per week over all regions, from current figures that have units."""
    known = figures.where("units IS NOT NULL")
    return known.groupBy("title", "console", "week_ending").agg(F.sum("units").cast("long").alias("units"))


def _with_history(weekly: DataFrame) -> DataFrame:
    """Each week with its recent level, age band and what was sold in the weeks after it."""
    by_day = Window.partitionBy("title", "console").orderBy("day")
    recent = by_day.rangeBetween(-7 * (LEVEL_WEEKS - 1), 0)
    age = (F.col("day") - F.min("day").over(by_day.rangeBetween(Window.unboundedPreceding, 0))) / 7
    later = [F.sum("units").over(by_day.rangeBetween(7 * h, 7 * h)) for h in range(1, WEEKS_AHEAD + 1)]
    return weekly.withColumn("day", F.unix_date("week_ending")).withColumns(
        {
            "level": F.greatest(F.avg("units").over(recent), F.lit(0.0)),
            "band": F.least(F.floor(F.log2(age + 1)), F.lit(AGE_BANDS - 1)).cast("int"),
            "later": F.transform(F.array(*later), lambda units: F.coalesce(units, F.lit(0))),
        }
    )


def _fading_rates(history: DataFrame, origin: int) -> DataFrame:
    """The rate of each number of weeks ahead and age band, from weeks that are over by the origin."""
    ahead = history.where("level > 0").select(
        "day", "band", "level", F.posexplode("later").alias("place", "units")
    )
    seen = ahead.where(F.col("day") + 7 * (F.col("place") + 1) <= origin)
    sums = seen.groupBy("place", "band").agg(F.sum("units").alias("units"), F.sum("level").alias("level"), F.count("*").alias("n"))
    sums = sums.select("place", F.struct("band", "units", "level", "n").alias("s"))
    rates = sums.groupBy("place").agg(F.collect_list("s").alias("s"))  # a row for each age band

    def total(name: str) -> Column:
        return F.aggregate(F.col("s")[name], F.lit(0.0), lambda sum, value: sum + value)

    def mixed(s: Column) -> Column:
        own = s["n"] / (s["n"] + PRIOR_EXAMPLES)
        return F.struct(s["band"], own * s["units"] / s["level"] + (1 - own) * F.col("overall"))

    rates = rates.withColumn("overall", total("units") / total("level"))
    return rates.select("place", "overall", F.map_from_entries(F.transform("s", mixed)).alias("by_band"))


def _forecast_from(history: DataFrame, origin: int, role: str) -> DataFrame:
    selling = history.where(F.col("day") == origin).select("*", F.posexplode("later").alias("place", "sold"))
    rated = selling.join(F.broadcast(_fading_rates(history, origin)), "place", "left")  # WEEKS_AHEAD rows
    rate = F.coalesce(F.element_at("by_band", F.col("band")), "overall", F.lit(1.0))
    return rated.select(
        "title",
        "console",
        F.date_add("week_ending", 7 * (F.col("place") + 1)).alias("week_ending"),
        F.lit(role).alias("role"),
        (F.col("level") * rate).alias("units_forecast"),
        (F.col("sold") if role == "backtest" else F.lit(None)).cast("long").alias("actual"),
        F.col("units").alias("origin_units"),
    )


def weekly_units_forecast(figures: DataFrame) -> DataFrame:
    """Four weeks ahead for each pair of title and console that sells in the newest week, and a backtest.

    The backtest forecasts the last four weeks from those before them, and has what was sold in `actual`.
    `origin_units` is what the pair sold in the week that the forecast starts from.
    """
    weekly = checkpointed(weekly_units(figures))
    newest = weekly.agg(F.max(F.unix_date("week_ending"))).first()[0]
    if newest is None:
        newest = 0
    history = checkpointed(_with_history(weekly))
    tested = _forecast_from(history, newest - 7 * WEEKS_AHEAD, "backtest")
    return _forecast_from(history, newest, "forecast").unionByName(tested)


def backtest_error(forecast: DataFrame) -> DataFrame:
    """Mean absolute error of the backtest, beside that of repeating the last known week."""

    def error(guess: str) -> Column:
        return F.avg(F.abs(F.col(guess) - F.col("actual")))

    return forecast.where("role = 'backtest'").agg(
        F.count("*").alias("n"), error("units_forecast").alias("error"), error("origin_units").alias("error_of_repeating")
    )
