"""How much of the differences in scores and sales goes with one factor of a release."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from releaselens.functions.columns import period, release_year, usable
from releaselens.schema import MEASURES

FACTORS = ["console", "genre", "publisher", "developer", "release_year"]


def _group_moments(rows: DataFrame) -> DataFrame:
    """Per factor, value and measure: count, mean, variance and range, from one scan with a grouping set a factor."""
    aggregates = []
    for measure in MEASURES:
        value = F.when(usable(measure), F.col(measure))
        parts = {"n": F.count, "mean": F.avg, "variance": F.var_pop, "least": F.min, "most": F.max}
        aggregates.append(F.struct(F.lit(measure).alias("measure"), *(f(value).alias(name) for name, f in parts.items())))
    grouped = rows.groupingSets([[F.col(f)] for f in FACTORS], *map(F.col, FACTORS)).agg(
        F.grouping_id().alias("set"), F.array(*aggregates).alias("measures")
    )
    # The set's number has a bit for each factor that isn't in it, the first factor's being the highest.
    every = (1 << len(FACTORS)) - 1
    factor, filled = F.lit(None), F.lit(None)
    for place, name in enumerate(reversed(FACTORS)):
        here = F.col("set") == every - (1 << place)
        factor, filled = F.when(here, name).otherwise(factor), F.when(here, F.isnotnull(name)).otherwise(filled)
    return grouped.where(filled).select(factor.alias("factor"), F.inline("measures")).where("n > 0")


def success_factors(df: DataFrame, start=None, end=None) -> DataFrame:
    """For each factor and measure, the share of the measure's variance between the factor's values.

    `adjusted` allows for factors with many values, which explain something by chance.  A period needs both
    dates.
    """
    within = period("release_date", start, end)
    rows = df if within is None else df.where(within)
    groups = _group_moments(rows.withColumn("release_year", release_year()))
    key = ["factor", "measure"]
    overall = groups.groupBy(*key).agg((F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("overall"))
    apart = F.col("n") * F.pow(F.col("mean") - F.col("overall"), 2)
    sums = groups.join(F.broadcast(overall), key).groupBy(*key).agg(  # a row for each factor and measure
        F.count("*").alias("groups"),
        F.sum("n").alias("n"),
        F.sum(apart).alias("between"),
        F.sum(F.col("n") * F.col("variance")).alias("inside"),
        (F.min("least") < F.max("most")).alias("varies"),
    )
    explained = F.when(F.col("varies"), F.col("between") / (F.col("between") + F.col("inside")))
    left = F.try_divide((1 - F.col("explained")) * (F.col("n") - 1), F.col("n") - F.col("groups"))
    every = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, FACTORS))).alias("factor"), F.lit(MEASURES).alias("m"))
    return (
        every.select("factor", F.explode("m").alias("measure"))
        .join(sums.withColumn("explained", explained), key, "left")
        .select(*key, *(F.coalesce(c, F.lit(0)).alias(c) for c in ("groups", "n")), "explained", F.least(1 - left, "explained").alias("adjusted"))
        .withColumn("adjusted", F.when(F.col("n") > F.col("groups"), F.col("adjusted")))
    )
