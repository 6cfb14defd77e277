"""Series forecasts: ridge trends over release time, forests and a least-squares
model of total sales.

A series is the set of rows whose lower-cased title is LIKE '%phrase%', so %
and _ in the phrase are wildcards; a platform pattern must match the whole
lower-cased console.  Rows are split into training and holdout by an md5 of
their values, which does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from releaselens.functions.columns import (
    HORIZON_DAYS,
    complete,
    epoch_seconds,
    like_text,
    like_whole,
    split_flag,
)
from releaselens.functions.titles import title_family, with_normal_form
from releaselens.operators.models import (
    fill_unusable,
    forest_estimates,
    gram_sums,
    line_at,
    ridge_lines,
    solve_min_norm,
    stack_targets,
)
from releaselens.operators.ranking import asc
from releaselens.schema import FORECAST_COLUMNS, LOADED_COLUMNS, MEASURES, REGIONS, SALES

LINEAR_SEED = "-42"
FOREST_SEED = "42"
SECONDS_PER_DAY = 86400


def series_rows(df: DataFrame, phrase: str, platform: str | None = None,
                required: Sequence[str] = FORECAST_COLUMNS) -> DataFrame:
    """Rows of a series, filled and not NaN on the required columns."""
    rows = df.where(complete(required, MEASURES) & like_text("title", phrase))
    if platform is not None:
        rows = rows.where(like_whole("console", platform))
    return rows


def ridge_forecast(rows: DataFrame, by: Sequence[str] = (), seed: str = LINEAR_SEED,
                   horizon_days: int = HORIZON_DAYS, targets: Sequence[str] = MEASURES) -> DataFrame:
    """Ridge line of every measure against release time, per group, in one pass.

    Per group: the line fitted on training rows, its value `horizon_days`
    after the group's latest release, and the holdout RMSE (NULL without
    holdout).  Groups with fewer than two rows or no training row are absent.

    Everything comes from one grouped aggregate.  The mean squared error of a
    line over the holdout follows from the holdout's means and variances.
    """
    rows = rows.withColumns({"x": epoch_seconds("release_date"), "is_train": split_flag(seed)})
    held = {c: F.when(~F.col("is_train"), F.col(c)) for c in ["x", *targets]}
    also = [
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("is_train").alias("n_train"),
        F.count_if(~F.col("is_train")).alias("n_test"),
        F.max("release_date").alias("last_release"),
        F.avg(held["x"]).alias("held_x"),
        F.var_pop(held["x"]).alias("held_var_x"),
    ]
    for i, t in enumerate(targets):
        also += [
            F.avg(held[t]).alias(f"held_y_{i}"),
            F.var_pop(held[t]).alias(f"held_var_y_{i}"),
            F.covar_pop(held["x"], held[t]).alias(f"held_cov_{i}"),
        ]
    lines = ridge_lines(rows, "x", targets, by, train="is_train", also=also)
    merged = lines.where((F.col("n_rows") >= 2) & (F.col("n_train") >= 1))

    def rmse(i: int) -> Column:
        slope = F.col(f"slope_{i}")
        spread = F.col(f"held_var_y_{i}") + slope * slope * F.col("held_var_x") - 2 * slope * F.col(f"held_cov_{i}")
        off = F.col(f"held_y_{i}") - line_at(i, F.col("held_x"))
        return F.when(F.col("n_test") > 0, F.sqrt(F.greatest(spread, F.lit(0.0)) + off * off))

    merged = merged.withColumns({f"rmse_{i}": rmse(i) for i in range(len(targets))})
    merged = merged.withColumn("next_release_date", F.date_add("last_release", horizon_days))
    x_next = epoch_seconds("next_release_date").cast("double")
    merged = merged.withColumns({f"prediction_{i}": line_at(i, x_next) for i in range(len(targets))})
    out = stack_targets(
        merged, targets, keep=[*by, "next_release_date", "n_train", "n_test"],
        per_target={"prediction": "prediction", "rmse": "rmse"},
    )
    cols = [*by, "target", "next_release_date", "prediction", "rmse", "n_train", "n_test"]
    return out.select(*cols)


def forecast_next_release(df: DataFrame, phrase: str, platform: str | None = None) -> DataFrame:
    """Ridge trend of each measure of a series, its holdout RMSE and its value a year on."""
    return ridge_forecast(series_rows(df, phrase, platform))


def series_forecast_by_console(df: DataFrame, phrase: str) -> DataFrame:
    """The series forecast for every console at once, grouped instead of one call per console."""
    return ridge_forecast(series_rows(df, phrase), by=["console"])


def series_forecast_by_title_family(df: DataFrame) -> DataFrame:
    """The series forecast for every family of titles at once, whatever their spelling, number or subtitle."""
    rows = with_normal_form(df.where(complete(FORECAST_COLUMNS, MEASURES)), {"family": "title"})
    return ridge_forecast(rows.withColumn("family", title_family("family")), by=["family"])


def ridge_trend_by_console(df: DataFrame, targets: Sequence[str] = MEASURES) -> DataFrame:
    """Ridge trend of every measure over release time per console, fitted on all rows."""
    rows = df.where(complete(FORECAST_COLUMNS, MEASURES)).withColumn("x", epoch_seconds("release_date"))
    lines = ridge_lines(rows, "x", targets, ["console"]).where(F.col("n") >= 2)
    lines = lines.withColumns(
        {f"per_year_{i}": F.col(f"slope_{i}") * F.lit(365 * SECONDS_PER_DAY) for i in range(len(targets))}
    )
    out = stack_targets(
        lines, targets, keep=["console", "n"],
        per_target={"slope": "slope", "slope_per_year": "per_year", "intercept": "intercept"},
    )
    return out.select("console", "target", "slope", "slope_per_year", "intercept", "n")


def _forest(df: DataFrame, phrase: str, platform: str | None, exclude_target: bool) -> DataFrame:
    rows = series_rows(df, phrase, platform, required=LOADED_COLUMNS)
    rows = rows.withColumn("is_train", split_flag(FOREST_SEED))

    def features_for(target: str) -> list[str]:
        return [c for c in SALES if not (exclude_target and c == target)]

    newest = [F.col("release_date").desc_nulls_last(), asc("title"), asc("console")] + [asc(c) for c in SALES]
    return forest_estimates(rows, MEASURES, features_for, newest)


def forest_release_estimate(df: DataFrame, phrase: str, platform: str | None = None) -> DataFrame:
    """A random forest per measure on the five sales columns, scored on the holdout.

    Five of the six targets are among their own features, so this model
    mostly copies the target; `forest_estimate_excluding_target` predicts.
    """
    return _forest(df, phrase, platform, exclude_target=False)


def forest_estimate_excluding_target(df: DataFrame, phrase: str, platform: str | None = None) -> DataFrame:
    """The forest estimate with each target left out of its own features."""
    return _forest(df, phrase, platform, exclude_target=True)


FEATURES = REGIONS + ["critic_score"]
FEATURE_OUTPUT = StructType(
    [StructField(n, DoubleType(), True) for n in
     ["intercept", "b_na", "b_jp", "b_pal", "b_other", "b_score", "prediction", "rmse"]]
    + [StructField("n_train", LongType(), True), StructField("n_test", LongType(), True)]
)


def sales_from_features(df: DataFrame, phrase: str, new_game: dict[str, float]) -> DataFrame:
    """Least-squares model of total sales on the four regions and the score, for a series.

    NULL or NaN inputs count as 0.  The Gram matrix is one aggregate over the
    training rows; the 6 x 6 system is solved on the driver (minimum-norm when
    the fit is not unique) and the holdout RMSE is a second aggregate.
    """
    spark = df.sparkSession
    rows = df.where(like_text("title", phrase)).select(
        "title", "console", "release_date", *[fill_unusable(c) for c in ["total_sales", *FEATURES]]
    ).withColumn("is_train", split_flag(LINEAR_SEED))
    sums = rows.agg(
        F.count_if("is_train").alias("n_train"),
        F.count_if(~F.col("is_train")).alias("n_test"),
        *gram_sums("total_sales", FEATURES, mask=F.col("is_train")),
    ).first()
    n_train, n_test = int(sums["n_train"]), int(sums["n_test"])
    if n_train + n_test < 2 or n_train == 0:
        return spark.createDataFrame([], FEATURE_OUTPUT)
    coef = [float(v) for v in solve_min_norm(sums, len(FEATURES) + 1)]
    fitted = F.lit(coef[0])
    for b, f in zip(coef[1:], FEATURES):
        fitted = fitted + F.lit(b) * F.col(f)
    new_value = coef[0] + sum(b * float(new_game[f]) for b, f in zip(coef[1:], FEATURES))
    rmse = rows.where(~F.col("is_train")).agg(F.sqrt(F.avg(F.pow(F.col("total_sales") - fitted, 2))).alias("rmse"))
    names = ["intercept", "b_na", "b_jp", "b_pal", "b_other", "b_score"]
    return rmse.select(
        *[F.lit(v).cast("double").alias(n) for v, n in zip(coef, names)],
        F.lit(new_value).cast("double").alias("prediction"),
        "rmse",
        F.lit(n_train).cast("long").alias("n_train"),
        F.lit(n_test).cast("long").alias("n_test"),
    )
