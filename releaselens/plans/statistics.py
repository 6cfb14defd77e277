"""The score-and-sales study: correlations, histogram, density and sales per score bin.

All of it runs over the rows whose six measures are filled and not NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from releaselens.functions.columns import complete, round3, usable
from releaselens.operators import stats
from releaselens.schema import MEASURES, SALES


def measured_rows(df: DataFrame) -> DataFrame:
    return df.where(complete(MEASURES, MEASURES))


def score_sales_correlations(df: DataFrame) -> DataFrame:
    """Pearson r of critic score with each sales column, with the rows used."""
    return stats.correlations_with(measured_rows(df), "critic_score", SALES).select("measure", "r", "n")


def score_sales_correlation_by_genre(df: DataFrame) -> DataFrame:
    """The same correlations for every genre in one grouped pass."""
    out = stats.correlations_with(measured_rows(df), "critic_score", SALES, by=["genre"])
    return out.select("genre", "measure", "r", "n")


def correlation_matrix(df: DataFrame) -> DataFrame:
    """The 6 x 6 Pearson matrix of the measures, in long form."""
    return stats.correlation_matrix(measured_rows(df), MEASURES)


def score_histogram(df: DataFrame, bins: int = stats.BINS) -> DataFrame:
    """Counts of critic scores in equal-width bins from the least to the greatest."""
    return stats.histogram(measured_rows(df).select("critic_score"), "critic_score", bins=bins)


def sales_by_score_bin(df: DataFrame, bins: int = stats.BINS) -> DataFrame:
    """Total sales per critic-score bin, beside the bin's row count."""
    rows = measured_rows(df).select("critic_score", "total_sales")
    out = stats.histogram(rows, "critic_score", sums=["total_sales"], bins=bins)
    return out.select("bin", "lo", "hi", "n", round3("total_sales").alias("total_sales"))


def score_density(df: DataFrame, points: int = stats.DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density of critic scores, also on the histogram's count scale."""
    return stats.gaussian_kde(measured_rows(df).select("critic_score"), "critic_score", points=points)


def approx_score_quantiles_by_genre(df: DataFrame, quantiles=(0.25, 0.5, 0.75),
                                    accuracy: int = 10000) -> DataFrame:
    """Approximate score quartiles per genre from a mergeable quantile sketch.

    The sketch has bounded size per group, so a genre holding a large share of
    the rows costs no more memory than a small one.  The rank error is at most
    n / accuracy.
    """
    qs = list(quantiles)
    agg = df.where(usable("critic_score")).groupBy("genre").agg(
        F.percentile_approx("critic_score", qs, accuracy).alias("scores"),
        F.count(F.lit(1)).alias("n"),
    )
    q_arr = F.array(*[F.lit(float(q)) for q in qs])
    zipped = F.arrays_zip(q_arr.alias("q"), F.col("scores").alias("score"))
    return agg.select("genre", F.inline(zipped), "n").select("genre", "q", "score", "n")


def approx_median_sales_by_console(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median total sales of a release per console, with the exact row count."""
    return df.where(usable("total_sales")).groupBy("console").agg(
        F.percentile_approx("total_sales", 0.5, accuracy).alias("median_total_sales"),
        F.count(F.lit(1)).alias("n"),
    )


def approx_distinct_titles_by_publisher(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct titles per publisher (HyperLogLog++), exact release rows."""
    return df.groupBy("publisher").agg(
        F.approx_count_distinct("title", rsd).alias("distinct_titles"),
        F.count(F.lit(1)).alias("release_rows"),
    )
