"""Runnable jobs: each takes a session and the folder holding the stored tables.

These fix the parameters of the standard report (the series, platform and
periods below) and read the tables they need, so every job's work grows with
the tables.  The analyses themselves live in the sibling modules and take
DataFrames, for callers with other inputs or parameters.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from releaselens.plans import catalog, factors, forecasts, launches, missing_sales, quality, rankings, statistics, weekly_forecast
from releaselens.sources import feed, store
from releaselens.sources.storage import read_snapshot, run_dir, table_dir, write_snapshot
from releaselens.sources.tables import read_feed, read_releases, read_reports
from releaselens.streaming import reports as report_jobs

log = logging.getLogger(__name__)

# Parameters of the standard report.
SERIES = "iron comet"
PLATFORM = "PC"
PLATFORM_PERIOD = ("2015-01-01", "2024-01-01")
PUBLISHER_YEARS = (2015, 2020)
NEW_GAME = {"na_sales": 1.0, "jp_sales": 0.5, "pal_sales": 0.8, "other_sales": 0.2, "critic_score": 8.0}


def _releases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_releases(spark, tables_dir)


def top_titles(spark, tables_dir):
    return rankings.top_titles(_releases(spark, tables_dir), "na_sales", 10)


def labelled_top_titles(spark, tables_dir):
    return rankings.labelled_top_titles(_releases(spark, tables_dir), "na_sales", 10)


def top_titles_per_region(spark, tables_dir):
    return rankings.top_titles_per_region(_releases(spark, tables_dir))


def genre_sales(spark, tables_dir):
    return rankings.genre_sales(_releases(spark, tables_dir), "other_sales")


def platform_sales(spark, tables_dir):
    return rankings.platform_sales(_releases(spark, tables_dir), "jp_sales")


def series_regional_sales(spark, tables_dir):
    return rankings.series_regional_sales(_releases(spark, tables_dir), SERIES)


def series_regions_long(spark, tables_dir):
    return rankings.series_regions_long(_releases(spark, tables_dir), SERIES)


def genre_scorecard(spark, tables_dir):
    return rankings.genre_scorecard(_releases(spark, tables_dir))


def developer_scorecard(spark, tables_dir):
    return rankings.developer_scorecard(_releases(spark, tables_dir))


def acclaimed_developers(spark, tables_dir):
    return rankings.acclaimed_developers(_releases(spark, tables_dir))


def publisher_scorecard(spark, tables_dir):
    return rankings.publisher_scorecard(_releases(spark, tables_dir))


def publisher_dual_leaderboard(spark, tables_dir):
    return rankings.publisher_dual_leaderboard(_releases(spark, tables_dir))


def publisher_releases_by_year(spark, tables_dir):
    return rankings.publisher_releases_by_year(_releases(spark, tables_dir))


def publisher_year_matrix(spark, tables_dir):
    return rankings.publisher_year_matrix(_releases(spark, tables_dir), top_n=10)


def publisher_top_titles(spark, tables_dir):
    return rankings.publisher_top_titles(_releases(spark, tables_dir))


def top_titles_per_year(spark, tables_dir):
    return rankings.top_titles_per_year(_releases(spark, tables_dir))


def region_mix_by_console(spark, tables_dir):
    return rankings.region_mix_by_console(_releases(spark, tables_dir))


def region_share_by_year(spark, tables_dir):
    return rankings.region_share_by_year(_releases(spark, tables_dir))


def genre_share_by_year(spark, tables_dir):
    return rankings.genre_share_by_year(_releases(spark, tables_dir))


def score_sales_correlations(spark, tables_dir):
    return statistics.score_sales_correlations(_releases(spark, tables_dir))


def score_sales_correlation_by_genre(spark, tables_dir):
    return statistics.score_sales_correlation_by_genre(_releases(spark, tables_dir))


def correlation_matrix(spark, tables_dir):
    return statistics.correlation_matrix(_releases(spark, tables_dir))


def score_histogram(spark, tables_dir):
    return statistics.score_histogram(_releases(spark, tables_dir))


def score_density(spark, tables_dir):
    return statistics.score_density(_releases(spark, tables_dir))


def sales_by_score_bin(spark, tables_dir):
    return statistics.sales_by_score_bin(_releases(spark, tables_dir))


def approx_score_quantiles_by_genre(spark, tables_dir):
    return statistics.approx_score_quantiles_by_genre(_releases(spark, tables_dir))


def approx_distinct_titles_by_publisher(spark, tables_dir):
    return statistics.approx_distinct_titles_by_publisher(_releases(spark, tables_dir))


def approx_median_sales_by_console(spark, tables_dir):
    return statistics.approx_median_sales_by_console(_releases(spark, tables_dir))


def release_null_profile(spark, tables_dir):
    return quality.release_null_profile(_releases(spark, tables_dir))


def duplicate_release_rows(spark, tables_dir):
    return quality.duplicate_release_rows(_releases(spark, tables_dir))


def dedup_releases(spark, tables_dir):
    return quality.dedup_releases(_releases(spark, tables_dir))


def region_total_mismatch(spark, tables_dir):
    return quality.region_total_mismatch(_releases(spark, tables_dir))


def title_case_variants(spark, tables_dir):
    return quality.title_case_variants(_releases(spark, tables_dir))


def stale_release_rows(spark, tables_dir):
    return quality.stale_release_rows(_releases(spark, tables_dir))


def complete_row_counts(spark, tables_dir):
    return quality.complete_row_counts(_releases(spark, tables_dir))


def sales_columns_by_suffix(spark, tables_dir):
    return quality.sales_columns_by_suffix(_releases(spark, tables_dir))


def console_lifecycle(spark, tables_dir):
    return catalog.console_lifecycle(_releases(spark, tables_dir))


def yearly_release_counts_by_console(spark, tables_dir):
    return catalog.yearly_release_counts_by_console(_releases(spark, tables_dir))


def release_month_seasonality(spark, tables_dir):
    return catalog.release_month_seasonality(_releases(spark, tables_dir))


def publisher_genre_mix(spark, tables_dir):
    return catalog.publisher_genre_mix(_releases(spark, tables_dir))


def multi_platform_titles(spark, tables_dir):
    return catalog.multi_platform_titles(_releases(spark, tables_dir))


def sales_rollup_console_genre(spark, tables_dir):
    return catalog.sales_rollup_console_genre(_releases(spark, tables_dir))


def genre_yearly_growth(spark, tables_dir):
    return catalog.genre_yearly_growth(_releases(spark, tables_dir))


def cumulative_sales_by_year(spark, tables_dir):
    return catalog.cumulative_sales_by_year(_releases(spark, tables_dir))


def release_gaps_by_title(spark, tables_dir):
    return catalog.release_gaps_by_title(_releases(spark, tables_dir))


def developer_publisher_pairs(spark, tables_dir):
    return catalog.developer_publisher_pairs(_releases(spark, tables_dir))


def series_summary_by_console(spark, tables_dir):
    return catalog.series_summary_by_console(_releases(spark, tables_dir), SERIES)


def release_time_features(spark, tables_dir):
    return catalog.release_time_features(_releases(spark, tables_dir))


def train_test_split(spark, tables_dir):
    return catalog.train_test_split(_releases(spark, tables_dir))


def forecast_next_release(spark, tables_dir):
    return forecasts.forecast_next_release(_releases(spark, tables_dir), SERIES)


def publisher_console_share(spark, tables_dir):
    return catalog.publisher_console_share(_releases(spark, tables_dir))


def series_forecast_by_console(spark, tables_dir):
    return forecasts.series_forecast_by_console(_releases(spark, tables_dir), SERIES)


def series_forecast_by_title_family(spark, tables_dir):
    return forecasts.series_forecast_by_title_family(_releases(spark, tables_dir))


def ridge_trend_by_console(spark, tables_dir):
    return forecasts.ridge_trend_by_console(_releases(spark, tables_dir))


def forest_release_estimate(spark, tables_dir):
    return forecasts.forest_release_estimate(_releases(spark, tables_dir), SERIES)


def forest_estimate_excluding_target(spark, tables_dir):
    return forecasts.forest_estimate_excluding_target(_releases(spark, tables_dir), SERIES)


def sales_from_features(spark, tables_dir):
    return forecasts.sales_from_features(_releases(spark, tables_dir), SERIES, NEW_GAME)


def store_release_table(spark, tables_dir):
    """Store the releases partitioned by year, replacing the stored table, and read them back."""
    return store.store_release_table(_releases(spark, tables_dir), table_dir(spark, "releases"))


def refresh_release_table(spark, tables_dir):
    """Store the releases, then bring the stored table up to date from the export lines."""
    table = run_dir(spark, "refreshed_releases")
    store.store_release_table(_releases(spark, tables_dir), table)
    return store.refresh_release_table(read_feed(spark, tables_dir), table)


def preview_rows(spark, tables_dir):
    return feed.preview_rows(read_feed(spark, tables_dir))


def load_release_csv(spark, tables_dir):
    """Parse every stored export line into typed rows, store them and read them back."""
    return store.load_release_table(read_feed(spark, tables_dir), run_dir(spark, "loaded_releases"))


def quarantine_bad_release_lines(spark, tables_dir):
    """Split export lines into typed good rows and quarantined bad lines; return the bad ones."""
    root = run_dir(spark, "release_quarantine")
    counts = store.quarantine_release_lines(read_feed(spark, tables_dir), f"{root}/loaded", f"{root}/quarantine")
    write_snapshot(spark.createDataFrame([counts], "good long, bad long"), f"{root}/counts")
    return read_snapshot(spark, f"{root}/quarantine")


def unmatched_report_titles(spark, tables_dir):
    return report_jobs.unmatched_report_titles(read_reports(spark, tables_dir), _releases(spark, tables_dir))


# The eleven analyses of the standard report, by output name.
REPORT = {
    "top_titles": lambda df: rankings.top_titles(df, "na_sales", 10),
    "genre_sales": lambda df: rankings.genre_sales(df, "other_sales"),
    "platform_sales": lambda df: rankings.platform_sales(df, "jp_sales", *PLATFORM_PERIOD),
    "series_regional_sales": lambda df: rankings.series_regional_sales(df, SERIES),
    "genre_scorecard": rankings.genre_scorecard,
    "developer_scorecard": rankings.developer_scorecard,
    "publisher_scorecard": rankings.publisher_scorecard,
    "publisher_releases_by_year": lambda df: rankings.publisher_releases_by_year(df, *PUBLISHER_YEARS),
    "score_sales_correlations": statistics.score_sales_correlations,
    "forecast_next_release": lambda df: forecasts.forecast_next_release(df, SERIES, PLATFORM),
    "forest_release_estimate": lambda df: forecasts.forest_release_estimate(df, SERIES, PLATFORM),
}


def release_analysis_run(spark, tables_dir):
    """The whole report: load the releases once, run the eleven analyses, store each result.

    The release rows are written once as a columnar snapshot in the run
    folder and every analysis reads that copy, which cuts the lineage back to
    the source and survives the loss of executors.  Returns one row per
    analysis with its output folder and row count.
    """
    root = run_dir(spark, "release_report")
    write_snapshot(_releases(spark, tables_dir), f"{root}/releases")
    releases = read_snapshot(spark, f"{root}/releases")
    outputs = []
    for name, analysis in REPORT.items():
        out = f"{root}/{name}"
        write_snapshot(analysis(releases), out)
        outputs.append(read_snapshot(spark, out).select(F.lit(name).alias("analysis"), F.lit(out).alias("output")))
    written = outputs[0]
    for frame in outputs[1:]:
        written = written.unionByName(frame)
    counts = written.groupBy("analysis", "output").agg(F.count(F.lit(1)).alias("rows"))
    names = spark.createDataFrame([(n,) for n in REPORT], "analysis string")
    return names.join(counts, "analysis", "left").fillna({"rows": 0}).select("analysis", "output", "rows")


def weekly_units_vs_release_sales(spark, tables_dir):
    """Reported weekly units (current figures) against the release table's regional sales."""
    figures = report_jobs.current_figures(read_reports(spark, tables_dir))
    return report_jobs.units_vs_release_sales(figures, _releases(spark, tables_dir))


def _with_error_report(spark: SparkSession, name: str, estimates: DataFrame, errors) -> DataFrame:
    """Store estimates and their measured error side by side, log the error and return the stored estimates."""
    root = run_dir(spark, name)
    write_snapshot(estimates, f"{root}/estimates")
    stored = read_snapshot(spark, f"{root}/estimates")
    write_snapshot(errors(stored), f"{root}/errors")
    log.info("%s: %s", name, read_snapshot(spark, f"{root}/errors").first().asDict())
    return stored


def weekly_units_forecast(spark, tables_dir):
    """Units of each selling title for the next four weeks, and a backtest whose error is stored beside them."""
    figures = report_jobs.current_figures(read_reports(spark, tables_dir))
    forecast = weekly_forecast.weekly_units_forecast(figures)
    return _with_error_report(spark, "weekly_units_forecast", forecast, weekly_forecast.backtest_error).drop("origin_units")


def estimate_missing_sales(spark, tables_dir):
    """Total sales of releases that lack them; the error on releases held out is stored beside the estimates."""
    releases = _releases(spark, tables_dir)
    estimates = missing_sales.estimate_missing_sales(releases)
    return _with_error_report(
        spark, "estimate_missing_sales", estimates, lambda stored: missing_sales.holdout_error(stored, releases)
    )


def launch_performance(spark, tables_dir):
    return launches.launch_performance(read_reports(spark, tables_dir), _releases(spark, tables_dir))


def success_factors(spark, tables_dir):
    return factors.success_factors(_releases(spark, tables_dir))
