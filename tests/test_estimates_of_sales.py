"""Estimates learned from the tables: what they may depend on, and how far they are off."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from releaselens.functions.columns import split_flag
from releaselens.plans import jobs
from releaselens.plans.missing_sales import estimate_missing_sales, holdout_error
from releaselens.plans.weekly_forecast import backtest_error, weekly_units_forecast
from releaselens.schema import RELEASE_SCHEMA
from releaselens.sources.tables import read_releases, read_reports
from releaselens.streaming.reports import current_figures


def test_missing_sales_beat_the_median_and_stay_in_range(spark, medium_dir):
    releases = read_releases(spark, medium_dir)
    estimates = estimate_missing_sales(releases).cache()
    error = holdout_error(estimates, releases).first()
    assert error.n > 1000 and error.error < 0.25 * error.error_of_median
    known = releases.where("total_sales IS NOT NULL AND NOT isnan(total_sales)")
    most = known.where(split_flag("42")).agg(F.max("total_sales")).first()[0]
    assert estimates.where(f"estimate IS NULL OR isnan(estimate) OR NOT estimate BETWEEN 0 AND {most}").isEmpty()
    counts = {r.role: r["count"] for r in estimates.groupBy("role").count().collect()}
    assert counts == {"missing": releases.count() - known.count(), "holdout": known.where(~split_flag("42")).count()}


def test_models_find_the_sum_of_any_known_regions(spark):
    rnd, rows = np.random.default_rng(1), []  # made up: every total is the sum of its regions
    for i in range(3000):
        regions = [float(v) for v in rnd.exponential(1.0, 4)]
        total = sum(regions)
        hidden = set(rnd.choice(4, rnd.integers(0, 2), replace=False).tolist())
        shown = [None if j in hidden else v for j, v in enumerate(regions)]
        rows.append((None, f"T{i}", "PC", None, "P", "D", None, total if i % 3 else None, *shown, dt.date(2000, 1, 1), None))
    found = estimate_missing_sales(spark.createDataFrame(rows, RELEASE_SCHEMA)).where("role = 'holdout'").collect()
    assert max(abs(r.actual - r.estimate) for r in found if r.regions_known == 4) < 1e-6
    assert np.mean([r.estimate - r.actual for r in found]) == pytest.approx(0, abs=0.2)


def test_nothing_to_learn_from(spark, small_dir):
    releases = read_releases(spark, small_dir)
    assert estimate_missing_sales(releases.withColumn("total_sales", F.lit(None).cast("double"))).count() == 0
    assert weekly_units_forecast(current_figures(read_reports(spark, small_dir).limit(0))).count() == 0


def test_forecast_beats_repeating_and_sees_no_later_week(spark, medium_dir):
    figures = current_figures(read_reports(spark, medium_dir))
    forecast = weekly_units_forecast(figures).cache()
    error = backtest_error(forecast).first()
    assert error.n > 0 and error.error < error.error_of_repeating
    assert forecast.where("units_forecast IS NULL OR isnan(units_forecast) OR units_forecast < 0").isEmpty()
    newest = figures.where("units IS NOT NULL").agg(F.max("week_ending")).first()[0]
    known = figures.where(F.col("week_ending") <= newest - dt.timedelta(28))
    key = ["title", "console", "week_ending"]
    before = {tuple(r)[:3]: r.units_forecast for r in weekly_units_forecast(known).where("role = 'forecast'").select(*key, "units_forecast").collect()}
    tested = forecast.where("role = 'backtest'")
    assert {tuple(r)[:3]: r.units_forecast for r in tested.select(*key, "units_forecast").collect()} == pytest.approx(before)
    sold = figures.where("units IS NOT NULL").groupBy(*key).agg(F.sum("units").alias("sold"))
    assert tested.join(sold, key, "left").where("actual != coalesce(sold, 0)").isEmpty()


def test_errors_are_stored_beside_the_estimates(spark, medium_dir, caplog):
    with caplog.at_level("INFO", logger=jobs.__name__):
        jobs.weekly_units_forecast(spark, medium_dir)
        jobs.estimate_missing_sales(spark, medium_dir)
    assert [r.args[0] for r in caplog.records] == ["weekly_units_forecast", "estimate_missing_sales"]
