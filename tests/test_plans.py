"""Physical plans: top-k is a bounded sort, filters reach the scan, no row-at-a-time Python."""

from __future__ import annotations

import os

from releaselens.plans import catalog, rankings, statistics
from releaselens.sources.storage import write_snapshot
from releaselens.sources.tables import read_releases


def plan(df) -> str:
    """The formatted physical plan, as `explain("formatted")` prints it."""
    jvm = df.sparkSession._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_top_k_is_take_ordered(spark, small_dir):
    text = plan(rankings.top_titles(read_releases(spark, small_dir)))
    assert "TakeOrderedAndProject" in text


def test_period_and_nulls_reach_the_parquet_scan(spark, small_dir, scratch):
    stored = os.path.join(scratch, "releases")
    path = write_snapshot(read_releases(spark, small_dir), stored)
    df = spark.read.parquet(path)
    text = plan(rankings.platform_sales(df, "jp_sales", "2015-01-01", "2024-01-01"))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert pushed and "GreaterThanOrEqual(release_date,2015-01-01)" in pushed[0]
    assert "IsNotNull(last_update)" in pushed[0]


def test_projection_is_pruned(spark, small_dir):
    text = plan(statistics.score_sales_correlations(read_releases(spark, small_dir)))
    schema = [line for line in text.splitlines() if line.strip().startswith("ReadSchema")][0]
    assert "img" not in schema and "title" not in schema


def test_no_row_at_a_time_python(spark, small_dir):
    df = read_releases(spark, small_dir)
    for frame in [rankings.genre_scorecard(df), catalog.release_gaps_by_title(df), statistics.score_density(df)]:
        assert "BatchEvalPython" not in plan(frame)


def test_group_limit_runs_before_the_shuffle(spark, small_dir):
    text = plan(rankings.publisher_top_titles(read_releases(spark, small_dir)))
    assert "WindowGroupLimit" in text
