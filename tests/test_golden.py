"""Known answers on the 12-row table, one check per rule of the analyses."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tiny import tiny

from releaselens.functions.columns import split_flag
from releaselens.plans import catalog, forecasts, rankings, statistics


@pytest.fixture(scope="module")
def df(spark):
    return tiny(spark).cache()


def rows(frame, *cols):
    return [tuple(r[c] for c in cols) for r in frame.collect()]


def test_top_titles_sums_over_consoles_and_shares_the_shown(df):
    top = rankings.top_titles(df, "na_sales", 3).orderBy("rank")
    assert rows(top, "rank", "title", "sales", "release_date") == [
        (1, "Star Raid", 6.0, dt.date(2014, 12, 31)),
        (2, "Star Raid II", 6.0, dt.date(2016, 1, 1)),
        (3, "STAR RAID III", 4.0, dt.date(2017, 1, 1)),
    ]
    assert [r.share_pct for r in top.collect()] == [37.5, 37.5, 25.0]


def test_top_titles_period_applies_to_the_earliest_date(df):
    top = rankings.top_titles(df, "na_sales", 10, "2015-01-01", "2020-12-31")
    assert "Star Raid" not in [r.title for r in top.collect()]


def test_one_bound_is_no_period(df):
    assert rankings.genre_sales(df, "other_sales", start="2015-01-01").count() == 6


def test_genre_sales_keeps_null_groups(df):
    got = {r.genre: r.sales for r in rankings.genre_sales(df, "other_sales").collect()}
    assert got == {"Shooter": 3.25, "Action": 0.75, "Sports": 0.5, "Puzzle": 0.25, None: 0.0, "Adventure": None}


def test_genre_sales_with_period(df):
    got = {r.genre: r.sales for r in rankings.genre_sales(df, "other_sales", "2015-01-01", "2020-12-31").collect()}
    assert got == {"Shooter": 3.0, "Action": 0.5, "Sports": 0.25, None: 0.0, "Adventure": None}


def test_platform_sales_needs_all_thirteen_columns(df):
    got = rows(rankings.platform_sales(df, "jp_sales", "2015-01-01", "2024-01-01").orderBy("rank"), "console", "sales")
    assert got == [("NS", 4.25), ("PS4", 2.5)]


def test_series_regional_sales_is_literal_and_case_blind(df):
    got = {r.title: (r.na_sales, r.jp_sales, r.pal_sales, r.other_sales)
           for r in rankings.series_regional_sales(df, "star raid").collect()}
    assert got == {
        "Star Raid": (5.0, 1.0, 3.0, 1.0),
        "Star Raid II": (6.0, 1.0, 4.0, 1.0),
        "STAR RAID III": (4.0, 0.5, 2.5, 1.0),
        "Star Raid, Reloaded": (3.0, 0.5, 2.0, 0.5),
    }
    assert rankings.series_regional_sales(df, "100%").count() == 1


def test_genre_scorecard_exact_median(df):
    got = rows(rankings.genre_scorecard(df).orderBy("rank"), "genre", "median_score", "total_sales")
    assert got == [("Puzzle", 9.0, 1.0), ("Shooter", 7.75, 32.0), ("Sports", 7.75, 8.0),
                   ("Action", 5.5, 7.5), (None, 4.0, 0.25), ("Adventure", None, None)]


def test_developer_scorecard_ranks_by_sales(df):
    got = rows(rankings.developer_scorecard(df).orderBy("rank"), "developer", "total_sales", "avg_score")
    assert got == [("Nova", 24.0, 8.0), ("Orbit", 14.0, 6.75), ("Pitch", 8.5, 7.75), ("Moss", 2.0, 7.0), (None, 0.25, 4.0)]


def test_publisher_scorecard_counts_releases(df):
    got = rows(rankings.publisher_scorecard(df).orderBy("rank"), "publisher", "total_sales", "release_count", "avg_score")
    assert got == [("Apex", 38.0, 5, 7.5), ("Bolt", 8.5, 2, 7.75), ("Cedar", 1.0, 2, 5.0),
                   ("Dune", 1.0, 1, 9.0), (None, 0.25, 1, 4.0)]


def test_publisher_releases_by_year_counts_titles(df):
    got = set(rows(rankings.publisher_releases_by_year(df, 2015, 2020), "publisher", "year", "release_count"))
    assert got == {("Apex", 2015, 1), ("Apex", 2016, 1), ("Apex", 2017, 1), ("Apex", 2018, 1),
                   ("Cedar", 2016, 1), ("Bolt", 2019, 0), ("Bolt", 2020, 1), (None, 2019, 1)}


def test_publisher_year_matrix_tie_goes_to_the_first_name(df):
    got = rankings.publisher_year_matrix(df, 2015, 2020, top_n=2)
    assert {r.publisher for r in got.collect()} == {"Apex", "Bolt"}
    assert got.count() == 2 * got.select("year").distinct().count()


def test_correlations(df):
    got = {r.measure: (round(r.r, 6), r.n) for r in statistics.score_sales_correlations(df).collect()}
    assert got == {"total_sales": (0.537857, 9), "na_sales": (0.458409, 9), "jp_sales": (0.442788, 9),
                   "pal_sales": (0.48617, 9), "other_sales": (0.510342, 9)}


def test_histogram_bins(df):
    got = {r.bin: r.n for r in statistics.score_histogram(df).collect()}
    assert sum(got.values()) == 9 and len(got) == 20
    assert {b for b, n in got.items() if n == 1} == {1, 5, 9, 13, 15, 17, 19}
    assert got[20] == 2


def test_density(df):
    got = statistics.score_density(df).orderBy("i").collect()
    assert len(got) == 200
    assert got[0].x == 4.0 and got[-1].x == 9.0
    assert round(got[0].density, 6) == 0.075253
    assert round(got[-1].density, 6) == 0.165038


def test_split_flags(df):
    four = df.where(F.col("img").isin("r01", "r03", "r04", "r05"))
    minus = {r.img for r in four.where(split_flag("-42")).collect()}
    plus = {r.img for r in four.where(split_flag("42")).collect()}
    assert minus == {"r01", "r03", "r04", "r05"}
    assert plus == {"r01", "r05"}


def test_forecast_on_four_rows(df):
    got = {r.target: r for r in forecasts.forecast_next_release(df, "star raid", "PS4").collect()}
    assert round(got["critic_score"].prediction, 6) == 5.909185
    assert round(got["total_sales"].prediction, 6) == 5.172277
    assert got["critic_score"].n_train == 4 and got["critic_score"].n_test == 0
    assert got["critic_score"].rmse is None
    assert got["critic_score"].next_release_date == dt.date(2019, 1, 1)


def test_forest_on_three_rows(df):
    got = forecasts.forest_release_estimate(df, "star raid", "PS4").collect()
    assert len(got) == 6
    assert all(r.n_train == 2 and r.n_test == 1 and r.r2 is None for r in got)


def test_release_gaps_are_never_negative(df):
    got = catalog.release_gaps_by_title(df).collect()
    assert [(r.title, r.console, r.gap_days) for r in got] == [("Star Raid", "PS4", 1)]


def test_csv_scan_binds_by_position(spark, scratch):
    import os

    from releaselens.sources.csv_files import read_release_csv

    # A made-up export: the header names are wrong on purpose and mean nothing.
    text = "a,b,c,d,e,f,g,h,i,j,k,l,m,n\nr01,\"Star Raid, Reloaded\",PS4,Action,Apex,Orbit,6.0,N/A,3.0,0.5,2.0,0.5,2018-01-01,\nr02,Short,PC\n"
    path = os.path.join(scratch, "export.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write(text)
    got = {r.title: r for r in read_release_csv(spark, path).collect()}
    assert got["Star Raid, Reloaded"].total_sales is None and got["Star Raid, Reloaded"].na_sales == 3.0
    assert got["Short"].console == "PC" and got["Short"].genre is None


def test_round_floats_touches_only_floats(df):
    from releaselens.functions.columns import round_floats

    out = round_floats(df.select("title", F.lit(1.23456).alias("x")), 2).first()
    assert out.x == 1.23 and out.title == "Star Raid"


def test_wide_matrix_matches_long(df):
    wide = rankings.publisher_year_matrix_wide(df, 2015, 2020, top_n=2)
    assert wide.columns == ["year", "Apex", "Bolt"]
    years = [r.year for r in wide.collect()]
    assert years == sorted(years, reverse=True)
    long = {(r.year, r.publisher): r.release_count for r in rankings.publisher_year_matrix(df, 2015, 2020, 2).collect()}
    for r in wide.collect():
        assert r.Apex == long[(r.year, "Apex")] and r.Bolt == long[(r.year, "Bolt")]
