"""Launches, factors, families and previews against plain calculations over whole tables."""

from __future__ import annotations

import datetime as dt
import math
import re
import unicodedata
import warnings

import numpy as np
import pytest
from compare import same_rows

from releaselens.functions.titles import title_family
from releaselens.plans.factors import FACTORS, success_factors
from releaselens.plans.forecasts import forecast_next_release, series_forecast_by_title_family
from releaselens.plans.launches import launch_performance
from releaselens.schema import MEASURES
from releaselens.sources.feed import parse_release_lines, preview_rows
from releaselens.sources.tables import read_feed, read_releases, read_reports

DAY = dt.timedelta(1)


def normal(text):
    return re.sub(r"\s+", " ", unicodedata.normalize("NFC", text).lower()).strip()


def test_launches_equal_sums_over_all_reports(spark, medium_dir):
    reports, releases = read_reports(spark, medium_dir), read_releases(spark, medium_dir)
    found = {(r.title, r.console): tuple(r)[2:] for r in launch_performance(reports, releases).collect()}
    newest, released = {}, {}
    rows = reports.collect()
    for r in rows:
        key = (normal(r.title), normal(r.console), r.region.lower(), r.week_ending)
        newest[key] = max(newest.get(key, r), r, key=lambda r: (r.reported_at, r.report_id))
    for r in releases.collect():
        if r.title is not None and r.console is not None and r.release_date:
            key = (normal(r.title), normal(r.console))
            released[key] = min(released.get(key, r.release_date), r.release_date)
    weeks = [r.week_ending for r in rows]
    expected = {}
    for (title, console, _, week), r in newest.items():
        day = released.get((title, console))
        if day and day >= min(weeks) - 6 * DAY and day + 27 * DAY <= max(weeks):
            launch, total = expected.get((title, console), (day, 0, 0))[1:]
            units = r.units or 0
            expected[title, console] = (day, launch + units * (day <= week <= day + 27 * DAY), total + units)
    assert len(found) > 100 and {k: v[:3] for k, v in found.items()} == expected
    for launch, total, pct in (v[1:] for v in found.values()):
        assert pct == (pytest.approx(100 * launch / total) if total else None)


@pytest.mark.parametrize("bounds", [(None, None), ("2005-01-01", "2015-12-31")])
def test_factors_equal_a_plain_calculation(spark, medium_dir, bounds):
    releases = read_releases(spark, medium_dir)
    found = {(r.factor, r.measure): tuple(r)[2:] for r in success_factors(releases, *bounds).collect()}
    table = releases.toPandas()
    dates = table.release_date
    table["release_year"] = [None if d is None else d.year for d in dates]
    if bounds[0]:
        table = table[[d is not None and bounds[0] <= d.isoformat() <= bounds[1] for d in dates]]
    assert set(found) == {(f, m) for f in FACTORS for m in MEASURES}
    for (factor, measure), (groups, n, explained, adjusted) in found.items():
        used = table[table[factor].notna() & table[measure].notna()]
        values, means = used[measure], used.groupby(factor)[measure].transform("mean")
        share = ((means - values.mean()) ** 2).sum() / ((values - values.mean()) ** 2).sum()
        assert (groups, n) == (used[factor].nunique(), len(used))
        assert explained == pytest.approx(share, abs=1e-9)
        assert adjusted == pytest.approx(1 - (1 - share) * (n - 1) / (n - groups), abs=1e-9) and adjusted <= explained


def test_factors_of_constant_measures_and_no_rows(spark, small_dir):
    releases = read_releases(spark, small_dir)
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        rows = success_factors(releases.limit(0), start="2000-01-01").collect()
    assert len(rows) == 30 and {tuple(r)[2:] for r in rows} == {(0, 0, None, None)} and caught
    same = releases.withColumns({"critic_score": releases.critic_score * 0 + 0.1, "jp_sales": releases.jp_sales * math.nan})
    rows = {r.measure: r for r in success_factors(same).where("factor = 'genre'").collect()}
    assert rows["critic_score"].n > 0 and rows["critic_score"].explained is None and rows["critic_score"].adjusted is None
    assert rows["jp_sales"].n == 0


def test_titles_of_a_series_are_one_family(spark):
    titles = {"iron comet ii: origins": "iron comet", "iron comet 3": "iron comet", "1942": "1942", ": next": ": next",
              "final vix": "final", "x": "x", "a : b": "a", "year 2000 4": "year 2000", "mix tape": "mix tape"}
    rows = spark.createDataFrame([(t,) for t in titles], "title string")
    assert [r[0] for r in rows.select(title_family("title")).collect()] == list(titles.values())


def test_family_forecast_equals_the_forecast_of_its_rows(spark, medium_dir):
    releases = read_releases(spark, medium_dir)
    whole = series_forecast_by_title_family(releases)
    names = [r.title for r in releases.where("lower(title) LIKE '%iron comet%'").select("title").distinct().collect()]
    own = [t for t in names if re.sub(r" ([0-9]+|[ivx]+)$", "", normal(t).split(":")[0].strip()) == "iron comet"]
    expected = forecast_next_release(releases.where(releases.title.isin(own)), "%")
    found = whole.where("family = 'iron comet'").drop("family")
    ok, why = same_rows(found.collect(), expected.select(*found.columns).collect())
    assert ok and found.count() == 6, why


def test_preview_shows_the_first_rows_in_file_order(spark, small_dir):
    lines = read_feed(spark, small_dir)
    every = sorted(parse_release_lines(lines).collect(), key=lambda r: (r.source_file.encode(), r.line_no))
    shown = preview_rows(lines.repartition(5), 70).collect()
    assert [r.position for r in shown] == list(range(1, 71))
    assert np.all([repr(tuple(r)[1:]) == repr(tuple(e)) for r, e in zip(shown, every)])
    assert preview_rows(lines.where("line_no < 4"), 10**6).count() == len([r for r in every if r.line_no < 4])
