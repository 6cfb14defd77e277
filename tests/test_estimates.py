"""Queries without one exact answer, checked against brute force on the same rows."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from releaselens.plans import forecasts, statistics
from releaselens.sources.tables import read_releases
from releaselens.functions.columns import split_flag


@pytest.fixture(scope="module")
def releases(spark, medium_dir):
    return read_releases(spark, medium_dir).cache()


def _usable(v):
    return v is not None and not math.isnan(v)


def test_distinct_titles_within_five_percent(releases):
    exact = defaultdict(set)
    rows = defaultdict(int)
    for r in releases.select("publisher", "title").collect():
        rows[r.publisher] += 1
        if r.title is not None:
            exact[r.publisher].add(r.title)
    got = statistics.approx_distinct_titles_by_publisher(releases).collect()
    assert len(got) == len(rows)
    for r in got:
        n = len(exact[r.publisher])
        assert math.floor(0.95 * n) <= r.distinct_titles <= math.ceil(1.05 * n)
        assert r.release_rows == rows[r.publisher]


def _rank_ok(values, q, picked, tol=0.01):
    values = sorted(values)
    n = len(values)
    positions = [i + 1 for i, v in enumerate(values) if v == picked]
    return positions and min(abs(p - q * n) for p in positions) <= tol * n + 1


def test_score_quartiles_are_within_the_rank_bound(releases):
    groups = defaultdict(list)
    for r in releases.select("genre", "critic_score").collect():
        if _usable(r.critic_score):
            groups[r.genre].append(r.critic_score)
    got = statistics.approx_score_quantiles_by_genre(releases).collect()
    assert len(got) == 3 * len(groups)
    for r in got:
        assert r.n == len(groups[r.genre])
        assert _rank_ok(groups[r.genre], r.q, r.score)


def test_median_sales_is_within_the_rank_bound(releases):
    groups = defaultdict(list)
    for r in releases.select("console", "total_sales").collect():
        if _usable(r.total_sales):
            groups[r.console].append(r.total_sales)
    got = statistics.approx_median_sales_by_console(releases).collect()
    assert {r.console for r in got} == set(groups)
    for r in got:
        assert _rank_ok(groups[r.console], 0.5, r.median_total_sales)


def test_forest_ignores_input_partitioning_and_stays_in_range(releases):
    one = {r.target: r for r in forecasts.forest_release_estimate(releases.coalesce(1), "iron comet", "PC").collect()}
    many = {r.target: r for r in forecasts.forest_release_estimate(releases.repartition(7), "iron comet", "PC").collect()}
    assert one.keys() == many.keys() and len(one) == 6
    for t in one:
        assert one[t].prediction == pytest.approx(many[t].prediction)
        assert one[t].r2 is None or one[t].r2 <= 1.0
    train = forecasts.series_rows(releases, "iron comet", "PC", forecasts.LOADED_COLUMNS).where(split_flag("42"))
    bounds = train.agg(*[F.min(t).alias(f"lo_{t}") for t in one], *[F.max(t).alias(f"hi_{t}") for t in one]).first()
    for t, r in one.items():
        if r.prediction is not None:
            assert bounds[f"lo_{t}"] - 1e-9 <= r.prediction <= bounds[f"hi_{t}"] + 1e-9


def test_sales_from_features_equals_numpy(releases):
    new_game = {"na_sales": 1.0, "jp_sales": 0.5, "pal_sales": 0.8, "other_sales": 0.2, "critic_score": 8.0}
    got = forecasts.sales_from_features(releases, "iron comet", new_game).first()
    feats = ["na_sales", "jp_sales", "pal_sales", "other_sales", "critic_score"]
    rows = (
        releases.where(F.lower("title").like("%iron comet%"))
        .select(split_flag("-42").alias("train"), "total_sales", *feats)
        .collect()
    )

    def val(v):
        return v if _usable(v) else 0.0

    train = [r for r in rows if r.train]
    hold = [r for r in rows if not r.train]
    x = np.array([[1.0] + [val(r[f]) for f in feats] for r in train])
    y = np.array([val(r.total_sales) for r in train])
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    names = ["intercept", "b_na", "b_jp", "b_pal", "b_other", "b_score"]
    assert [got[n] for n in names] == pytest.approx(list(beta), rel=1e-6, abs=1e-9)
    xh = np.array([[1.0] + [val(r[f]) for f in feats] for r in hold])
    yh = np.array([val(r.total_sales) for r in hold])
    assert got.rmse == pytest.approx(float(np.sqrt(np.mean((yh - xh @ beta) ** 2))), rel=1e-6)
    assert got.n_train == len(train) and got.n_test == len(hold)
