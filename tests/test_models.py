"""The closed-form ridge line and least squares against MLlib and NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from releaselens.operators.models import gram_sums, ridge_lines, solve_min_norm

ROWS = [(1.0e9, 5.0, 2.0), (1.1e9, 6.5, 1.0), (1.25e9, 6.0, 4.0), (1.4e9, 8.0, 3.5), (1.5e9, 7.5, 2.5)]


@pytest.fixture(scope="module")
def points(spark):
    return spark.createDataFrame(ROWS, "x double, y double, z double")


@pytest.mark.parametrize("target", ["y", "z"])
def test_ridge_matches_mllib(points, target):
    ours = ridge_lines(points, "x", [target], []).first()
    features = VectorAssembler(inputCols=["x"], outputCol="features").transform(points)
    model = LinearRegression(featuresCol="features", labelCol=target, regParam=0.1, solver="normal").fit(features)
    assert ours["slope_0"] == pytest.approx(model.coefficients[0], rel=1e-9)
    assert ours["intercept_0"] == pytest.approx(model.intercept, rel=1e-9)


def test_ridge_constant_label_has_zero_slope(spark):
    flat = spark.createDataFrame([(1.0, 3.0), (2.0, 3.0), (4.0, 3.0)], "x double, y double")
    line = ridge_lines(flat, "x", ["y"], []).first()
    assert line["slope_0"] == 0.0 and line["intercept_0"] == 3.0


def test_grouped_ridge_equals_one_fit_per_group(points):
    both = points.withColumn("g", F.lit("a")).unionByName(points.withColumn("g", F.lit("b")))
    grouped = {r["g"]: r["slope_0"] for r in ridge_lines(both, "x", ["y"], ["g"]).collect()}
    single = ridge_lines(points, "x", ["y"], []).first()["slope_0"]
    assert grouped["a"] == pytest.approx(single) and grouped["b"] == pytest.approx(single)


def test_least_squares_is_minimum_norm(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(40, 2))
    x = np.column_stack([x, x[:, 0]])  # a repeated column: the fit is not unique
    y = 1.0 + x @ np.array([2.0, -1.0, 0.5]) + rng.normal(scale=0.01, size=40)
    df = spark.createDataFrame([tuple(map(float, (*r, t))) for r, t in zip(x, y)], "a double, b double, c double, y double")
    sums = df.agg(*gram_sums("y", ["a", "b", "c"])).first()
    ours = solve_min_norm(sums, 4)
    want = np.linalg.lstsq(np.column_stack([np.ones(40), x]), y, rcond=None)[0]
    assert np.allclose(ours, want, atol=1e-8)
