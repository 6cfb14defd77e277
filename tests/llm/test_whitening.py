"""Whitened vectors against numpy on whole tables.  All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from releaselens.llm.whitening import fit_whitening, identity_error, scatter, whitened


def table(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>").repartition(4)


def results(vectors, **options):
    model = fit_whitening(vectors, **options)
    found = vectors.withColumn("result", whitened(vectors, model))
    return model, {r.vec_id: r.result for r in found.collect()}, found


@pytest.mark.parametrize("largest", [1, 300, 2**40])
def test_products_are_exact(largest):
    rows = np.random.default_rng(largest).integers(-largest, largest, (201, 5))
    rows[:, 2] = 7
    sums, products = scatter(rows)
    exact = rows.astype(object)
    assert (sums == exact.sum(axis=0)).all() and (products == exact.T @ exact).all()


def test_whitened_vectors_equal_those_of_numpy(spark):
    rnd = np.random.default_rng(5)
    rows = rnd.normal(size=(700, 9)) @ rnd.normal(size=(9, 9)) + rnd.normal(size=9)
    odd = [None, [], [1.0] * 8 + [None], [1.0] * 8 + [float("nan")], [float("inf")] + [1.0] * 8, [1.0] * 4]
    model, found, frame = results(table(spark, [*rows.tolist(), *odd]), components=6)
    x = np.floor(64 * rows).astype(np.int64) + 1_000_000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    expected = (centred @ axes / np.sqrt(values))[:, ::-1][:, :6]
    actual = np.array([found[i].whitened for i in range(len(x))])
    signs = np.sign((expected * actual).sum(axis=0))
    assert np.allclose(actual, expected * signs, atol=1e-8)
    assert np.allclose(model.explained, (values / values.sum())[::-1][:6])
    exact = len(x) * x - x.sum(axis=0)
    assert [found[i].deviation for i in range(len(x))] == (exact**2).sum(axis=1).tolist()
    assert [found[len(x) + i] for i in range(len(odd))] == [None] * len(odd)
    assert identity_error(frame.select("result.whitened"), "whitened", model) < 1e-9


def test_extreme_entries_equal_vectors_and_no_rows(spark):
    model, found, _ = results(table(spark, [[1e300, 1.0], [-1e300, 1.0], [0.0, 1.0]]))
    assert found[0].deviation is None and found[2].deviation == 0 and len(found[0].whitened) == 1
    model, found, _ = results(table(spark, [[2.0, 3.0]] * 3))
    assert model.count == 3 and all(r.whitened == [] and r.deviation == 0 for r in found.values())
    model, found, _ = results(table(spark, [[2.0]]).limit(0))
    assert model.count == 0 and found == {}
    _, found, _ = results(table(spark, [None]))
    assert found == {0: None}
