"""Whitened vectors against numpy's eigenvectors, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from tidemill.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, v string, n long, component string"


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], "x", 7, "y")
                                  for i, v in enumerate(vectors)], SCHEMA)


def expected(vectors, count):
    x = np.floor(64 * np.array(vectors, dtype=np.float32).astype(float)).astype(np.int64) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:count], axes[:, ::-1][:, :count]
    return ((n * x - total) ** 2).sum(axis=1), centred @ axes / np.sqrt(values), values / np.trace(centred.T @ centred / n)


@pytest.mark.parametrize("decay", [1.0, 0.7])
def test_coordinates_equal_a_full_eigendecomposition(spark, decay, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK", 40 * 100)  # several blocks
    r = np.random.default_rng(1)
    good = (r.standard_normal((700, 40)) * 3 * decay ** np.arange(40)) @ np.linalg.qr(r.standard_normal((40, 40)))[0]
    good = [*good, good[0]]
    odd = [None, [], [1.0] * 39, [np.nan] + [0.0] * 39, [np.inf] + [0.0] * 39, [None] + [0.0] * 39]
    rows = whitening.whiten(table(spark, [*good, *odd]), components=8).toPandas()
    assert len(rows) == 8 * len(good)
    deviation, coordinates, explained = expected(good, 8)
    got = rows.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(got * np.sign((got * coordinates).sum(axis=0)) - coordinates).max() < 1e-6
    assert (rows.groupby("vec_id")["deviation"].first().to_numpy() == deviation).all()
    assert np.allclose(rows.groupby("component")["explained"].first(), explained, rtol=1e-9)
    assert rows["identity_error"].max() < 1e-9 and (rows["n"] == len(good)).all()


def test_directions_without_variance_have_no_component(spark):
    assert whitening.whiten(table(spark, [])).count() == 0
    assert whitening.whiten(table(spark, [None, [1.0, 2.0]])).count() == 0
    line = whitening.whiten(table(spark, [[i, 2.0 * i, 5.0] for i in range(5)])).toPandas()
    assert sorted(line["vec_id"]) == list(range(5)) and set(line["component"]) == {1}
    assert np.allclose(sorted(line["whitened"]), (np.arange(5) - 2) / np.sqrt(2))


def test_equal_variances_end_the_iteration():
    values, axes = whitening.main_axes(lambda block: 3.0 * block, 200, 10)
    assert np.allclose(values, 3) and np.allclose(axes.T @ axes, np.eye(10))
    spectrum = np.concatenate([np.full(100, 2.0), np.full(100, 1.999)])  # the block ends among near-equal ones
    values, _ = whitening.main_axes(lambda block: spectrum[:, None] * block, 200, 10)
    assert np.allclose(values, 2, atol=1e-9)
