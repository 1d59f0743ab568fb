"""Bootstrap ranges against resampling every row."""

from __future__ import annotations

import numpy as np

from tidemill.operators.bootstrap import bootstrap_means


def test_range_agrees_with_resampling_rows(spark):
    r = np.random.default_rng(4)
    values = {"a": np.round(r.normal(50, 20, 400), 1), "b": np.round(r.exponential(5, 150), 0), None: np.full(120, 7.5)}
    rows = [(g, float(v)) for g, own in values.items() for v in own] + [("a", None), ("empty", None)]
    found = bootstrap_means(spark.createDataFrame(rows, "year string, t double").repartition(5), "year", "t").collect()
    assert {x.year for x in found} == set(values)
    for x in found:
        own = values[x.year]
        assert x.records == len(own) and abs(x.mean - own.mean()) < 1e-9 and x.low <= x.high
        means = own[r.integers(0, len(own), (20_000, len(own)))].mean(axis=1)
        if x.year is None:
            assert abs(x.low - 7.5) < 1e-9 and abs(x.high - 7.5) < 1e-9
        else:
            assert (means < x.low).mean() <= 0.045 and (means <= x.low).mean() >= 0.005
            assert (means > x.high).mean() <= 0.045 and (means >= x.high).mean() >= 0.005


def test_same_seed_same_range_however_rows_are_dealt(spark):
    df = spark.createDataFrame([(i % 3, float(i % 50)) for i in range(900)], "k int, v double")
    one, two = (sorted(map(tuple, bootstrap_means(df.repartition(n), "k", "v", 200).collect())) for n in (1, 7))
    assert np.allclose(one, two, rtol=1e-12)
    assert bootstrap_means(df.limit(0), "k", "v").count() == 0
    assert bootstrap_means(df.limit(1), "k", "v").first().low == 0.0
