"""Sessions and pairs of consecutive rows where one key holds most rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tidemill.operators.ordered import _split_buckets, gap_session_start, next_row_in_key

from .conftest import rows_of_spark


def events(spark):
    r = np.random.default_rng(3)
    rows = [("hot", int(t)) for t in r.integers(0, 40_000, 3000)] + [(f"k{i % 40}", int(t)) for i, t in enumerate(r.integers(0, 200_000, 800))]
    rows += rows[:50]
    return rows, spark.createDataFrame([(k, t, i) for i, (k, t) in enumerate(rows)], "k string, s long, i int") \
        .select("k", F.timestamp_seconds("s").alias("t"), "s", "i")


def test_sessions_equal_a_walk_over_each_key(spark):
    rows, df = events(spark)
    start = {}
    before = None
    for k, t in sorted(set(rows)):
        start[k, t] = start[before] if before and before[0] == k and t - before[1] <= 60 else t
        before = k, t
    assert rows_of_spark(gap_session_start(df, ["k"], "t", 60)) == rows_of_spark(gap_session_start(df, ["k"], "t", 60, most_rows=100))
    found = gap_session_start(df, ["k"], "t", 60, most_rows=100).select("k", "s", F.unix_seconds("session_start").alias("b"), "i").collect()
    assert len(found) == len(rows) and all(start[x.k, x.s] == x.b for x in found)


def test_pairs_do_not_depend_on_how_buckets_are_split(spark):
    rows, df = events(spark)
    found = next_row_in_key(df, ["k"], ["t", "i"], "t", ["i"], most_rows=100)
    assert rows_of_spark(found) == rows_of_spark(next_row_in_key(df, ["k"], ["t", "i"], "t", ["i"]))
    order = sorted((k, t, i) for i, (k, t) in enumerate(rows))
    following = {a[2]: b[2] if a[0] == b[0] else None for a, b in zip(order, order[1:] + [(None, 0, None)])}
    assert {x.i: x.next_i for x in found.collect()} == following


def test_a_hot_key_is_spread(spark):
    _, df = events(spark)
    sizes = _split_buckets(df, ["k"], "t", 86_400, 100).groupBy("k", "_b").count()
    assert sizes.agg(F.max("count")).first()[0] < 200 and sizes.where("k = 'hot'").count() > 20
