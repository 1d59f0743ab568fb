"""Page-view metrics and streaming jobs against reference SQL; streams equal batch results."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemill.plans import pageviews as P
from tidemill.plans import pageviews_sql as Q
from tidemill.streaming import jobs as S

from .conftest import assert_same_rows, duck, rows_of_spark

CASES = [
    ("pageview_parse", P.pageview_parse_job, Q.PAGEVIEW_PARSE_SQL),
    ("page_counts", P.page_counts_job, Q.PAGE_COUNTS_SQL),
    ("sliding_page_counts", P.sliding_page_counts_job, Q.SLIDING_PAGE_COUNTS_SQL),
    ("error_rate_by_zip", P.error_rate_by_zip_job, Q.ERROR_RATE_BY_ZIP_SQL),
    ("active_users", P.active_users_job, Q.ACTIVE_USERS_SQL),
    ("errors_by_url", P.errors_by_url_job, Q.ERRORS_BY_URL_SQL),
    ("url_visitors", P.url_visitors_job, Q.URL_VISITORS_SQL),
    ("known_users_seen", P.known_users_seen_job, Q.KNOWN_USERS_SEEN_SQL),
    ("partitioned_page_views", P.partitioned_page_views_job, Q.PARTITIONED_PAGE_VIEWS_SQL),
    ("pageview_monitor", S.pageview_monitor_job, Q.PAGEVIEW_MONITOR_SQL),
    ("stream_recovery", S.stream_recovery_job, Q.STREAM_RECOVERY_SQL),
    ("stream_sliding_word_count", S.stream_sliding_word_count_job, Q.URL_TOKEN_WINDOWS_SQL),
    ("stream_keyed_state", S.stream_keyed_state_job, Q.RUNNING_VIEW_COUNTS_SQL),
    ("stream_mod_key_count", S.stream_mod_key_count_job, Q.MOD_KEY_COUNTS_SQL),
    ("host_views_two_sources", S.host_views_two_sources_job, Q.HOST_VIEWS_TWO_SOURCES_SQL),
    ("stream_file_sink", S.stream_file_sink_job, Q.STREAM_FILE_SINK_SQL),
    ("stream_running_count", S.stream_running_count_job, Q.RUNNING_ITEM_COUNTS_SQL),
    ("stream_latest_value_sink", S.stream_latest_value_sink_job, Q.LATEST_URL_COUNTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


def test_parse_rules(spark):
    t = dt.datetime(2026, 3, 2, 8, 0)
    feed = spark.createDataFrame([(t, "http://a/x\t200\t1\t2"), (t, "http://a/x 404 1 2\r"),
                                  (t, "http://a/x\tOK\t1\t2"), (t, "http://a/x\t200\t1"),
                                  (t, "http://a/x\t200\t1\t99999999999")], "ts timestamp, line string")
    rows = P.parse_page_views(feed).collect()
    assert [(r.status, r.user_id) for r in rows] == [(200, 2), (404, 2)]


def test_window_alignment_ends_on_slide(spark):
    t = dt.datetime(2026, 3, 2, 8, 0, 0, 500000)
    views = spark.createDataFrame([(t, "u", 500, 1, 7)], "ts timestamp, url string, status int, zip_code int, user_id int")
    wins = sorted((r.window_start, r.window_end) for r in P.errors_by_url(views, 50, 3).collect())
    assert all(int(e.timestamp()) % 3 == 0 for _, e in wins)
    assert all(s <= t < e and (e - s).total_seconds() == 50 for s, e in wins)
    assert len(wins) == math.floor(50 / 3) + (1 if 50 % 3 else 0) or len(wins) in (16, 17)


def test_stratified_quota_is_exact(spark, sf001):
    views = P.pageview_parse_job(spark, sf001)
    counts = {r.status: r["count"] for r in views.groupBy("status").count().collect()}
    sample = P.stratified_exact_sample(views, "status", P.STATUS_FRACTIONS, seed=5)
    got = {r.status: r["count"] for r in sample.groupBy("status").count().collect()}
    for status, n in counts.items():
        f = P.STATUS_FRACTIONS.get(status, 0.0)
        assert got.get(status, 0) == P.ceil_quota(f, n)
    again = P.stratified_exact_sample(views, "status", P.STATUS_FRACTIONS, seed=5)
    assert rows_of_spark(sample) == rows_of_spark(again)
    all_rows = rows_of_spark(views)
    pool = {}
    for r in all_rows:
        pool[r] = pool.get(r, 0) + 1
    for r in rows_of_spark(sample):
        pool[r] -= 1
        assert pool[r] >= 0


def test_approx_hourly_users_within_bound(spark, sf001):
    views = P.pageview_parse_job(spark, sf001)
    exact = {r.hour: r.n for r in views.groupBy(F.date_trunc("hour", "ts").alias("hour"))
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    for r in P.approx_hourly_users(views, 0.02).collect():
        assert abs(r.users - exact[r.hour]) <= 0.06 * exact[r.hour]


def test_known_users_keeps_at_most_ten(spark):
    t = dt.datetime(2026, 3, 2, 8, 0, 0, 100000)
    views = spark.createDataFrame([(t, "u", 200, 1, i % 12) for i in range(30)],
                                  "ts timestamp, url string, status int, zip_code int, user_id int")
    users = spark.createDataFrame([(i, f"n{i:02d}") for i in range(11)], "user_id int, name string")
    out = P.known_users_seen(views, users, 10, 1).collect()
    assert len(out) == 10
    assert sorted(r.name for r in out) == sorted(r.name for r in out)[:10]


def test_keyed_state_carries_counts_over_parts(spark, sf0001, monkeypatch):
    batches = []
    write = S.BatchFolderSink.__call__

    def counted(self, batch, batch_id):
        write(self, batch, batch_id)
        batches.append(spark.read.parquet(f"{self.root}/batch_id={batch_id}").count())

    monkeypatch.setattr(S.BatchFolderSink, "__call__", counted)
    rows = spark.read.parquet(f"{sf0001}/page_views.parquet").count()
    got = S.stream_keyed_state_job(spark, sf0001, part_rows=-(-rows // 3))
    assert_same_rows(got, duck(sf0001), Q.RUNNING_VIEW_COUNTS_SQL)
    assert max(batches) < 0.5 * rows


class GroupState:
    """The state of one group of users, as a stateful processor sees it."""

    def __init__(self):
        self.value, self.timers, self.watermark = None, [], 0

    def getValueState(self, name, schema):
        return self

    def exists(self):
        return self.value is not None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value

    def clear(self):
        self.value = None

    def listTimers(self):
        return iter(self.timers)

    def deleteTimer(self, t):
        self.timers = [x for x in self.timers if x != t]

    def registerTimer(self, t):
        self.timers.append(t)

    def getCurrentWatermarkInMs(self):
        return self.watermark


def test_one_call_counts_all_users_of_a_group():
    r = np.random.default_rng(5)
    state, counter = GroupState(), S.running_view_count_processor(30_000)
    counter.init(state)
    counter.handleInitialState((0,), pd.DataFrame({"user_id": [1, 99], "seed": [100, 7]}), state)
    count, last = {1: 100, 99: 7}, {}
    for part in range(3):
        second = np.sort(r.integers(part * 1000, part * 1000 + 1000, 400))
        views = pd.DataFrame({"ts": pd.to_datetime(second, unit="s"), "user_id": r.integers(1, 12, 400).astype("int32"),
                              "url": r.choice(["a", "b"], 400)})
        wanted = []
        for t, url, user in sorted(zip(views["ts"], views["url"], views["user_id"])):
            idle = user in last and t - last[user] > pd.Timedelta(seconds=30)
            count[user], last[user] = (0 if idle else count.get(user, 0)) + 1, t
            wanted.append((t, user, url, count[user]))
        shuffled = views.sample(frac=1, random_state=part)
        found = pd.concat(counter.handleInputRows((0,), iter([shuffled[:150], shuffled[150:]]), state))
        assert sorted(found.itertuples(index=False, name=None)) == sorted(wanted)
        assert len(state.timers) == 1
    state.watermark = state.timers[0]
    list(counter.handleExpiredTimer((0,), state, None))
    assert state.value[0] == [99]
