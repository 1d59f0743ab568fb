"""Clickstream jobs against reference SQL, and edge cases on small built rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemill.plans import clickstream as C
from tidemill.plans import clickstream_sql as Q

from .conftest import assert_same_rows, duck

CASES = [
    ("click_log_parse", C.click_log_parse_job, Q.CLICK_LOG_PARSE_SQL),
    ("sessionize_gap", C.sessionize_gap_job, Q.GAP_SESSIONS_SQL),
    ("sessionize_anchored", C.sessionize_anchored_job, Q.ANCHORED_SESSIONS_SQL),
    ("session_summary", C.session_summary_job, Q.SESSION_SUMMARY_SQL),
    ("session_labels", C.session_labels_job, Q.SESSION_LABELS_SQL),
    ("url_views_by_label", C.url_views_by_label_job, Q.URL_VIEWS_BY_LABEL_SQL),
    ("top_hosts", C.top_hosts_job, Q.TOP_HOSTS_SQL),
    ("hourly_event_pivot", C.hourly_event_pivot_job, Q.HOURLY_EVENT_PIVOT_SQL),
    ("daily_session_rollup", C.daily_session_rollup_job, Q.DAILY_SESSION_ROLLUP_SQL),
    ("returning_cookies", C.returning_cookies_job, Q.RETURNING_COOKIES_SQL),
    ("url_parameter_usage", C.url_parameter_usage_job, Q.URL_PARAMETER_USAGE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


def _lines(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_parse_keeps_only_exact_lines(spark):
    # Made-up log lines for the test, covering each rejection rule.
    lines = [
        "#v2|log_type|log_server_time|cookie|ip|url",
        "", "   ",
        "pageview|2026-03-02 00:10:15|c1|1.1.1.1|http://a.test/x",
        "PageView|2026-03-02 00:10:15|c1|1.1.1.1|http://a.test/x",
        "click|2026-03-02T00:10:15Z|c1|1.1.1.1|http://a.test/x",
        "click|2026-03-02 00:10|c1|1.1.1.1|http://a.test/x",
        "click|2026-02-30 00:10:15|c1|1.1.1.1|http://a.test/x",
        "click|2026-03-02 00:10:16|c1|1.1.1.1|http://a.test/x|extra",
        "click|2026-03-02 00:10:17| c1|1.1.1.1|-",
        "click|2026-03-02 00:10:17| c1|1.1.1.1|-",
    ]
    rows = C.parse_click_log(_lines(spark, lines)).collect()
    assert [(r.log_type, r.cookie, r.url) for r in rows] == [
        ("pageview", "c1", "http://a.test/x"), ("click", " c1", "-"), ("click", " c1", "-")]


def _events(spark, rows):
    return spark.createDataFrame(
        [(t, dt.datetime(2026, 3, 2, 12, 0) + dt.timedelta(seconds=s), c, "ip", u) for t, s, c, u in rows],
        "log_type string, ts timestamp, cookie string, ip string, url string")


def test_gap_of_exactly_1800_stays_in_session(spark):
    ev = _events(spark, [("pageview", 0, "a", "u"), ("click", 1800, "a", "u"),
                         ("click", 3601, "a", "u"), ("click", 3601, "a", "u"), ("pageview", 10, "b", "u")])
    base = dt.datetime(2026, 3, 2, 12, 0)
    for bucket in (60, 3600, 86400):
        out = C.sessionize_gap(ev, 1800, bucket_seconds=bucket)
        starts = sorted((r.cookie, int((r.session_start - base).total_seconds())) for r in out.collect())
        assert starts == [("a", 0), ("a", 0), ("a", 3601), ("a", 3601), ("b", 10)]


def test_anchored_sessions_cut_from_first_event(spark):
    ev = _events(spark, [("pageview", 0, "a", "u"), ("click", 1200, "a", "u"), ("click", 2400, "a", "u")])
    gap = C.sessionize_gap(ev, 1800).select("session_start").distinct().count()
    anchored = C.sessionize_anchored(ev, 1800)
    assert gap == 1
    assert anchored.select("session_start").distinct().count() == 2
    assert sorted(r.elapsed_minutes for r in anchored.collect()) == [0, 0, 20]


def test_anchored_starts_go_on_over_batches():
    r = np.random.default_rng(2)
    rows = sorted({(f"k{r.integers(0, 8)}", int(t)) for t in r.integers(-5000, 5000, 600)})
    wanted = []
    for k, t in rows:
        if not wanted or wanted[-1][0] != k or t - wanted[-1][1] > 60:
            wanted.append((k, t))
    for size in (1, 7, 1000):
        batches = pa.table({"_k": [k for k, _ in rows], "_t": [t for _, t in rows]}).to_batches(size)
        found = pa.Table.from_batches(C._anchored_starts(60)(iter(batches))).to_pylist()
        assert [(x["_k"], x["_t"]) for x in found] == wanted


def test_anchored_sessions_equal_a_walk_over_each_cookie(spark):
    r = np.random.default_rng(4)
    rows = [("click", int(s), f"k{i % 5}", "u") for i, s in enumerate(r.integers(-2_000_000_000, -1_999_900_000, 800))]
    base, start, before = dt.datetime(2026, 3, 2, 12, 0), {}, None
    for k, s in sorted({(k, s) for _, s, k, _ in rows}):
        start[k, s] = before = before if before and before[0] == k and s - before[1] <= 1800 else (k, s)
    found = C.sessionize_anchored(_events(spark, rows), 1800).collect()
    assert len(found) == len(rows)
    for x in found:
        s, begun = (int((t - base).total_seconds()) for t in (x.ts, x.session_start))
        assert start[x.cookie, s] == (x.cookie, begun) and x.elapsed_minutes == (s - begun) // 60


def test_session_labels_never_multiply(spark):
    ev = _events(spark, [("pageview", 0, "a", "https://www.x.test/p"), ("click", 5, "a", "https://www.x.test/q")])
    summary = C.session_summary(C.sessionize_gap(ev, 1800))
    domains = spark.createDataFrame([("www.x.test", "level1")], "host string, label string")
    cookies = spark.createDataFrame([("a", "z"), ("a", "b"), ("a", None), ("a", "b")], "cookie string, label string")
    out = C.session_labels(summary, domains, cookies).collect()
    assert len(out) == 1
    assert (out[0].cookie_label, out[0].domain_label, out[0].pageview_count, out[0].click_count) == ("b", "level1", 1, 1)


def test_rollup_labels(spark):
    labelled = spark.createDataFrame(
        [(dt.datetime(2026, 3, 2, 1), "l1", 2), (dt.datetime(2026, 3, 2, 2), "-", 3)],
        "session_start timestamp, domain_label string, pageview_count int")
    out = {(r.day, r.domain_label): (r.sessions, r.pageviews, r.grouping_id)
           for r in C.daily_session_rollup(labelled).collect()}
    assert out[("ALL", "ALL")] == (2, 5, 3)
    assert out[("2026-03-02", "ALL")] == (2, 5, 1)
    assert out[("2026-03-02", "l1")] == (1, 2, 0)


def test_url_buckets_rules(spark):
    ev = _events(spark, [("pageview", i, "a", u) for i, u in enumerate(
        ["https://a.test", "http://a.test", "HTTPS://a.test", "ftp://b", "-", ""])])
    out = {r.url: r.bucket for r in C.url_buckets(ev, 8).collect()}
    assert out["https://a.test"] == 1
    assert all(0 <= b < 8 and b != 1 for u, b in out.items() if not u.startswith("https"))


def test_approx_event_counts_range_holds(spark, sf001):
    ev = C.click_log_parse_job(spark, sf001)
    exact = {r.log_type: r["count"] for r in ev.groupBy("log_type").count().collect()}
    est = C.approx_event_counts(ev, 0.1, seed=3).collect()
    assert {r.log_type for r in est} <= set(exact)
    for r in est:
        assert r.low <= r.estimate <= r.high


def test_approx_daily_visitors_within_bound(spark, sf001):
    ev = C.click_log_parse_job(spark, sf001)
    exact = {r.day: r.n for r in ev.groupBy(F.to_date("ts").alias("day")).agg(
        F.count_distinct("cookie").alias("n")).collect()}
    for r in C.approx_daily_visitors(ev, 0.05).collect():
        assert abs(r.visitors - exact[r.day]) <= 0.15 * exact[r.day]


def test_parsers_split_each_line_once(spark, sf0001):
    """The parsed plan holds one split per line, not one per later condition."""
    from tidemill.plans import pageviews as P
    for df in (C.click_log_parse_job(spark, sf0001), P.pageview_parse_job(spark, sf0001)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("split(") == 1


def test_parameters_of_awkward_urls(spark):
    urls = ["http://a.test/?x=1&x=2&&y", "http://a.test/?x=1&x=2&&y", "/p?X=1#?z=1", "/p#a?z=1", "/p?a=b=c&=v&x=", "-", "/p?", None, "/p?q?r=1"]
    found = C.url_parameter_usage(spark.createDataFrame([(u,) for u in urls], "url string")).collect()
    assert sorted(map(tuple, found)) == [("", 1, 1), ("X", 1, 1), ("a", 1, 1), ("q?r", 1, 1), ("x", 3, 3), ("y", 2, 0)]
