"""Clickstream: raw click-log lines to events, sessions, labelled sessions and reports.

The log is pipe-separated text ``log_type|log_server_time|cookie|ip|url``. Parsing keeps
page views and clicks; sessions are cut per cookie either by gap (a new session after
more than 30 idle minutes) or by anchor (a session lasts at most 30 minutes from its
first event). Sessions are summarised, labelled from a host table and a cookie table,
and rolled up per day.

A single crawler cookie may hold a large share of the log, so no step partitions by
cookie alone over raw events: gap sessions work in (cookie, hour) partitions, anchored
sessions scan each cookie's distinct timestamps (bounded by the time span, not by the
number of events), and aggregates use map-side partial aggregation.
"""

from __future__ import annotations

import logging
import os
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import is_blank, url_host
from ..operators.broadcast import broadcast_if_small
from ..operators.ordered import gap_session_start
from ..operators.partitioning import url_bucket, write_by_bucket
from ..operators.projection import evaluate_once
from ..operators.storage import publish, stored
from ..session import ensure_utc, scratch_path
from ..sources.tables import read_table, table_path

EVENT_COLUMNS = ["log_type", "ts", "cookie", "ip", "url"]
LOG_SCHEMA = "line string"
SESSION_GAP_SECONDS = 1800
KEPT_TYPES = ("pageview", "click")
# Exactly yyyy-MM-dd HH:mm:ss, nothing before or after.
LOG_TIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


# ---------------------------------------------------------------------------------------
# Parsing
# ---------------------------------------------------------------------------------------

def parse_click_log(lines: DataFrame, line_col: str = "line",
                    types: tuple[str, ...] = KEPT_TYPES) -> DataFrame:
    """Typed events from raw log lines.

    Skips blank lines and lines starting with '#'; a line must split on '|' into exactly
    five fields and carry a time of exactly ``yyyy-MM-dd HH:mm:ss`` (read as UTC).
    Only the given log types are kept, compared case-sensitively. Fields are not trimmed.
    """
    line = F.col(line_col)
    kept = lines.where(line.isNotNull() & ~is_blank(line) & ~line.startswith("#"))
    fields = evaluate_once(kept, {"_p": F.split(line, r"\|", -1)}).where(F.size("_p") == 5)
    p = F.col("_p")
    typed = evaluate_once(fields, {
        "log_type": p[0],
        "ts": F.when(p[1].rlike(LOG_TIME_RE), F.try_to_timestamp(p[1], F.lit("yyyy-MM-dd HH:mm:ss"))),
        "cookie": p[2], "ip": p[3], "url": p[4],
    })
    parsed = typed.where(F.col("ts").isNotNull() & F.col("log_type").isin(*types))
    return parsed


# ---------------------------------------------------------------------------------------
# Sessions
# ---------------------------------------------------------------------------------------

def session_id(cookie: Column, start: Column) -> Column:
    """A session id fixed by (cookie, start): SHA-256 of the cookie and the start in microseconds."""
    return F.sha2(F.concat(cookie, F.lit("\u0001"), F.unix_micros(start).cast("string")), 256)


def sessionize_gap(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
                   key: str = "cookie", ts_col: str = "ts",
                   bucket_seconds: int = 3600) -> DataFrame:
    """Gap sessions: a new session at a key's first event and after every gap over ``gap_seconds``.

    An event exactly ``gap_seconds`` after the previous one stays in the session. Adds
    ``session_start`` and ``session_id``. Line order in the input does not matter.
    """
    out = gap_session_start(events, [key], ts_col, gap_seconds, bucket_seconds)
    return out.withColumn("session_id", session_id(F.col(key), F.col("session_start")))


def _anchored_starts(span_us: int):
    """The rows ``(_k, _t)`` that open a session, from batches in the order of both columns.

    A batch may hold many keys, and a key may go on in the next batch.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, start = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, times = batch.column("_k"), batch.column("_t").to_pylist()
            other = pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)
            ends = [*(np.flatnonzero(other) + 1).tolist(), len(times)]
            opened: list[int] = []
            i = bisect_right(times, start + span_us, 0, ends[0]) if keys[0].as_py() == key else 0
            for end in ends:
                while i < end:
                    opened.append(i)
                    i = bisect_right(times, times[i] + span_us, i, end)
            key = keys[-1].as_py()
            if opened:
                start = times[opened[-1]]
                yield batch.take(pa.array(opened))
    return scan


def sessionize_anchored(events: DataFrame, span_seconds: int = SESSION_GAP_SECONDS,
                        key: str = "cookie", ts_col: str = "ts") -> DataFrame:
    """Anchored sessions: a session holds the events at most ``span_seconds`` after its first.

    Each cut depends on the previous one, so the cut is a sequential scan per key. The scan
    runs over the key's *distinct* timestamps only (one row per key and time, after
    map-side deduplication), which is bounded by the time span and timestamp precision
    rather than by the number of events. It takes all keys of a partition in one go and gives one
    row per session. Sessions of a key start more than a span apart, so an event's session is one
    of two: that which starts in the event's own stretch of ``span_seconds``, or in the one
    before. Adds ``session_start``, ``session_id`` and ``elapsed_minutes``.
    """
    span_us = span_seconds * 1_000_000

    def stretch(t: str) -> Column:
        return F.col(t) - F.pmod(F.col(t), F.lit(span_us))

    times = events.select(F.col(key).alias("_k"), F.unix_micros(F.col(ts_col)).alias("_t")).where(F.col("_k").isNotNull())
    ordered = times.distinct().repartition("_k").sortWithinPartitions("_k", "_t")
    starts = ordered.mapInArrow(_anchored_starts(span_us), ordered.schema)
    near = starts.select("_k", "_t", F.explode(F.array(stretch("_t"), stretch("_t") + span_us)).alias("_b"))
    near = stored(near.groupBy("_k", "_b").agg(F.min("_t").alias("_before"), F.max("_t").alias("_s")), "session-starts")
    ev = events.withColumn("_t", F.unix_micros(F.col(ts_col)))
    joined = ev.join(near, (ev[key] == near["_k"]) & (stretch("_t") == near["_b"]), "inner")
    joined = joined.withColumn("_s", F.when(F.col("_t") < F.col("_s"), F.col("_before")).otherwise(F.col("_s")))
    start = F.timestamp_micros(F.col("_s"))
    return joined.select(
        *[ev[c] for c in events.columns],
        start.alias("session_start"),
        session_id(ev[key], start).alias("session_id"),
        F.floor((F.col("_t") - F.col("_s")) / F.lit(60_000_000)).cast("int").alias("elapsed_minutes"),
    )


def session_summary(sessions: DataFrame) -> DataFrame:
    """One row per gap session: landing event's ip, url and host, and per-type event counts.

    The landing event is the one at ``session_start``; ties go to the least url, then the
    least ip. All aggregates merge partially on the map side, so one huge session is
    still spread over many tasks.
    """
    agg = sessions.groupBy("cookie", "session_start").agg(
        F.min(F.struct("ts", "url", "ip")).alias("_landing"),
        F.count_if(F.col("log_type") == "pageview").cast("int").alias("pageview_count"),
        F.count_if(F.col("log_type") == "click").cast("int").alias("click_count"),
    )
    return agg.select(
        session_id(F.col("cookie"), F.col("session_start")).alias("session_id"),
        "session_start",
        "cookie",
        F.col("_landing.ip").alias("ip"),
        F.col("_landing.url").alias("landing_url"),
        url_host(F.col("_landing.url")).alias("domain"),
        "pageview_count",
        "click_count",
    )


def cookie_label_lookup(cookie_labels: DataFrame) -> DataFrame:
    """One label per cookie: the least non-null label in binary order (exact cookie match)."""
    return cookie_labels.where(F.col("label").isNotNull()).groupBy("cookie").agg(
        F.min("label").alias("cookie_label"))


def session_labels(summary: DataFrame, domain_labels: DataFrame,
                   cookie_labels: DataFrame, default_domain_label: str = "-") -> DataFrame:
    """Attach the landing host's label (default '-') and the cookie's label (null if none).

    Both label tables are reduced to one row per key before joining, so label rows never
    multiply sessions. The host table is broadcast only when it is proven small.
    """
    hosts = domain_labels.select(F.col("host").alias("_host"), F.col("label").alias("_dlabel")) \
        .groupBy("_host").agg(F.min("_dlabel").alias("_dlabel"))
    with_domain = summary.join(broadcast_if_small(hosts), summary["domain"] == F.col("_host"), "left")
    with_cookie = with_domain.join(cookie_label_lookup(cookie_labels), "cookie", "left")
    return with_cookie.select(
        "session_id", "session_start", "cookie", "cookie_label", "ip", "landing_url",
        "pageview_count", "click_count", "domain",
        F.coalesce(F.col("_dlabel"), F.lit(default_domain_label)).alias("domain_label"),
    )


# ---------------------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------------------

def url_views_by_label(events: DataFrame, cookie_labels: DataFrame, label: str) -> DataFrame:
    """Page views per URL by cookies carrying ``label`` exactly; each view counted once."""
    cookies = cookie_labels.where(F.col("label") == F.lit(label)).select("cookie").distinct()
    views = events.where(F.col("log_type") == "pageview").join(
        broadcast_if_small(cookies), "cookie", "left_semi")
    return views.groupBy("url").agg(F.count(F.lit(1)).alias("views")).orderBy(F.col("url").desc())


def top_hosts(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hosts with the most events; rank by count descending, then host ascending."""
    counts = events.select(url_host(F.col("url")).alias("host")).where(F.col("host").isNotNull()) \
        .groupBy("host").agg(F.count(F.lit(1)).alias("events"))
    return top_k_ranked(counts, [F.col("events").desc(), F.col("host").asc()], k) \
        .select("rank", "host", "events")


def top_k_ranked(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank column.

    ``orderBy().limit()`` plans as a per-partition top-k plus a merge of at most ``k`` rows
    per partition; only those ``k`` rows are numbered.
    """
    from pyspark.sql import Window
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def hourly_event_pivot(events: DataFrame, types: tuple[str, ...] = KEPT_TYPES) -> DataFrame:
    """Events per UTC hour, one column per log type; an absent type in an hour is null."""
    return events.groupBy(F.date_trunc("hour", F.col("ts")).alias("hour")) \
        .pivot("log_type", list(types)).agg(F.count(F.lit(1)))


def daily_session_rollup(labelled: DataFrame) -> DataFrame:
    """Sessions and page views per (day, domain label), per day, and overall.

    A rolled-up column shows 'ALL'; a real null would show 'UNKNOWN'. ``grouping_id`` is
    the subtotal bit mask (0 detail, 1 day subtotal, 3 grand total).
    """
    base = labelled.select(F.date_format("session_start", "yyyy-MM-dd").alias("day"),
                           "domain_label", "pageview_count")
    agg = base.rollup("day", "domain_label").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("pageview_count").cast("long").alias("pageviews"),
        F.grouping_id().cast("int").alias("grouping_id"),
        F.grouping("day").alias("_gd"), F.grouping("domain_label").alias("_gl"),
    )
    return agg.select(
        F.when(F.col("_gd") == 1, F.lit("ALL")).otherwise(F.coalesce("day", F.lit("UNKNOWN"))).alias("day"),
        F.when(F.col("_gl") == 1, F.lit("ALL")).otherwise(
            F.coalesce("domain_label", F.lit("UNKNOWN"))).alias("domain_label"),
        "sessions", "pageviews", "grouping_id",
    )


def returning_cookies(events: DataFrame, first_week: tuple[str, str],
                      last_week: tuple[str, str]) -> DataFrame:
    """Cookies with an event in both half-open UTC ranges ``[start, end)``."""
    ts = F.col("ts")
    in_first = (ts >= F.to_timestamp(F.lit(first_week[0]))) & (ts < F.to_timestamp(F.lit(first_week[1])))
    in_last = (ts >= F.to_timestamp(F.lit(last_week[0]))) & (ts < F.to_timestamp(F.lit(last_week[1])))
    flagged = events.where(in_first | in_last).groupBy("cookie").agg(
        F.max(in_first.cast("int")).alias("_f"), F.max(in_last.cast("int")).alias("_l"))
    return flagged.where((F.col("_f") == 1) & (F.col("_l") == 1)).select("cookie")


def approx_daily_visitors(events: DataFrame, rsd: float = 0.05) -> DataFrame:
    """HyperLogLog++ estimate of distinct cookies per UTC day."""
    return events.groupBy(F.to_date("ts").alias("day")).agg(
        F.approx_count_distinct("cookie", rsd).alias("visitors"))


def approx_event_counts(events: DataFrame, fraction: float = 0.1, seed: int = 17,
                        z: float = 1.96) -> DataFrame:
    """Counts per log type estimated from an independent Bernoulli sample at rate ``fraction``.

    With k sampled events: estimate k/f and a normal-approximation range
    ``estimate ± z·sqrt(k(1−f))/f``. Only the sample is aggregated.
    """
    k = F.col("_k").cast("double")
    half = F.lit(z) * F.sqrt(k * F.lit(1 - fraction)) / F.lit(fraction)
    counts = events.sample(withReplacement=False, fraction=fraction, seed=seed) \
        .groupBy("log_type").agg(F.count(F.lit(1)).alias("_k"))
    est = k / F.lit(fraction)
    return counts.select("log_type", est.alias("estimate"), (est - half).alias("low"),
                         (est + half).alias("high"))


def url_buckets(events: DataFrame, n: int = 8) -> DataFrame:
    """Each distinct URL with its bucket: 'https' URLs in bucket 1, others hashed over the rest."""
    return events.select("url").distinct().select("url", url_bucket(F.col("url"), n).alias("bucket"))


def url_parameter_usage(events: DataFrame) -> DataFrame:
    """Each query parameter's name with the events whose URL carries it and the number of its different values.

    Names and values are compared as written. An event counts once for a name that its URL repeats; a
    parameter without ``=`` has no value. URLs are reduced to one row each before they are cut up.
    """
    urls = events.groupBy("url").agg(F.count(F.lit(1)).alias("n"))
    page = F.substring_index("url", "#", 1)
    query = F.when(F.instr(page, "?") > 0, F.substring(page, F.instr(page, "?") + 1, F.length(page)))
    pieces = F.filter(F.split(query, "&"), lambda p: p != "")
    found = urls.select("n", F.transform(pieces, lambda p: F.struct(
        F.substring_index(p, "=", 1).alias("name"),
        F.when(F.instr(p, "=") > 0, F.substring(p, F.instr(p, "=") + 1, F.length(p))).alias("value"))).alias("p"))
    names = F.transform("p", lambda x: x["name"])
    # the first piece with a name counts the URL's events
    counted = F.transform("p", lambda x, i: F.struct(
        x["name"].alias("name"), x["value"].alias("value"),
        F.when(F.array_position(names, x["name"]) == i + 1, F.col("n")).otherwise(0).alias("events")))
    values = found.select(F.inline(counted)).groupBy("name", "value").agg(F.sum("events").alias("events"))
    return values.groupBy("name").agg(F.sum("events").alias("events"), F.count("value").alias("distinct_values"))


# ---------------------------------------------------------------------------------------
# The whole job
# ---------------------------------------------------------------------------------------

def clickstream_etl(lines: DataFrame, cookie_labels: DataFrame, domain_labels: DataFrame,
                    out_dir: str, gap_seconds: int = SESSION_GAP_SECONDS, events_table: str = "click_events",
                    sessions_table: str = "click_sessions") -> tuple[DataFrame, int]:
    """Raw log lines to two published tables, events and labelled sessions, with their files under ``out_dir``.

    A rerun replaces the rows of both tables. Returns the sessions read back from storage and their
    number, observed while they are written (no extra pass).
    """
    events = publish(parse_click_log(lines), events_table, os.path.join(out_dir, "events"))
    sessions = session_labels(session_summary(sessionize_gap(events, gap_seconds)), domain_labels, cookie_labels)
    seen = Observation("sessions")
    saved = publish(sessions.observe(seen, F.count(F.lit(1)).alias("n")), sessions_table, os.path.join(out_dir, "sessions"))
    return saved, int(seen.get["n"])


# ---------------------------------------------------------------------------------------
# Jobs over a table folder
# ---------------------------------------------------------------------------------------

def _events(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return parse_click_log(spark.read.schema(LOG_SCHEMA).parquet(table_path(base, "visit_log")))


def click_log_parse_job(spark: SparkSession, base: str) -> DataFrame:
    return _events(spark, base)


def sessionize_gap_job(spark: SparkSession, base: str) -> DataFrame:
    return sessionize_gap(_events(spark, base))


def sessionize_anchored_job(spark: SparkSession, base: str) -> DataFrame:
    return sessionize_anchored(_events(spark, base))


def session_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return session_summary(sessionize_gap(_events(spark, base)))


def session_labels_job(spark: SparkSession, base: str) -> DataFrame:
    summary = session_summary(sessionize_gap(_events(spark, base)))
    return session_labels(summary, read_table(spark, base, "domain_labels"),
                          read_table(spark, base, "cookie_labels"))


def clickstream_etl_job(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    lines = spark.read.schema(LOG_SCHEMA).parquet(table_path(base, "visit_log"))
    sessions, count = clickstream_etl(lines, read_table(spark, base, "cookie_labels"),
                                       read_table(spark, base, "domain_labels"),
                                       scratch_path(spark, "clickstream"))
    logging.getLogger(__name__).info("%d sessions written", count)
    return sessions


def url_views_by_label_job(spark: SparkSession, base: str, label: str = "夜猫子") -> DataFrame:
    return url_views_by_label(_events(spark, base), read_table(spark, base, "cookie_labels"), label)


def top_hosts_job(spark: SparkSession, base: str) -> DataFrame:
    return top_hosts(_events(spark, base), 10)


def hourly_event_pivot_job(spark: SparkSession, base: str) -> DataFrame:
    return hourly_event_pivot(_events(spark, base))


def daily_session_rollup_job(spark: SparkSession, base: str) -> DataFrame:
    return daily_session_rollup(session_labels_job(spark, base))


def returning_cookies_job(spark: SparkSession, base: str) -> DataFrame:
    return returning_cookies(_events(spark, base), ("2026-03-02", "2026-03-09"),
                             ("2026-03-23", "2026-03-30"))


def approx_daily_visitors_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_daily_visitors(_events(spark, base), 0.05)


def approx_event_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_event_counts(_events(spark, base), 0.1, seed=17)


def url_buckets_job(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct URL with its bucket, read back from one folder per bucket."""
    path = scratch_path(spark, "url-buckets")
    write_by_bucket(url_buckets(_events(spark, base), 8), "bucket", path)
    return spark.read.schema("url string, bucket int").parquet(path)


def url_parameter_usage_job(spark: SparkSession, base: str) -> DataFrame:
    return url_parameter_usage(_events(spark, base))
