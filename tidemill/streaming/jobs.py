"""Structured Streaming jobs over the page-view feed, the click log and basket lines.

Each job reads a table as a stream (staged as files, one micro-batch per file), keeps
its progress and state under a checkpoint folder, and writes to an idempotent
batch-folder sink (see ``tidemill.streaming.sinks``). Running a job a second time with
the same checkpoint resumes where it stopped.

Sliding-window metrics keep *per-pane* partial aggregates in the state store
(pane = gcd(length, slide) seconds) and expand panes into windows when the table is
read, so a 10-minute window sliding every 2 seconds keeps one state row per pane and
key instead of 300 copies of every input row.
"""

from __future__ import annotations

import os
from math import gcd

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from ..functions.text import url_host
from ..operators.windows import sliding_sums
from ..plans.baskets import parse_baskets
from ..plans.clickstream import LOG_SCHEMA, parse_click_log
from ..plans.pageviews import FEED_SCHEMA, VIEW_COLUMNS, parse_page_views
from ..session import ensure_utc, scratch_path
from ..sources.tables import table_path
from .replay import file_stream, replay_by_size, replay_parts, replay_slices, run_available, stage_parts
from .sinks import BatchFolderSink, CompleteSnapshotSink, KeyedUpdateSink
from .table_source import AppendOnlyParquetSource

EMPTY_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(df: DataFrame, sink, checkpoint: str, mode: str = "update", name: str | None = None):
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint) \
        .foreachBatch(sink).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    return writer.start()


# ---------------------------------------------------------------------------------------
# Pane state for windowed counts
# ---------------------------------------------------------------------------------------

def pane_aggregates(views: DataFrame, keys: list[str], pane_seconds: int,
                    measures: dict[str, Column]) -> DataFrame:
    """Streaming per-pane sums of ``measures`` per key, kept in the state store.

    Rows count however late they arrive, so state is kept for every pane: one row per pane
    and key.
    """
    panes = views.groupBy(
        F.window("ts", f"{pane_seconds} seconds").alias("_w"), *keys).agg(
        *[F.sum(m).alias(n) for n, m in measures.items()])
    return panes.select(F.col("_w.start").alias("pane_start"), *keys, *measures.keys())


def windows_from_panes(panes: DataFrame, keys: list[str], length: int, slide: int,
                       measures: list[str]) -> DataFrame:
    """Expand stored pane sums into sliding windows ending at multiples of ``slide``."""
    return sliding_sums(panes, "pane_start", keys, length, slide, {m: F.col(m) for m in measures})


def _views_stream(spark: SparkSession, folder: str) -> DataFrame:
    return parse_page_views(file_stream(spark, folder, FEED_SCHEMA))


def run_pageview_monitor(spark: SparkSession, source: str, checkpoint: str, table: str) -> None:
    """One run of the live monitor: per-second view counts per URL, upserted into ``table``."""
    counts = _views_stream(spark, source).groupBy(
        F.window("ts", "1 second").alias("_w"), "url").agg(F.count(F.lit(1)).alias("views"))
    counts = counts.select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                           "url", "views")
    run_available(_start(counts, KeyedUpdateSink(table, ["window_start", "url"]), checkpoint))


MONITOR_SCHEMA = "window_start timestamp, window_end timestamp, url string, views bigint"


def read_monitor_table(spark: SparkSession, table: str) -> DataFrame:
    return KeyedUpdateSink(table, ["window_start", "url"]).read_current(spark, MONITOR_SCHEMA) \
        .select("window_start", "window_end", "url", "views")


def run_error_panes(spark: SparkSession, source: str, checkpoint: str, table: str,
                    length: int = 50, slide: int = 3) -> None:
    """One run of the streaming error count: non-200 views per URL and pane, in state."""
    g = gcd(length, slide)
    panes = pane_aggregates(_views_stream(spark, source), ["url"], g,
                            {"errors": (F.col("status") != 200).cast("long")})
    run_available(_start(panes, KeyedUpdateSink(table, ["pane_start", "url"]), checkpoint))


def read_error_windows(spark: SparkSession, table: str, length: int = 50, slide: int = 3) -> DataFrame:
    panes = KeyedUpdateSink(table, ["pane_start", "url"]).read_current(
        spark, "pane_start timestamp, url string, errors bigint")
    return windows_from_panes(panes, ["url"], length, slide, ["errors"]) \
        .select("window_start", "window_end", "url", "errors")


def url_tokens(feed: DataFrame) -> DataFrame:
    """Tokens of the URL (text before the first tab or space) of each feed line.

    Split at '/', ':', '.', '?', '&', '=' and ','; empty tokens dropped; case kept.
    """
    url = F.regexp_extract(F.col("line"), r"^[^\t ]*", 0)
    return feed.select("ts", F.explode(F.split(url, r"[/:.?&=,]", -1)).alias("token")) \
        .where(F.col("token") != "")


def run_token_panes(spark: SparkSession, source: str, checkpoint: str, table: str,
                    length: int = 600, slide: int = 2) -> None:
    g = gcd(length, slide)
    tokens = url_tokens(file_stream(spark, source, FEED_SCHEMA))
    panes = pane_aggregates(tokens, ["token"], g, {"occurrences": F.lit(1).cast("long")})
    run_available(_start(panes, KeyedUpdateSink(table, ["pane_start", "token"]), checkpoint))


def read_token_windows(spark: SparkSession, table: str, length: int = 600, slide: int = 2) -> DataFrame:
    panes = KeyedUpdateSink(table, ["pane_start", "token"]).read_current(
        spark, "pane_start timestamp, token string, occurrences bigint")
    return windows_from_panes(panes, ["token"], length, slide, ["occurrences"]) \
        .select("window_start", "window_end", "token", "occurrences")


# ---------------------------------------------------------------------------------------
# Keyed state: running view count per user with seeds and idle expiry
# ---------------------------------------------------------------------------------------

#: Views of all users that arrive together; one user's are held by one task.
VIEWS_AT_ONCE = 1_000_000

#: Groups of users that keep their running counts together. A checkpoint is only valid for one number.
USER_GROUPS = 1024

RUNNING_SCHEMA = T.StructType([
    T.StructField("ts", T.TimestampType()), T.StructField("user_id", T.IntegerType()),
    T.StructField("url", T.StringType()), T.StructField("running_count", T.LongType())])


def running_view_count_processor(idle_ms: int = 30_000) -> StatefulProcessor:
    """A stateful processor for running view counts of a group of users (see ``RunningViewCount``).

    The class is defined inside this factory so that Python workers receive it by value
    and need no installed copy of this package.
    """

    class RunningViewCount(StatefulProcessor):
        """Per user: add 1 per view in (ts, url) order and emit the new count.

        A view more than ``idle_ms`` after the user's previous view finds the state expired and
        starts again from 0. A seeded count is taken as set at the user's first view. The state
        of a group is one row per user. Users leave it once the watermark passes their idle limit,
        at the group's next views or by an event-time timer, so it stays bounded by the number of
        recently active users.
        """

        #: Stands for the last view of a seeded user who has had none, so that the seed can't expire.
        UNSEEN = 1 << 62

        def __init__(self, idle_ms: int = 30_000):
            self.idle_ms = idle_ms

        def init(self, handle: StatefulProcessorHandle) -> None:
            self.handle = handle
            self.state = handle.getValueState(
                "running", "user_id array<int>, count array<bigint>, last_us array<bigint>")

        def known(self) -> pd.DataFrame:
            """``count`` and ``last_us`` by ``user_id``."""
            user_id, count, last_us = self.state.get() if self.state.exists() else ((), (), ())
            return pd.DataFrame({"count": np.array(count, "int64"), "last_us": np.array(last_us, "int64")},
                                index=np.array(user_id, "int64"))

        def keep(self, users: pd.DataFrame, timerValues) -> None:
            """Store those of ``users`` whose count the watermark has not let expire."""
            users = users[users["last_us"] >= (timerValues.getCurrentWatermarkInMs() - self.idle_ms) * 1000]
            if len(users):
                self.state.update((users.index.tolist(), users["count"].tolist(), users["last_us"].tolist()))
            else:
                self.state.clear()

        def handleInitialState(self, key, initialState, timerValues) -> None:
            seeds = pd.DataFrame({"count": initialState["seed"].to_numpy("int64"), "last_us": self.UNSEEN},
                                 index=initialState["user_id"].to_numpy("int64"))
            self.keep(pd.concat([self.known(), seeds]), timerValues)

        def handleInputRows(self, key, rows, timerValues):
            pdf = pd.concat(list(rows), ignore_index=True)
            pdf = pdf.sort_values(["user_id", "ts", "url"], kind="stable", ignore_index=True)
            ts = pd.to_datetime(pdf["ts"])
            if ts.dt.tz is not None:
                ts = ts.dt.tz_convert("UTC").dt.tz_localize(None)
            us = ts.to_numpy("datetime64[us]").astype("int64")
            user = pdf["user_id"].to_numpy("int64")
            first = np.append(True, user[1:] != user[:-1])
            known = self.known()
            before = known.reindex(user[first], fill_value=0)
            previous = np.append(0, us[:-1])
            previous[first] = before["last_us"]
            idle = us - previous > self.idle_ms * 1000
            carried = np.zeros(len(us), "int64")
            carried[first] = np.where(idle[first], 0, before["count"])
            runs = np.flatnonzero(first | idle)
            run = np.cumsum(first | idle) - 1
            running = np.arange(1, len(us) + 1) - runs[run] + carried[runs][run]
            last = np.append(first[1:], True)
            seen = pd.DataFrame({"count": running[last], "last_us": us[last]}, index=user[last])
            users = pd.concat([known.drop(seen.index, errors="ignore"), seen])
            self.keep(users, timerValues)
            for t in list(self.handle.listTimers()):
                self.handle.deleteTimer(t)
            latest = users["last_us"][users["last_us"] < self.UNSEEN].max()
            self.handle.registerTimer(int(latest) // 1000 + self.idle_ms + 1)
            yield pd.DataFrame({"ts": pdf["ts"], "user_id": pdf["user_id"], "url": pdf["url"],
                                "running_count": running})

        def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
            self.keep(self.known(), timerValues)
            return iter([])

        def close(self) -> None:
            pass

    return RunningViewCount(idle_ms)


def running_view_counts(views: DataFrame, seeds: DataFrame, idle_seconds: int = 30,
                        late: str = "2 hours") -> DataFrame:
    """Streaming per-user running counts seeded from ``seeds`` (``user_id``, ``seed``).

    Users are counted in ``USER_GROUPS`` groups, as a call to Python for each user and batch takes
    far longer than counting the user's views.
    """
    spark = views.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    group = F.pmod(F.xxhash64(F.col("user_id").cast("int")), F.lit(USER_GROUPS)).cast("int").alias("user_group")
    return views.withWatermark("ts", late).select("ts", "user_id", "url", group).groupBy("user_group") \
        .transformWithStateInPandas(
            statefulProcessor=running_view_count_processor(idle_seconds * 1000),
            outputStructType=RUNNING_SCHEMA, outputMode="Append", timeMode="EventTime",
            initialState=seeds.select("user_id", "seed", group).groupBy("user_group"))


# ---------------------------------------------------------------------------------------
# Jobs over a table folder
# ---------------------------------------------------------------------------------------

def _feed(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(base, "page_views"))


def _dirs(spark: SparkSession, name: str) -> tuple[str, str, str]:
    root = scratch_path(spark, name)
    return os.path.join(root, "source"), os.path.join(root, "checkpoint"), os.path.join(root, "table")


def pageview_monitor_job(spark: SparkSession, base: str, parts: int = 2) -> DataFrame:
    """Stream the feed in sittings: each part arrives, the monitor runs and stops, and
    the next run resumes from the checkpoint."""
    source, checkpoint, table = _dirs(spark, "pageview-monitor")
    replay_parts(_feed(spark, base), source, parts, "ts",
                 lambda: run_pageview_monitor(spark, source, checkpoint, table))
    return read_monitor_table(spark, table)


def stream_recovery_job(spark: SparkSession, base: str, parts: int = 2) -> DataFrame:
    """Streaming error counts stopped mid-stream and restarted from the checkpoint."""
    source, checkpoint, table = _dirs(spark, "stream-recovery")
    replay_parts(_feed(spark, base), source, parts, "ts",
                 lambda: run_error_panes(spark, source, checkpoint, table))
    return read_error_windows(spark, table)


def stream_sliding_word_count_job(spark: SparkSession, base: str, parts: int = 3) -> DataFrame:
    source, checkpoint, table = _dirs(spark, "url-tokens")
    replay_parts(_feed(spark, base), source, parts, "ts",
                 lambda: run_token_panes(spark, source, checkpoint, table))
    return read_token_windows(spark, table)


def stream_keyed_state_job(spark: SparkSession, base: str, part_rows: int = VIEWS_AT_ONCE) -> DataFrame:
    """Seeded per-user running counts (user 1 starts at 100, user 2 at 50).

    The feed arrives in parts, and the state carries each user's count from one to the next, so a
    task holds at most one part of a user's views.
    """
    source, checkpoint, table = _dirs(spark, "running-views")
    seeds = spark.createDataFrame([(1, 100), (2, 50)], "user_id int, seed bigint")
    sink = BatchFolderSink(table)

    def run(part: str) -> None:
        out = running_view_counts(_views_stream(spark, part), seeds)
        # The next part clears expired state; a batch without views would start every task again for it.
        empty_batches = spark.conf.get(EMPTY_BATCHES)
        spark.conf.set(EMPTY_BATCHES, "false")
        try:
            query = _start(out, sink, checkpoint, mode="append")
        finally:
            spark.conf.set(EMPTY_BATCHES, empty_batches)
        run_available(query)

    replay_by_size(_feed(spark, base), source, part_rows, "ts", run)
    return sink.read(spark, RUNNING_SCHEMA)


def stream_mod_key_count_job(spark: SparkSession, base: str, parts: int = 5) -> DataFrame:
    """The feed replayed as a sequence of batches, counted by ``user_id mod 10``."""
    source, checkpoint, table = _dirs(spark, "mod-key")
    sink = KeyedUpdateSink(table, ["key"])

    def run() -> None:
        counts = _views_stream(spark, source).groupBy(
            F.pmod("user_id", F.lit(10)).cast("int").alias("key")).agg(F.count(F.lit(1)).alias("rows"))
        run_available(_start(counts, sink, checkpoint))

    replay_parts(_feed(spark, base), source, parts, "ts", run)
    return sink.read_current(spark, "key int, rows bigint").select("key", "rows")


def host_views_two_sources_job(spark: SparkSession, base: str) -> DataFrame:
    """Page views of the click log and of the page-view feed merged into one stream."""
    ensure_utc(spark)
    root = scratch_path(spark, "two-sources")
    log_src, feed_src = os.path.join(root, "log"), os.path.join(root, "feed")
    spark.read.schema(LOG_SCHEMA).parquet(table_path(base, "visit_log")).write.parquet(
        os.path.join(log_src, "part-00000"))
    stage_parts(_feed(spark, base), feed_src, 2, "ts")
    log_views = parse_click_log(file_stream(spark, log_src, LOG_SCHEMA), types=("pageview",)).select("url")
    feed_views = _views_stream(spark, feed_src).select("url")
    merged = log_views.unionByName(feed_views)
    counts = merged.select(url_host(F.col("url")).alias("host")).where(F.col("host").isNotNull()) \
        .groupBy("host").agg(F.count(F.lit(1)).alias("views"))
    sink = KeyedUpdateSink(os.path.join(root, "table"), ["host"])
    run_available(_start(counts, sink, os.path.join(root, "checkpoint")))
    return sink.read_current(spark, "host string, views bigint").select("host", "views")


def stream_file_sink_job(spark: SparkSession, base: str, parts: int = 3) -> DataFrame:
    """Each micro-batch of parsed views written to its own folder; read back combined."""
    source, checkpoint, table = _dirs(spark, "view-batches")
    sink = BatchFolderSink(table)
    replay_parts(_feed(spark, base), source, parts, "ts", lambda: run_available(
        _start(_views_stream(spark, source), sink, checkpoint, mode="append")))
    return sink.read(spark, ", ".join(f"{c} {t}" for c, t in zip(
        VIEW_COLUMNS, ["timestamp", "string", "int", "int", "int"]))).select(*VIEW_COLUMNS)


def stream_event_count_job(spark: SparkSession, base: str) -> DataFrame:
    """Events received per batch from a spool folder of click-log files."""
    ensure_utc(spark)
    root = scratch_path(spark, "spool")
    spool = os.path.join(root, "spool")
    lines = spark.read.schema(LOG_SCHEMA).parquet(table_path(base, "visit_log"))
    sink = BatchFolderSink(os.path.join(root, "counts"))

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        sink(batch.agg(F.count(F.lit(1)).alias("events")).select(
            F.lit(batch_id).cast("long").alias("batch"), "events"), batch_id)

    # Spool files arrive one set per collector flush; here the log is cut into four flushes by hash.
    flushes = [lines.where(F.pmod(F.xxhash64("line"), F.lit(4)) == i) for i in range(4)]
    replay_slices(flushes, spool, lambda: run_available(_start(
        parse_click_log(file_stream(spark, spool, LOG_SCHEMA)), count_batch,
        os.path.join(root, "checkpoint"), mode="append")))
    return sink.read(spark, "batch bigint, events bigint").select("batch", "events")


def stream_batch_word_count_job(spark: SparkSession, base: str) -> DataFrame:
    """Word counts within each micro-batch of basket lines (not cumulative)."""
    root = scratch_path(spark, "batch-words")
    src = os.path.join(root, "source")
    lines = spark.read.schema("line string").parquet(table_path(base, "basket_lines"))
    sink = BatchFolderSink(os.path.join(root, "counts"))

    def count_words(batch: DataFrame, batch_id: int) -> None:
        words = batch.select(F.explode(F.split("line", " ", -1)).alias("word")).where(F.col("word") != "")
        sink(words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
             .select(F.lit(batch_id).cast("long").alias("batch"), "word", "n"), batch_id)

    slices = [lines.where(F.pmod(F.xxhash64("line"), F.lit(3)) == i) for i in range(3)]
    replay_slices(slices, src, lambda: run_available(_start(
        file_stream(spark, src, "line string"), count_words, os.path.join(root, "checkpoint"),
        mode="append")))
    return sink.read(spark, "batch bigint, word string, n bigint").select("batch", "word", "n")


def stream_running_count_job(spark: SparkSession, base: str, text: str = "good") -> DataFrame:
    """All-time basket counts for items containing ``text``, every item in every update."""
    root = scratch_path(spark, "running-items")
    src = os.path.join(root, "source")
    lines = spark.read.schema("line string").parquet(table_path(base, "basket_lines"))
    sink = CompleteSnapshotSink(os.path.join(root, "table"))

    def run() -> None:
        baskets = parse_baskets(file_stream(spark, src, "line string"), with_id=False)
        items = baskets.select(F.explode("items").alias("item")).where(F.col("item").contains(text))
        counts = items.groupBy("item").agg(F.count(F.lit(1)).alias("baskets"))
        run_available(_start(counts, sink, os.path.join(root, "checkpoint"), mode="complete"))

    slices = [lines.where(F.pmod(F.xxhash64("line"), F.lit(3)) == i) for i in range(3)]
    replay_slices(slices, src, run)
    return sink.read_latest(spark, "item string, baskets bigint").select("item", "baskets")


def stream_latest_value_sink_job(spark: SparkSession, base: str) -> DataFrame:
    """Latest running view count per URL kept in a key-value table (one value per key)."""
    source, checkpoint, table = _dirs(spark, "latest-values")
    sink = KeyedUpdateSink(table, ["url"])

    def run() -> None:
        counts = _views_stream(spark, source).groupBy("url").agg(F.count(F.lit(1)).alias("value"))
        run_available(_start(counts, sink, checkpoint))

    replay_parts(_feed(spark, base), source, 3, "ts", run)
    return sink.read_current(spark, "url string, value bigint").select(
        F.col("url").alias("key"), "value")


EVENT_STREAM_SCHEMA = "event_id bigint, event_type string, value double"


def run_until_caught_up(query, timeout_s: int = 600) -> None:
    """Process everything the source reports, then stop the query (a source without
    an ``availableNow`` trigger)."""
    try:
        query.processAllAvailable()
        if query.exception() is not None:
            raise query.exception()
    finally:
        query.stop()


def run_event_type_totals(spark: SparkSession, source: str, checkpoint: str, table: str) -> None:
    """Running event count and value total per event type, read through the custom source."""
    spark.dataSource.register(AppendOnlyParquetSource)
    events = spark.readStream.format(AppendOnlyParquetSource.name()).schema(EVENT_STREAM_SCHEMA) \
        .option("path", source).load()
    totals = events.groupBy("event_type").agg(F.count(F.lit(1)).alias("events"),
                                              F.sum("value").alias("value_total"))
    query = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint) \
        .foreachBatch(KeyedUpdateSink(table, ["event_type"])).start()
    run_until_caught_up(query)


def stream_custom_source_job(spark: SparkSession, base: str, parts: int = 4) -> DataFrame:
    """The events table through the user-written source in two sittings: the first half of
    its time range is staged and processed, the query stops as if it failed, the rest is
    staged, and the restarted query resumes from the checkpointed row offset. The totals
    equal those of the whole table."""
    ensure_utc(spark)
    source, checkpoint, table = _dirs(spark, "custom-source")
    events = spark.read.parquet(table_path(base, "events")).select("event_id", "ts", "event_type", "value")
    staged = events.select("event_id", "event_type", "value", "ts")
    stage_parts(staged, source, parts, "ts", 0, parts // 2)
    run_event_type_totals(spark, source, checkpoint, table)
    stage_parts(staged, source, parts, "ts", parts // 2, parts)
    run_event_type_totals(spark, source, checkpoint, table)
    return KeyedUpdateSink(table, ["event_type"]).read_current(
        spark, "event_type string, events bigint, value_total double").select(
        "event_type", "events", "value_total")


PREVIEW_SCHEMA = "batch bigint, ts timestamp, url string, status int, zip_code int, user_id int"


def stream_preview_job(spark: SparkSession, base: str, parts: int = 3, rows: int = 10) -> DataFrame:
    """The first ``rows`` parsed views of each micro-batch in (time, URL, user) order, as a
    console preview would show them, kept per batch. Each batch's preview is a per-partition
    top ``rows`` and a merge of those, never the whole batch in one task."""
    source, checkpoint, table = _dirs(spark, "view-preview")
    sink = BatchFolderSink(table)

    def preview(batch: DataFrame, batch_id: int) -> None:
        first = batch.orderBy("ts", "url", "user_id").limit(rows)
        sink(first.select(F.lit(batch_id).cast("long").alias("batch"), *VIEW_COLUMNS), batch_id)

    replay_parts(_feed(spark, base), source, parts, "ts", lambda: run_available(
        _start(_views_stream(spark, source), preview, checkpoint, mode="append")))
    return sink.read(spark, PREVIEW_SCHEMA).select("batch", *VIEW_COLUMNS)
