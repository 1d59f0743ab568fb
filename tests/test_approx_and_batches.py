"""Jobs whose results SQL cannot state exactly: approximate percentiles within their rank
error, per-batch stream counts that add up to the table totals, and rows piped through an
external command."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemill.plans import clickstream as C
from tidemill.plans import clickstream_sql as CQ
from tidemill.plans import graph as G
from tidemill.plans import weather as W
from tidemill.plans import weather_sql as WQ
from tidemill.streaming import jobs as S

from .conftest import assert_same_rows, duck


def _within_rank_error(values: list[float], estimate: float, p: float, accuracy: int) -> bool:
    """``estimate`` is an input value whose rank is within n/accuracy of p·n."""
    n = len(values)
    below = sum(v < estimate for v in values)
    at_or_below = sum(v <= estimate for v in values)
    target = p * n
    slack = n / accuracy + 1
    return estimate in values and below - slack <= target <= at_or_below + slack


def test_approx_temperature_percentiles(spark, sf001):
    got = {r.year: r for r in W.approx_temperature_percentiles_job(spark, sf001).collect()}
    exact = {r.year: r for r in W.temperature_percentiles_job(spark, sf001).collect()}
    records = duck(sf001).execute(
        f"SELECT year, mean_temp FROM ({WQ.WEATHER_RECORDS_SQL}) "
        "WHERE mean_temp IS NOT NULL AND mean_temp <> 9999.9").fetchall()
    by_year: dict = {}
    for y, v in records:
        by_year.setdefault(y, []).append(v)
    assert set(got) == set(exact)
    for y, r in got.items():
        for p, est in [(0.1, r.p10), (0.5, r.p50), (0.9, r.p90)]:
            assert _within_rank_error(by_year[y], est, p, 1000)


def test_batch_word_counts_add_up(spark, sf001):
    per_batch = S.stream_batch_word_count_job(spark, sf001)
    assert per_batch.select("batch").distinct().count() == 3
    totals = {r.word: r.n for r in per_batch.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    lines = spark.read.parquet(f"{sf001}/basket_lines.parquet").select("line")
    words = lines.select(F.explode(F.split("line", " ", -1)).alias("word")).where(F.col("word") != "")
    want = {r.word: r["count"] for r in words.groupBy("word").count().collect()}
    assert totals == want


def test_event_counts_per_flush_add_up(spark, sf001):
    counts = S.stream_event_count_job(spark, sf001).collect()
    assert len(counts) == 4
    assert sum(r.events for r in counts) == C.click_log_parse_job(spark, sf001).count()


def test_clickstream_etl_against_sql(spark, sf001):
    assert_same_rows(C.clickstream_etl_job(spark, sf001), duck(sf001), CQ.CLICKSTREAM_ETL_SQL)


def test_pipe_rows_upper_cases_every_line(spark, sf001):
    vertices = G._v(spark, sf001)
    text = F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in vertices.columns])
    expected = []
    for r in vertices.select(text.alias("t")).collect():
        upper = "".join(ch.upper() if "a" <= ch <= "z" else ch for ch in r.t)
        expected.extend(upper.split("\n"))
    got = [r.line for r in G.pipe_rows_external_job(spark, sf001).collect()]
    assert sorted(got) == sorted(expected)


def test_stream_preview_is_each_batch_first_rows(spark, sf001):
    from tidemill.plans.pageviews import parse_page_views
    from tidemill.streaming.replay import tag_parts
    got = S.stream_preview_job(spark, sf001, parts=3, rows=10)
    feed = spark.read.schema("ts timestamp, line string").parquet(f"{sf001}/page_views.parquet")
    tagged = tag_parts(feed, 3, "ts")
    for batch in range(3):
        part = parse_page_views(tagged.where(F.col("_part") == batch).drop("_part"))
        want = [tuple(r) for r in part.orderBy("ts", "url", "user_id").limit(10).collect()]
        have = [tuple(r)[1:] for r in got.where(F.col("batch") == batch).orderBy("ts", "url", "user_id").collect()]
        assert [w[:3] for w in have] == [w[:3] for w in want] and len(have) == len(want)
