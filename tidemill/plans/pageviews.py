"""Page-view monitoring: parse the feed and compute per-window metrics.

A page view line is ``url status zip_code user_id`` separated by tabs or spaces, with an
event time ``ts``. Metrics are computed over windows that end at multiples of the slide
and cover ``[end − length, end)``. Sliding metrics aggregate per pane first (see
``tidemill.operators.windows``), so a 10-second window sliding every 2 seconds costs one
pass over the views plus a five-fold copy of the per-pane counts, not of the views.

The same functions serve the batch jobs here and the streaming jobs in
``tidemill.streaming``, which apply them to each micro-batch or to stored pane counts.
"""

from __future__ import annotations

import math
import os
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import strict_int
from ..operators.broadcast import broadcast_if_small
from ..operators.lookup import look_up, save_for_lookup
from ..operators.ordered import sorted_rank
from ..operators.projection import evaluate_once
from ..operators.storage import publish
from ..operators.tally import tallied
from ..operators.windows import sliding_distinct, sliding_sums, tumbling_start
from ..session import ensure_utc, scratch_path
from ..sources.tables import read_table, table_path

VIEW_COLUMNS = ["ts", "url", "status", "zip_code", "user_id"]
FEED_SCHEMA = "ts timestamp, line string"


def parse_page_views(feed: DataFrame, line_col: str = "line", ts_col: str = "ts") -> DataFrame:
    """Parse ``url status zip_code user_id`` lines (tabs or spaces) into typed views.

    One trailing carriage return is removed. A line must have exactly four fields, and the
    last three must be base-10 integers within int range; other lines are dropped.
    """
    line = F.regexp_replace(F.col(line_col), "\r\\z", "")
    fields = evaluate_once(feed, {"ts": F.col(ts_col), "_p": F.split(line, "[\t ]+", -1)}) \
        .where(F.size("_p") == 4)
    p = F.col("_p")
    typed = evaluate_once(fields, {
        "ts": F.col("ts"), "url": p[0], "status": strict_int(p[1]),
        "zip_code": strict_int(p[2]), "user_id": strict_int(p[3]),
    })
    return typed.where(F.col("status").isNotNull() & F.col("zip_code").isNotNull()
                       & F.col("user_id").isNotNull())


def page_counts(views: DataFrame, seconds: int = 1) -> DataFrame:
    """Views per URL in each tumbling window of ``seconds``."""
    return sliding_sums(views, "ts", ["url"], seconds, seconds, {"views": F.lit(1).cast("long")}) \
        .select("window_start", "window_end", "url", "views")


def sliding_page_counts(views: DataFrame, length: int = 10, slide: int = 2) -> DataFrame:
    """Views per URL in windows of ``length`` seconds sliding every ``slide`` seconds."""
    return sliding_sums(views, "ts", ["url"], length, slide, {"views": F.lit(1).cast("long")}) \
        .select("window_start", "window_end", "url", "views")


def error_rate_by_zip(views: DataFrame, length: int = 30, slide: int = 2) -> DataFrame:
    """Share of views with a status other than 200, per zip code and window."""
    out = sliding_sums(views, "ts", ["zip_code"], length, slide, {
        "_errors": (F.col("status") != 200).cast("long"), "_views": F.lit(1).cast("long")})
    return out.select("window_start", "window_end", "zip_code",
                      (F.col("_errors") / F.col("_views")).alias("error_rate"))


def errors_by_url(views: DataFrame, length: int = 50, slide: int = 3) -> DataFrame:
    """Non-200 views per URL and window; a URL seen only with status 200 gets 0."""
    return sliding_sums(views, "ts", ["url"], length, slide,
                        {"errors": (F.col("status") != 200).cast("long")}) \
        .select("window_start", "window_end", "url", "errors")


def active_users(views: DataFrame, length: int = 15, slide: int = 2) -> DataFrame:
    """Exact number of distinct users per window."""
    return sliding_distinct(views, "ts", [], "user_id", length, slide, "active_users") \
        .select("window_start", "window_end", "active_users")


def url_visitors(views: DataFrame, url: str, length: int = 15, slide: int = 2) -> DataFrame:
    """Distinct users of one URL per window."""
    return sliding_distinct(views.where(F.col("url") == F.lit(url)), "ts", [], "user_id",
                            length, slide, "visitors").select("window_start", "window_end", "visitors")


def known_users_seen(views: DataFrame, users: DataFrame, limit: int = 10,
                     seconds: int = 1) -> DataFrame:
    """Per tumbling window, up to ``limit`` views by users found in a static user list.

    ``users`` has ``user_id`` and ``name``. Each matching view is a candidate (a user seen
    twice counts twice); the least ``limit`` by (name, user_id) are kept.
    ``row_number() <= limit`` plans as a window group limit, trimming before the shuffle.
    """
    listed = broadcast_if_small(users.select("user_id", "name"))
    seen = views.select(tumbling_start("ts", seconds).alias("window_start"), "user_id") \
        .join(listed, "user_id", "inner")
    w = Window.partitionBy("window_start").orderBy(F.col("name").asc(), F.col("user_id").asc())
    return seen.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= limit) \
        .select("window_start", "user_id", "name")


def approx_hourly_users(views: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per UTC hour."""
    return views.groupBy(F.date_trunc("hour", "ts").alias("hour")).agg(
        F.approx_count_distinct("user_id", rsd).alias("users"))


def stratified_exact_sample(df: DataFrame, key: str, fractions: dict, seed: int,
                            default_fraction: float = 0.0) -> DataFrame:
    """Exactly ``ceil(f·n)`` rows per key value without replacement (f from ``fractions``).

    Rows get a seeded random order; a range-partitioned sort numbers them within each key
    (one hot key is spread over many tasks), and each key keeps its first ``ceil(f·n)``.
    Quotas come from per-key counts computed with partial aggregation.
    """
    rate = F.lit(float(default_fraction))
    for k, f in fractions.items():
        rate = F.when(F.col(key) == F.lit(k), F.lit(float(f))).otherwise(rate)
    with_rate = df.withColumn("_f", rate).where(F.col("_f") > 0)
    counts = with_rate.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.first("_f").alias("_rate"))
    # ceil(f·n) in exact decimal: f is given with at most 9 decimals here.
    quota = F.ceil(F.col("_n").cast("decimal(20,0)") * F.col("_rate").cast("decimal(20,9)")).cast("long")
    quotas = counts.select(key, quota.alias("_quota"))
    ranked = sorted_rank(with_rate.withColumn("_r", F.rand(seed)), [F.col("_r").asc()],
                         group_cols=[key], out_col="_pos")
    kept = ranked.join(broadcast_if_small(quotas), key).where(F.col("_pos") <= F.col("_quota"))
    return kept.select(*df.columns)


def write_partitioned(views: DataFrame, path: str, by: str = "status") -> None:
    """Write views as Parquet, one folder per value of ``by``."""
    views.write.mode("errorifexists").partitionBy(by).parquet(path)


def read_partition(spark: SparkSession, path: str, by: str, value) -> DataFrame:
    """Read one partition back by filter; the scan prunes every other folder."""
    return spark.read.parquet(path).where(F.col(by) == F.lit(value))


def read_partition_folder(spark: SparkSession, path: str, by: str, value) -> DataFrame:
    """Read one partition folder directly, keeping its column through ``basePath``."""
    return spark.read.option("basePath", path).parquet(os.path.join(path, f"{by}={value}"))


def save_with_status_tally(views: DataFrame, table: str, folder: str) -> DataFrame:
    """Save views as the catalog table ``table``, replacing an earlier run's, and report the rows per status.

    The report is counted in the pass that writes.
    """
    counted, tally = tallied(views, "status")
    publish(counted, table, folder)
    return views.sparkSession.createDataFrame(list(tally().items()), "status int, views bigint")


# ---------------------------------------------------------------------------------------
# Jobs over a table folder
# ---------------------------------------------------------------------------------------

def views_of(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return parse_page_views(spark.read.schema(FEED_SCHEMA).parquet(table_path(base, "page_views")))


def pageview_parse_job(spark: SparkSession, base: str) -> DataFrame:
    return views_of(spark, base)


def page_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return page_counts(views_of(spark, base), 1)


def sliding_page_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return sliding_page_counts(views_of(spark, base), 10, 2)


def error_rate_by_zip_job(spark: SparkSession, base: str) -> DataFrame:
    return error_rate_by_zip(views_of(spark, base), 30, 2)


def active_users_job(spark: SparkSession, base: str) -> DataFrame:
    return active_users(views_of(spark, base), 15, 2)


def known_users_seen_job(spark: SparkSession, base: str) -> DataFrame:
    users = read_table(spark, base, "customer").select(
        F.col("c_custkey").alias("user_id"), F.col("c_name").alias("name"))
    return known_users_seen(views_of(spark, base), users, 10, 1)


def errors_by_url_job(spark: SparkSession, base: str) -> DataFrame:
    return errors_by_url(views_of(spark, base), 50, 3)


def url_visitors_job(spark: SparkSession, base: str) -> DataFrame:
    return url_visitors(views_of(spark, base), "http://shop.lumenmart.test/cart", 15, 2)


def approx_hourly_users_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_hourly_users(views_of(spark, base), 0.02)


# Sampling rate per status code for the stratified sample; other codes are not sampled.
STATUS_FRACTIONS = {200: 0.01, 404: 0.1, 500: 0.5, 302: 0.1}


def stratified_view_sample_job(spark: SparkSession, base: str) -> DataFrame:
    return stratified_exact_sample(views_of(spark, base), "status", STATUS_FRACTIONS, seed=5)


def partitioned_page_views_job(spark: SparkSession, base: str) -> DataFrame:
    path = scratch_path(spark, "page-views-by-status")
    write_partitioned(views_of(spark, base), path, "status")
    found = read_partition(spark, path, "status", 404).select(*VIEW_COLUMNS)
    if not found.isEmpty() and read_partition_folder(spark, path, "status", 404).count() != found.count():
        raise RuntimeError("the folder and the filter differ")
    return found


def user_view_lookup_job(spark: SparkSession, base: str) -> DataFrame:
    """All views of user 1, from a table that answers such questions for any user."""
    path = scratch_path(spark, "page-views-by-user")
    save_for_lookup(views_of(spark, base), path, "user_id")
    return look_up(spark, path, "user_id", 1)


def pageview_status_tally_job(spark: SparkSession, base: str) -> DataFrame:
    return save_with_status_tally(views_of(spark, base), "saved_page_views", scratch_path(spark, "saved-page-views"))


def ceil_quota(fraction: float, n: int) -> int:
    """``ceil(fraction · n)`` in exact decimal arithmetic."""
    return math.ceil(Decimal(str(fraction)) * n)
