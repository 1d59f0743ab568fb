"""Tables that reruns replace, counts taken while writing, lookups by key, and strict device lines."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tidemill.operators.lookup import look_up, save_for_lookup
from tidemill.operators.storage import publish
from tidemill.operators.tally import tallied
from tidemill.plans import clickstream, pageviews

from .conftest import  rows_of_spark


def test_a_rerun_replaces_the_rows_of_a_table(spark, tmp_path):
    folder = str(tmp_path / "out")
    try:
        first = publish(spark.range(5), "republished", folder)
        assert spark.table("republished").count() == 5
        publish(spark.range(3), "republished", folder)
        assert spark.table("republished").count() == 3
        assert first.count() == 5  # whoever read the earlier output can finish
        with pytest.raises(ValueError, match="other columns"):
            publish(spark.range(3).withColumn("x", F.lit(1)), "republished", folder)
        spark.range(7).write.saveAsTable("not_ours")
        with pytest.raises(ValueError, match="not made"):
            publish(spark.range(3), "not_ours", folder)
        assert spark.table("not_ours").count() == 7
    finally:
        spark.sql("DROP TABLE IF EXISTS republished")
        spark.sql("DROP TABLE IF EXISTS not_ours")


def test_tally_counts_each_written_row_once(spark, tmp_path):
    rows = spark.range(10_000).select((F.col("id") % 7 * F.col("id") % 11).cast("int").alias("k"), "id").repartition(6)
    rows = rows.unionByName(spark.range(3).select(F.lit(None).cast("int").alias("k"), "id"))
    counted, tally = tallied(rows, "k")
    counted.write.parquet(str(tmp_path / "t"))
    saved = spark.read.parquet(str(tmp_path / "t"))
    assert tally() == {r.k: r["count"] for r in saved.groupBy("k").count().collect()}
    assert rows_of_spark(saved) == rows_of_spark(rows)


def test_a_lookup_reads_one_folder(spark, tmp_path):
    path = str(tmp_path / "by-key")
    rows = spark.range(5_000).select(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500).cast("int").alias("k"), "id")
    save_for_lookup(rows, path, "k", parts=16)
    for key in (0, 7, 499, 1_000):
        found = look_up(spark, path, "k", key, parts=16)
        assert rows_of_spark(found) == rows_of_spark(rows.where(F.col("k") == key))
        assert len({r.f for r in found.select(F.regexp_extract(F.input_file_name(), "k_part=([0-9]+)", 1).alias("f")).collect()}) <= 1
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(k_part" in plan and "PushedFilters: [IsNotNull(k), EqualTo(k,1000)]" in plan


BAD = ['1::{"device_id": 1}] junk', '1::{"device_id": 1},"end"] junk', '1::{"device_id": 1} {}', '1::[{"device_id": 1}]', "1::{", "1::"]


def test_urls_lie_in_the_folder_of_their_bucket(spark, sf0001):
    rows = clickstream.url_buckets_job(spark, sf0001).withColumn("file", F.input_file_name()).collect()
    assert rows and all(f"/bucket={r.bucket}/" in r.file for r in rows)
