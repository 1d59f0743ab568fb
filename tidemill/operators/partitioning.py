"""Explicit data placement: URL buckets, folders per bucket, partition profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import col_


def url_bucket(url, n: int) -> Column:
    """Bucket of a URL among ``n`` buckets (``n >= 2``).

    URLs that start with ``https`` (case-sensitive) go to bucket 1. Every other URL is
    spread by hash over the remaining buckets ``0, 2, 3, ..., n-1``; equal URLs always
    land in the same bucket, and no bucket number falls outside ``0..n-1``.
    """
    if n < 2:
        raise ValueError("url_bucket needs at least two buckets")
    u = col_(url)
    spread = F.pmod(F.xxhash64(u), F.lit(n - 1)).cast("int")
    other = F.when(spread == 0, F.lit(0)).otherwise(spread + 1)
    return F.when(u.startswith("https"), F.lit(1)).otherwise(other)


def write_by_bucket(df: DataFrame, bucket_col: str, path: str, fmt: str = "parquet") -> None:
    """Write one folder per bucket value (``<path>/<bucket_col>=<b>/``).

    Every task writes its own rows into the bucket folders it holds; there is no shuffle
    on the bucket, so one bucket holding a large share of the rows is still written by
    many tasks.
    """
    df.write.mode("errorifexists").partitionBy(bucket_col).format(fmt).save(path)


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows held by each partition, as a skew report (``partition``, ``rows``)."""
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))
