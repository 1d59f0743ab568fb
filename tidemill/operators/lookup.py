"""Tables saved for looking up all rows of one key.

Rows go to a folder by the hash of their key, and within each file they are sorted by it. A lookup names the
folder in its filter, so Spark lists and reads that one only, and there skips the parts of a file whose range
of keys can't hold the one wanted. A key with a large share of all rows spreads over several files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PARTS = 64


def _part(key: Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def save_for_lookup(df: DataFrame, path: str, key: str, parts: int = PARTS) -> None:
    """Save ``df`` to the new folder ``path`` in ``parts`` folders; a lookup reads one of them."""
    folder = f"{key}_part"
    dealt = df.withColumn(folder, _part(F.col(key), parts)).hint("rebalance", folder)
    dealt.sortWithinPartitions(folder, key).write.partitionBy(folder).parquet(path)


def look_up(spark: SparkSession, path: str, key: str, value: object, parts: int = PARTS) -> DataFrame:
    """All saved rows whose ``key`` is ``value``; ``parts`` is as the table was saved."""
    folder = f"{key}_part"
    table = spark.read.parquet(path)
    wanted = F.lit(value).cast(table.schema[key].dataType)
    return table.where((F.col(folder) == _part(wanted, parts)) & (F.col(key) == wanted)).drop(folder)
