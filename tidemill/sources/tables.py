"""Loading the input tables.

Every input table is one Parquet dataset named ``<name>.parquet`` under a base folder.
Callers always pass the base folder; nothing here knows where data lives.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet``; Catalyst prunes columns and pushes filters to the scan."""
    return spark.read.parquet(table_path(base, name))
