"""Idempotent micro-batch sinks over plain Parquet folders.

Every micro-batch is written to its own folder named by batch id and written with
``overwrite``. When Spark retries a batch after a failure (same batch id, same input
offsets, restored state), the retry replaces that folder instead of adding to it, so
output is exactly once without a transactional table format.

``KeyedUpdateSink`` stores the rows of an update-mode aggregation: a key's current value
is its row from the highest batch id. ``BatchFolderSink`` keeps every batch's rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH_COL = "batch_id"


def _batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"{BATCH_COL}={batch_id}")


def _has_batches(spark: SparkSession, root: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path) and len(fs.globStatus(jvm.org.apache.hadoop.fs.Path(
        os.path.join(root, f"{BATCH_COL}=*")))) > 0


class BatchFolderSink:
    """Write each micro-batch to ``<root>/batch_id=<n>``; a retried batch replaces its folder."""

    def __init__(self, root: str):
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(self.root, batch_id))

    def read(self, spark: SparkSession, schema=None, keep_batch_id: bool = False) -> DataFrame:
        if not _has_batches(spark, self.root):
            if schema is None:
                raise ValueError(f"no batches under {self.root}")
            return spark.createDataFrame([], schema)
        df = spark.read.parquet(self.root)
        return df if keep_batch_id else df.drop(BATCH_COL)


class KeyedUpdateSink(BatchFolderSink):
    """Store update-mode rows per batch; read back each key's row from its latest batch."""

    def __init__(self, root: str, keys: list[str]):
        super().__init__(root)
        self.keys = keys

    def read_current(self, spark: SparkSession, schema=None) -> DataFrame:
        df = self.read(spark, schema, keep_batch_id=True)
        if BATCH_COL not in df.columns:
            return df
        w = Window.partitionBy(*self.keys).orderBy(F.col(BATCH_COL).desc())
        return df.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1) \
            .drop("_n", BATCH_COL)


class CompleteSnapshotSink(BatchFolderSink):
    """Store complete-mode results per batch; read back the latest batch's full table."""

    def read_latest(self, spark: SparkSession, schema=None) -> DataFrame:
        df = self.read(spark, schema, keep_batch_id=True)
        if BATCH_COL not in df.columns:
            return df
        last = df.agg(F.max(BATCH_COL).alias("_b"))
        return df.join(F.broadcast(last), df[BATCH_COL] == last["_b"]).drop("_b", BATCH_COL)
