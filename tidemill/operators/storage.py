"""Intermediate tables on the cluster's shared storage, and result tables that reruns replace.

A job that reads an expensive result more than once, or that grows its plan in a loop, writes
the result as Parquet under the shared checkpoint folder and goes on from the files. The plan is
cut there, and a lost executor costs only its own running tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemill.session import own_folder, scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and return it read back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: The description of the catalog tables that ``publish`` made; it changes no others.
PUBLISHED = "Output of a job; each run replaces the rows."


def publish(df: DataFrame, table: str, folder: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Write ``df`` to a new folder under ``folder``, make the catalog's ``table`` show it, and return it read back.

    Each run writes a folder of its own and then points the table to it, so readers of the table get either
    the earlier output or the new one, whole. Earlier files stay for whoever keeps ``folder``. A table of
    this name that was not made here, or that has other columns, fails the job before anything is written.
    """
    spark = df.sparkSession
    known = spark.catalog.tableExists(table)
    if known:
        if spark.catalog.getTable(table).description != PUBLISHED:
            raise ValueError(f"the table {table} was not made by this job")
        if [(f.name, f.dataType) for f in spark.table(table).schema] != [(f.name, f.dataType) for f in df.schema]:
            raise ValueError(f"the table {table} has other columns")
    path = own_folder(folder)
    df.write.format(fmt).options(**options).save(path)
    if known:
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path, fmt, df.schema, PUBLISHED, **options)
    return spark.read.schema(df.schema).format(fmt).options(**options).load(path)
