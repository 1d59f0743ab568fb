"""The retail tables as a warehouse: one list of business parties, and an inventory of a database."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.projection import conform
from ..session import ensure_utc, scratch_path
from ..sources.tables import read_table

PARTY = T.StructType([
    T.StructField("party", T.StringType()), T.StructField("key", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("nationkey", T.IntegerType()), T.StructField("acctbal", T.DoubleType()),
    T.StructField("mktsegment", T.StringType())])
INVENTORY = "name string, database string, kind string, column_count int, row_count bigint"


def business_parties(customer: DataFrame, supplier: DataFrame) -> DataFrame:
    """Customers and suppliers as one list of ``PARTY`` records, one per input row."""
    customers = customer.withColumns({"c_party": F.lit("customer"), "c_key": F.col("c_custkey")})
    suppliers = supplier.withColumns({"s_party": F.lit("supplier"), "s_key": F.col("s_suppkey")})
    return conform(customers, PARTY, "c_").unionByName(conform(suppliers, PARTY, "s_"))


def warehouse_inventory(tables: dict[str, DataFrame], views: dict[str, DataFrame], location: str,
                        database: str = "retail") -> DataFrame:
    """Save ``tables`` in ``database``, register ``views``, and list both with their column and row counts.

    The database is stored at ``location``. All DataFrames belong to one session, which must not have
    temporary views of these names. Tables, views and the database are dropped again; a database that
    was there before stays, with its other tables, and a table that it has already fails the job.
    """
    spark = next(iter({**tables, **views}.values())).sparkSession
    created = not spark.catalog.databaseExists(database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    saved, registered = [], []
    try:
        if database not in {d.name for d in spark.catalog.listDatabases()}:
            raise RuntimeError(f"the catalog does not list {database}")
        for name, rows in tables.items():
            rows.write.mode("errorifexists").saveAsTable(f"`{database}`.`{name}`")
            saved.append(name)
        for name, rows in views.items():
            rows.createTempView(name)
            registered.append(name)
        found = []
        for entry in spark.catalog.listTables(database):
            if entry.name in (registered if entry.isTemporary else saved):
                rows = spark.table(f"`{entry.name}`" if entry.isTemporary else f"`{database}`.`{entry.name}`")
                found.append((entry.name, None if entry.isTemporary else database, "view" if entry.isTemporary else "table",
                              len(rows.columns), rows.count()))
    finally:
        for name in registered:
            spark.catalog.dropTempView(name)
        for name in saved:
            spark.sql(f"DROP TABLE `{database}`.`{name}`")
        if created:
            spark.sql(f"DROP DATABASE `{database}`")
    return spark.createDataFrame(found, INVENTORY)


def business_parties_job(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return business_parties(read_table(spark, base, "customer"), read_table(spark, base, "supplier"))


def warehouse_inventory_job(spark: SparkSession, base: str) -> DataFrame:
    """Works in a session of its own, so that the caller's temporary views are neither listed nor in the way."""
    own = spark.newSession()
    ensure_utc(own)
    tables = {name: read_table(own, base, name) for name in ("customer", "supplier", "part")}
    listed = warehouse_inventory(tables, {"nation": read_table(own, base, "nation")},
                                 os.path.join(scratch_path(spark, "warehouse"), "retail"))
    return spark.createDataFrame(listed.collect(), INVENTORY)
