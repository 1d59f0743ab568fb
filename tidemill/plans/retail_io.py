"""Retail tables written to and read back from files and the catalog.

Each job writes a whole table in one format with the options a data team sets (JSON
lines with a time format and compression, delimited text with a header and null token,
ORC, plain text, a managed table), reads it back under a declared schema, and returns
what it read, so a round trip can be checked against the source table. Every write
goes to a fresh folder under the shared checkpoint folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpoint_root, ensure_utc, scratch_path
from ..sources.tables import read_table

JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
CSV_NULL = "\\N"


def write_json_lines(df: DataFrame, path: str, compression: str = "gzip") -> None:
    """JSON lines, times as ``JSON_TIME_FORMAT``, compressed; null fields are left out."""
    df.write.mode("errorifexists").option("compression", compression) \
        .option("timestampFormat", JSON_TIME_FORMAT).option("timestampNTZFormat", JSON_TIME_FORMAT) \
        .json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON lines under a declared schema; a line that does not parse fails the read."""
    return spark.read.schema(schema).option("mode", "FAILFAST") \
        .option("timestampFormat", JSON_TIME_FORMAT).option("timestampNTZFormat", JSON_TIME_FORMAT) \
        .json(path)


def write_delimited(df: DataFrame, path: str, sep: str = "|", compression: str = "gzip") -> None:
    """Delimited text with a header, ``CSV_NULL`` for nulls and quoted fields as needed;
    spaces around values are kept."""
    df.write.mode("errorifexists").option("header", True).option("sep", sep) \
        .option("nullValue", CSV_NULL).option("compression", compression) \
        .option("timestampFormat", CSV_TIME_FORMAT).option("timestampNTZFormat", CSV_TIME_FORMAT) \
        .option("escapeQuotes", True).option("emptyValue", '""') \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "|") -> DataFrame:
    return spark.read.schema(schema).option("header", True).option("sep", sep) \
        .option("nullValue", CSV_NULL).option("mode", "FAILFAST") \
        .option("timestampFormat", CSV_TIME_FORMAT).option("timestampNTZFormat", CSV_TIME_FORMAT) \
        .option("multiLine", True).csv(path)


def customer_json_roundtrip(customer: DataFrame, folder: str) -> DataFrame:
    write_json_lines(customer, folder)
    return read_json_lines(customer.sparkSession, folder, customer.schema)


def orders_csv_roundtrip(orders: DataFrame, folder: str) -> DataFrame:
    write_delimited(orders, folder)
    return read_delimited(orders.sparkSession, folder, orders.schema)


def part_orc_roundtrip(part: DataFrame, folder: str) -> DataFrame:
    part.write.mode("errorifexists").option("compression", "zstd").orc(folder)
    return part.sparkSession.read.orc(folder)


def nation_name_text_roundtrip(nation: DataFrame, folder: str) -> DataFrame:
    """Nation names as plain text, one per line, read back as lines (null names are
    written as nothing and so come back as empty lines)."""
    nation.select(F.coalesce("n_name", F.lit("")).alias("value")).write.mode("errorifexists") \
        .option("compression", "gzip").text(folder)
    return nation.sparkSession.read.text(folder).withColumnRenamed("value", "n_name")


def nation_save_modes(nation: DataFrame, folder: str) -> DataFrame:
    """Write the table with each save mode in turn and read the folder back. The first
    write creates ``folder`` (which must not exist); overwriting that output and then
    appending leaves two copies; ``ignore`` and ``errorifexists`` on the existing folder
    change nothing (the latter raises, which is caught and checked)."""
    nation.write.mode("errorifexists").parquet(folder)
    nation.write.mode("overwrite").parquet(folder)
    nation.write.mode("append").parquet(folder)
    nation.write.mode("ignore").parquet(folder)
    try:
        nation.write.mode("errorifexists").parquet(folder)
    except Exception as exc:
        if "exist" not in str(exc).lower():
            raise
    else:
        raise RuntimeError("errorifexists wrote over an existing folder")
    return nation.sparkSession.read.parquet(folder)


def customer_table_columns(customer: DataFrame, location: str, database: str = "retail",
                           table: str = "customer_copy") -> DataFrame:
    """Save the table as a managed table in a database stored at ``location``, then
    list its columns from the catalog (name, type, position) and drop the table.

    The table name gets a suffix unique to this run, so no existing table is replaced;
    the database is dropped only when this call created it.
    """
    spark = customer.sparkSession
    created = not spark.catalog.databaseExists(database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    name = f"{table}_{uuid.uuid4().hex[:12]}"
    qualified = f"{database}.{name}"
    try:
        customer.write.saveAsTable(qualified)
        cols = spark.catalog.listColumns(qualified)
        listing = spark.createDataFrame(
            [(c.name, c.dataType, i) for i, c in enumerate(cols)],
            "column_name string, data_type string, position int")
        rows = spark.table(qualified).count()
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        if created:
            spark.sql(f"DROP DATABASE IF EXISTS {database}")
    return listing.withColumn("table_rows", F.lit(rows).cast("long"))


def orders_csv_strings(orders: DataFrame) -> DataFrame:
    """Each order rendered as one delimited text field and parsed back into typed columns
    (CSV held in a column rather than in files), nulls marked by ``CSV_NULL``."""
    opts = {"sep": "|", "nullValue": CSV_NULL, "timestampFormat": CSV_TIME_FORMAT,
            "timestampNTZFormat": CSV_TIME_FORMAT}
    text = orders.select(F.to_csv(F.struct(*orders.columns), opts).alias("csv"))
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in orders.schema.fields)
    return text.select(F.from_csv("csv", ddl, opts).alias("r")).select("r.*")


def region_name_files(region: DataFrame, folder: str) -> DataFrame:
    """Region names written as text, one folder per region key, then read back one row per
    file (whole file as one value): each region key with its names, sorted. Rows with a
    null key or name are not written."""
    region.where(F.col("r_regionkey").isNotNull() & F.col("r_name").isNotNull()) \
        .select("r_regionkey", F.col("r_name").alias("value")) \
        .write.mode("errorifexists").partitionBy("r_regionkey").text(folder)
    files = region.sparkSession.read.option("wholetext", True).text(folder) \
        .select("r_regionkey", F.col("value").alias("content"))
    lines = files.select("r_regionkey", F.explode(F.split(F.regexp_replace("content", "\n$", ""), "\n"))
                         .alias("r_name"))
    return lines.groupBy("r_regionkey").agg(F.sort_array(F.collect_list("r_name")).alias("names"))


def orders_priority_counts_sql(orders: DataFrame) -> DataFrame:
    """Orders and total per priority from SQL over a global temporary view. The result is
    checkpointed to the shared checkpoint folder, and the view (named for this run) is
    dropped before returning."""
    spark = orders.sparkSession
    checkpoint_root(spark)
    view = f"orders_{uuid.uuid4().hex[:12]}"
    orders.createGlobalTempView(view)
    try:
        out = spark.sql(f"""
            SELECT o_orderpriority, count(*) AS orders,
                   sum(CAST(o_totalprice AS DECIMAL(18,2))) AS total
            FROM global_temp.{view} GROUP BY o_orderpriority""").checkpoint(eager=True)
    finally:
        spark.catalog.dropGlobalTempView(view)
    return out


def part_external_table(part: DataFrame, folder: str, database: str = "default",
                        table: str = "part_files") -> DataFrame:
    """Write parts as Parquet files under ``folder``, register an external table over
    them (named for this run), read the table, then drop it: dropping an external table
    keeps its files, which are read back directly and returned."""
    spark = part.sparkSession
    part.write.mode("errorifexists").parquet(folder)
    name = f"{database}.{table}_{uuid.uuid4().hex[:12]}"
    spark.catalog.createTable(name, path=folder, source="parquet")
    try:
        listed = spark.table(name).count()
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    back = spark.read.parquet(folder)
    return back.withColumn("table_rows", F.lit(listed).cast("long"))


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, base, name)


def customer_json_roundtrip_job(spark: SparkSession, base: str) -> DataFrame:
    return customer_json_roundtrip(_t(spark, base, "customer"), scratch_path(spark, "customer-json"))


def orders_csv_roundtrip_job(spark: SparkSession, base: str) -> DataFrame:
    return orders_csv_roundtrip(_t(spark, base, "orders"), scratch_path(spark, "orders-csv"))


def part_orc_roundtrip_job(spark: SparkSession, base: str) -> DataFrame:
    return part_orc_roundtrip(_t(spark, base, "part"), scratch_path(spark, "part-orc"))


def nation_name_text_roundtrip_job(spark: SparkSession, base: str) -> DataFrame:
    return nation_name_text_roundtrip(_t(spark, base, "nation"), scratch_path(spark, "nation-text"))


def nation_save_modes_job(spark: SparkSession, base: str) -> DataFrame:
    return nation_save_modes(_t(spark, base, "nation"), scratch_path(spark, "nation-modes"))


def customer_table_columns_job(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_path(spark, "retail-db")
    return customer_table_columns(_t(spark, base, "customer"), os.path.join(root, "db"))


def orders_csv_strings_job(spark: SparkSession, base: str) -> DataFrame:
    return orders_csv_strings(_t(spark, base, "orders"))


def region_name_files_job(spark: SparkSession, base: str) -> DataFrame:
    return region_name_files(_t(spark, base, "region"), scratch_path(spark, "region-files"))


def orders_priority_counts_sql_job(spark: SparkSession, base: str) -> DataFrame:
    return orders_priority_counts_sql(_t(spark, base, "orders"))


def part_external_table_job(spark: SparkSession, base: str) -> DataFrame:
    return part_external_table(_t(spark, base, "part"), scratch_path(spark, "part-files"))
