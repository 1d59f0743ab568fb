"""Conforming to a record, the database inventory, the station list's other jobs, and the older CSV dialect."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tidemill.plans import warehouse, warehouse_sql, weather, weather_sql
from tidemill.sources.legacy_csv import read_legacy_csv, write_legacy_csv
from tidemill.sources.tables import read_table

from .conftest import assert_same_rows, data_root, duck, rows_of_spark

CASES = [
    ("business_parties", warehouse.business_parties_job, warehouse_sql.BUSINESS_PARTIES_SQL),
    ("warehouse_inventory", warehouse.warehouse_inventory_job, warehouse_sql.WAREHOUSE_INVENTORY_SQL),
    ("station_coverage", weather.station_coverage_job, weather_sql.STATION_COVERAGE_SQL),
    ("station_legacy_csv", weather.station_legacy_csv_job, weather_sql.STATION_LEGACY_CSV_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_against_sql(spark, folder, name, job, sql):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip("no such table folder")
    assert_same_rows(job(spark, path), duck(path), sql)


def test_parties_do_not_depend_on_column_order(spark, sf0001):
    customer, supplier = read_table(spark, sf0001, "customer"), read_table(spark, sf0001, "supplier")
    turned = warehouse.business_parties(customer.select(*reversed(customer.columns), F.lit(1).alias("name"), F.lit(2).alias("c_extra")),
                                        supplier.select(*reversed(supplier.columns)))
    assert rows_of_spark(turned) == rows_of_spark(warehouse.business_parties(customer, supplier))


def test_inventory_leaves_nothing_and_other_tables_alone(spark, sf0001, tmp_path):
    before = {d.name for d in spark.catalog.listDatabases()}
    first = rows_of_spark(warehouse.warehouse_inventory_job(spark, sf0001))
    assert first == rows_of_spark(warehouse.warehouse_inventory_job(spark, sf0001))
    assert {d.name for d in spark.catalog.listDatabases()} == before
    spark.sql(f"CREATE DATABASE kept LOCATION '{tmp_path}/kept'")
    try:
        spark.range(3).write.saveAsTable("kept.mine")
        found = warehouse.warehouse_inventory({"more": spark.range(5)}, {}, str(tmp_path / "x"), "kept").collect()
        assert [tuple(r) for r in found] == [("more", "kept", "table", 1, 5)]
        with pytest.raises(Exception, match="exist"):
            warehouse.warehouse_inventory({"mine": spark.range(5)}, {}, str(tmp_path / "x"), "kept")
        assert spark.table("kept.mine").count() == 3
    finally:
        spark.sql("DROP DATABASE kept CASCADE")


def test_stations_without_records_have_no_days(spark):
    records = spark.createDataFrame([("1-1", "20200102"), ("1-1", "20200102"), ("1-1", "20200101"), ("9-9", "20200101")],
                                    "station_id string, day string")
    stations = spark.createDataFrame([("1-1", "a", "x"), ("1-1", "b", None), ("2-2", None, "y")],
                                     "station_id string, station_name string, station_end_time string")
    assert rows_of_spark(weather.station_coverage(records, stations)) == sorted([
        ("1-1", "a", "x", 2, "20200101", "20200102"), ("1-1", "b", None, 2, "20200101", "20200102"),
        ("2-2", None, "y", 0, None, None)], key=repr)


def test_temperature_range_holds_the_mean(spark, sf001):
    rows = weather.temperature_bootstrap_job(spark, sf001).collect()
    want = duck(sf001).execute(f"SELECT year, count(*), avg(mean_temp) FROM ({weather_sql.WEATHER_PARSE_SQL}) "
                               "WHERE mean_temp <> 9999.9 GROUP BY year").fetchall()
    assert {(r.year, r.records) for r in rows} == {w[:2] for w in want}
    means = {w[0]: w[2] for w in want}
    assert all(abs(r.mean_temp - means[r.year]) < 1e-9 and r.low <= r.mean_temp <= r.high for r in rows)


def test_legacy_files_keep_awkward_text(spark, tmp_path):
    # Made-up values that hold what the dialect gives a meaning to.
    rows = [("~tilde", "aþb"), (None, 'q"uo"te'), ("", "back\\slash\\"), ("two\nlines", "a\r\nb"), ("  pad ", "€ \U0001F600 é"),
            (None, None), ('"', '\\"'), ("~", ""), ("\r", "x"), ("", ""), ("a", "\x85\xa0")]
    path = str(tmp_path / "out")
    write_legacy_csv(spark.createDataFrame(rows, "a string, b string"), path, ["þ separates fields", 'a "comment"'])
    data = b"".join((tmp_path / "out" / f).read_bytes() for f in sorted(os.listdir(path)) if f.startswith("part"))
    assert b"~ \xfe separates fields\n" in data and b'"a\xfeb"' in data
    want = [(a, b.replace("€", "?").replace("\U0001F600", "?") if b else b) for a, b in rows]
    assert rows_of_spark(read_legacy_csv(spark, path, ["a", "b"])) == sorted(want, key=repr)
    with pytest.raises(ValueError):
        write_legacy_csv(spark.range(1), path, ["two\nlines"])
