"""Inputs for which a value is undefined or a line only looks right."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemill.functions.statistics import correlation
from tidemill.functions.text import strict_int
from tidemill.operators.components import connected_components
from tidemill.plans.weather import weather_etl


def test_correlation_is_null_without_variance(spark):
    rows = [("flat", 1.0, 2.0), ("flat", 1.0, 3.0), ("one", 1.0, 1.0), ("line", 1.0, 2.0), ("line", 2.0, 4.0),
            ("line", 9.0, None)]
    df = spark.createDataFrame(rows, "k string, x double, y double")
    got = dict(df.groupBy("k").agg(correlation(F.col("x"), F.col("y"))).collect())
    assert got["flat"] is None and got["one"] is None
    assert got["line"] == pytest.approx(1.0)


def test_integer_with_line_end_is_no_integer(spark):
    df = spark.createDataFrame([("12",), ("12\n",), ("12\r",)], "t string")
    assert [r[0] for r in df.select(strict_int("t")).collect()] == [12, None, None]


def test_weather_job_can_run_again_into_the_same_folder(spark, tmp_path, sf0001):
    lines, stations = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("weather_lines", "station_lines"))
    first = weather_etl(lines, stations, str(tmp_path)).count()
    assert weather_etl(lines, stations, str(tmp_path)).count() == first


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    star = [(100, i) for i in range(101, 160)]
    edges = spark.createDataFrame(chain + star + [(7, 7), (None, 3), (2, 1)], "a long, b long")
    got = dict(connected_components(edges).collect())
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 160)}
    assert connected_components(edges.where("a = 7 and b = 7")).count() == 0
