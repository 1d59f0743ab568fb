"""Typed trip CSV in each mode, and field profiles."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tidemill.operators.profile import profile_fields
from tidemill.plans import trip_files as X
from tidemill.plans import trip_files_sql as Q
from tidemill.plans.taxi import RAW_COLUMNS, RAW_SCHEMA, parse_trip_time, write_trip_csv
from tidemill.sources.csv_records import CORRUPT

from .conftest import assert_same_rows, data_root, duck


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request) -> str:
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip("no such table folder")
    return path


def test_typed_csv_against_sql(spark, folder):
    rows = X.trip_csv_modes_job(spark, folder)
    assert_same_rows(rows.select(*RAW_COLUMNS, F.col(CORRUPT).isNotNull()), duck(folder), Q.TYPED_TRIPS_SQL)


def test_profile_against_sql(spark, folder):
    assert_same_rows(X.trip_field_profile_job(spark, folder), duck(folder), Q.TRIP_FIELD_PROFILE_SQL)


GOOD = ("m,1", "L", 'say "v" ', "1", "2026/1/5 9:12", None, "1", "60", "1.5", "", "0", None, "-7")


def trips(spark, *changes: dict):
    rows = [tuple(change.get(c, v) for c, v in zip(RAW_COLUMNS, GOOD)) for change in changes]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_one_bad_row_is_kept_dropped_and_refused(spark, tmp_path):
    path = str(tmp_path / "csv")
    write_trip_csv(trips(spark, {}, {"vendor_id": "two\nlines"}, {"rate_code": "1.0"}), path)
    kept = X.read_typed_trips(spark, path).collect()
    assert len(kept) == 3
    bad = [r for r in kept if r[CORRUPT] is not None]
    assert len(bad) == 1 and not any(bad[0][:13]) and "1.0" in bad[0][CORRUPT] and '"m,1"' in bad[0][CORRUPT]
    dropped = X.read_typed_trips(spark, path, "DROPMALFORMED").collect()
    assert {r.vendor_id for r in dropped} == {'say "v" ', "two\nlines"}
    assert {r.medallion for r in dropped} == {"m,1"} and {r.dropoff_latitude for r in dropped} == {-7.0}
    with pytest.raises(Exception, match="malformed CSV row"):
        X.read_typed_trips(spark, path, "FAILFAST").collect()
    assert X.trip_csv_modes(trips(spark, {}, {}), str(tmp_path / "good")).count() == 2
    assert X.trip_csv_modes(trips(spark), str(tmp_path / "none")).count() == 0


def test_a_line_with_too_few_or_too_many_fields_is_malformed(spark, tmp_path):
    header = ",".join(RAW_COLUMNS)
    (tmp_path / "trips.csv").write_text(f"{header}\na,b\n{','.join('1' * 14)}\na,b,c,1,,,1,1,1,1,1,1,1\n")
    rows = X.read_typed_trips(spark, str(tmp_path)).collect()
    assert sorted(r[CORRUPT] or "" for r in rows) == ["", ",".join("1" * 14), "a,b"]


@pytest.mark.parametrize("values, expected", [
    (["1", "-20", None], "bigint"), (["1", "2."], "double"), (["1", ".5", "x"], "string"), (["5 "], "string"),
    (["2026/1/5 9:12", ""], "timestamp"), (["2026/1/5 9:12", "7"], "string"), ([None, ""], "string"),
    (["1" * 18], "bigint"), (["1" * 19], "double"), (["1", "2026/13/5 9:12"], "string"), (["+", "."], "string")])
def test_one_deviating_value_decides_the_type(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    row = profile_fields(df, ["v"], parse_trip_time).first()
    assert row.inferred_type == expected and sum(row[1:6]) == len(values)
