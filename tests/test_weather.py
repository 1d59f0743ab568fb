"""Weather jobs against reference SQL, and the record layout on built lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemill.plans import weather as W
from tidemill.plans import weather_sql as Q

from .conftest import assert_same_rows, duck

CASES = [
    ("weather_parse", W.weather_parse_job, Q.WEATHER_PARSE_SQL),
    ("station_parse", W.station_parse_job, Q.STATION_PARSE_SQL),
    ("weather_enrich", W.weather_enrich_job, Q.WEATHER_ENRICH_SQL),
    ("weather_etl", W.weather_etl_job, Q.WEATHER_ETL_SQL),
    ("yearly_temperature", W.yearly_temperature_job, Q.YEARLY_TEMPERATURE_SQL),
    ("max_temperature", W.max_temperature_job, Q.MAX_TEMPERATURE_SQL),
    ("station_temperature_stats", W.station_temperature_stats_job, Q.STATION_TEMPERATURE_STATS_SQL),
    ("hottest_days_per_station", W.hottest_days_per_station_job, Q.HOTTEST_DAYS_PER_STATION_SQL),
    ("temperature_cube", W.temperature_cube_job, Q.TEMPERATURE_CUBE_SQL),
    ("temperature_percentiles", W.temperature_percentiles_job, Q.TEMPERATURE_PERCENTILES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("base", ["sf0.1"])
def test_larger_folder_matches(spark, base):
    import os
    from .conftest import data_root
    folder = os.path.join(data_root(), base)
    assert_same_rows(W.station_temperature_stats_job(spark, folder), duck(folder),
                     Q.STATION_TEMPERATURE_STATS_SQL)


SAMPLE = ("012450 99999  20180101    29.9 24    20.1 24   981.4 24   912.0 24  999.9  0"
          "    4.6 24    9.7  999.9    34.0*   24.6   0.00G 999.9  010000")


def test_sample_record_fields(spark):
    lines = spark.createDataFrame([("STN--- WBAN   YEARMODA",), ("",), (SAMPLE[:100],), (SAMPLE,)], "line string")
    rows = W.parse_weather_lines(lines).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.station_id, r.year, r.month, r.day) == ("012450-99999", "2018", "201801", "20180101")
    assert (r.mean_temp, r.mean_temp_count, r.mean_visibility, r.mean_visibility_count) == (29.9, 24, 999.9, 0)
    assert (r.max_temp, r.max_temp_flag, r.min_temp, r.min_temp_flag) == (34.0, "*", 24.6, "")
    assert (r.total_precipitation, r.total_precipitation_flag, r.snow_depth) == (0.0, "G", 999.9)
    assert (r.has_fog, r.has_rain, r.has_snow) == (False, True, False)


def test_station_csv_quotes_and_latest_row(spark):
    lines = spark.createDataFrame([
        ('"USAF","WBAN","STATION NAME","CTRY","STATE","ICAO","LAT","LON","ELEV(M)","BEGIN","END"',),
        ('"1","2","A, ""OLD"" SITE","XX","","","+1","+2","+3","2000","2010"',),
        ('"1","2","NEWER","XX","","","+1","+2","+3","2000","2020"',), ("",)], "line string")
    st = W.parse_station_lines(lines)
    names = sorted(r.station_name for r in st.collect())
    assert names == ['A, "OLD" SITE', "NEWER"]
    assert st.where(F.col("station_state").isNull()).count() == 2
    best = W.latest_station_rows(st).collect()
    assert [(b.station_id, b.station_name) for b in best] == [("1-2", "NEWER")]
