"""Taxi trips as files: typed reading of trip CSV, and a profile of the raw fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import strict_double, strict_int
from ..operators.profile import profile_fields
from ..session import ensure_utc, scratch_path
from ..sources.csv_records import CORRUPT, DROP_MALFORMED, FAIL_FAST, PERMISSIVE, read_csv_records
from ..sources.tables import read_table
from .taxi import CSV_OPTIONS, RAW_COLUMNS, parse_trip_time, write_trip_csv

TRIP_READERS = {"pickup_datetime": parse_trip_time, "dropoff_datetime": parse_trip_time,
                "rate_code": strict_int, "passenger_count": strict_int, "trip_time_in_secs": strict_int,
                "trip_distance": strict_double, "pickup_longitude": strict_double, "pickup_latitude": strict_double,
                "dropoff_longitude": strict_double, "dropoff_latitude": strict_double}


def read_typed_trips(spark: SparkSession, path: str, mode: str = PERMISSIVE) -> DataFrame:
    """Trip CSV files under their column types; ``mode`` says what happens to malformed rows."""
    columns = {c: TRIP_READERS.get(c) for c in RAW_COLUMNS}
    return read_csv_records(spark, path, columns, {**CSV_OPTIONS, "multiLine": "true"}, mode)


def trip_csv_modes(trips: DataFrame, folder: str) -> DataFrame:
    """Write trips as CSV and read them back under their types, malformed rows kept.

    Before the rows are handed on, the files are read in the other two modes as well: dropping must leave
    exactly the readable rows, and refusing must fail exactly when a row is malformed.
    """
    spark = trips.sparkSession
    write_trip_csv(trips, folder)
    rows = read_typed_trips(spark, folder)
    malformed, readable = rows.agg(F.count(CORRUPT), F.count_if(F.col(CORRUPT).isNull())).first()
    if read_typed_trips(spark, folder, DROP_MALFORMED).count() != readable:
        raise RuntimeError("dropping malformed rows did not leave the readable ones")
    try:
        read_typed_trips(spark, folder, FAIL_FAST).write.format("noop").mode("overwrite").save()
    except Exception as error:
        if not malformed or "malformed CSV row" not in str(error):
            raise
    else:
        if malformed:
            raise RuntimeError("a malformed row was not refused")
    return rows


def trip_field_profile(trips: DataFrame) -> DataFrame:
    """What each raw trip field holds and the type it could have."""
    return profile_fields(trips, RAW_COLUMNS, parse_trip_time)


def _trips(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, base, "trip_records").select(*RAW_COLUMNS)


def trip_csv_modes_job(spark: SparkSession, base: str) -> DataFrame:
    return trip_csv_modes(_trips(spark, base), scratch_path(spark, "trip-csv"))


def trip_field_profile_job(spark: SparkSession, base: str) -> DataFrame:
    return trip_field_profile(_trips(spark, base))
