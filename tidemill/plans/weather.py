"""Weather-station ETL: fixed-width daily summaries plus a station list into one table.

Daily records are 138-character fixed-width lines (one file per station and year, each
starting with a ``STN---`` header). Stations come as a quoted CSV. The job cuts records
into 31 typed fields, parses stations into ten strings, attaches each record's station
(left join, one station row per id), and writes the 40-field result as Parquet.
Statistics over the records (yearly extremes, per-station moments, percentiles, a cube
by country and year) are separate reports.

Missing readings are sentinels (9999.9 for temperatures and pressures, 999.9 for
visibility, wind and snow, 99.99 for precipitation) and are kept as values in the
table; reports drop them where they aggregate a reading.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.statistics import correlation
from ..functions.text import is_blank, trim_ws
from ..operators.bootstrap import bootstrap_means
from ..operators.broadcast import broadcast_if_small
from ..operators.storage import publish
from ..session import ensure_utc, scratch_path
from ..sources.legacy_csv import read_legacy_csv, write_legacy_csv
from ..sources.tables import table_path

RECORD_LENGTH = 138
MISSING_TEMP = 9999.9

# Fixed-width layout of a daily record: (field, start, end, type), offsets from 0, end
# excluded. year, month and day are prefixes of YEARMODA (4, 6 and 8 characters).
RECORD_LAYOUT = [
    ("mean_temp", 24, 30, "double"),
    ("mean_temp_count", 31, 33, "int"),
    ("mean_dew_point", 35, 41, "double"),
    ("mean_dew_point_count", 42, 44, "int"),
    ("mean_sea_level_pressure", 46, 52, "double"),
    ("mean_sea_level_pressure_count", 53, 55, "int"),
    ("mean_station_pressure", 57, 63, "double"),
    ("mean_station_pressure_count", 64, 66, "int"),
    ("mean_visibility", 68, 73, "double"),
    ("mean_visibility_count", 74, 76, "int"),
    ("mean_wind_speed", 78, 83, "double"),
    ("mean_wind_speed_count", 84, 86, "int"),
    ("max_sustained_wind_speed", 88, 93, "double"),
    ("max_gust_wind_speed", 95, 100, "double"),
    ("max_temp", 102, 108, "double"),
    ("max_temp_flag", 108, 109, "flag"),
    ("min_temp", 110, 116, "double"),
    ("min_temp_flag", 116, 117, "flag"),
    ("total_precipitation", 118, 123, "double"),
    ("total_precipitation_flag", 123, 124, "flag"),
    ("snow_depth", 125, 130, "double"),
]
# One character each, from offset 132: fog, rain, snow, hail, thunder, tornado.
WEATHER_FLAGS = ["has_fog", "has_rain", "has_snow", "has_hail", "has_thunder", "has_tornado"]
WEATHER_FLAGS_START = 132

RECORD_COLUMNS = ["station_id", "year", "month", "day"] + [f[0] for f in RECORD_LAYOUT] + WEATHER_FLAGS

# Station CSV columns in file order; the first two form the station id.
STATION_CSV_SCHEMA = ("usaf string, wban string, station_name string, station_city string, "
                      "station_state string, station_icao string, station_latitude string, "
                      "station_longitude string, station_elev string, station_begin_time string, "
                      "station_end_time string")
STATION_FIELDS = ["station_name", "station_city", "station_state", "station_icao",
                  "station_latitude", "station_longitude", "station_elev",
                  "station_begin_time", "station_end_time"]
STATION_COLUMNS = ["station_id"] + STATION_FIELDS


def _cut(line, start: int, end: int):
    return F.substring(line, start + 1, end - start)


def parse_weather_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Cut daily records into 31 typed fields.

    Skips blank lines, ``STN`` header lines and lines shorter than 138 characters.
    Numbers are trimmed and read as double or int; flags are trimmed text; each of the six
    weather booleans is true unless its character is '0'.
    """
    line = F.col(line_col)
    kept = lines.where(line.isNotNull() & ~is_blank(line) & ~line.startswith("STN")
                       & (F.length(line) >= RECORD_LENGTH))
    yearmoda = _cut(line, 14, 22)
    cols = [
        F.concat(_cut(line, 0, 6), F.lit("-"), _cut(line, 7, 12)).alias("station_id"),
        F.substring(yearmoda, 1, 4).alias("year"),
        F.substring(yearmoda, 1, 6).alias("month"),
        yearmoda.alias("day"),
    ]
    for name, start, end, kind in RECORD_LAYOUT:
        text = trim_ws(_cut(line, start, end))
        cols.append((text if kind == "flag" else text.try_cast(kind)).alias(name))
    for i, name in enumerate(WEATHER_FLAGS):
        pos = WEATHER_FLAGS_START + i
        cols.append((_cut(line, pos, pos + 1) != F.lit("0")).alias(name))
    return kept.select(*cols)


def parse_station_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Read the quoted station CSV into ten strings keyed by ``USAF-WBAN``.

    A comma inside quotes belongs to the field and a doubled quote is one literal quote.
    The header (first field ``USAF``) and blank lines are skipped; empty fields are null.
    """
    line = F.col(line_col)
    parsed = lines.where(line.isNotNull() & ~is_blank(line)).select(
        F.from_csv(line, STATION_CSV_SCHEMA, {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}).alias("r"))
    parsed = parsed.where(F.col("r.usaf").isNull() | (F.col("r.usaf") != "USAF"))

    def field(name):
        return F.nullif(F.col(f"r.{name}"), F.lit(""))

    return parsed.select(
        F.concat(F.coalesce(F.col("r.usaf"), F.lit("")), F.lit("-"),
                 F.coalesce(F.col("r.wban"), F.lit(""))).alias("station_id"),
        *[field(n).alias(n) for n in STATION_FIELDS],
    )


def latest_station_rows(stations: DataFrame) -> DataFrame:
    """One row per station id: the row with the greatest ``station_end_time`` (string order).

    ``max`` over a struct led by the end time keeps a whole row and merges partially.
    """
    packed = F.struct(F.col("station_end_time").alias("_order"), *[F.col(c) for c in STATION_FIELDS])
    best = stations.groupBy("station_id").agg(F.max(packed).alias("_s"))
    return best.select("station_id", *[F.col(f"_s.{c}").alias(c) for c in STATION_FIELDS])


def enrich_records(records: DataFrame, stations: DataFrame) -> DataFrame:
    """Attach station metadata to every record (left join; records never multiply).

    Records without a listed station keep their id and get null station fields. The
    station side is one row per id and is broadcast only when proven small.
    """
    st = broadcast_if_small(latest_station_rows(stations))
    return records.join(st, "station_id", "left").select(*RECORD_COLUMNS, *STATION_FIELDS)


def weather_etl(weather_lines: DataFrame, station_lines: DataFrame, out_path: str,
                table: str = "station_days") -> DataFrame:
    """The whole job: parse, enrich and publish the 40-field ``table``, with its files under ``out_path``.

    A rerun replaces the table's rows.
    """
    enriched = enrich_records(parse_weather_lines(weather_lines), parse_station_lines(station_lines))
    return publish(enriched, table, out_path)


# ---------------------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------------------

def _valid_mean(records: DataFrame) -> DataFrame:
    return records.where(F.col("mean_temp") != F.lit(MISSING_TEMP))


def yearly_temperature(records: DataFrame) -> DataFrame:
    """Highest and mean daily mean temperature per year, sentinels excluded."""
    return _valid_mean(records).groupBy("year").agg(
        F.max("mean_temp").alias("max_mean_temp"), F.avg("mean_temp").alias("avg_mean_temp"))


def max_temperature(records: DataFrame, above: float = 90.0) -> DataFrame:
    """Highest daily maximum overall, and distinct station-days with a maximum over ``above``."""
    valid = records.where(F.col("max_temp") != F.lit(MISSING_TEMP))
    hot_day = F.when(F.col("max_temp") > F.lit(above), F.struct("station_id", "day"))
    return valid.agg(F.max("max_temp").alias("max_temp"),
                     F.count_distinct(hot_day).alias("days_above"))


def station_temperature_stats(records: DataFrame) -> DataFrame:
    """Spread, shape and dew-point correlation of daily mean temperature per station."""
    valid = _valid_mean(records)
    dew_ok = F.col("mean_dew_point") != F.lit(MISSING_TEMP)
    return valid.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("mean_temp").alias("stddev_samp"),
        F.stddev_pop("mean_temp").alias("stddev_pop"),
        F.var_samp("mean_temp").alias("var_samp"),
        F.skewness("mean_temp").alias("skewness"),
        F.kurtosis("mean_temp").alias("kurtosis"),
        correlation(F.when(dew_ok, F.col("mean_temp")), F.when(dew_ok, F.col("mean_dew_point")))
        .alias("corr_dew_point"),
    )


def hottest_days_per_station(records: DataFrame, k: int = 3, descending: bool = True) -> DataFrame:
    """The ``k`` highest daily maxima per station (ties by day ascending; repeats kept).

    ``row_number() <= k`` plans as a window group limit, which keeps only k rows per
    station on the map side before the shuffle.
    """
    valid = records.where(F.col("max_temp") != F.lit(MISSING_TEMP))
    order = F.col("max_temp").desc() if descending else F.col("max_temp").asc()
    w = Window.partitionBy("station_id").orderBy(order, F.col("day").asc())
    ranked = valid.select("station_id", "day", "max_temp", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select(
        "station_id", F.col("rank").cast("int").alias("rank"), "day", "max_temp")


def temperature_cube(enriched: DataFrame) -> DataFrame:
    """Record count and mean temperature for every (country, year) subset, with labels.

    A rolled-up column shows 'ALL' and a real null country shows 'UNKNOWN'.
    ``grouping_id`` has country as the high bit.
    """
    base = _valid_mean(enriched).select(F.col("station_city").alias("country"), "year", "mean_temp")
    agg = base.cube("country", "year").agg(
        F.count(F.lit(1)).alias("records"), F.avg("mean_temp").alias("avg_mean_temp"),
        F.grouping_id().cast("int").alias("grouping_id"),
        F.grouping("country").alias("_gc"), F.grouping("year").alias("_gy"))
    return agg.select(
        F.when(F.col("_gc") == 1, F.lit("ALL")).otherwise(F.coalesce("country", F.lit("UNKNOWN"))).alias("country"),
        F.when(F.col("_gy") == 1, F.lit("ALL")).otherwise(F.coalesce("year", F.lit("UNKNOWN"))).alias("year"),
        "records", "avg_mean_temp", "grouping_id")


def temperature_percentiles(records: DataFrame, exact: bool = True, accuracy: int = 1000) -> DataFrame:
    """10th, 50th and 90th percentiles of daily mean temperature per year.

    Exact percentiles interpolate linearly at position p·(n−1); Spark's ``percentile``
    keeps a value-to-count map per group, so memory follows the number of distinct
    readings, not rows. The approximate form returns actual values within the rank error
    of ``accuracy``.
    """
    ps = F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9))
    agg = F.percentile("mean_temp", ps) if exact else F.percentile_approx("mean_temp", ps, accuracy)
    out = _valid_mean(records).groupBy("year").agg(agg.alias("_p"))
    return out.select("year", F.col("_p")[0].alias("p10"), F.col("_p")[1].alias("p50"),
                      F.col("_p")[2].alias("p90"))


def temperature_bootstrap(records: DataFrame, resamples: int = 1000, confidence: float = 0.95) -> DataFrame:
    """Mean daily mean temperature per year with a confidence range from resamples, sentinels excluded."""
    means = bootstrap_means(_valid_mean(records), "year", "mean_temp", resamples, confidence)
    return means.withColumnRenamed("mean", "mean_temp")


def station_coverage(records: DataFrame, stations: DataFrame) -> DataFrame:
    """Every listed station with the number of days it reported and the first and last of them.

    A right join keeps every row of the list: a station without records has 0 days, one that is listed
    twice has two rows. Records are reduced to one row per station first.
    """
    reported = records.groupBy("station_id").agg(
        F.count_distinct("day").alias("days"), F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    listed = stations.select("station_id", "station_name", "station_end_time")
    return reported.join(listed, "station_id", "right").select(
        "station_id", "station_name", "station_end_time", F.coalesce("days", F.lit(0)).alias("days"), "first_day", "last_day")


def station_legacy_csv(stations: DataFrame, folder: str) -> DataFrame:
    """The station list as files for the older station register, and as that system would read them."""
    write_legacy_csv(stations, folder, ["station list", "fields: " + ", ".join(stations.columns)])
    return read_legacy_csv(stations.sparkSession, folder, stations.columns)


# ---------------------------------------------------------------------------------------
# Jobs over a table folder
# ---------------------------------------------------------------------------------------

def _lines(spark: SparkSession, base: str, name: str, schema: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.schema(schema).parquet(table_path(base, name))


def _records(spark, base):
    return parse_weather_lines(_lines(spark, base, "weather_lines", "path string, line string"))


def _stations(spark, base):
    return parse_station_lines(_lines(spark, base, "station_lines", "line string"))


def weather_parse_job(spark: SparkSession, base: str) -> DataFrame:
    return _records(spark, base)


def station_parse_job(spark: SparkSession, base: str) -> DataFrame:
    return _stations(spark, base)


def weather_enrich_job(spark: SparkSession, base: str) -> DataFrame:
    return enrich_records(_records(spark, base), _stations(spark, base))


def weather_etl_job(spark: SparkSession, base: str) -> DataFrame:
    out = os.path.join(scratch_path(spark, "weather"), "records")
    return weather_etl(_lines(spark, base, "weather_lines", "path string, line string"),
                       _lines(spark, base, "station_lines", "line string"), out)


def yearly_temperature_job(spark: SparkSession, base: str) -> DataFrame:
    return yearly_temperature(_records(spark, base))


def max_temperature_job(spark: SparkSession, base: str) -> DataFrame:
    return max_temperature(_records(spark, base), 90.0)


def station_temperature_stats_job(spark: SparkSession, base: str) -> DataFrame:
    return station_temperature_stats(_records(spark, base))


def hottest_days_per_station_job(spark: SparkSession, base: str) -> DataFrame:
    return hottest_days_per_station(_records(spark, base), 3)


def temperature_cube_job(spark: SparkSession, base: str) -> DataFrame:
    return temperature_cube(weather_enrich_job(spark, base))


def temperature_percentiles_job(spark: SparkSession, base: str) -> DataFrame:
    return temperature_percentiles(_records(spark, base), exact=True)


def approx_temperature_percentiles_job(spark: SparkSession, base: str) -> DataFrame:
    return temperature_percentiles(_records(spark, base), exact=False, accuracy=1000)


def temperature_bootstrap_job(spark: SparkSession, base: str) -> DataFrame:
    return temperature_bootstrap(_records(spark, base))


def station_coverage_job(spark: SparkSession, base: str) -> DataFrame:
    return station_coverage(_records(spark, base), _stations(spark, base))


def station_legacy_csv_job(spark: SparkSession, base: str) -> DataFrame:
    return station_legacy_csv(_stations(spark, base), scratch_path(spark, "station-exchange"))
