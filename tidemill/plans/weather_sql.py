"""Reference SQL (DuckDB) for the weather jobs, over tables registered as views.

The record cut is written out from the same fixed-width layout the job declares; station
lines are split with a quoted-CSV regular expression instead of a CSV reader.
"""

from .weather import RECORD_LAYOUT, STATION_COLUMNS, STATION_FIELDS, WEATHER_FLAGS, WEATHER_FLAGS_START


def _record_columns() -> str:
    cols = ["substr(line, 1, 6) || '-' || substr(line, 8, 5) AS station_id",
            "substr(line, 15, 4) AS year", "substr(line, 15, 6) AS month", "substr(line, 15, 8) AS day"]
    for name, start, end, kind in RECORD_LAYOUT:
        text = f"trim(substr(line, {start + 1}, {end - start}))"
        if kind == "flag":
            cols.append(f"{text} AS {name}")
        else:
            cols.append(f"TRY_CAST({text} AS {'DOUBLE' if kind == 'double' else 'INTEGER'}) AS {name}")
    for i, name in enumerate(WEATHER_FLAGS):
        cols.append(f"substr(line, {WEATHER_FLAGS_START + i + 1}, 1) <> '0' AS {name}")
    return ",\n       ".join(cols)


WEATHER_RECORDS_SQL = f"""
SELECT {_record_columns()}
FROM weather_lines
WHERE line IS NOT NULL AND NOT regexp_matches(line, '^[ \\t\\n\\v\\f\\r]*$')
  AND NOT starts_with(line, 'STN') AND length(line) >= 138
"""

STATION_ROWS_SQL = r"""
WITH raw AS (
  SELECT regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS f FROM station_lines
  WHERE line IS NOT NULL AND NOT regexp_matches(line, '^[ \t\n\v\f\r]*$')),
clean AS (
  SELECT list_transform(f, lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
  FROM raw)
SELECT coalesce(f[1], '') || '-' || coalesce(f[2], '') AS station_id,
       nullif(f[3], '') AS station_name, nullif(f[4], '') AS station_city,
       nullif(f[5], '') AS station_state, nullif(f[6], '') AS station_icao,
       nullif(f[7], '') AS station_latitude, nullif(f[8], '') AS station_longitude,
       nullif(f[9], '') AS station_elev, nullif(f[10], '') AS station_begin_time,
       nullif(f[11], '') AS station_end_time
FROM clean WHERE f[1] IS DISTINCT FROM 'USAF'
"""

_STATION_LIST = ", ".join(f"s.{c}" for c in STATION_FIELDS)

WEATHER_ENRICHED_SQL = f"""
WITH r AS ({WEATHER_RECORDS_SQL}),
st AS ({STATION_ROWS_SQL}),
best AS (SELECT *, row_number() OVER (PARTITION BY station_id
                                      ORDER BY station_end_time DESC NULLS LAST) AS n FROM st)
SELECT r.*, {_STATION_LIST}
FROM r LEFT JOIN (SELECT * FROM best WHERE n = 1) s ON r.station_id = s.station_id
"""

YEARLY_TEMPERATURE_SQL = f"""
SELECT year, max(mean_temp) AS max_mean_temp, avg(mean_temp) AS avg_mean_temp
FROM ({WEATHER_RECORDS_SQL}) WHERE mean_temp <> 9999.9 GROUP BY year
"""

MAX_TEMPERATURE_SQL = f"""
WITH r AS ({WEATHER_RECORDS_SQL})
SELECT max(max_temp) AS max_temp,
       count(DISTINCT CASE WHEN max_temp > 90.0 THEN station_id || '|' || day END) AS days_above
FROM r WHERE max_temp <> 9999.9
"""

STATION_TEMPERATURE_STATS_SQL = f"""
WITH r AS (SELECT station_id, mean_temp AS x,
                  CASE WHEN mean_dew_point <> 9999.9 THEN mean_dew_point END AS y
           FROM ({WEATHER_RECORDS_SQL}) WHERE mean_temp <> 9999.9),
d AS (SELECT *, x - avg(x) OVER (PARTITION BY station_id) AS dx FROM r),
m AS (SELECT station_id, count(*) AS n, avg(dx * dx) AS m2, avg(dx * dx * dx) AS m3,
             avg(dx * dx * dx * dx) AS m4, stddev_samp(x) AS sds, stddev_pop(x) AS sdp,
             var_samp(x) AS vs,
             count(y) AS ny, var_pop(CASE WHEN y IS NOT NULL THEN x END) AS vx, var_pop(y) AS vy,
             corr(CASE WHEN y IS NOT NULL THEN x END, y) AS c
      FROM d GROUP BY station_id)
SELECT station_id, n, sds AS stddev_samp, sdp AS stddev_pop, vs AS var_samp,
       CASE WHEN m2 = 0 THEN NULL ELSE m3 / pow(m2, 1.5) END AS skewness,
       CASE WHEN m2 = 0 THEN NULL ELSE m4 / (m2 * m2) - 3 END AS kurtosis,
       CASE WHEN ny < 2 OR vx = 0 OR vy = 0 THEN NULL ELSE c END AS corr_dew_point
FROM m
"""

HOTTEST_DAYS_PER_STATION_SQL = f"""
SELECT station_id, CAST(rank AS INTEGER) AS rank, day, max_temp FROM (
  SELECT station_id, day, max_temp,
         row_number() OVER (PARTITION BY station_id ORDER BY max_temp DESC, day ASC) AS rank
  FROM ({WEATHER_RECORDS_SQL}) WHERE max_temp <> 9999.9)
WHERE rank <= 3
"""

TEMPERATURE_CUBE_SQL = f"""
WITH e AS (SELECT station_city AS country, year, mean_temp FROM ({WEATHER_ENRICHED_SQL})
           WHERE mean_temp <> 9999.9)
SELECT CASE WHEN grouping(country) = 1 THEN 'ALL' ELSE coalesce(country, 'UNKNOWN') END AS country,
       CASE WHEN grouping(year) = 1 THEN 'ALL' ELSE coalesce(year, 'UNKNOWN') END AS year,
       count(*) AS records, avg(mean_temp) AS avg_mean_temp,
       CAST(grouping(country, year) AS INTEGER) AS grouping_id
FROM e GROUP BY CUBE (country, year)
"""

TEMPERATURE_PERCENTILES_SQL = f"""
SELECT year, q[1] AS p10, q[2] AS p50, q[3] AS p90 FROM (
  SELECT year, quantile_cont(mean_temp, [0.1, 0.5, 0.9]) AS q
  FROM ({WEATHER_RECORDS_SQL}) WHERE mean_temp <> 9999.9 GROUP BY year)
"""

WEATHER_PARSE_SQL = WEATHER_RECORDS_SQL
STATION_PARSE_SQL = STATION_ROWS_SQL
WEATHER_ENRICH_SQL = WEATHER_ENRICHED_SQL
WEATHER_ETL_SQL = WEATHER_ENRICHED_SQL

STATION_COVERAGE_SQL = f"""
SELECT s.station_id, s.station_name, s.station_end_time, count(DISTINCT r.day) AS days,
       min(r.day) AS first_day, max(r.day) AS last_day
FROM (SELECT *, row_number() OVER () AS n FROM ({STATION_ROWS_SQL})) s
LEFT JOIN ({WEATHER_RECORDS_SQL}) r ON r.station_id = s.station_id
GROUP BY s.n, s.station_id, s.station_name, s.station_end_time
"""

# Every character that ISO-8859-1 lacks becomes one question mark.
STATION_LEGACY_CSV_SQL = f"""
SELECT {", ".join(f"regexp_replace({c}, '[^\\x01-\\x{{ff}}]', '?', 'g') AS {c}" for c in STATION_COLUMNS)}
FROM ({STATION_ROWS_SQL})
"""
