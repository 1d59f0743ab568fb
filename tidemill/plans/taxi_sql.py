"""Reference SQL (DuckDB) for the taxi jobs, over tables registered as views.

Zone containment is written with list lambdas (ray casting plus an on-edge test) and the
first containing zone is chosen per trip row with a row number, independently of the
packed constant the Spark job uses.
"""

from .taxi import RAW_COLUMNS

_TIME_RE = "'^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?$'"
_NUM_RE = "'^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _time(c: str) -> str:
    minutes = f"regexp_replace({c}, '^([^ ]+ [0-9]{{1,2}}:[0-9]{{2}}):[0-9]{{2}}$', '\\1')"
    return f"CASE WHEN regexp_matches({c}, {_TIME_RE}) THEN try_strptime({minutes}, '%Y/%m/%d %H:%M') END"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, {_NUM_RE}) THEN TRY_CAST({c} AS DOUBLE) END"


_TYPED = {
    "pickup_datetime": _time("pickup_datetime"), "dropoff_datetime": _time("dropoff_datetime"),
    "pickup_longitude": _num("pickup_longitude"), "pickup_latitude": _num("pickup_latitude"),
    "dropoff_longitude": _num("dropoff_longitude"), "dropoff_latitude": _num("dropoff_latitude"),
}
_CAUSE = "CASE " + " ".join(
    f"WHEN {c} IS NOT NULL AND {c} <> '' AND ({e}) IS NULL THEN '{c}'" for c, e in _TYPED.items()) + " END"

_TYPED_ROWS = f"""
SELECT *, {_CAUSE} AS cause,
       {_TYPED['pickup_datetime']} AS pickup_time, {_TYPED['dropoff_datetime']} AS dropoff_time,
       {_TYPED['pickup_longitude']} AS pickup_x, {_TYPED['pickup_latitude']} AS pickup_y,
       {_TYPED['dropoff_longitude']} AS dropoff_x, {_TYPED['dropoff_latitude']} AS dropoff_y
FROM trip_records
"""

TRIPS_SQL = f"""
SELECT hack_license AS license, pickup_time, dropoff_time, pickup_x, pickup_y, dropoff_x, dropoff_y
FROM ({_TYPED_ROWS}) WHERE cause IS NULL
"""

BAD_TRIPS_SQL = f"""
SELECT {', '.join(RAW_COLUMNS)}, cause FROM ({_TYPED_ROWS}) WHERE cause IS NOT NULL
"""

CLEAN_TRIPS_SQL = f"""
SELECT * FROM ({TRIPS_SQL})
WHERE pickup_time IS NOT NULL AND dropoff_time IS NOT NULL
  AND epoch(dropoff_time) - epoch(pickup_time) > -3600
  AND epoch(dropoff_time) - epoch(pickup_time) < 14400
  AND pickup_x <> 0 AND pickup_y <> 0 AND dropoff_x <> 0 AND dropoff_y <> 0
"""

FEATURES_SQL = r"""
SELECT feature_id,
       TRY_CAST(json_extract(properties, '$.boroughCode') AS INTEGER) AS borough_code,
       json_extract_string(properties, '$.borough') AS borough,
       json_extract_string(geometry, '$.type') AS geometry_type,
       CASE WHEN regexp_matches(CAST(json_extract(geometry, '$.coordinates') AS VARCHAR), '^\s*\[\s*\[\s*\[\s*\[')
            THEN CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][])
            ELSE [CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])] END AS polygons
FROM zones
"""


def _edge(r: str, px: str, py: str, body: str) -> str:
    """``body`` over the edges of ring ``r``, with ax, ay, bx, by substituted."""
    a = f"{r}[i]"
    b = f"{r}[(i % len({r})) + 1]"
    expr = body.replace("ax", f"{a}[1]").replace("ay", f"{a}[2]").replace("bx", f"{b}[1]").replace("by", f"{b}[2]")
    return f"list_transform(range(1, len({r}) + 1), lambda i: {expr})"


def _on_ring(r: str, px: str, py: str) -> str:
    body = (f"((bx - ax) * ({py} - ay) - (by - ay) * ({px} - ax) = 0"
            f" AND {px} >= least(ax, bx) AND {px} <= greatest(ax, bx)"
            f" AND {py} >= least(ay, by) AND {py} <= greatest(ay, by))")
    return f"list_bool_or({_edge(r, px, py, body)})"


def _inside_ring(r: str, px: str, py: str) -> str:
    body = (f"CASE WHEN (ay > {py}) <> (by > {py}) AND {px} < (bx - ax) * ({py} - ay) / (by - ay) + ax"
            f" THEN 1 ELSE 0 END")
    return f"(list_sum({_edge(r, px, py, body)}) % 2 = 1)"


def _ring_area(r: str) -> str:
    body = "(ax * by - bx * ay)"
    return f"(abs(list_sum({_edge(r, 'x', 'y', body)})) / 2.0)"


def _contains(polys: str, px: str, py: str) -> str:
    outer = "p[1]"
    holes = "p[2:]"
    hole_test = (f"coalesce(list_bool_or(list_transform({holes}, lambda h: "
                 f"{_on_ring('h', px, py)} OR {_inside_ring('h', px, py)})), false)")
    return (f"list_bool_or(list_transform({polys}, lambda p: NOT {_on_ring(outer, px, py)}"
            f" AND {_inside_ring(outer, px, py)} AND NOT {hole_test}))")


_AREA = (f"list_sum(list_transform(polygons, lambda p: {_ring_area('p[1]')} - "
         f"coalesce(list_sum(list_transform(p[2:], lambda h: {_ring_area('h')})), 0)))")

ZONE_PRIORITY_SQL = f"""
WITH f AS (SELECT feature_id, borough_code, borough, polygons, {_AREA} AS area FROM ({FEATURES_SQL}))
SELECT feature_id, borough_code, borough, area,
       CAST(row_number() OVER (ORDER BY borough_code ASC NULLS LAST, area DESC, feature_id ASC NULLS LAST)
            AS INTEGER) AS priority
FROM f
"""

ZONE_LOOKUP_SQL = f"""
WITH t AS (SELECT *, row_number() OVER () AS rid FROM ({CLEAN_TRIPS_SQL})),
z AS (SELECT *, row_number() OVER (ORDER BY borough_code ASC NULLS LAST, {_AREA} DESC,
                                      feature_id ASC NULLS LAST) AS priority
      FROM ({FEATURES_SQL})),
hits AS (SELECT t.rid, z.borough, z.priority FROM t JOIN z
         ON {_contains('z.polygons', 't.dropoff_x', 't.dropoff_y')}),
best AS (SELECT rid, arg_min(borough, priority) AS borough FROM hits GROUP BY rid)
SELECT license, pickup_time, dropoff_time, pickup_x, pickup_y, dropoff_x, dropoff_y,
       coalesce(best.borough, 'NA') AS dropoff_borough
FROM t LEFT JOIN best USING (rid)
"""

TRIP_IDLE_GAPS_SQL = f"""
WITH p AS (SELECT *, lead(pickup_time) OVER (PARTITION BY license ORDER BY pickup_time, dropoff_time,
                                             dropoff_x, dropoff_y, pickup_x, pickup_y) AS next_pickup_time
           FROM ({ZONE_LOOKUP_SQL}))
SELECT license, pickup_time, dropoff_time, next_pickup_time, dropoff_borough AS borough,
       CAST(epoch(next_pickup_time) - epoch(dropoff_time) AS BIGINT) AS seconds
FROM p WHERE next_pickup_time IS NOT NULL
"""

ZONE_IDLE_TIME_SQL = f"""
SELECT borough, count(*) AS gaps, avg(seconds) AS avg_seconds, stddev_samp(seconds) AS stddev_seconds
FROM ({TRIP_IDLE_GAPS_SQL}) WHERE seconds > 0 AND seconds < 14400 GROUP BY borough
"""

DRIVER_TRIP_RANKS_SQL = f"""
WITH d AS (SELECT *, CAST(epoch(dropoff_time) - epoch(pickup_time) AS BIGINT) AS duration_s
           FROM ({CLEAN_TRIPS_SQL}))
SELECT license, pickup_time, dropoff_time, duration_s,
       CAST(rank() OVER w AS INTEGER) AS rank, CAST(dense_rank() OVER w AS INTEGER) AS dense_rank,
       percent_rank() OVER w AS percent_rank, cume_dist() OVER w AS cume_dist
FROM d WINDOW w AS (PARTITION BY license ORDER BY duration_s DESC)
"""

ZONE_HOURLY_DEMAND_SQL = f"""
SELECT dropoff_borough,
""" + ",\n".join(
    f"       nullif(count(*) FILTER (WHERE hour(dropoff_time) = {h}), 0) AS h{h:02d}" for h in range(24)
) + f"""
FROM ({ZONE_LOOKUP_SQL}) GROUP BY dropoff_borough
"""

MEAN_TRIP_SECONDS_SQL = r"""
SELECT vendor_id,
       avg(CASE WHEN regexp_matches(trip_time_in_secs, '^-?[0-9]+$')
                THEN TRY_CAST(trip_time_in_secs AS BIGINT) END) AS mean_secs
FROM trip_records GROUP BY vendor_id
"""

TRIP_PARSE_SQL = TRIPS_SQL
TRIP_BAD_ROWS_SQL = BAD_TRIPS_SQL
TRIP_CLEAN_SQL = CLEAN_TRIPS_SQL
BUCKETED_TRIP_TABLE_SQL = CLEAN_TRIPS_SQL
CUSTOM_MEAN_AGGREGATE_SQL = MEAN_TRIP_SECONDS_SQL
GEOJSON_FEATURES_SQL = FEATURES_SQL
