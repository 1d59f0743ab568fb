"""Reference SQL (DuckDB) for the trip file jobs, over tables registered as views."""

from .taxi import RAW_COLUMNS
from .taxi_sql import _num, _time

_INT_FIELDS = ("rate_code", "passenger_count", "trip_time_in_secs")
_TEXT_FIELDS = ("medallion", "hack_license", "vendor_id")


def _value(c: str) -> str:
    if c in _TEXT_FIELDS:
        return f"nullif({c}, '')"
    if c in _INT_FIELDS:
        return f"CASE WHEN regexp_matches({c}, '^-?[0-9]+$') THEN TRY_CAST({c} AS INTEGER) END"
    return _time(c) if c.endswith("datetime") else _num(c)


_MALFORMED = " OR ".join(f"coalesce({c} <> '' AND ({_value(c)}) IS NULL, false)" for c in RAW_COLUMNS if c not in _TEXT_FIELDS)

# The text of a malformed row may be quoted in more than one way, so only its presence is stated.
TYPED_TRIPS_SQL = f"""
SELECT {", ".join(f"CASE WHEN NOT bad THEN {_value(c)} END AS {c}" for c in RAW_COLUMNS)}, bad AS is_corrupt
FROM (SELECT *, ({_MALFORMED}) AS bad FROM trip_records)
"""


def _profile(c: str) -> str:
    return f"""
SELECT '{c}' AS field, count_if(k = 0) AS missing, count_if(k = 1) AS whole_numbers, count_if(k = 2) AS decimals,
       count_if(k = 3) AS times, count_if(k = 4) AS other
FROM (SELECT CASE WHEN {c} IS NULL OR {c} = '' THEN 0 WHEN regexp_matches({c}, '^[+-]?[0-9]{{1,18}}$') THEN 1
                  WHEN regexp_matches({c}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$') THEN 2
                  WHEN {_time(c)} IS NOT NULL THEN 3 ELSE 4 END AS k FROM trip_records)"""


TRIP_FIELD_PROFILE_SQL = f"""
SELECT *, CASE WHEN other = 0 AND times = 0 AND decimals = 0 AND whole_numbers > 0 THEN 'bigint'
               WHEN other = 0 AND times = 0 AND decimals > 0 THEN 'double'
               WHEN other = 0 AND times > 0 AND decimals + whole_numbers = 0 THEN 'timestamp'
               ELSE 'string' END AS inferred_type
FROM ({" UNION ALL ".join(map(_profile, RAW_COLUMNS))})
"""
