"""Reference SQL (DuckDB) for the word counts and the device jobs.

Device JSON is checked and read with DuckDB's JSON functions: a field is kept only when
its JSON type matches (integers for numeric fields, strings for text fields).
"""

WORD_COUNT_SQL = r"""
WITH t AS (SELECT regexp_replace(regexp_replace(text, '\r\n', chr(10), 'g'), '\r$', '') AS text
           FROM documents WHERE text IS NOT NULL),
w AS (SELECT unnest(regexp_split_to_array(text, '[ \n]')) AS word FROM t)
SELECT word, count(*) AS n FROM w WHERE word <> '' GROUP BY word
"""

TOP_WORDS_SQL = r"""
WITH w AS (SELECT unnest(regexp_split_to_array(text, '[ \t\n\v\f\r]+')) AS word
           FROM documents WHERE text IS NOT NULL),
c AS (SELECT word, count(*) AS n FROM w WHERE word <> '' GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM c ORDER BY n DESC, word LIMIT 10
"""

_INT_FIELDS = ["device_id", "temp", "signal", "battery_level", "c02_level", "timestamp"]
_TEXT_FIELDS = ["device_type", "ip", "cca3", "cn"]
_ORDER = ["device_id", "device_type", "ip", "cca3", "cn", "temp", "signal", "battery_level",
          "c02_level", "timestamp"]


def _field(name: str, j: str = "jv") -> str:
    path = f"'$.\"{name}\"'"
    if name in _TEXT_FIELDS:
        return (f"CASE WHEN json_type({j}, {path}) = 'VARCHAR' THEN json_extract_string({j}, {path}) END")
    value = f"CASE WHEN json_type({j}, {path}) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract({j}, {path}) AS BIGINT) END"
    if name == "timestamp":
        return f"make_timestamp(({value}) * 1000000)"
    return value


_FIELDS = ",\n       ".join(f"{_field(f)} AS \"{f}\"" for f in _ORDER)

_SPLIT = r"""
SELECT line, position('::' IN line) AS p,
       CASE WHEN position('::' IN line) > 0 THEN substr(line, 1, position('::' IN line) - 1) END AS id_text,
       CASE WHEN position('::' IN line) > 0 THEN substr(line, position('::' IN line) + 2) ELSE line END AS j
FROM device_lines
"""

_CHECKED = f"SELECT *, CASE WHEN json_valid(j) THEN j END AS jv FROM ({_SPLIT})"

_OBJECT = "(regexp_matches(j, '^\\s*\\{') AND jv IS NOT NULL AND json_type(jv) = 'OBJECT')"

DEVICE_EVENTS_SQL = f"""
SELECT CAST(id_text AS BIGINT) AS id,
       {_FIELDS}
FROM ({_CHECKED})
WHERE p > 0 AND regexp_matches(id_text, '^-?[0-9]+$') AND TRY_CAST(id_text AS BIGINT) IS NOT NULL
  AND {_OBJECT}
"""

DEVICE_FILTER_SQL = f"SELECT * FROM ({DEVICE_EVENTS_SQL}) WHERE temp > 10 AND signal > 15"

_OTHERS = ", ".join(f'"{c}" ASC NULLS FIRST' for c in ["id", "device_id", "device_type", "ip", "cca3", "cn",
                                                        "battery_level", "c02_level", "timestamp"])

COUNTRY_DEVICE_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY signal DESC NULLS LAST, temp DESC NULLS LAST, {_OTHERS}) AS INTEGER)
         AS position, *
FROM ({DEVICE_EVENTS_SQL}) WHERE cca3 = 'USA'
"""

DEVICE_LATEST_READING_SQL = f"""
SELECT device_id, "timestamp", temp, signal, battery_level, c02_level FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY "timestamp" DESC, temp DESC NULLS LAST,
                               signal DESC NULLS LAST, battery_level DESC NULLS LAST,
                               c02_level DESC NULLS LAST) AS n
  FROM ({DEVICE_EVENTS_SQL}) WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL)
WHERE n = 1
"""

DEVICE_JSON_PERMISSIVE_SQL = f"""
SELECT CASE WHEN regexp_matches(id_text, '^-?[0-9]+$') THEN TRY_CAST(id_text AS BIGINT) END AS id,
       {",".join(f"CASE WHEN {_OBJECT} THEN {_field(f)} END AS \"{f}\"" for f in _ORDER)},
       CASE WHEN NOT coalesce({_OBJECT}, false) THEN j END AS corrupt_record
FROM ({_CHECKED})
"""

DEVICE_MERGE_SCHEMA_SQL = f"""
SELECT id, device_type, NULL::BIGINT AS temp FROM ({DEVICE_EVENTS_SQL})
UNION ALL
SELECT id, NULL::VARCHAR AS device_type, temp FROM ({DEVICE_EVENTS_SQL})
"""
