"""Reference SQL (DuckDB) for the page-view jobs and their streaming versions.

Sliding windows are written directly: every view is copied into each window whose end
(a multiple of the slide, in microseconds since the epoch) lies in ``(t, t + length]``.
"""

VIEWS_SQL = r"""
WITH f AS (SELECT CAST(ts AS TIMESTAMP) AS ts,
                  regexp_split_to_array(regexp_replace(line, '\r$', ''), '[\t ]+') AS p
           FROM page_views)
SELECT ts, p[1] AS url, TRY_CAST(p[2] AS INTEGER) AS status, TRY_CAST(p[3] AS INTEGER) AS zip_code,
       TRY_CAST(p[4] AS INTEGER) AS user_id
FROM f
WHERE len(p) = 4
  AND regexp_matches(p[2], '^-?[0-9]+$') AND TRY_CAST(p[2] AS INTEGER) IS NOT NULL
  AND regexp_matches(p[3], '^-?[0-9]+$') AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL
  AND regexp_matches(p[4], '^-?[0-9]+$') AND TRY_CAST(p[4] AS INTEGER) IS NOT NULL
"""


def _windows(source: str, length: int, slide: int, cols: str) -> str:
    L, S = length * 1_000_000, slide * 1_000_000
    return f"""
SELECT make_timestamp(e - {L}) AS window_start, make_timestamp(e) AS window_end, {cols}
FROM (SELECT *, unnest(range((epoch_us(ts) // {S} + 1) * {S}, ((epoch_us(ts) + {L}) // {S}) * {S} + 1, {S})) AS e
      FROM ({source}))
"""


PAGE_COUNTS_SQL = f"""
SELECT window_start, window_end, url, count(*) AS views
FROM ({_windows(VIEWS_SQL, 1, 1, "url")}) GROUP BY ALL
"""

SLIDING_PAGE_COUNTS_SQL = f"""
SELECT window_start, window_end, url, count(*) AS views
FROM ({_windows(VIEWS_SQL, 10, 2, "url")}) GROUP BY ALL
"""

ERROR_RATE_BY_ZIP_SQL = f"""
SELECT window_start, window_end, zip_code, avg(CASE WHEN status <> 200 THEN 1.0 ELSE 0.0 END) AS error_rate
FROM ({_windows(VIEWS_SQL, 30, 2, "zip_code, status")}) GROUP BY ALL
"""

ACTIVE_USERS_SQL = f"""
SELECT window_start, window_end, count(DISTINCT user_id) AS active_users
FROM ({_windows(VIEWS_SQL, 15, 2, "user_id")}) GROUP BY ALL
"""

ERRORS_BY_URL_SQL = f"""
SELECT window_start, window_end, url, count(*) FILTER (WHERE status <> 200) AS errors
FROM ({_windows(VIEWS_SQL, 50, 3, "url, status")}) GROUP BY ALL
"""

URL_VISITORS_SQL = f"""
SELECT window_start, window_end, count(DISTINCT user_id) AS visitors
FROM ({_windows(f"SELECT * FROM ({VIEWS_SQL}) WHERE url = 'http://shop.lumenmart.test/cart'", 15, 2, "user_id")})
GROUP BY ALL
"""

KNOWN_USERS_SEEN_SQL = f"""
WITH v AS (SELECT make_timestamp((epoch_us(ts) // 1000000) * 1000000) AS window_start, user_id
           FROM ({VIEWS_SQL})),
j AS (SELECT v.window_start, v.user_id, c.c_name AS name,
             row_number() OVER (PARTITION BY v.window_start ORDER BY c.c_name, v.user_id) AS n
      FROM v JOIN customer c ON CAST(c.c_custkey AS BIGINT) = v.user_id)
SELECT window_start, user_id, name FROM j WHERE n <= 10
"""

PARTITIONED_PAGE_VIEWS_SQL = f"SELECT * FROM ({VIEWS_SQL}) WHERE status = 404"

URL_TOKEN_WINDOWS_SQL = f"""
WITH t AS (SELECT CAST(ts AS TIMESTAMP) AS ts,
                  unnest(regexp_split_to_array(regexp_extract(line, '^[^\\t ]*', 0), '[/:.?&=,]')) AS token
           FROM page_views)
SELECT window_start, window_end, token, count(*) AS occurrences
FROM ({_windows("SELECT * FROM t WHERE token <> ''", 600, 2, "token")}) GROUP BY ALL
"""

RUNNING_VIEW_COUNTS_SQL = f"""
WITH v AS (SELECT ts, user_id, url,
                  lag(ts) OVER (PARTITION BY user_id ORDER BY ts, url) AS prev FROM ({VIEWS_SQL})),
s AS (SELECT *, sum(CASE WHEN prev IS NOT NULL AND epoch_ms(ts) - epoch_ms(prev) > 30000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id ORDER BY ts, url ROWS UNBOUNDED PRECEDING) AS seg FROM v)
SELECT ts, user_id, url,
       CAST(row_number() OVER (PARTITION BY user_id, seg ORDER BY ts, url)
            + CASE WHEN seg = 0 THEN (CASE user_id WHEN 1 THEN 100 WHEN 2 THEN 50 ELSE 0 END) ELSE 0 END
            AS BIGINT) AS running_count
FROM s
"""

MOD_KEY_COUNTS_SQL = f"""
SELECT CAST(((user_id % 10) + 10) % 10 AS INTEGER) AS key, count(*) AS rows FROM ({VIEWS_SQL}) GROUP BY 1
"""

TWO_SOURCE_HOST_VIEWS_SQL = f"""
WITH urls AS (SELECT url FROM (__CLICK_EVENTS__) WHERE log_type = 'pageview'
              UNION ALL SELECT url FROM ({VIEWS_SQL})),
h AS (SELECT nullif(regexp_extract(url, '://([^/?#:]*)', 1), '') AS host FROM urls)
SELECT host, count(*) AS views FROM h WHERE host IS NOT NULL GROUP BY host
"""

LATEST_URL_COUNTS_SQL = f"SELECT url AS key, count(*) AS value FROM ({VIEWS_SQL}) GROUP BY url"

PAGEVIEW_PARSE_SQL = VIEWS_SQL
PAGEVIEW_MONITOR_SQL = PAGE_COUNTS_SQL
STREAM_RECOVERY_SQL = ERRORS_BY_URL_SQL
STREAM_FILE_SINK_SQL = VIEWS_SQL


def _with_click_events() -> str:
    from .clickstream_sql import CLICK_EVENTS_SQL
    return TWO_SOURCE_HOST_VIEWS_SQL.replace("__CLICK_EVENTS__", CLICK_EVENTS_SQL)


HOST_VIEWS_TWO_SOURCES_SQL = _with_click_events()

RUNNING_ITEM_COUNTS_SQL = r"""
WITH b AS (SELECT list_distinct(list_filter(
               list_transform(string_split(line, ','), lambda x: regexp_replace(x, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g')),
               lambda x: x <> '')) AS items
           FROM basket_lines WHERE line IS NOT NULL AND NOT regexp_matches(line, '^[ \t\n\v\f\r]*$')),
i AS (SELECT unnest(items) AS item FROM b)
SELECT item, count(*) AS baskets FROM i WHERE contains(item, 'good') GROUP BY item
"""

USER_VIEWS_SQL = f"SELECT * FROM ({VIEWS_SQL}) WHERE user_id = 1"

STATUS_TALLY_SQL = f"SELECT status, count(*) AS views FROM ({VIEWS_SQL}) GROUP BY status"
