"""Reference SQL (DuckDB) for the clickstream jobs, over tables registered as views.

Each constant states a job's result independently of the Spark code: plain windows per
cookie where the Spark job uses bucketed scans, correlated lookups where it uses joins.
Tests compare the two.
"""

CLICK_EVENTS_SQL = r"""
SELECT f[1] AS log_type, try_strptime(f[2], '%Y-%m-%d %H:%M:%S') AS ts,
       f[3] AS cookie, f[4] AS ip, f[5] AS url
FROM (SELECT string_split(line, '|') AS f FROM visit_log
      WHERE line IS NOT NULL AND NOT regexp_matches(line, '^[ \t\n\v\f\r]*$')
        AND NOT starts_with(line, '#'))
WHERE len(f) = 5
  AND regexp_matches(f[2], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
  AND try_strptime(f[2], '%Y-%m-%d %H:%M:%S') IS NOT NULL
  AND f[1] IN ('pageview', 'click')
"""

_SESSION_ID = "sha256(cookie || chr(1) || CAST(epoch_us(session_start) AS VARCHAR))"

GAP_SESSIONS_SQL = f"""
WITH events AS ({CLICK_EVENTS_SQL}),
marked AS (SELECT *, lag(ts) OVER (PARTITION BY cookie ORDER BY ts) AS prev FROM events),
opened AS (SELECT *, CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 1800000000
                          THEN ts END AS opens FROM marked),
started AS (SELECT log_type, ts, cookie, ip, url,
                   max(opens) OVER (PARTITION BY cookie ORDER BY ts
                                    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_start
            FROM opened)
SELECT log_type, ts, cookie, ip, url, session_start, {_SESSION_ID} AS session_id FROM started
"""

ANCHORED_SESSIONS_SQL = f"""
WITH RECURSIVE events AS ({CLICK_EVENTS_SQL}),
times AS (SELECT DISTINCT cookie, epoch_us(ts) AS u FROM events),
nexts AS (SELECT a.cookie, a.u,
                 (SELECT min(b.u) FROM times b WHERE b.cookie = a.cookie AND b.u > a.u + 1800000000) AS nxt
          FROM times a),
chain AS (SELECT cookie, min(u) AS s FROM times GROUP BY cookie
          UNION ALL
          SELECT n.cookie, n.nxt FROM chain c JOIN nexts n ON n.cookie = c.cookie AND n.u = c.s
          WHERE n.nxt IS NOT NULL),
placed AS (SELECT e.*, (SELECT max(c.s) FROM chain c WHERE c.cookie = e.cookie AND c.s <= e.u) AS s
           FROM (SELECT *, epoch_us(ts) AS u FROM events) e)
SELECT log_type, ts, cookie, ip, url, make_timestamp(s) AS session_start,
       sha256(cookie || chr(1) || CAST(s AS VARCHAR)) AS session_id,
       CAST(floor((u - s) / 60000000) AS INTEGER) AS elapsed_minutes
FROM placed
"""

_HOST = "nullif(regexp_extract({u}, '://([^/?#:]*)', 1), '')"

SESSION_SUMMARY_SQL = f"""
WITH s AS ({GAP_SESSIONS_SQL}),
landing AS (SELECT cookie, session_start, ip, url,
                   row_number() OVER (PARTITION BY cookie, session_start ORDER BY ts, url, ip) AS n
            FROM s),
counts AS (SELECT cookie, session_start,
                  CAST(count(*) FILTER (WHERE log_type = 'pageview') AS INTEGER) AS pageview_count,
                  CAST(count(*) FILTER (WHERE log_type = 'click') AS INTEGER) AS click_count
           FROM s GROUP BY cookie, session_start)
SELECT {_SESSION_ID} AS session_id, c.session_start, c.cookie, l.ip, l.url AS landing_url,
       {_HOST.format(u='l.url')} AS domain, pageview_count, click_count
FROM counts c JOIN landing l USING (cookie, session_start)
WHERE l.n = 1
"""

SESSION_LABELS_SQL = f"""
WITH s AS ({SESSION_SUMMARY_SQL}),
d AS (SELECT host, min(label) AS label FROM domain_labels GROUP BY host),
c AS (SELECT cookie, min(label) AS label FROM cookie_labels WHERE label IS NOT NULL GROUP BY cookie)
SELECT s.session_id, s.session_start, s.cookie, c.label AS cookie_label, s.ip, s.landing_url,
       s.pageview_count, s.click_count, s.domain, coalesce(d.label, '-') AS domain_label
FROM s LEFT JOIN d ON s.domain = d.host LEFT JOIN c ON s.cookie = c.cookie
"""

URL_VIEWS_BY_LABEL_SQL = f"""
WITH events AS ({CLICK_EVENTS_SQL})
SELECT url, count(*) AS views FROM events e
WHERE log_type = 'pageview'
  AND EXISTS (SELECT 1 FROM cookie_labels c WHERE c.cookie = e.cookie AND c.label = '夜猫子')
GROUP BY url ORDER BY url DESC
"""

TOP_HOSTS_SQL = f"""
WITH events AS ({CLICK_EVENTS_SQL}),
h AS (SELECT {_HOST.format(u='url')} AS host FROM events),
c AS (SELECT host, count(*) AS events FROM h WHERE host IS NOT NULL GROUP BY host)
SELECT CAST(row_number() OVER (ORDER BY events DESC, host) AS INTEGER) AS rank, host, events
FROM c ORDER BY events DESC, host LIMIT 10
"""

HOURLY_EVENT_PIVOT_SQL = f"""
WITH events AS ({CLICK_EVENTS_SQL})
SELECT date_trunc('hour', ts) AS hour,
       nullif(count(*) FILTER (WHERE log_type = 'pageview'), 0) AS pageview,
       nullif(count(*) FILTER (WHERE log_type = 'click'), 0) AS click
FROM events GROUP BY 1
"""

DAILY_SESSION_ROLLUP_SQL = f"""
WITH l AS ({SESSION_LABELS_SQL}),
b AS (SELECT strftime(session_start, '%Y-%m-%d') AS day, domain_label, pageview_count FROM l)
SELECT CASE WHEN grouping(day) = 1 THEN 'ALL' ELSE coalesce(day, 'UNKNOWN') END AS day,
       CASE WHEN grouping(domain_label) = 1 THEN 'ALL' ELSE coalesce(domain_label, 'UNKNOWN') END
         AS domain_label,
       count(*) AS sessions, CAST(sum(pageview_count) AS BIGINT) AS pageviews,
       CAST(grouping(day, domain_label) AS INTEGER) AS grouping_id
FROM b GROUP BY ROLLUP (day, domain_label)
"""

RETURNING_COOKIES_SQL = f"""
WITH events AS ({CLICK_EVENTS_SQL})
SELECT cookie FROM events GROUP BY cookie
HAVING max(CASE WHEN ts >= TIMESTAMP '2026-03-02' AND ts < TIMESTAMP '2026-03-09' THEN 1 ELSE 0 END) = 1
   AND max(CASE WHEN ts >= TIMESTAMP '2026-03-23' AND ts < TIMESTAMP '2026-03-30' THEN 1 ELSE 0 END) = 1
"""

CLICK_LOG_PARSE_SQL = CLICK_EVENTS_SQL
CLICKSTREAM_ETL_SQL = SESSION_LABELS_SQL

URL_PARAMETER_USAGE_SQL = f"""
WITH e AS (SELECT row_number() OVER () AS id, string_split(url, '#')[1] AS page FROM ({CLICK_EVENTS_SQL})),
p AS (SELECT id, unnest(string_split(page[strpos(page, '?') + 1:], '&')) AS piece FROM e WHERE strpos(page, '?') > 0),
v AS (SELECT id, string_split(piece, '=')[1] AS name,
             CASE WHEN strpos(piece, '=') > 0 THEN piece[strpos(piece, '=') + 1:] END AS value FROM p WHERE piece <> '')
SELECT name, count(DISTINCT id) AS events, count(DISTINCT value) AS distinct_values FROM v GROUP BY name
"""
