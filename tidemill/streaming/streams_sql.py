"""Reference SQL (DuckDB) for streaming jobs over tables outside the page-view feed."""

EVENT_TYPE_TOTALS_SQL = """
SELECT event_type, count(*) AS events, sum(value) AS value_total FROM events GROUP BY event_type
"""
