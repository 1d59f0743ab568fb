"""Reference SQL (DuckDB): what each retail file round trip must read back."""

CUSTOMER_JSON_ROUNDTRIP_SQL = "SELECT * FROM customer"
ORDERS_CSV_ROUNDTRIP_SQL = "SELECT * FROM orders"
PART_ORC_ROUNDTRIP_SQL = "SELECT * FROM part"
NATION_NAME_TEXT_ROUNDTRIP_SQL = "SELECT coalesce(n_name, '') AS n_name FROM nation"
NATION_SAVE_MODES_SQL = "SELECT * FROM nation UNION ALL SELECT * FROM nation"
ORDERS_CSV_STRINGS_SQL = "SELECT * FROM orders"
REGION_NAME_FILES_SQL = """
SELECT r_regionkey, list_sort(list(r_name)) AS names FROM region
WHERE r_regionkey IS NOT NULL AND r_name IS NOT NULL GROUP BY r_regionkey
"""
ORDERS_PRIORITY_COUNTS_SQL_SQL = """
SELECT o_orderpriority, count(*) AS orders, sum(CAST(o_totalprice AS DECIMAL(18,2))) AS total
FROM orders GROUP BY o_orderpriority
"""
