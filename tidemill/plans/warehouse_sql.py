"""Reference SQL (DuckDB) for the warehouse jobs, over tables registered as views."""

BUSINESS_PARTIES_SQL = """
SELECT 'customer' AS party, c_custkey AS key, c_name AS name, c_nationkey AS nationkey, c_acctbal AS acctbal,
       c_mktsegment AS mktsegment FROM customer
UNION ALL SELECT 'supplier', s_suppkey, s_name, s_nationkey, s_acctbal, NULL FROM supplier
"""

WAREHOUSE_INVENTORY_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS name, {database} AS database, '{kind}' AS kind, "
    f"(SELECT count(*) FROM (DESCRIBE {name}))::INTEGER AS column_count, (SELECT count(*) FROM {name}) AS row_count"
    for name, database, kind in [("customer", "'retail'", "table"), ("supplier", "'retail'", "table"),
                                 ("part", "'retail'", "table"), ("nation", "NULL", "view")])
