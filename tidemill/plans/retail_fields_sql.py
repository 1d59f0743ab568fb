"""Reference SQL (DuckDB) for the derived-field jobs whose functions DuckDB states exactly."""

PART_NAME_WORDS_SQL = """
WITH w AS (SELECT p_partkey, string_split(p_name, ' ') AS words, p_brand, p_type, p_size
           FROM part WHERE p_name IS NOT NULL)
SELECT p_partkey, unnest(range(len(words))) AS position, unnest(words) AS word,
       len(words) AS word_count, list_sort(words) AS sorted_words,
       list_contains(words, 'green') AS has_green, 2 AS attr_count, [p_brand, p_type] AS attr_values,
       p_brand AS brand, p_size AS size
FROM w
"""

LINEITEM_MEASURES_LONG_SQL = """
SELECT l_orderkey, l_linenumber, 'quantity' AS measure, l_quantity AS value FROM lineitem
UNION ALL SELECT l_orderkey, l_linenumber, 'price', l_extendedprice FROM lineitem
UNION ALL SELECT l_orderkey, l_linenumber, 'discount', l_discount FROM lineitem
"""

LINEITEM_CHARGES_SQL = """
SELECT l_orderkey, l_linenumber, l_extendedprice * (1 - l_discount) AS net,
       l_extendedprice * (1 - l_discount) * (1 + l_tax) AS charge
FROM lineitem
"""

ORDERS_BY_PRICE_BAND_SQL = """
SELECT CASE WHEN o_totalprice IS NULL THEN NULL
            WHEN o_totalprice < 50000.0 THEN 'small'
            WHEN o_totalprice < 150000.0 THEN 'medium'
            WHEN o_totalprice < 300000.0 THEN 'large'
            ELSE 'huge' END AS band,
       o_orderstatus, count(*) AS orders, sum(CAST(o_totalprice AS DECIMAL(18,2))) AS total
FROM orders GROUP BY 1, 2
"""

ORDER_STATEMENT_LINES_SQL = """
SELECT o_orderkey,
       CASE WHEN isfinite(o_totalprice) THEN
         o_orderkey || '   ' || strftime(o_orderdate, '%b %Y') || '   ' || format('{:,.2f}', o_totalprice) END AS line,
       CASE WHEN o_orderpriority IS NOT NULL THEN coalesce(list_position(
         ['1-URGENT', '2-HIGH', '3-MEDIUM', '4-NOT SPECIFIED', '5-LOW'], o_orderpriority), 0) END::INTEGER AS priority_position
FROM orders
"""
