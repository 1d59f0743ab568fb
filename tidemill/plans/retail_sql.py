"""Reference SQL (DuckDB) for the retail order jobs, over tables registered under their names."""

CUSTOMER_ORDER_SUMMARY_SQL = """
WITH pc AS (SELECT o_custkey, count(*) AS orders, sum(CAST(o_totalprice AS DECIMAL(18,2))) AS spend,
                   max(o_orderdate) AS last_order
            FROM orders GROUP BY o_custkey),
     n AS (SELECT n_nationkey, min(n_name) AS n_name FROM nation GROUP BY n_nationkey)
SELECT c.c_custkey, c.c_name, coalesce(n.n_name, 'UNKNOWN') AS nation,
       coalesce(pc.orders, 0) AS orders, coalesce(pc.spend, 0) AS spend, pc.last_order
FROM customer c
LEFT JOIN pc ON c.c_custkey = pc.o_custkey
LEFT JOIN n ON c.c_nationkey = n.n_nationkey
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT c_custkey, c_name FROM customer c
WHERE NOT EXISTS (SELECT 1 FROM orders o WHERE o.o_custkey = c.c_custkey)
"""

CUSTOMERS_WITH_URGENT_ORDERS_SQL = """
SELECT c_custkey, c_name FROM customer c
WHERE EXISTS (SELECT 1 FROM orders o WHERE o.o_custkey = c.c_custkey AND o.o_orderpriority = '1-URGENT')
"""

ORDER_REVENUE_SQL = """
WITH l AS (SELECT l_orderkey, count(*) AS lines, sum(l_quantity) AS quantity,
                  sum(CAST(l_extendedprice AS DECIMAL(18,2)) * (1 - CAST(l_discount AS DECIMAL(18,2)))) AS revenue
           FROM lineitem GROUP BY l_orderkey)
SELECT o_orderkey, o_custkey, o_orderdate, lines, quantity, revenue
FROM orders JOIN l ON o_orderkey = l_orderkey
"""

NATION_REGION_PAIRS_SQL = """
SELECT n.s AS nation, r.s AS region
FROM (SELECT struct_pack(n_nationkey, n_name, n_regionkey) AS s, n_regionkey AS k FROM nation) n
FULL JOIN (SELECT struct_pack(r_regionkey, r_name) AS s, r_regionkey AS k FROM region) r ON n.k = r.k
"""

ORDER_STATUS_PIVOT_SQL = """
SELECT year(o_orderdate) AS year,
       nullif(count(*) FILTER (WHERE o_orderstatus = 'F'), 0) AS "F",
       nullif(count(*) FILTER (WHERE o_orderstatus = 'O'), 0) AS "O",
       nullif(count(*) FILTER (WHERE o_orderstatus = 'P'), 0) AS "P"
FROM orders GROUP BY 1
"""

LINEITEM_FLAG_CUBE_SQL = """
SELECT CASE WHEN grouping(l_returnflag) = 1 THEN 'ALL' ELSE coalesce(l_returnflag, 'UNKNOWN') END AS returnflag,
       CASE WHEN grouping(l_linestatus) = 1 THEN 'ALL' ELSE coalesce(l_linestatus, 'UNKNOWN') END AS linestatus,
       count(*) AS lines, sum(l_quantity) AS quantity, avg(l_discount) AS avg_discount,
       grouping(l_returnflag, l_linestatus) AS grouping_id
FROM lineitem GROUP BY CUBE (l_returnflag, l_linestatus)
"""

LINEITEM_YEARLY_ROLLUP_SQL = """
WITH b AS (SELECT CAST(year(l_shipdate) AS VARCHAR) AS year, l_returnflag, l_extendedprice FROM lineitem)
SELECT CASE WHEN grouping(year) = 1 THEN 'ALL' ELSE coalesce(year, 'UNKNOWN') END AS year,
       CASE WHEN grouping(l_returnflag) = 1 THEN 'ALL' ELSE coalesce(l_returnflag, 'UNKNOWN') END AS returnflag,
       count(*) AS lines, sum(CAST(l_extendedprice AS DECIMAL(18,2))) AS gross
FROM b GROUP BY ROLLUP (year, l_returnflag)
"""

# Skewness and kurtosis are the population (biased) moments, excess kurtosis.
LINEITEM_STATS_SQL = """
WITH m AS (SELECT l_returnflag AS f, avg(l_quantity) AS mu FROM lineitem GROUP BY 1)
SELECT l_returnflag, count(*) AS lines, sum(l_quantity) AS quantity, avg(l_quantity) AS avg_quantity,
       min(l_extendedprice) AS min_price, max(l_extendedprice) AS max_price,
       stddev_samp(l_quantity) AS stddev_samp, stddev_pop(l_quantity) AS stddev_pop,
       var_samp(l_quantity) AS var_samp, var_pop(l_quantity) AS var_pop,
       avg(power(l_quantity - mu, 3)) / power(avg(power(l_quantity - mu, 2)), 1.5) AS skewness,
       avg(power(l_quantity - mu, 4)) / power(avg(power(l_quantity - mu, 2)), 2) - 3 AS kurtosis,
       corr(l_quantity, l_extendedprice) AS corr,
       covar_pop(l_quantity, l_extendedprice) AS covar_pop,
       covar_samp(l_quantity, l_extendedprice) AS covar_samp,
       quantile_cont(l_quantity, 0.5) AS median_quantity
FROM lineitem JOIN m ON l_returnflag IS NOT DISTINCT FROM m.f
GROUP BY l_returnflag
"""

CUSTOMER_ORDER_RANKS_SQL = """
WITH p AS (
  SELECT o_orderkey,
         lag(o_totalprice) OVER (PARTITION BY o_custkey ORDER BY o_orderdate, o_orderkey) AS prev_totalprice,
         lead(o_totalprice) OVER (PARTITION BY o_custkey ORDER BY o_orderdate, o_orderkey) AS next_totalprice
  FROM orders WHERE o_orderdate IS NOT NULL AND o_custkey IS NOT NULL)
SELECT o.o_custkey, o.o_orderkey, o.o_orderdate, o.o_totalprice,
       row_number() OVER (PARTITION BY o_custkey ORDER BY o_totalprice DESC NULLS LAST, o.o_orderkey) AS row_number,
       rank() OVER (PARTITION BY o_custkey ORDER BY o_totalprice DESC NULLS LAST) AS rank,
       dense_rank() OVER (PARTITION BY o_custkey ORDER BY o_totalprice DESC NULLS LAST) AS dense_rank,
       percent_rank() OVER (PARTITION BY o_custkey ORDER BY o_totalprice DESC NULLS LAST) AS percent_rank,
       cume_dist() OVER (PARTITION BY o_custkey ORDER BY o_totalprice DESC NULLS LAST) AS cume_dist,
       ntile(4) OVER (PARTITION BY o_custkey ORDER BY o_totalprice DESC NULLS LAST, o.o_orderkey) AS ntile,
       p.prev_totalprice, p.next_totalprice
FROM orders o LEFT JOIN p ON o.o_orderkey = p.o_orderkey
"""

TOP_ORDERS_SQL = """
SELECT row_number() OVER (ORDER BY o_totalprice DESC NULLS LAST, o_orderkey) AS rank,
       o_orderkey, o_custkey, o_totalprice
FROM orders ORDER BY o_totalprice DESC NULLS LAST, o_orderkey LIMIT 10
"""

TOP_ORDERS_PER_CUSTOMER_SQL = """
SELECT * FROM (
  SELECT o_custkey, o_orderkey, o_totalprice,
         row_number() OVER (PARTITION BY o_custkey ORDER BY o_totalprice DESC NULLS LAST, o_orderkey) AS place
  FROM orders)
WHERE place <= 3
"""

CUSTOMERS_IN_BOTH_STATUSES_SQL = """
SELECT o_custkey FROM orders WHERE o_orderstatus = 'F'
INTERSECT
SELECT o_custkey FROM orders WHERE o_orderstatus = 'O'
"""

URGENT_OR_LARGE_ORDERS_SQL = """
SELECT o_orderkey, o_custkey, o_totalprice, o_orderpriority, 'urgent' AS list
FROM orders WHERE o_orderpriority = '1-URGENT'
UNION ALL
SELECT o_orderkey, o_custkey, o_totalprice, o_orderpriority, 'large' AS list
FROM orders WHERE o_totalprice >= 300000.0
"""

CUSTOMER_PART_PAIRS_SQL = """
WITH c AS (SELECT row_number() OVER (ORDER BY c_custkey) AS position, c_custkey, c_name FROM customer),
     p AS (SELECT row_number() OVER (ORDER BY p_partkey) AS position, p_partkey, p_name FROM part)
SELECT c.position, c_custkey, c_name, p_partkey, p_name FROM c JOIN p ON c.position = p.position
"""

NATION_BALANCE_PEAKS_SQL = """
WITH c AS (SELECT c_nationkey AS k, max(c_acctbal) AS peak, count(*) AS n FROM customer GROUP BY 1),
     s AS (SELECT s_nationkey AS k, max(s_acctbal) AS peak, count(*) AS n FROM supplier GROUP BY 1)
SELECT coalesce(c.k, s.k) AS nation_key, coalesce(c.n, 0) AS customers, coalesce(s.n, 0) AS suppliers,
       c.peak + s.peak AS peak_balance_sum
FROM c FULL JOIN s ON c.k IS NOT DISTINCT FROM s.k
"""

PART_NAME_LENGTH_STATS_SQL = """
SELECT length(p_name) AS name_length, count(*) AS parts, avg(p_retailprice) AS avg_price,
       min(p_size) AS min_size, max(p_size) AS max_size
FROM part GROUP BY 1
"""

CUSTOMER_FIRST_LAST_ORDERS_SQL = """
SELECT o_custkey, count(*) AS orders,
       arg_min_null(o_orderkey, (o_orderdate, o_orderkey)) AS first_order,
       arg_max_null(o_orderkey, (o_orderdate, o_orderkey)) AS last_order,
       arg_min_null(o_totalprice, (o_orderdate, o_orderkey)) AS first_price,
       arg_max_null(o_totalprice, (o_orderdate, o_orderkey)) AS last_price
FROM orders WHERE o_orderdate IS NOT NULL GROUP BY o_custkey
"""

REGION_NATIONS_SQL = """
WITH n AS (SELECT n_regionkey, list_sort(list(n_name) FILTER (WHERE n_name IS NOT NULL)) AS nations,
                  count(DISTINCT n_name) AS distinct_nations
           FROM nation GROUP BY n_regionkey)
SELECT r_regionkey, r_name, coalesce(n.nations, []::VARCHAR[]) AS nations,
       coalesce(n.distinct_nations, 0) AS distinct_nations
FROM region LEFT JOIN n ON r_regionkey = n.n_regionkey
"""

EVENTS_IN_USER_ORDER_SQL = "SELECT user_id, ts, event_id, event_type FROM events"

CHECKED_LINEITEM_QUANTITIES_SQL = "SELECT l_orderkey, l_linenumber, l_quantity FROM lineitem"
