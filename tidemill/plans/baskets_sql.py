"""Reference SQL (DuckDB) for the basket jobs, over tables registered as views.

Itemsets are found level by level with explicit self-joins on the basket id, written out
to a fixed depth; tests check that the Spark result has no itemset deeper than that.
"""

from .baskets import SUPPORT_QUESTIONS

BASKETS_SQL = r"""
SELECT row_number() OVER () AS bid,
       list_sort(list_distinct(list_filter(
           list_transform(string_split(line, ','), lambda x: regexp_replace(x, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g')),
           lambda x: x <> ''))) AS items
FROM basket_lines WHERE line IS NOT NULL AND NOT regexp_matches(line, '^[ \t\n\v\f\r]*$')
"""


def _levels(threshold_sql: str, depth: int) -> str:
    """CTEs l1..l<depth>: itemsets of each size reaching the threshold, and their union."""
    parts = [f"b AS ({BASKETS_SQL})", "e AS (SELECT bid, unnest(items) AS item FROM b)",
             "n AS (SELECT count(*) AS n FROM b)", f"t AS (SELECT {threshold_sql} AS t FROM n)",
             "l1 AS (SELECT [item] AS items, count(*) AS c FROM e GROUP BY item "
             "HAVING count(*) >= (SELECT t FROM t))",
             "p1 AS (SELECT e.bid, [e.item] AS items FROM e JOIN l1 ON [e.item] = l1.items)"]
    for k in range(2, depth + 1):
        parts.append(
            f"c{k} AS (SELECT p.bid, list_append(p.items, e.item) AS items FROM p{k - 1} p "
            f"JOIN e ON e.bid = p.bid AND e.item > p.items[-1])")
        parts.append(f"l{k} AS (SELECT items, count(*) AS c FROM c{k} GROUP BY items "
                     f"HAVING count(*) >= (SELECT t FROM t))")
        parts.append(f"p{k} AS (SELECT c.bid, c.items FROM c{k} c JOIN l{k} USING (items))")
    union = " UNION ALL ".join(f"SELECT items, {k} AS size, c FROM l{k}" for k in range(1, depth + 1))
    parts.append(f"fi AS ({union})")
    return "WITH " + ",\n".join(parts)


FREQUENT_DEPTH = 6

FREQUENT_ITEMSETS_SQL = _levels("ceil(0.40 * n)", FREQUENT_DEPTH) + """
SELECT items, CAST(c AS BIGINT) AS support_count FROM fi
"""

BOUNDED_ITEMSETS_SQL = _levels("greatest(1, ceil(0.0 * n))", 3) + """
SELECT items, CAST(size AS INTEGER) AS size, CAST(c AS BIGINT) AS support_count FROM fi
"""


def _rules(threshold_sql: str, confidence: str, depth: int) -> str:
    return _levels(threshold_sql, depth) + f""",
multi AS (SELECT items, c, unnest(range(1, CAST(pow(2, len(items)) AS BIGINT) - 1)) AS mask
          FROM fi WHERE len(items) >= 2),
r AS (SELECT list_filter(items, lambda x, i: (mask >> (i - 1)) & 1 = 1) AS antecedent,
             list_filter(items, lambda x, i: (mask >> (i - 1)) & 1 = 0) AS consequent, c AS cs FROM multi)
SELECT antecedent, consequent, cs, fi.c AS ca, (SELECT n FROM n) AS n
FROM r JOIN fi ON fi.items = r.antecedent
WHERE cs >= fi.c * {confidence}
"""


ASSOCIATION_RULES_SQL = f"""
SELECT antecedent, consequent, cs / n AS support, cs / ca AS confidence
FROM ({_rules("ceil(0.40 * n)", "0.60", FREQUENT_DEPTH)})
"""

_SIX = "lpad(CAST(((({a}) * 2000000 + ({b})) // (2 * ({b}))) % 1000000 AS VARCHAR), 6, '0')"


def _fixed6(a: str, b: str) -> str:
    whole = f"CAST(((({a}) * 2000000 + ({b})) // (2 * ({b}))) // 1000000 AS VARCHAR)"
    return f"{whole} || '.' || " + _SIX.format(a=a, b=b)


BASKET_REPORT_SQL = f"""
SELECT '[' || array_to_string(antecedent, ',') || '] => ' || array_to_string(consequent, ',') ||
       chr(9) || '(' || {_fixed6('cs', 'n')} || ', ' || {_fixed6('cs', 'ca')} || ')' AS line
FROM ({_rules("ceil(0.01 * n)", "0.3", FREQUENT_DEPTH)})
"""

_QUESTIONS = ", ".join("[" + ", ".join("'" + i.replace("'", "''") + "'" for i in q) + "]"
                       for q in SUPPORT_QUESTIONS)

ITEMSET_SUPPORT_SQL = f"""
WITH b AS ({BASKETS_SQL}),
q AS (SELECT DISTINCT list_sort(list_distinct(s)) AS items FROM (SELECT unnest([{_QUESTIONS}]) AS s))
SELECT q.items, (SELECT count(*) FROM b WHERE list_has_all(b.items, q.items)) AS support_count FROM q
"""
