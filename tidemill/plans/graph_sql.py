"""Reference SQL (DuckDB) for the graph jobs, over tables registered as views.

PageRank is unrolled into one common table expression per iteration.
"""

GRAPH_VERTICES_SQL = """
SELECT vertex_id, name, role FROM graph_vertices
UNION ALL
SELECT DISTINCT e.v AS vertex_id, 'spark' AS name, '默认' AS role
FROM (SELECT src AS v FROM graph_edges UNION SELECT dst FROM graph_edges) e
WHERE e.v NOT IN (SELECT vertex_id FROM graph_vertices)
"""

GRAPH_FILTER_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM ({GRAPH_VERTICES_SQL}) WHERE role = 'postdoc') AS role_vertices,
       (SELECT count(*) FROM graph_edges WHERE src > dst) AS descending_edges
"""

GRAPH_TRIPLETS_SQL = f"""
WITH v AS ({GRAPH_VERTICES_SQL})
SELECT e.src, e.dst, e.relation, s.name AS src_name, s.role AS src_role, d.name AS dst_name,
       d.role AS dst_role, s.name || ' is the ' || e.relation || ' of ' || d.name AS sentence
FROM graph_edges e LEFT JOIN v s ON s.vertex_id = e.src LEFT JOIN v d ON d.vertex_id = e.dst
"""


def _pagerank(iterations: int = 9, damping: float = 0.85) -> str:
    ctes = ["links AS (SELECT DISTINCT src, dst FROM graph_edges)",
            "deg AS (SELECT src, count(*) AS o FROM links GROUP BY src)",
            "r0 AS (SELECT src AS v, 1.0 AS rank FROM deg)"]
    for i in range(1, iterations + 1):
        ctes.append(
            f"r{i} AS (SELECT l.dst AS v, {1 - damping} + {damping} * sum(r.rank / d.o) AS rank "
            f"FROM links l JOIN deg d ON l.src = d.src JOIN r{i - 1} r ON r.v = l.src GROUP BY l.dst)")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT v AS vertex_id, rank FROM r{iterations}"


PAGERANK_SQL = _pagerank()

IN_DEGREE_TOP_K_SQL = """
WITH d AS (SELECT dst AS vertex_id, count(*) AS in_degree FROM (SELECT DISTINCT src, dst FROM graph_edges)
           GROUP BY dst),
t AS (SELECT CAST(row_number() OVER (ORDER BY in_degree DESC, vertex_id) AS INTEGER) AS rank, vertex_id, in_degree
      FROM d ORDER BY in_degree DESC, vertex_id LIMIT 10)
SELECT t.rank, t.vertex_id, t.in_degree, v.name FROM t LEFT JOIN graph_vertices v USING (vertex_id)
"""

NEIGHBOR_COGROUP_SQL = """
WITH ids AS (SELECT src AS v FROM graph_edges UNION SELECT dst FROM graph_edges),
o AS (SELECT src AS v, list_sort(list_distinct(list(dst))) AS out_neighbors FROM graph_edges GROUP BY src),
i AS (SELECT dst AS v, list_sort(list_distinct(list(src))) AS in_neighbors FROM graph_edges GROUP BY dst)
SELECT ids.v AS vertex_id, coalesce(o.out_neighbors, []) AS out_neighbors,
       coalesce(i.in_neighbors, []) AS in_neighbors
FROM ids LEFT JOIN o USING (v) LEFT JOIN i USING (v)
"""

UNLINKED_VERTICES_SQL = """
SELECT vertex_id, name, role FROM graph_vertices
WHERE vertex_id NOT IN (SELECT src FROM graph_edges UNION SELECT dst FROM graph_edges)
"""

GRAPH_BUILD_SQL = GRAPH_VERTICES_SQL
