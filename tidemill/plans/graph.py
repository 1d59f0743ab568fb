"""Property graphs as two tables, and PageRank.

Vertices are ``(vertex_id, name, role)`` and edges ``(src, dst, relation)``. The graph
operators are joins and aggregates over these tables: endpoints without a vertex row get
default attributes, triplets join both endpoints, neighbour lists group by vertex.

A few hub vertices receive a large share of all edges. Per-vertex counts and sums use
map-side partial aggregation, joins on hubs rely on adaptive skew-join splitting, and
PageRank keeps its link table hash-partitioned by source and cached across iterations,
with the rank table checkpointed every few iterations to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.broadcast import broadcast_if_small
from ..operators.external import pipe_rows
from ..session import checkpoint_root
from ..sources.tables import read_table

# Attributes given to an edge endpoint that has no vertex row.
DEFAULT_NAME = "spark"
DEFAULT_ROLE = "默认"


def endpoints(edges: DataFrame) -> DataFrame:
    """Distinct vertex ids appearing as a source or a destination."""
    return edges.select(F.col("src").alias("vertex_id")).unionByName(
        edges.select(F.col("dst").alias("vertex_id"))).distinct()


def build_graph_vertices(vertices: DataFrame, edges: DataFrame, default_name: str = DEFAULT_NAME,
                         default_role: str = DEFAULT_ROLE) -> DataFrame:
    """Listed vertices plus every edge endpoint without a row, with default attributes."""
    missing = endpoints(edges).join(vertices.select("vertex_id"), "vertex_id", "left_anti")
    defaults = missing.select("vertex_id", F.lit(default_name).alias("name"),
                              F.lit(default_role).alias("role"))
    return vertices.select("vertex_id", "name", "role").unionByName(defaults)


def graph_filter_counts(graph_vertices: DataFrame, edges: DataFrame, role: str) -> DataFrame:
    """One row: vertices whose role equals ``role``, and edge rows with ``src > dst``.

    Both counts come from one pass over a union of the two tables.
    """
    v = graph_vertices.select((F.col("role") == F.lit(role)).cast("long").alias("_v"),
                              F.lit(0).cast("long").alias("_e"))
    e = edges.select(F.lit(0).cast("long").alias("_v"), (F.col("src") > F.col("dst")).cast("long").alias("_e"))
    return v.unionByName(e).agg(F.coalesce(F.sum("_v"), F.lit(0)).alias("role_vertices"),
                                F.coalesce(F.sum("_e"), F.lit(0)).alias("descending_edges"))


def graph_triplets(graph_vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Each edge row with both endpoints' name and role and a sentence about it.

    ``sentence = src_name + ' is the ' + relation + ' of ' + dst_name``; null when any part
    is null. Vertex tables are broadcast only when proven small; otherwise hub endpoints
    are handled by adaptive skew-join splitting.
    """
    vs = broadcast_if_small(graph_vertices)
    s = vs.select(F.col("vertex_id").alias("src"), F.col("name").alias("src_name"),
                  F.col("role").alias("src_role"))
    d = vs.select(F.col("vertex_id").alias("dst"), F.col("name").alias("dst_name"),
                  F.col("role").alias("dst_role"))
    t = edges.join(s, "src", "left").join(d, "dst", "left")
    sentence = F.concat(F.col("src_name"), F.lit(" is the "), F.col("relation"), F.lit(" of "),
                        F.col("dst_name"))
    return t.select("src", "dst", "relation", "src_name", "src_role", "dst_name", "dst_role",
                    sentence.alias("sentence"))


def pagerank(edges: DataFrame, iterations: int = 9, damping: float = 0.85,
             checkpoint_every: int = 3) -> DataFrame:
    """Unnormalised PageRank over the distinct links (self-loops included).

    Every source starts at 1.0. Each step gives ``v`` the rank
    ``(1 − damping) + damping · Σ r(u)/out(u)`` over links u→v whose ``u`` has a rank. A
    vertex that nothing reaches drops out, and rank reaching a dead end is not passed on.

    Links are partitioned once by (source, salt) and cached, so each step shuffles only the
    ranks; the ranks are checkpointed every few steps to cut lineage.
    """
    spark = edges.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = edges.select("src", "dst").distinct()
    out_deg = links.groupBy("src").agg(F.count(F.lit(1)).alias("_out"))
    # A hub is a source whose links alone would fill more than one partition. Fewer than
    # n_parts sources can be hubs, so the hub list is small enough to broadcast. A hub's
    # links are spread over n_parts salts (by destination) and its rank row is copied to
    # every salt, so no task holds a hub's whole link list.
    limit = max(1, links.count() // n_parts)
    hubs = F.broadcast(out_deg.where(F.col("_out") > limit).select("src", F.lit(True).alias("_hub")))
    links = links.join(out_deg, "src").join(hubs, "src", "left").select(
        "src", "dst", "_out",
        F.when(F.col("_hub"), F.pmod(F.xxhash64("dst"), F.lit(n_parts))).otherwise(F.lit(0))
        .cast("long").alias("_salt"))
    links = links.repartition(n_parts, "src", "_salt").cache()
    ranks = out_deg.select("src", F.lit(1.0).alias("rank"))
    all_salts = F.sequence(F.lit(0).cast("long"), F.lit(n_parts - 1).cast("long"))
    if checkpoint_every:
        checkpoint_root(spark)
    for i in range(1, iterations + 1):
        salted = ranks.join(hubs, "src", "left").select(
            "src", "rank",
            F.explode(F.when(F.col("_hub"), all_salts).otherwise(F.array(F.lit(0).cast("long"))))
            .alias("_salt"))
        contrib = links.join(salted, ["src", "_salt"]).select(
            F.col("dst").alias("src"), (F.col("rank") / F.col("_out")).alias("_c"))
        ranks = contrib.groupBy("src").agg(
            (F.lit(1.0 - damping) + F.lit(damping) * F.sum("_c")).alias("rank"))
        if checkpoint_every and i % checkpoint_every == 0 and i < iterations:
            ranks = ranks.checkpoint(eager=True)
    return ranks.select(F.col("src").alias("vertex_id"), "rank")


def in_degree_top_k(edges: DataFrame, vertices: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vertices with the most distinct in-linking sources (ties by id ascending)."""
    deg = edges.select("src", "dst").distinct().groupBy("dst").agg(
        F.count(F.lit(1)).alias("in_degree")).withColumnRenamed("dst", "vertex_id")
    order = [F.col("in_degree").desc(), F.col("vertex_id").asc()]
    top = deg.orderBy(*order).limit(k)
    top = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    names = vertices.select("vertex_id", "name")
    return top.join(names, "vertex_id", "left").select("rank", "vertex_id", "in_degree", "name")


def neighbor_cogroup(edges: DataFrame) -> DataFrame:
    """For every id in an edge: sorted distinct out-neighbours and in-neighbours.

    One tagged union of both directions, deduplicated (partially, map side), then one
    grouping with two conditional list aggregates. Lists are empty, not null, when absent.
    """
    tagged = edges.select(F.col("src").alias("vertex_id"), F.col("dst").alias("_n"),
                          F.lit(True).alias("_out")).unionByName(
        edges.select(F.col("dst").alias("vertex_id"), F.col("src").alias("_n"),
                     F.lit(False).alias("_out"))).distinct()
    return tagged.groupBy("vertex_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("_out"), F.col("_n")))).alias("out_neighbors"),
        F.sort_array(F.collect_list(F.when(~F.col("_out"), F.col("_n")))).alias("in_neighbors"))


def unlinked_vertices(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Listed vertices that are neither the source nor the destination of any edge."""
    return vertices.join(endpoints(edges), "vertex_id", "left_anti").select("vertex_id", "name", "role")


# ---------------------------------------------------------------------------------------
# Jobs over a table folder
# ---------------------------------------------------------------------------------------

def _v(spark, base):
    return read_table(spark, base, "graph_vertices")


def _e(spark, base):
    return read_table(spark, base, "graph_edges")


def graph_build_job(spark: SparkSession, base: str) -> DataFrame:
    return build_graph_vertices(_v(spark, base), _e(spark, base))


def graph_filter_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return graph_filter_counts(graph_build_job(spark, base), _e(spark, base), "postdoc")


def graph_triplets_job(spark: SparkSession, base: str) -> DataFrame:
    return graph_triplets(graph_build_job(spark, base), _e(spark, base))


def pagerank_job(spark: SparkSession, base: str) -> DataFrame:
    return pagerank(_e(spark, base), 9, 0.85)


def in_degree_top_k_job(spark: SparkSession, base: str) -> DataFrame:
    return in_degree_top_k(_e(spark, base), _v(spark, base), 10)


def neighbor_cogroup_job(spark: SparkSession, base: str) -> DataFrame:
    return neighbor_cogroup(_e(spark, base))


def unlinked_vertices_job(spark: SparkSession, base: str) -> DataFrame:
    return unlinked_vertices(_v(spark, base), _e(spark, base))


def pipe_rows_external_job(spark: SparkSession, base: str) -> DataFrame:
    """Vertex rows streamed through ``tr`` (upper-casing every line) per partition."""
    return pipe_rows(_v(spark, base), ["tr", "[:lower:]", "[:upper:]"])
