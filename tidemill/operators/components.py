"""Connected components of a graph held as an edge table.

Alternating star steps: every vertex links its larger neighbours to the smallest vertex it knows,
then passes the smallest on. Each round is two grouped minimums and two joins over the edges, so
no task holds a component or a vertex's neighbours, and the number of rounds grows with the
logarithm of the graph. Each round's edges are stored, which cuts the plan and lets a lost
executor's work be repeated from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.operators.storage import stored


def _round(edges: DataFrame) -> DataFrame:
    """One pair of star steps over edges ``(v, u)`` with ``u < v``."""
    both = edges.select("v", "u").unionAll(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
    least = both.groupBy(F.col("v").alias("k")).agg(F.min("u").alias("m"))
    large = (both.join(least, F.col("v") == F.col("k")).where(F.col("u") > F.col("v"))
             .select(F.col("u").alias("v"), F.least("v", "m").alias("u")).distinct())
    lowest = large.groupBy(F.col("v").alias("k")).agg(F.min("u").alias("m"))
    joined = large.join(lowest, F.col("v") == F.col("k"))
    passed = joined.where(F.col("u") > F.col("m")).select(F.col("u").alias("v"), F.col("m").alias("u"))
    return passed.unionAll(lowest.select(F.col("k").alias("v"), F.col("m").alias("u"))).distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(vertex, component)`` for every vertex that an edge joins to another one.

    ``component`` is the smallest vertex of the component. Edges with a null end or from a vertex
    to itself join nothing, and repeated edges count once.
    """
    ends = F.col(a) != F.col(b)
    current = stored(edges.where(ends).select(F.greatest(a, b).alias("v"), F.least(a, b).alias("u")).distinct(),
                     "component-edges")

    def mark(df: DataFrame):
        return df.agg(F.count("*"), F.expr("bit_xor(xxhash64(v, u))")).first()

    before = mark(current)
    while before[0]:
        current = stored(_round(current), "component-edges")
        after = mark(current)
        if after == before:
            break
        before = after
    return current.select(F.col("v").alias("vertex"), F.col("u").alias("component")).unionAll(
        current.select(F.col("u").alias("vertex"), F.col("u").alias("component")).distinct())
