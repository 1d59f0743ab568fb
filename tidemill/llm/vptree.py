"""Nearest neighbours by cosine with vantage-point trees.

Vectors are scaled to length one, where the nearest by cosine are the nearest by distance. They
are dealt over shards of bounded size and each shard keeps a vantage-point tree: a node's vector
splits the others into a nearer and a farther half. A search takes a block of queries down a tree
together and leaves out a half that the triangle inequality rules out. ``relax`` scales that test:
at 1 the search is exact, below 1 it leaves out more and may miss neighbours.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemill.operators.storage import stored
from tidemill.sources.tables import read_table

SHARD = 8_192
QUERY_BLOCK = 2_048
LEAF = 256
#: Distances are rounded; halves this close to the limit are searched too.
SLACK = 1e-6


def build_tree(unit: np.ndarray, rows: np.ndarray) -> tuple:
    """``(rows,)`` for a leaf, else ``(vantage row, radius, near tree, far tree)``."""
    if len(rows) <= LEAF:
        return (rows,)
    vantage, others = rows[0], rows[1:]
    distance = np.linalg.norm(unit[others] - unit[vantage], axis=1)
    radius = float(np.median(distance))
    near = distance <= radius
    if near.all():  # many equal vectors
        return (rows,)
    return vantage, radius, build_tree(unit, others[near]), build_tree(unit, others[~near])


class Search:
    """The ``k`` nearest rows of one tree for each of a block of queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int, relax: float):
        self.ids, self.vectors, self.query_ids, self.queries = ids, vectors, query_ids, queries
        self.lengths, self.query_lengths = length(vectors), length(queries)
        self.unit_queries = queries / self.query_lengths[:, None]
        self.unit = vectors / self.lengths[:, None]
        self.k, self.relax = k, relax
        self.score = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def limit(self, active: np.ndarray) -> np.ndarray:
        """Distance of the worst neighbour kept so far."""
        worst = self.score[active, -1]
        return np.where(np.isinf(worst), np.inf, np.sqrt(np.maximum(2 - 2 * worst, 0)))

    def offer(self, active: np.ndarray, rows: np.ndarray) -> None:
        """Keep the best of what is known and ``rows``: largest cosine, then smallest id."""
        # summed in the same order for every pair, so equal vectors get equal scores
        dot = np.stack([(self.queries[active] * self.vectors[row]).sum(axis=1) for row in rows], axis=1)
        score = dot / (self.query_lengths[active, None] * self.lengths[rows])
        ids = np.broadcast_to(self.ids[rows], score.shape)
        score = np.where(ids == self.query_ids[active, None], -np.inf, score)
        score = np.concatenate([self.score[active], score], axis=1)
        ids = np.where(np.isinf(score), np.iinfo(np.int64).max, np.concatenate([self.found[active], ids], axis=1))
        best = np.lexsort((ids, -score), axis=1)[:, :self.k]
        self.score[active] = np.take_along_axis(score, best, axis=1)
        self.found[active] = np.take_along_axis(ids, best, axis=1)

    def visit(self, tree: tuple, active: np.ndarray) -> None:
        if not len(active):
            return
        if len(tree) == 1:
            for i in range(0, len(tree[0]), LEAF):
                self.offer(active, tree[0][i:i + LEAF])
            return
        vantage, radius, near, far = tree
        self.offer(active, np.array([vantage]))
        distance = np.linalg.norm(self.unit_queries[active] - self.unit[vantage], axis=1)
        inside = distance <= radius
        self.visit(near, active[inside])
        self.visit(far, active[~inside])
        gap = np.abs(distance - radius)
        reach = self.relax * self.limit(active) + SLACK
        self.visit(far, active[inside & (gap <= reach)])
        self.visit(near, active[~inside & (gap <= reach)])


def length(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``vec_id`` and its vector in double precision; vectors without a direction are left out."""
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return rows.where(F.col("vec_id").isNotNull() & finite & F.exists("v", lambda x: x != 0))


def build_index(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per shard with its vantage-point tree, on shared storage.

    Vectors that are null, zero, or hold a null or non-finite component are not indexed.
    """
    rows = usable(vectors, key, vector)
    shards = max(1, -(-vectors.count() // SHARD))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id")
        own = np.stack(group["v"].to_numpy()).astype(np.float64)
        tree = build_tree(own / length(own)[:, None], np.arange(len(own)))
        packed = pickle.dumps((group["vec_id"].to_numpy(), own, tree))
        return pd.DataFrame({"shard": [group["shard"].iloc[0]], "tree": [packed]})

    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    return stored(dealt.groupBy("shard").applyInPandas(build, "shard long, tree binary"), "vantage-trees")


def nearest(index: DataFrame, queries: DataFrame, k: int = 5, relax: float = 1.0, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` nearest vectors other than itself.

    Queries are cut into blocks, and every block meets every shard, each pair in bounded memory.
    Ties go to the smaller ``vec_id``; a query without a direction has no rows; with fewer than
    ``k`` candidates all are returned; an empty index gives an empty result.
    """
    rows = usable(queries, key, vector)
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        own = np.stack(group["v"].to_numpy()).astype(np.float64)
        return pd.DataFrame({"block": [group["block"].iloc[0]], "queries": [pickle.dumps((group["vec_id"].to_numpy(), own))]})

    dealt = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    packed = dealt.groupBy("block").applyInPandas(pack, "block long, queries binary")
    meetings = (index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
                .join(packed, "block").repartition(F.xxhash64("shard", "block")))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tree_bytes, query_bytes in zip(batch["tree"], batch["queries"]):
                ids, own, tree = pickle.loads(tree_bytes)
                query_ids, wanted = pickle.loads(query_bytes)
                found = Search(ids, own, query_ids, wanted, k, relax)
                found.visit(tree, np.arange(len(wanted)))
                hit = np.isfinite(found.score)
                yield pd.DataFrame({"query_id": np.repeat(query_ids, k)[hit.ravel()], "vec_id": found.found[hit],
                                    "score": found.score[hit]})

    near = meetings.select("tree", "queries").mapInPandas(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest embeddings of every embedding whose id is divisible by 50."""
    vectors = read_table(spark, base, "embeddings")
    return nearest(build_index(vectors), vectors.where(F.col("vec_id") % 50 == 0))
