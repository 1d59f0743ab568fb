"""Whitening of embeddings: centred, projected on the main axes of their covariance, each scaled to variance one.

Entries are held as fixed-point numbers, so counts and sums are exact and do not depend on how the
rows are dealt. The axes come from Chebyshev-filtered subspace iteration. Each step multiplies a
narrow block of vectors by the covariance in one pass over the data, and a polynomial in the
covariance damps the part of the spectrum that is not wanted. QR and a Rayleigh-Ritz step then give
the axes, and the iteration ends when their residuals certify them. The covariance itself is never
formed, and the driver holds only the block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.storage import stored
from tidemill.sources.tables import read_table

#: An entry ``c`` is held as ``floor(STEPS * c) + ORIGIN``.
STEPS, ORIGIN = 64, 1_000_000
#: Entries of this size or more have no place in the fixed-point form.
LARGEST = 2.0 ** 38
#: Entries of all vectors in a block.
BLOCK = 2 ** 20
#: Residuals of the axes, relative to the largest variance.
TOLERANCE = 1e-13
#: How much a filter may favour the first axis over the damped ones; more would leave only that one.
MOST_GROWTH = 1e8
#: Steps of a filter at most, and filters before the block is widened.
MOST_STEPS, ROUNDS = 20, 8


@dataclass
class Moments:
    """Number of vectors, and their mean as whole part and remainder: ``mean = whole + rest / n``."""

    n: int
    whole: np.ndarray
    rest: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.rest / self.n

    def deviation(self, x: np.ndarray) -> pa.Array:
        """The exact sum over dimensions of ``(n * x - sum)^2`` of each row; null where 64 bits can't hold it."""
        fits = (np.square(self.n * self.centred(x)).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9))
        off = self.n * (x - self.whole) - self.rest
        return pa.array((off * off).sum(axis=1), mask=~fits)


def usable_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``vec_id`` and ``v`` of the vectors that have a number in every entry."""
    rows = vectors.select(F.col(key).alias("vec_id"), F.col(vector).cast("array<double>").alias("v"))
    return rows.where((F.size("v") > 0) & F.forall("v", lambda c: c.isNotNull() & (F.abs(c) < LARGEST)))


def fixed_point_blocks(rows: DataFrame, dimensions: int) -> DataFrame:
    """``ids`` and ``x``, the fixed-point entries of many vectors as 64-bit numbers, on shared storage."""
    key_type = rows.schema["vec_id"].dataType.simpleString()
    height = max(1, BLOCK // dimensions)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), height):
                ids, v = batch.slice(at, height).columns
                x = np.floor(STEPS * v.flatten().to_numpy(zero_copy_only=False)).astype(np.int64) + ORIGIN
                listed = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
                yield pa.RecordBatch.from_arrays([listed, pa.array([x.tobytes()])], names=["ids", "x"])

    blocks = rows.where(F.size("v") == dimensions).mapInArrow(run, f"ids array<{key_type}>, x binary")
    return stored(blocks, "vector-blocks")


def summed(blocks: DataFrame, dimensions: int, shape: tuple, of_block: Callable[[np.ndarray], np.ndarray],
           kind: str = "double") -> np.ndarray:
    """The sum over all blocks of ``of_block``, an array of ``shape``; each task adds up its own blocks first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for x in batch.column(0):
                own = of_block(np.frombuffer(x.as_buffer(), np.int64).reshape(-1, dimensions))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "value"])

    cells = blocks.select("x").mapInArrow(run, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    out = np.zeros(int(np.prod(shape)), dtype=np.int64 if kind == "long" else np.float64)
    found = cells.toArrow()
    out[found["cell"].to_numpy()] = found["value"].to_numpy()
    return out.reshape(shape)


def chebyshev_filter(product: Callable[[np.ndarray], np.ndarray], block: np.ndarray, image: np.ndarray,
                     cut: float, top: float) -> np.ndarray:
    """``block`` times a Chebyshev polynomial of the matrix that is small on ``[0, cut]`` and one at ``top``.

    ``image`` is the product of the matrix and ``block``, which the caller has already.
    """
    half = cut / 2
    growth = np.arccosh(max((top - half) / half, 1 + 1e-6))
    steps = int(np.clip(np.log(MOST_GROWTH) / growth, 1, MOST_STEPS))
    first = scale = half / (top - half)
    before, now = block, (image - half * block) * (scale / half)
    for _ in range(steps - 1):
        following = 1 / (2 / first - scale)
        before, now = now, (product(now) - half * now) * (2 * following / half) - scale * following * before
        scale = following
    return now


def main_axes(product: Callable[[np.ndarray], np.ndarray], dimensions: int, count: int,
              seed: int = 42) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and unit eigenvectors of a positive semi-definite matrix.

    ``product`` multiplies the matrix by a block of vectors. Eigenvalues that are zero to rounding are
    left out, so there may be fewer than ``count``.
    """
    random = np.random.default_rng(seed)
    width, rounds = min(dimensions, count + count // 2 + 1), 0
    block = np.linalg.qr(random.standard_normal((dimensions, width)))[0]
    while True:
        image = product(block)
        small = block.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        top = values[0]
        residuals = np.linalg.norm(image - block * values, axis=0)[:count]
        if width == dimensions or top <= 0 or residuals.max() <= TOLERANCE * top:
            kept = np.flatnonzero(values[:count] > max(top, 0) * 1e-12)
            return values[kept], block[:, kept]
        rounds += 1
        wider = min(dimensions, 2 * width) if rounds % ROUNDS == 0 else width
        block = chebyshev_filter(product, block, image, max(values[-1], 1e-9 * top), top)
        block = np.linalg.qr(np.hstack([block, random.standard_normal((dimensions, wider - width))]))[0]
        width = wider


def whiten(vectors: DataFrame, components: int = 32, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per vector and component: its whitened coordinate and how far the vector lies from the mean.

    Columns: ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (vectors in the fit),
    ``deviation`` (squared distance from the mean, times ``n`` squared, exact, null if over 64 bits),
    ``whitened``, ``explained`` (the component's share of all variance) and ``identity_error`` (how far the
    covariance of the whitened vectors is from the identity, at worst).

    Vectors that are null or empty, or hold an entry that is null, not finite or over 10^11, take no part,
    nor do those whose length is not the most frequent one. Repeated rows count as often as they stand there.
    A vector without a key keeps its null. Directions without variance have no component, so equal vectors, a
    single one or an empty table give no rows. Other columns are not read.
    """
    rows = usable_vectors(vectors, key, vector)
    key_type = rows.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {key_type}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    lengths = rows.groupBy(F.size("v").alias("length")).agg(F.count("*").alias("n"))
    usual = lengths.orderBy(F.desc("n"), "length").first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], schema)
    dimensions, n = usual["length"], usual["n"]
    blocks = fixed_point_blocks(rows, dimensions)
    total = summed(blocks, dimensions, (dimensions,), lambda x: x.sum(axis=0), "long")
    moments = Moments(n, total // n, total % n)
    centred = moments.centred

    def product(block: np.ndarray) -> np.ndarray:
        def run(x: np.ndarray) -> np.ndarray:
            own = centred(x)
            return own.T @ (own @ block)

        return summed(blocks, dimensions, block.shape, run) / n

    variance = summed(blocks, dimensions, (1,), lambda x: np.square(centred(x)).sum(keepdims=True).ravel())[0] / n
    values, axes = main_axes(product, dimensions, min(components, dimensions))
    count = len(values)
    scaled = axes / np.sqrt(values)

    def covariance(x: np.ndarray) -> np.ndarray:
        own = centred(x) @ scaled
        return own.T @ own

    error = float(np.abs(summed(blocks, dimensions, (count, count), covariance) / n - np.eye(count)).max(initial=0))
    explained = values / variance if count else values

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, data in zip(batch.column(0), batch.column(1)):
                x = np.frombuffer(data.as_buffer(), np.int64).reshape(-1, dimensions)
                m = len(x)
                each = pa.array(np.repeat(np.arange(m), count))
                yield pa.RecordBatch.from_arrays(
                    [ids.values.take(each), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), m)),
                     pa.array(np.full(m * count, n)), moments.deviation(x).take(each), pa.array((centred(x) @ scaled).ravel()),
                     pa.array(np.tile(explained, m)), pa.array(np.full(m * count, error))],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return blocks.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """All embeddings on their 32 main axes."""
    return whiten(read_table(spark, base, "embeddings"))
