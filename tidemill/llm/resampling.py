"""Drawing documents so that the draw resembles a target text.

Runs of one to three words are counted in hashed buckets, once over the corpus and once over the
target. A bucket's gain is the logarithm of how much more often the target has it, a document weighs
the sum of its gains, and adding Gumbel noise to the weights and keeping the highest scores draws
without replacement in proportion to the weights' exponentials.

Words are numbered per batch with Arrow's kernels. A run is then a pair of numbers (the run before it
and its last word), so each distinct run is hashed once and all its occurrences take over the result.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.slices import text_slices
from tidemill.operators.ordered import sorted_rank
from tidemill.operators.storage import stored
from tidemill.sources.tables import read_table

BUCKETS = 10_000
LONGEST_RUN = 3
NOT_IN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words whose runs are hashed together.
WORDS = 500_000
SEED, PERCENT, FEWEST_WORDS = 42, 5, 20


def number_words(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct words of ``texts``, the number of each word in turn, and how many words each text has."""
    lower = pc.ascii_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    split = pc.split_pattern_regex(lower, pattern=NOT_IN_WORDS)
    words = pc.list_flatten(split)
    real = pc.not_equal(words, "")  # before a leading and after a closing separator
    sizes = np.diff(np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])[split.offsets.to_numpy()])
    coded = words.filter(real).dictionary_encode()
    return coded.dictionary.cast(pa.large_binary()).to_pylist(), coded.indices.to_numpy(), sizes


def run_buckets(listed: list[bytes], words: np.ndarray, left: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of run the places where one starts and its bucket.

    ``left`` is how many words the text has from each place on. Runs start at the first ``len(left)`` of
    ``words``; the words after those only end runs.
    """
    tails = [b" " + word for word in listed]
    sums = np.array(list(map(zlib.crc32, listed)), dtype=np.int64)
    runs, starts = words[:len(left)], np.arange(len(left))
    yield starts, sums[runs] % BUCKETS
    for length in range(2, LONGEST_RUN + 1):
        longer = left[starts] >= length
        starts, runs = starts[longer], runs[longer]
        pairs = pa.array(runs.astype(np.int64) * len(listed) + words[starts + length - 1]).dictionary_encode()
        run, tail = np.divmod(pairs.dictionary.to_numpy(), max(len(listed), 1))
        sums = np.array(list(map(zlib.crc32, map(tails.__getitem__, tail.tolist()), sums[run].tolist())), dtype=np.int64)
        runs = pairs.indices.to_numpy()
        yield starts, sums[runs] % BUCKETS


def text_runs(listed: list[bytes], words: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The text and the bucket of each run of numbered words, in parts; each part goes through the texts in turn."""
    ends = np.cumsum(sizes)
    text = np.repeat(np.arange(len(sizes)), sizes)
    for at in range(0, len(words), WORDS):
        own = text[at:at + WORDS]
        left = ends[own] - np.arange(at, at + len(own))
        for starts, buckets in run_buckets(listed, words[at:at + WORDS + LONGEST_RUN - 1], left):
            yield own[starts], buckets


def bucket_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many runs of all texts fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for some in text_slices(batches):
            for _, buckets in text_runs(*number_words(some.column(0))):
                total += np.bincount(buckets, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], names=["bucket", "n"])

    found = texts.select(text).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, dtype=np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much likelier a bucket is in the target, rounded down; each bucket counts one more."""
    s, t = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t)))
                     for a, b in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` (the sum of gains over all runs) of every row."""
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in text_slices(batches, 1):
            listed, words, sizes = number_words(some.column(1))
            features, weights = np.zeros((2, len(sizes)), dtype=np.int64)
            for text, buckets in text_runs(listed, words, sizes):
                if len(text):
                    first = np.flatnonzero(np.diff(text, prepend=-1))
                    features[text[first]] += np.diff(np.append(first, len(text)))
                    weights[text[first]] += np.add.reduceat(gains[buckets], first)
            yield pa.RecordBatch.from_arrays([some.column(0), *map(pa.array, (sizes, features, weights))],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    return rows.mapInArrow(run, f"doc_id {kind}, n_words long, n_features long, weight long")


def gumbel_noise(key: str = "doc_id", seed: int = SEED) -> Column:
    """1000 times a Gumbel variable, rounded down, fixed by the seed and the key."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 2.0 ** 32))).cast("long")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, fewest_words: int = FEWEST_WORDS,
             seed: int = SEED, key: str = "doc_id", text: str = "text", target_text: str = "text") -> DataFrame:
    """Every row's ``doc_id``, ``n_features``, ``weight`` and ``score``, and its ``rank`` if it is drawn, else null.

    ``percent`` of the documents with at least ``fewest_words`` words are drawn, rounded down, highest
    scores first, ties to the smaller key. Null and empty texts have no features and weigh 0. Each row of a
    repeated document is judged by itself, with equal scores; rows without a key share one noise and
    come first among ties. An empty target or corpus is allowed. Other columns are not read.
    """
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, target_text))
    weighed = document_weights(docs, gains, key, text)
    weighed = weighed.withColumn("score", F.col("weight") + gumbel_noise("doc_id", seed))
    weighed = stored(weighed, "document-weights")
    long_enough = F.col("n_words") >= fewest_words
    drawn = weighed.where(long_enough).count() * percent // 100
    placed = sorted_rank(weighed, [long_enough.desc(), F.desc("score"), F.asc("doc_id")], out_col="place")
    return placed.select("doc_id", "n_features", "weight", "score",
                         F.when(long_enough & (F.col("place") <= drawn), F.col("place")).alias("rank"))


def resampled_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents, a twentieth of them drawn to resemble the benchmark texts."""
    return resample(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
