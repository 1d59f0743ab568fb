"""Packing related documents into token windows.

Documents are dealt over shards by the word that says most about them among those that other
documents share, so related ones meet. Each shard has a BM25 index of its documents' words. A window
starts with a seed document, the index returns the unused documents nearest to it, and these fill
the window one after another. The document that no longer fits is
cut: its first part closes the window and the rest seeds the next one. So every window of a shard
is full but the last.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.slices import text_slices
from tidemill.llm.word_ids import shared_encoder
from tidemill.sources.tables import read_table

WINDOW = 4096
#: Bytes of text in a shard, on average: what one task holds and searches at a time.
SHARD_BYTES = 4_000_000
K1, B = 1.2, 0.75
#: Words are counted in at most 2^MOST_COUNTERS counters (64 MB in a task), and these gathered 2^SLICE at a time.
#: Rare words of a huge corpus share a counter, which then tells less and is chosen less as a topic.
SLICE, MOST_COUNTERS = 16, 22
#: Steps of a counter for each doubling of the documents.
STEPS = 6
#: Words of a document among which its topic is chosen.
CHOICES = 4

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long")


class Bm25:
    """An inverted index over the words of ``texts``; ``scores(i)`` ranks all texts for text ``i``."""

    def __init__(self, texts: list[str]):
        words = pc.utf8_split_whitespace(pa.array(texts, pa.large_string()))
        codes = words.values.dictionary_encode().indices.to_numpy().astype(np.int64)
        n = len(texts)
        sizes = np.diff(words.offsets.to_numpy())
        pairs, counts = np.unique(codes * n + np.repeat(np.arange(n), sizes), return_counts=True)
        term, doc = pairs // max(n, 1), pairs % max(n, 1)
        first = np.flatnonzero(np.concatenate([[True], term[1:] != term[:-1]])) if len(term) else np.array([], int)
        df = np.diff(np.append(first, len(term)))
        frequent = np.repeat(df > 1, df)  # a word of one document finds no other
        doc, counts, df = doc[frequent], counts[frequent], df[df > 1]
        idf = np.log(1 + (n - df + 0.5) / (df + 0.5))
        norm = K1 * (1 - B + B * sizes / max(sizes.mean() if n else 1, 1))
        self.weight = np.repeat(idf, df) * counts * (K1 + 1) / (counts + norm[doc])
        self.doc, self.n = doc, n
        self.ends = np.cumsum(df)
        self.starts = self.ends - df
        by_doc = np.argsort(doc, kind="stable")
        self.terms = np.repeat(np.arange(len(df)), df)[by_doc]
        self.own = np.searchsorted(doc[by_doc], np.arange(n + 1))

    def scores(self, i: int) -> np.ndarray:
        terms = self.terms[self.own[i]:self.own[i + 1]]
        if not len(terms):
            return np.zeros(self.n)
        size = self.ends[terms] - self.starts[terms]
        at = np.repeat(self.starts[terms] - (np.cumsum(size) - size), size) + np.arange(size.sum())
        return np.bincount(self.doc[at], weights=self.weight[at], minlength=self.n)


def fill_windows(lengths: list[int], index: Bm25, window: int = WINDOW) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` that hold every token once."""
    pieces: list[tuple[int, int, int, int, int]] = []
    left = np.array(lengths, dtype=np.int64)
    sequence, first, rest = 0, 0, None
    while True:
        # the seed is what is left of a document that was cut, or the next unused one
        while rest is None and first < len(lengths) and left[first] == 0:
            first += 1
        seed = first if rest is None else rest
        if seed == len(lengths):
            return pieces
        offset, rest, nearest = 0, None, [seed]
        while nearest:
            for i in nearest:
                length = int(min(left[i], window - offset))
                pieces.append((i, int(lengths[i] - left[i]), length, sequence, offset))
                left[i] -= length
                offset += length
                if offset == window:
                    rest = i if left[i] else None
                    break
            nearest = []
            if offset < window and len(pieces) and pieces[-1][0] == seed:
                unused = np.flatnonzero(left > 0)
                nearest = unused[np.argsort(-index.scores(seed)[unused], kind="stable")].tolist()
        sequence += 1


def document_words(texts: pa.Array, counters: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, counter and occurrences of each distinct word of each text, by document."""
    words = pc.utf8_split_whitespace(texts.cast(pa.large_string()))
    coded = words.values.dictionary_encode()
    listed = coded.dictionary.to_numpy(zero_copy_only=False)
    counter = (pd.util.hash_array(listed, categorize=False) % np.uint64(counters)).astype(np.int64)
    doc = np.repeat(np.arange(len(texts)), np.diff(words.offsets.to_numpy()))
    pairs, counts = np.unique(doc * max(len(listed), 1) + coded.indices.to_numpy(), return_counts=True)
    return pairs // max(len(listed), 1), counter[pairs % max(len(listed), 1)], counts


def document_frequencies(rows: DataFrame, counters: int) -> np.ndarray:
    """For each counter the texts in which its words occur, and the bytes of these texts.

    Both are given as ``1 + STEPS * log2`` of them in one byte, and 0 for none.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, counters), dtype=np.int64)
        for some in text_slices(batches):
            doc, counter, _ = document_words(some.column(0), counters)
            np.add.at(total[0], counter, 1)
            np.add.at(total[1], counter, pc.binary_length(some.column(0)).to_numpy(zero_copy_only=False)[doc])
        found = np.flatnonzero(total[0])
        for i in range(0, len(found), 2 ** SLICE):
            some = found[i:i + 2 ** SLICE]
            yield pa.RecordBatch.from_arrays([pa.array(some), *map(pa.array, total[:, some])],
                                             names=["counter", "docs", "bytes"])

    def to_steps(group: pd.DataFrame) -> pd.DataFrame:
        steps = np.zeros((2, 2 ** SLICE), dtype=np.uint8)
        steps[:, group["counter"] % 2 ** SLICE] = 1 + np.round(STEPS * np.log2(np.maximum(group[["docs", "bytes"]].to_numpy().T, 1)))
        return pd.DataFrame({"slice": [group["slice"].iloc[0]], "steps": [steps.tobytes()]})

    counted = rows.select("text").mapInArrow(count, "counter long, docs long, bytes long")
    summed = counted.groupBy("counter").agg(F.sum("docs").alias("docs"), F.sum("bytes").alias("bytes"))
    sliced = summed.withColumn("slice", F.shiftright("counter", SLICE))
    table = np.zeros((2, counters), dtype=np.uint8)
    for part in sliced.groupBy("slice").applyInPandas(to_steps, "slice long, steps binary").collect():
        first = part["slice"] << SLICE
        table[:, first:first + 2 ** SLICE] = np.frombuffer(part["steps"], np.uint8).reshape(2, -1)
    return table


def telling_words(texts: pa.Array, frequencies: np.ndarray, n: int) -> np.ndarray:
    """For each text the counters of ``CHOICES`` words that say most about it and that others share; -1 for none.

    Words weigh as in BM25, and less if only few documents share them, as these don't fill a window.
    """
    doc, counter, counts = document_words(texts, len(frequencies))
    found = np.full((len(texts), CHOICES), -1)
    steps = frequencies[counter]
    doc, counter, counts, steps = (x[steps > 1] for x in (doc, counter, counts, steps))  # others find no document
    if len(doc):
        df = np.exp2((steps - 1.0) / STEPS)
        weight = np.log(1 + np.maximum(n - df + 0.5, 0) / (df + 0.5)) * counts * (K1 + 1) / (counts + K1) * df / (df + 2)
        first = np.flatnonzero(np.diff(doc, prepend=-1))
        sizes = np.diff(np.append(first, len(doc)))
        for choice in range(CHOICES):
            best = (weight == np.repeat(np.maximum.reduceat(weight, first), sizes)) & (weight >= 0)
            picked = np.maximum.reduceat(np.where(best, counter, -1), first)
            found[doc[first], choice] = picked
            weight[best & (counter == np.repeat(picked, sizes))] = -1
    return found


def choose_topics(words: np.ndarray, sizes: np.ndarray, shard_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``words`` the one with the most text that fits in a shard, else the one with the least.

    So documents that share several words settle on the same one. The second result is the number of
    shards that its text takes.
    """
    size = np.where(words < 0, np.inf, np.exp2((sizes[words] - 1.0) / STEPS))
    rank = np.where(size <= shard_bytes, size, -size)
    best = rank == rank.max(axis=1, keepdims=True)
    chosen = np.where(best, words, -1).max(axis=1)
    taken = np.where(chosen < 0, 1, size[np.arange(len(words)), best.argmax(axis=1)])
    return chosen, np.ceil(taken / shard_bytes).astype(np.int64)


def deal_documents(rows: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``rows`` (``doc_id``, ``text``) with ``shard``: documents of a topic share one, unless they are too many for it."""
    size, n = rows.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    shards = max(1, round((size or 0) / shard_bytes))
    if shards == 1:
        return rows.withColumn("shard", F.lit(0).cast("long"))
    counters = 2 ** min(max(SLICE, int(size // 500).bit_length()), MOST_COUNTERS)
    shared = rows.sparkSession.sparkContext.broadcast(document_frequencies(rows, counters))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies, sizes = shared.value
        for some in text_slices(batches, 1):
            topic, parts = choose_topics(telling_words(some.column(1), frequencies, n), sizes, shard_bytes)
            # rows without a topic, and those of a large one, are dealt by their number
            row = pd.util.hash_array(some.column(2).to_numpy())
            part = row % np.where(topic < 0, shards, parts).astype(np.uint64)
            shard = pd.util.hash_array((topic + 1).astype(np.uint64) << np.uint64(32) | part) % np.uint64(shards)
            yield pa.RecordBatch.from_arrays([*some.columns[:2], pa.array(shard.astype(np.int64))],
                                             names=["doc_id", "text", "shard"])

    numbered = rows.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    return numbered.mapInArrow(deal, "doc_id long, text string, shard long")


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, window: int = WINDOW,
                   with_ids: bool = False, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document: where it starts, how long it is, and its place in a window.

    ``with_ids`` adds the piece's token ids as little-endian unsigned 32-bit integers. A null or
    empty text has only the end id. Every row of ``docs`` is packed, repeated ones too; other columns
    are not read; an empty table gives no pieces. The number of shards follows the size of the
    texts, so a task holds about ``SHARD_BYTES`` of them however large the corpus is.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), whole.alias("text"))
    rows = deal_documents(rows)
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "text"])
        texts, keys = group["text"].tolist(), group["doc_id"].to_numpy()
        ids = [x + end for x in shared_encoder(tokenizer_json).encode(texts)]
        lengths = [len(x) // 4 for x in ids]
        pieces = fill_windows(lengths, Bm25(texts), window)
        doc, start, length, sequence, offset = np.array(pieces, dtype=np.int64).reshape(-1, 5).T
        parts = [ids[d][4 * s:4 * (s + n)] for d, s, n, _, _ in pieces]
        out = pd.DataFrame({
            "doc_id": keys[doc], "start": start, "length": length, "ids_crc32": list(map(zlib.crc32, parts)),
            "doc_tokens": np.array(lengths)[doc], "sequence_id": (int(group["shard"].iloc[0]) << 32) + sequence,
            "offset": offset})
        return out.assign(ids=parts) if with_ids else out

    return rows.groupBy("shard").applyInPandas(pack, PIECES + (", ids binary" if with_ids else ""))


def packed_documents(spark: SparkSession, base: str, tokenizer_path: str, end_id: int = 2) -> DataFrame:
    """Pack all documents into windows of 4096 tokens."""
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    return pack_documents(read_table(spark, base, "documents"), tokenizer_json, end_id)
