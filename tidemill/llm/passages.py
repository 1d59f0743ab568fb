"""Removing passages that recur anywhere in a corpus.

A run of ``WINDOW`` words that starts at two or more places is removed wherever it stands. Passes over
the texts narrow the search:

1. Each window is stood for by the phrase in it whose hash is smallest. Equal windows choose the
   same phrase, and neighbouring windows mostly share one, so few phrases need counting.
2. Phrases found at two or more places set bits in a filter of fixed size. Windows whose phrase
   is not in it cannot recur; a bit set by chance only lets more windows through.
3. The remaining windows are counted by hash, and those that recur are joined back to their places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.storage import stored
from tidemill.sources.tables import read_table

WINDOW = 35
PHRASE = 8
#: The filter has 2^FILTER_BITS bits (16 MB) at any size of the corpus, made in 2^PARTS_BITS parts.
FILTER_BITS, PARTS_BITS = 27, 6
BASE = 0x9E3779B97F4A7C15
LARGEST = np.uint64(2 ** 64 - 1)


def split_words(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """All words in turn (between ASCII blanks), and where each text's words start and end."""
    split = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
    filled = pc.not_equal(split.values, "")
    ends = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    return split.values.filter(filled), ends[split.offsets.to_numpy()]


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each place on; runs over the end are filled with zeros."""
    total, done, power = np.zeros(len(words), dtype=np.uint64), 0, words
    step = 1
    while step <= length:
        if length & step:
            total[:len(words) - done] += power[done:] * np.uint64(pow(BASE, done, 2 ** 64))
            done += step
        longer = power.copy()
        longer[:-step] += power[step:] * np.uint64(pow(BASE, step, 2 ** 64)) if step < len(words) else np.uint64(0)
        power, step = longer, 2 * step
    total ^= total >> np.uint64(32)
    total *= np.uint64(0xD6E8FEB86659FD93)
    return total ^ (total >> np.uint64(32))


def slide(values: np.ndarray, size: int, pick: np.ufunc, back: bool = False) -> np.ndarray:
    """``pick`` (minimum or maximum) over ``size`` values from each place on, or up to each place."""
    if back:
        return slide(values[::-1], size, pick)[::-1]
    out, width = values.copy(), 1
    while width < size:
        step = min(width, size - width)
        out[:-step] = pick(out[:-step], out[step:]) if step < len(out) else out[:-step]
        width += step
    return out


class Windows:
    """The windows of some texts: where they start, their hashes and the phrases that stand for them."""

    def __init__(self, texts: list[str]):
        words, self.bounds = split_words(texts)
        numbered = words.dictionary_encode()
        own = np.array([xxhash.xxh3_64_intdigest(w) for w in numbered.dictionary.to_pylist()], dtype=np.uint64)
        hashes = own[numbered.indices.to_numpy()] if len(own) else own
        n = len(hashes)
        sizes = np.diff(self.bounds)
        self.text = np.repeat(np.arange(len(texts)), sizes)
        left = np.repeat(self.bounds[1:], sizes) - np.arange(n)
        self.valid = left >= WINDOW
        phrases = np.where(left >= PHRASE, run_hashes(hashes, PHRASE), LARGEST)
        lowest = slide(phrases, WINDOW - PHRASE + 1, np.minimum)
        self.phrase = np.where(self.valid, lowest, np.uint64(0))
        highest = slide(self.phrase, WINDOW - PHRASE + 1, np.maximum, back=True)
        self.chosen = phrases[(phrases == highest) & (left >= PHRASE)]
        self.hash = run_hashes(hashes, WINDOW)


def recurring_phrases(docs: DataFrame) -> np.ndarray:
    """The filter: a bit for each phrase that stands for windows at two or more places."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in some_texts(batches):
            chosen = Windows(texts.column(1).to_pylist()).chosen
            yield pa.RecordBatch.from_arrays([pa.array(chosen.view(np.int64))], names=["phrase"])

    inner = FILTER_BITS - PARTS_BITS
    bit = F.col("phrase").bitwiseAND(2 ** FILTER_BITS - 1)
    bits = (docs.mapInArrow(choose, "phrase long").groupBy("phrase").agg(F.count("*").alias("n"))
            .where(F.col("n") > 1).select(F.shiftright(bit, inner).alias("part"), bit.bitwiseAND(2 ** inner - 1).alias("bit"))
            .distinct())

    def mark(group: pd.DataFrame) -> pd.DataFrame:
        own = np.zeros(2 ** inner, dtype=bool)
        own[group["bit"].to_numpy()] = True
        return pd.DataFrame({"part": [group["part"].iloc[0]], "bits": [np.packbits(own).tobytes()]})

    found = np.zeros((2 ** PARTS_BITS, 2 ** inner // 8), dtype=np.uint8)
    for row in bits.groupBy("part").applyInPandas(mark, "part long, bits binary").collect():
        found[row["part"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return found.reshape(-1)


def some_texts(batches: Iterator[pa.RecordBatch], rows: int = 2_000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, rows):
            yield batch.slice(i, rows)


def possible_windows(docs: DataFrame, phrases: np.ndarray) -> DataFrame:
    """``window`` (hash), ``doc_id`` and ``start`` (word) of every window whose phrase is in the filter."""
    shared = docs.sparkSession.sparkContext.broadcast(phrases)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in some_texts(batches):
            windows = Windows(some.column(1).to_pylist())
            at = np.flatnonzero(windows.valid)
            bit = (windows.phrase[at] & np.uint64(2 ** FILTER_BITS - 1)).astype(np.int64)
            at = at[(shared.value[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 == 1]
            text = windows.text[at]
            yield pa.RecordBatch.from_arrays(
                [pa.array(windows.hash[at].view(np.int64)), some.column(0).take(pa.array(text)),
                 pa.array((at - windows.bounds[text]).astype(np.int32))], names=["window", "doc_id", "start"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"window long, doc_id {kind}, start int")


def keep_words(text: str, starts: list[int] | None) -> tuple[int, int, str]:
    """Words, removed words, and the text of the kept ones, given where recurring windows start."""
    words = split_words([text])[0]
    if not starts:
        return len(words), 0, " ".join(words.to_pylist())
    change = np.zeros(len(words) + 1, dtype=np.int64)
    at = np.unique(np.array(starts))
    np.add.at(change, at, 1)
    np.add.at(change, at + WINDOW, -1)
    kept = np.cumsum(change)[:-1] == 0
    return len(words), int((~kept).sum()), " ".join(words.filter(pa.array(kept)).to_pylist())


def drop_recurring_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row of ``docs``; ``kept`` joins the kept words.

    Null texts have no words. Keys must be unique and not null. Two different windows are taken for
    one if their 64-bit hashes agree. Other columns are not read; an empty table gives an empty
    result. A passage that stands in most documents costs no task more than another: its windows are
    summed before they are shuffled, and the join back can be split.
    """
    rows = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    windows = possible_windows(rows, recurring_phrases(rows))
    recurring = (windows.groupBy("window").agg(F.count("*").alias("n")).where(F.col("n") > 1)
                 .select(F.col("window").alias("again")))
    places = (windows.join(recurring, F.col("window") == F.col("again"), "left_semi")
              .groupBy(F.col("doc_id").alias("place_id")).agg(F.collect_list("start").alias("starts")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in some_texts(batches):
            found = [keep_words(*x) for x in zip(some.column(1).to_pylist(), some.column(2).to_pylist())]
            n, removed, kept = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [some.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept"])

    joined = rows.join(stored(places, "recurring-windows"), F.col("doc_id") == F.col("place_id"), "left")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return joined.select("doc_id", "text", "starts").mapInArrow(
        run, f"doc_id {kind}, n_words long, n_removed long, kept string")


def documents_without_recurring_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document, as word counts and a digest of the kept words."""
    kept = drop_recurring_passages(read_table(spark, base, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
