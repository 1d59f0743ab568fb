"""Near-duplicate documents by SimHash.

A document's fingerprint has a bit set where over half of its word shingles' hashes have it set.
Fingerprints that differ in at most ``max_bits`` bits are linked. Two such fingerprints agree on
at least one of ``max_bits + 1`` stretches of bits, so each fingerprint goes, once per stretch, to
the others with the same bits there. Among them a self-join walks a binary trie: pairs of nodes go
down together, the bits in which they differ add up, and a pair ends once it has spent
``max_bits``. What counts is who is connected, so a pair of nodes whose fingerprints are all
connected already ends too, and a task returns one link per fingerprint rather than every pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.components import connected_components
from tidemill.operators.storage import stored
from tidemill.sources.tables import read_table

SEED = 42
BITS = 64
#: Fingerprints that meet in one task; larger meetings are held in pairs of parts.
TASK_SIZE = 50_000
#: Node pairs that the trie walk takes down at a time.
FRONT = 500_000


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a whole text's word shingles, ASCII letters in lower case; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        found = [b" ".join(words)]
    else:
        found = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    count = max(len(words) - shingle + 1, 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(x, SEED) for x in found), dtype="<u8", count=count)
    bits = np.zeros(BITS, dtype=np.int64)
    for i in range(0, count, 65_536):
        part = hashes[i:i + 65_536].view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > count, bitorder="little").view("<u8")[0])


def trie_links(prints: np.ndarray, shared: int, max_bits: int) -> np.ndarray:
    """For each of the sorted, distinct ``prints`` the place of one print that it is connected to.

    Only prints that agree on their first ``shared`` bits are compared. A trie node is a range of
    the sorted prints. Small distances are linked first, since those links end most later walks.
    """
    n = len(prints)
    group = np.arange(n)
    tops = prints >> np.uint64(BITS - shared) if shared else np.zeros(n, dtype=np.uint64)
    lo = np.flatnonzero(np.concatenate([[True], tops[1:] != tops[:-1]])) if n else np.array([], dtype=int)
    hi = np.append(lo[1:], n)
    wide = hi - lo > 1
    roots = np.stack([lo[wide], hi[wide], lo[wide], hi[wide], np.zeros(wide.sum(), dtype=int)])
    for budget in range(1, max_bits + 1):
        waiting = [(shared, roots)]
        while waiting:
            depth, pairs = waiting.pop()
            if pairs.shape[1] > FRONT:
                half = pairs.shape[1] // 2
                waiting += [(depth, pairs[:, half:]), (depth, pairs[:, :half])]
                continue
            changes = np.cumsum(np.concatenate([[0], group[1:] != group[:-1]]))
            one = (changes[pairs[1] - 1] == changes[pairs[0]]) & (changes[pairs[3] - 1] == changes[pairs[2]])
            pairs = pairs[:, ~(one & (group[pairs[0]] == group[pairs[2]]))]
            single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
            leaves = pairs[:, single]
            if leaves.shape[1]:
                a, b = leaves[0], leaves[2]
                near = np.bitwise_count(prints[a] ^ prints[b]) <= budget
                group = connect(group, a[near], b[near])
            pairs = pairs[:, ~single]
            if pairs.shape[1] and depth < BITS:
                waiting.append((depth + 1, step_down(prints, pairs, depth, budget)))
    return group


def step_down(prints: np.ndarray, pairs: np.ndarray, depth: int, budget: int) -> np.ndarray:
    """The pairs of children of node pairs ``(from, to, from, to, differing bits)`` within the budget."""
    bit = (prints >> np.uint64(BITS - 1 - depth)) & np.uint64(1)
    ones = np.concatenate([[0], np.cumsum(bit.astype(np.int64))])
    a_lo, a_hi, b_lo, b_hi, spent = pairs
    a_mid, b_mid = a_hi - (ones[a_hi] - ones[a_lo]), b_hi - (ones[b_hi] - ones[b_lo])
    other = a_lo != b_lo  # a node against itself has one mixed pair of children, not two
    children = np.concatenate([
        np.stack([a_lo, a_mid, b_lo, b_mid, spent]), np.stack([a_mid, a_hi, b_mid, b_hi, spent]),
        np.stack([a_lo, a_mid, b_mid, b_hi, spent + 1]),
        np.stack([a_mid, a_hi, b_lo, b_mid, spent + 1])[:, other]], axis=1)
    filled = (children[1] > children[0]) & (children[3] > children[2]) & (children[4] <= budget)
    itself = (children[0] == children[2]) & (children[1] - children[0] == 1)
    return children[:, filled & ~itself]


def connect(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``group`` (the smallest member of each place's group) after linking the places ``a`` and ``b``."""
    group = group.copy()
    while len(a):
        x, y = group[a], group[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(group, np.maximum(x, y), np.minimum(x, y))
        while (group[group] != group).any():
            group = group[group]
    return group


def rotated(prints: np.ndarray, by: int) -> np.ndarray:
    return prints if by == 0 else (prints << np.uint64(by)) | (prints >> np.uint64(BITS - by))


def fingerprint_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """``(a, b)``: links that connect all distinct ``fingerprint`` values within ``max_bits`` bits.

    Meetings of over ``TASK_SIZE`` fingerprints, whatever the reason, are split into parts, and every
    pair of parts meets in a task of its own, so no task grows with the data and no link is lost.
    """
    stretches = max_bits + 1
    width = BITS // stretches
    rows = prints.select("fingerprint", F.explode(F.array(*(F.lit(i * width) for i in range(stretches)))).alias("turn"))
    # the stretch's bits, as the top of the fingerprint turned left by ``turn``
    turned = F.expr("shiftleft(fingerprint, turn) | CASE WHEN turn = 0 THEN 0L ELSE shiftrightunsigned(fingerprint, 64 - turn) END")
    rows = rows.withColumn("top", F.shiftrightunsigned(turned, BITS - width))
    sizes = rows.groupBy("turn", "top").agg(F.count("*").alias("n")).where(F.col("n") > TASK_SIZE // 2)
    parts = F.coalesce(F.ceil(F.col("n") / (TASK_SIZE // 2)), F.lit(1)).cast("int")
    rows = rows.join(sizes, ["turn", "top"], "left").withColumn("parts", parts)
    rows = rows.withColumn("own", F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = rows.withColumn("pair", F.array(F.least("own", "other"), F.greatest("own", "other")))
    tasks = max(1, -(-prints.count() * stretches // TASK_SIZE))
    # many small meetings share a task; the parts of a large one are dealt over all of them
    rows = rows.withColumn("task", F.pmod(F.xxhash64("turn", "top", "pair"), F.lit(tasks)))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for (turn, _, _), own in group.groupby(["turn", group["pair"].str[0], group["pair"].str[1]]):
            values = np.unique(rotated(own["fingerprint"].to_numpy().view(np.uint64), int(turn)))
            link = trie_links(values, width, max_bits)
            moved = link != np.arange(len(values))
            back = (BITS - int(turn)) % BITS
            found.append(pd.DataFrame({"a": rotated(values[moved], back).view(np.int64),
                                       "b": rotated(values[link[moved]], back).view(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"a": [], "b": []}, dtype="int64")

    return (rows.select("fingerprint", "turn", "pair", "task").groupBy("task")
            .applyInPandas(run, "a long, b long"))


def fingerprints(docs: DataFrame, shingle: int, key: str, text: str) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed number) of every row, in one pass."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x, shingle) for x in batch.column(1).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest key reachable over links. Texts that are null, empty or blank
    have fingerprint zero and are linked like any other. Equal fingerprints become one before they
    are compared, so a group of copies costs as much as one document. Repeated rows are all
    returned; other columns are not read; an empty table gives an empty result.
    """
    own = stored(fingerprints(docs, shingle, key, text), "fingerprints")
    distinct = stored(own.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    linked = connected_components(fingerprint_links(distinct, max_bits))
    members = distinct.join(linked, F.col("fingerprint") == F.col("vertex"))
    ids = members.groupBy(F.col("component").alias("c")).agg(F.min("first").alias("least"))
    least = members.join(ids, F.col("component") == F.col("c")).select(F.col("fingerprint").alias("f"), "least")
    names = distinct.join(least, F.col("fingerprint") == F.col("f"), "left").select(
        F.col("fingerprint").alias("g"), F.coalesce("least", "first").alias("component_id"))
    return own.join(names, F.col("fingerprint") == F.col("g")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, base, "documents"))
