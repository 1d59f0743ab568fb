"""Finding credentials in texts with a trigram index.

Each rule is a regular expression. From its parts that every match must hold, the scan derives which
trigrams a text with a match contains: all of some, or of at least one of several strings. The index
lists for each trigram the texts that have it, so intersecting a few lists leaves the candidates, and
only these are searched with the rule. A rule without mandatory trigrams is searched for everywhere.
The index is stored, and later scans with other rules can use it again.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from re import _constants as kinds
from re import _parser as patterns

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.slices import text_slices
from tidemill.operators.broadcast import broadcast_if_small
from tidemill.operators.storage import stored
from tidemill.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` (ASCII meaning) whose group ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0

    def spans(self, text: str) -> list[tuple[int, int]]:
        return [m.span() for m in re.finditer(self.pattern, text, re.ASCII) if m.end(self.group) - m.start(self.group) >= self.least]


ASSIGNED = Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2)
ACCESS_KEY = Rule("access", "AKIA[A-Z0-9]+", 18)
HEX = Rule("hex", "[0-9a-f]{16,}")
#: Public formats of well-known credentials.
FORMATS = (
    Rule("private", "-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("hosting", "(?:gh[pousr]_|github_pat_)[A-Za-z0-9_]+", 40),
    Rule("chat", "xox[abprs]-[A-Za-z0-9-]+", 24),
    Rule("payment", "[rs]k_(?:live|test)_[A-Za-z0-9]+", 24),
    Rule("browser", "AIza[A-Za-z0-9_-]+", 39),
    Rule("signed", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
)
RULES = (ASSIGNED, ACCESS_KEY, HEX, *FORMATS)

#: Strings that a part of a pattern is expanded to at most.
MOST_STRINGS = 64
#: Bytes of text whose trigrams are sorted at a time.
STRETCH = 2_000_000

#: Alternatives, each a set of trigrams; a text with a match holds all trigrams of at least one of them.
Clause = list[frozenset[int]]


def lower(text: str) -> bytes:
    """UTF-8 with ASCII letters in lower case, the form that is indexed."""
    return text.encode("utf-8", "surrogatepass").lower()


def trigrams(text: str) -> frozenset[int]:
    b = lower(text)
    return frozenset(int.from_bytes(b[i:i + 3]) for i in range(len(b) - 2))


def joined(parts: Iterable[set[str] | None]) -> set[str] | None:
    """All strings made of one from each part; None if they are many or a part is unknown."""
    out = {""}
    for part in parts:
        if part is None or len(out) * len(part) > MOST_STRINGS:
            return None
        out = {a + b for a in out for b in part}
    return out


def strings_of(item: tuple) -> set[str] | None:
    """All strings that a part of a pattern matches, letters in lower case, if they are few."""
    kind, detail = item
    if kind is kinds.LITERAL:
        return {chr(detail).lower() if detail < 128 else chr(detail)}
    if kind is kinds.AT:
        return {""}
    if kind is kinds.IN and all(k in (kinds.LITERAL, kinds.RANGE) for k, _ in detail):
        codes = {c for k, d in detail for c in ((d,) if k is kinds.LITERAL else range(d[0], min(d[1], d[0] + MOST_STRINGS) + 1))}
        return joined([set().union(*(strings_of((kinds.LITERAL, c)) for c in codes))])
    if kind is kinds.SUBPATTERN:
        return joined(map(strings_of, detail[-1]))
    if kind is kinds.BRANCH:
        found = [joined(map(strings_of, branch)) for branch in detail[1]]
        return None if None in found else joined([set().union(*found)])
    if kind in (kinds.MAX_REPEAT, kinds.MIN_REPEAT) and detail[1] <= 3:
        own = joined(map(strings_of, detail[2]))
        found = [joined([own] * times) for times in range(detail[0], detail[1] + 1)]
        return None if None in found else joined([set().union(*found)])
    return None


def clauses(sequence: Iterable[tuple]) -> list[Clause]:
    """What the index must say about a text for ``sequence``, part of a parsed pattern, to match it."""
    found: list[Clause] = []
    run = {""}

    def close() -> None:
        needed = [trigrams(text) for text in run]
        if all(needed):
            found.append(needed)

    for item in sequence:
        own = strings_of(item)
        longer = joined([run, own])
        if longer is None:
            close()
            longer = own or {""}
            if own is None:
                found += inner_clauses(item)
        run = longer
    close()
    return found


def inner_clauses(item: tuple) -> list[Clause]:
    kind, detail = item
    if kind is kinds.SUBPATTERN:
        return clauses(detail[-1])
    if kind in (kinds.MAX_REPEAT, kinds.MIN_REPEAT) and detail[0] > 0:
        return clauses(detail[2])
    if kind is kinds.BRANCH:
        branches = [clauses(branch) for branch in detail[1]]
        if all(branches):  # one branch matches, so one of their first clauses holds
            return [[x for branch in branches for x in branch[0]]]
    return []


def trigram_query(rule: Rule) -> list[Clause]:
    """Clauses that all hold for a text with a match; none if the pattern has no mandatory trigrams."""
    return clauses(patterns.parse(rule.pattern, re.ASCII))


def text_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Trigram and text of each distinct pair, sorted."""
    indexed = pc.fill_null(pc.ascii_lower(texts.cast(pa.large_string())), "").cast(pa.large_binary())
    bounds = np.frombuffer(indexed.buffers()[1], np.int64)[indexed.offset:indexed.offset + len(indexed) + 1]
    data = np.frombuffer(indexed.buffers()[2] or b"", np.uint8)
    found = [np.array([], np.int64)]
    for at in range(bounds[0], bounds[-1] - 2, STRETCH):
        b = data[at:min(at + STRETCH + 2, bounds[-1])].astype(np.int64)
        text = np.searchsorted(bounds, np.arange(at, at + len(b)), side="right") - 1
        pairs = (b[:-2] << 32) | (b[1:-1] << 24) | (b[2:] << 16) | text[:-2]
        found.append(np.unique(pairs[text[:-2] == text[2:]]))
    pairs = np.unique(np.concatenate(found))
    return pairs >> 16, pairs & 0xFFFF


def posting(places: np.ndarray, n: int) -> bytes:
    """Places among ``n`` texts as 16-bit numbers, or as a bit for each text where that is no longer."""
    if 2 * len(places) < -(-n // 8):
        return places.astype("<u2").tobytes()
    bits = np.zeros(n, dtype=bool)
    bits[places] = True
    return np.packbits(bits).tobytes()


def listed(found: bytes, n: int) -> np.ndarray:
    """For each of ``n`` texts whether a ``posting`` has it."""
    if len(found) == -(-n // 8):
        return np.unpackbits(np.frombuffer(found, np.uint8), count=n).astype(bool)
    bits = np.zeros(n, dtype=bool)
    bits[np.frombuffer(found, "<u2")] = True
    return bits


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``block``, ``trigram``, ``texts`` and ``ids``: which texts of a block have a trigram, on shared storage.

    A block is some four megabytes of text. Its one row without a trigram lists the keys of its texts.
    """
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"), F.spark_partition_id().alias("part"))
    kind = rows.schema["doc_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, some in enumerate(text_slices(batches, 1)):
            n = len(some)
            found, places = text_trigrams(some.column(1))
            first = np.flatnonzero(np.diff(found, prepend=-1))
            block = (some.column(2)[0].as_py() << 32) + number
            ids = some.column(0)
            offsets = pa.array(np.append(np.zeros(len(first) + 1, np.int32), np.int32(n)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(first) + 1, block)), pa.array([*found[first].tolist(), None], pa.int32()),
                 pa.array([*(posting(x, n) for x in np.split(places, first[1:]) if len(x)), b""], pa.binary()),
                 pa.ListArray.from_arrays(offsets, ids)], names=["block", "trigram", "texts", "ids"])

    schema = f"block long, trigram int, texts binary, ids array<{kind.simpleString()}>"
    return stored(rows.mapInArrow(run, schema), "trigram-index")


def candidates(index: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``candidate_id`` and ``rules``: the places in ``rules`` of those that may match a text with that key.

    Rules without mandatory trigrams are left out. Keys stand once, null included.
    """
    queries = {i: query for i, rule in enumerate(rules) if (query := trigram_query(rule))}
    needed = sorted({t for query in queries.values() for clause in query for part in clause for t in part})
    kind = index.schema["ids"].dataType.elementType.simpleString()

    def search(table: pa.Table) -> pa.Table:
        trigram = table["trigram"].to_pylist()
        ids = table["ids"].combine_chunks()[trigram.index(None)].values
        lists = {t: listed(x, len(ids)) for t, x in zip(trigram, table["texts"].to_pylist()) if t is not None}
        nowhere = np.zeros(len(ids), dtype=bool)
        found = []
        for i, query in queries.items():
            held = [np.any([np.all([lists.get(t, nowhere) for t in part], axis=0) for part in clause], axis=0) for clause in query]
            at = np.flatnonzero(np.all(held, axis=0))
            found.append(pa.table({"candidate_id": ids.take(pa.array(at)), "rule": np.full(len(at), i, np.int32)}))
        return pa.concat_tables(found)

    if not queries:
        return index.sparkSession.createDataFrame([], f"candidate_id {kind}, rules array<int>")
    wanted = index.where(F.col("trigram").isin(needed) | F.col("trigram").isNull())
    found = wanted.groupBy("block").applyInArrow(search, f"candidate_id {kind}, rule int")
    return found.groupBy("candidate_id").agg(F.collect_set("rule").alias("rules"))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, index: DataFrame | None = None,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` (``kind``, ``start``, ``finish`` in characters, end exclusive) of every row.

    Spans are sorted by start, then by the order of ``rules``. Matches of one rule don't overlap, those
    of different rules may. Null and empty texts have none. Rows that share a key, or have none, are each
    searched with the rules that any of them may match, so repeated rows get equal spans. ``index`` is a
    stored index of ``docs``; without it one is built. Other columns are not read.
    """
    index = build_index(docs, key, text) if index is None else index
    everywhere = [i for i, rule in enumerate(rules) if not trigram_query(rule)]
    possible = stored(candidates(index, rules), "secret-candidates")
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    rows = rows.join(broadcast_if_small(possible), F.col("doc_id").eqNullSafe(F.col("candidate_id")), "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in text_slices(batches, 1):
            found = []
            for own, tried in zip(some.column(1).to_pylist(), some.column(2).to_pylist()):
                spans = sorted((start, i, end) for i in {*everywhere, *(tried or ())} for start, end in rules[i].spans(own or ""))
                found.append([{"kind": rules[i].kind, "start": start, "finish": end} for start, i, end in spans])
            yield pa.RecordBatch.from_arrays([some.column(0), pa.array(found, SPANS)], names=["doc_id", "spans"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "text", "rules").mapInArrow(
        run, f"doc_id {kind}, spans array<struct<kind:string,start:int,finish:int>>")


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("finish", pa.int32())]))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Credentials in all documents: counts and a digest of the three base kinds, and all spans as text."""
    found = find_secrets(read_table(spark, base, "documents"))

    def of_kinds(*names: str) -> Column:
        return F.filter("spans", lambda x: x["kind"].isin(*names))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["finish"])), ",")

    base_kinds = [rule.kind for rule in (ASSIGNED, ACCESS_KEY, HEX)]
    return found.select("doc_id", *(F.size(of_kinds(k)).cast("long").alias(f"n_{k}") for k in base_kinds),
                        F.sha2(written(of_kinds(*base_kinds)), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))
