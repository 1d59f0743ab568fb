"""Quality rules per document and per host.

Each text is measured once. Documents that fail a base rule go. The others are held against
stricter rules whose failures are also counted per host: a host's failure rate is shrunk towards
the rate of all hosts by a beta prior fitted to the hosts themselves, so a host with few documents
is not judged on one or two of them. On hosts whose shrunk rate is above ``HOST_LIMIT``, documents
that fail a strict rule go too; elsewhere, and for documents that pass every rule, the host never
costs a document its place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.storage import stored
from tidemill.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: Host failure rate, after shrinking, above which the strict rules decide.
HOST_LIMIT = 0.5

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[str]) -> int:
    """Words that lie in a run of five words found at two or more places."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    numbers: dict[str, int] = {}
    codes = np.array([numbers.setdefault(word, len(numbers)) for word in words], dtype=np.int64)
    run = codes[:n]
    for i in range(1, WINDOW):
        if int(run.max() + 1) * len(numbers) >= 2 ** 62:  # renumber, so that the product stays exact
            run = np.unique(run, return_inverse=True)[1]
        run = run * len(numbers) + codes[i:i + n]
    order = np.argsort(run, kind="stable")
    same = np.diff(run[order]) == 0
    if not same.any():
        return 0
    found = np.zeros(n, dtype=bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(covered, np.flatnonzero(found), 1)
    np.add.at(covered, np.flatnonzero(found) + WINDOW, -1)
    return int((np.cumsum(covered) > 0).sum())


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """The ``MEASURES`` of one whole text; a null text has no words."""
    if not text:
        return 0, 0, 0, 0, 0
    words = WORD.findall(text)
    lines = text.split("\n")
    seen = {line for line in lines}
    repeats = 0
    if len(seen) < len(lines):
        filled = [line for line in lines if WORD.search(line)]
        repeats = len(filled) - len(set(filled))
    return (len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), repeats,
            repeated_words(words))


def measure_documents(docs: DataFrame, key: str, host: str, text: str) -> DataFrame:
    """``doc_id``, ``host`` and the measures of every text, in one pass without a shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measure(x) for x in batch.column(2).to_pylist()]
            columns = zip(*found) if found else [[]] * len(MEASURES)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(x, pa.int64()) for x in columns)],
                names=["doc_id", "host", *MEASURES])

    rows = docs.select(F.col(key).alias("doc_id"), F.col(host).cast("string").alias("host"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, host string, " + ", ".join(f"{x} long" for x in MEASURES))


def base_failed() -> Column:
    """Too few words, or over a fifth of them in repeated phrases."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def strict_failed() -> Column:
    """Many symbols, odd word lengths or many repeated lines; natural prose passes."""
    return ((10 * F.col("n_symbols") > F.col("n_words")) | (F.col("word_chars") < 3 * F.col("n_words"))
            | (F.col("word_chars") > 12 * F.col("n_words")) | (F.col("n_dup_lines") > 3))


def host_rates(judged: DataFrame) -> DataFrame:
    """``host``, its documents and failures, and its failure rate under the beta prior.

    The prior's mean is the rate of all documents; its weight comes from how much the hosts'
    rates differ beyond what chance explains (method of moments). If they don't differ, the
    weight is that of all documents of an average host.
    """
    hosts = judged.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("bad"))
    rate = F.col("bad") / F.col("n")
    total = hosts.agg(F.sum("n").alias("docs"), F.count("*").alias("hosts"), F.sum("bad").alias("failures"),
                      F.var_pop(rate).alias("spread"), F.avg(1 / F.col("n")).alias("noise")).first()
    docs, failures = total["docs"] or 1, total["failures"] or 0
    mean = (failures + 1) / (docs + 2)
    chance = mean * (1 - mean)
    beyond = (total["spread"] or 0.0) - chance * (total["noise"] or 0.0)
    most = docs / max(total["hosts"], 1)
    weight = min(max(chance / beyond - 1, 1.0), most) if beyond > 0 else most
    return hosts.withColumn("rate", (F.col("bad") + mean * weight) / (F.col("n") + weight))


def judge_documents(docs: DataFrame, key: str = "doc_id", host: str = "source", text: str = "text",
                    host_limit: float = HOST_LIMIT) -> DataFrame:
    """Measures, ``base_failed`` and ``kept`` for every row of ``docs``.

    A null or empty text has no words and fails. Documents without a host are judged together as
    one host. Repeated rows are judged alike and all returned; other columns are not read. An
    empty table gives an empty result. Failures are summed before they are shuffled, so a host
    with most of the documents costs no more than any other.
    """
    measured = stored(measure_documents(docs, key, host, text), "document-measures")
    judged = measured.select("*", base_failed().alias("base_failed"), (base_failed() | strict_failed()).alias("failed"))
    bad_hosts = host_rates(judged).where(F.col("rate") > host_limit).select(F.col("host").alias("bad_host"))
    flagged = judged.join(bad_hosts.withColumn("on_bad_host", F.lit(True)),
                          F.col("host").eqNullSafe(F.col("bad_host")), "left")
    kept = ~F.col("base_failed") & ~(F.coalesce(F.col("on_bad_host"), F.lit(False)) & F.col("failed"))
    return flagged.select("doc_id", *MEASURES, "base_failed", kept.alias("kept"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The verdict on every document."""
    return judge_documents(read_table(spark, base, "documents"))
