"""From raw documents to packed training windows.

``STAGES`` are applied in turn. Each takes ``(spark, docs, table folder)``, works on all documents that
the stage before it kept, and returns a DataFrame that is written and read again for the next.

The first stage numbers all rows in ``row_id``, and the others tell documents apart by it, as ``doc_id`` may be
missing or stand in several rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm import fuzzy_lines, host_rules, jobs, mixing, packing, simhash
from tidemill.operators.storage import stored
from tidemill.sources.tables import read_table


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Those rows of ``docs`` whose ``row_id`` is a ``doc_id`` of ``kept``."""
    return docs.join(kept.select(F.col("doc_id").alias("kept_id")), F.col("row_id") == F.col("kept_id"), "left_semi")


def quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that pass the quality rules of their own and of their host, with their ``row_id``."""
    # stored, as the numbers depend on how the table is read
    docs = stored(docs.withColumn("row_id", F.monotonically_increasing_id()), "numbered-rows")
    return keep_rows(docs, host_rules.judge_documents(docs, key="row_id").where("kept"))


def unique_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without lines that repeat an earlier one; those left without text go."""
    cleaned = fuzzy_lines.drop_repeated_lines(docs, key="row_id")
    gone = (F.col("n_removed") > 0) & ~F.rlike("text", F.lit(r"\S"))
    cleaned = cleaned.where(~F.coalesce(gone, F.lit(False)))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def unique_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near duplicates: the one in the first row."""
    groups = simhash.near_duplicates(docs, key="row_id")
    return keep_rows(docs, groups.where(F.col("doc_id") == F.col("component_id")))


def mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Sources in their target shares, repeated where a source has too little."""
    return mixing.mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token windows of related documents, with their ids."""
    with open(jobs.tokenizer_file(jobs.WORD_TOKENIZER), encoding="utf-8") as f:
        return packing.pack_documents(docs, f.read(), end_id=2, with_ids=True)


STAGES = [
    ("quality rules", quality),
    ("line dedup", unique_lines),
    ("near-duplicate documents", unique_documents),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each stored before the next."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base)
