"""Word counts and word rankings over documents.

Documents are split into lines at '\\n' and lines into tokens; counting is one grouping
with map-side partial counts, so a frequent word never concentrates raw rows in one
task. Rankings take the top k with a per-partition top-k and a merge of k rows per
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table

# ASCII white space as a Java character class: space, tab, LF, VT, FF, CR.
ASCII_WS = "[ \\t\\n\\x0B\\f\\r]"


def word_count(docs: DataFrame, text_col: str = "text", keep_empty: bool = False) -> DataFrame:
    """Case-sensitive counts of tokens split on the space character U+0020 only.

    Each text is split into lines at '\\n'; one trailing '\\r' per line is removed. Other
    white space and punctuation stay inside tokens. Empty tokens are dropped unless
    ``keep_empty``. Tokens never span lines, so lines and tokens are cut in one split.
    """
    # Drop one carriage return right before each line end ('\n' or the end of the text).
    text = F.regexp_replace(F.col(text_col), r"\r(?=\n)|\r\z", "")
    tokens = docs.where(F.col(text_col).isNotNull()).select(
        F.explode(F.split(text, "[ \n]", -1)).alias("word"))
    if not keep_empty:
        tokens = tokens.where(F.col("word") != "")
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def whitespace_tokens(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Maximal runs of characters other than ASCII white space, one row each."""
    return docs.where(F.col(text_col).isNotNull()).select(
        F.explode(F.split(F.col(text_col), ASCII_WS + "+", -1)).alias("word")).where(F.col("word") != "")


def top_words(docs: DataFrame, k: int = 10, text_col: str = "text") -> DataFrame:
    """The ``k`` most frequent white-space-separated tokens (ties by word ascending).

    Blank lines contribute no tokens, so skipping them needs no separate step.
    """
    counts = whitespace_tokens(docs, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")) \
        .select("rank", "word", "n")


def document_sentence_stats(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                            lang_col: str = "lang") -> DataFrame:
    """Per document: sentences and words found by the locale-aware sentence splitter
    (``sentences``, using the document's language), over the whole text."""
    lang = F.coalesce(F.col(lang_col), F.lit(""))
    split = docs.where(F.col(text_col).isNotNull()).select(
        id_col, lang_col, F.sentences(F.col(text_col), lang, F.lit("")).alias("_s"))
    return split.select(
        id_col, lang_col, F.size("_s").alias("sentences"),
        F.aggregate("_s", F.lit(0), lambda acc, s: acc + F.size(s)).alias("words"))


def word_count_job(spark: SparkSession, base: str) -> DataFrame:
    return word_count(read_table(spark, base, "documents").select("text"))


def top_words_job(spark: SparkSession, base: str) -> DataFrame:
    return top_words(read_table(spark, base, "documents").select("text"), 10)


def document_sentence_stats_job(spark: SparkSession, base: str) -> DataFrame:
    return document_sentence_stats(read_table(spark, base, "documents").select("doc_id", "lang", "text"))
