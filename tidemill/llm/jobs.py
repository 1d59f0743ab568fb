"""The corpus jobs with their production settings, each ``(spark, table folder) -> DataFrame``.

Tokenizer files come from the folder named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemill.llm import packing, piece_counts, token_files

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into windows of 4096 tokens, related ones together."""
    return packing.packed_documents(spark, base, tokenizer_file(WORD_TOKENIZER))


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return piece_counts.document_token_counts(spark, base, tokenizer_file(PIECE_MODEL))


def document_token_files(spark: SparkSession, base: str) -> DataFrame:
    """All documents as coded token-id files, described as read back."""
    return token_files.document_token_files(spark, base, tokenizer_file(WORD_TOKENIZER))
