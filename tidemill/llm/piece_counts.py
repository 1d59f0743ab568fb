"""How many tokens each text has, without making its token ids.

A piece model that marks the start of a word with ``▁`` never joins characters across a blank,
so a text's token count is the sum of the counts of its pre-tokens: each run of blanks with the
characters that follow it. Every task keeps a table of the distinct pre-tokens it has met with
their piece counts, each counted once, and joins a document's pre-token frequencies to it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.sources.tables import read_table

PRE_TOKEN = re.compile(" +[^ ]*")
BLANK = "▁"


class PieceCounts:
    """Piece counts of texts under the model given as the bytes of its file."""

    def __init__(self, model: bytes, max_words: int = 1_000_000):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        if any(BLANK in piece.lstrip(BLANK) for piece in pieces):
            raise ValueError("the model has pieces that go on over a blank")
        self.max_words = max_words
        self.known: dict[str, int] = {}

    def count(self, text: str) -> int:
        """Tokens of the whole text; an empty text has none."""
        if not text:
            return 0
        if len(self.known) > self.max_words:
            self.known = {}
        frequencies = Counter(PRE_TOKEN.findall(" " + text.replace(BLANK, " ")))
        new = [word for word in frequencies if word not in self.known]
        if new:
            # the model itself puts one blank before what it is given
            pieces = self.model.encode([word[1:] for word in new], num_threads=1)
            self.known.update((word, len(ids)) for word, ids in zip(new, pieces))
            if " " in self.known:
                self.known[" "] = 1
        known = self.known
        return sum(known[word] * n for word, n in frequencies.items())


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096, text: str = "text",
                 key: str = "doc_id") -> DataFrame:
    """``key``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for each row of ``docs``.

    Null and empty texts have 0 bytes and 0 tokens. Repeated rows give repeated rows; other
    columns of ``docs`` are not read, whatever their names. One pass over the texts: nothing is
    shuffled, and a task holds one batch of texts and a table of at most ``max_words`` words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounts(model)
        for batch in batches:
            counts = [counter.count(x) for x in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64()),
                 pa.array([n > limit for n in counts], pa.bool_())],
                names=[key, "n_bytes", "n_tokens", "over_limit"])

    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key), F.octet_length(whole).cast("long").alias("n_bytes"), whole.alias("text"))
    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(run, f"`{key}` {kind}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, base: str, model_path: str) -> DataFrame:
    """Token counts of every document."""
    with open(model_path, "rb") as f:
        model = f.read()
    return count_tokens(read_table(spark, base, "documents"), model)
