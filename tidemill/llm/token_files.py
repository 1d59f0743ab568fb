"""Token-id files: a corpus as Simple-8b coded token ids, in the order of its documents.

A file set is a Parquet folder. Each row holds a run of consecutive documents: their keys and
lengths, and their ids cut into blocks of ``BLOCK`` ids that can be read one by one, since
``word_offsets`` and ``escape_offsets`` say where each block starts. Every document's ids are
followed by the end id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemill.llm import simple8b
from tidemill.llm.word_ids import shared_encoder
from tidemill.session import scratch_path
from tidemill.sources.tables import read_table

BLOCK = 65_536
RUN_IDS = 1_000_000
TEXTS_AT_ONCE = 500

FILE_SCHEMA = ("part int, part_offset long, n_ids long, keys array<long>, lengths array<long>, "
               "words binary, word_offsets array<long>, escapes binary, escape_offsets array<long>")


def encode_run(keys: list[int], ids: list[bytes], end_id: int) -> dict:
    """One row of a file set, without its place."""
    end = np.array([end_id], dtype="<u4").tobytes()
    every = np.frombuffer(b"".join(x + end for x in ids), dtype="<u4")
    blocks = [simple8b.encode(every[i:i + BLOCK]) for i in range(0, len(every), BLOCK)]
    return {
        "n_ids": len(every), "keys": keys, "lengths": [len(x) // 4 + 1 for x in ids],
        "words": b"".join(words.astype("<u8").tobytes() for words, _ in blocks),
        "word_offsets": np.cumsum([0, *(len(words) for words, _ in blocks)]).tolist(),
        "escapes": b"".join(escapes.astype("<u4").tobytes() for _, escapes in blocks),
        "escape_offsets": np.cumsum([0, *(len(escapes) for _, escapes in blocks)]).tolist(),
    }


def decode_run(row: dict) -> np.ndarray:
    """All token ids of one row, in order."""
    words, escapes = np.frombuffer(row["words"], "<u8"), np.frombuffer(row["escapes"], "<u4")
    at, out, n = row["word_offsets"], row["escape_offsets"], row["n_ids"]
    return np.concatenate([
        simple8b.decode(words[at[b]:at[b + 1]], escapes[out[b]:out[b + 1]], min(BLOCK, n - b * BLOCK))
        for b in range(len(at) - 1)])


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int,
                      key: str = "doc_id", text: str = "text") -> None:
    """Write the token ids of every whole text to the new folder ``path``, in ascending key order.

    Texts are range-partitioned by key and sorted, so each task writes one stretch of the order.
    A null or empty text has only the end id. Rows without a key come first; rows with the same
    key stay side by side. Other columns are not read. An empty table gives an empty file set.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, offset = shared_encoder(tokenizer_json), 0
        part = TaskContext.get().partitionId()
        keys, ids, size = [], [], 0

        def row() -> pa.RecordBatch:
            made = {"part": part, "part_offset": offset} | encode_run(keys, ids, end_id)
            return pa.RecordBatch.from_pylist([made], schema=ARROW_SCHEMA)

        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(i, TEXTS_AT_ONCE)
                for k, x in zip(some.column(0).to_pylist(), encoder.encode(some.column(1).to_pylist())):
                    keys.append(k)
                    ids.append(x)
                    size += len(x) // 4 + 1
                    if size >= RUN_IDS:
                        yield row()
                        offset, keys, ids, size = offset + size, [], [], 0
        if keys:
            yield row()

    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key")
    ordered.mapInArrow(run, FILE_SCHEMA).write.parquet(path)


ARROW_SCHEMA = pa.schema([
    ("part", pa.int32()), ("part_offset", pa.int64()), ("n_ids", pa.int64()),
    ("keys", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("words", pa.binary()), ("word_offsets", pa.list_(pa.int64())),
    ("escapes", pa.binary()), ("escape_offsets", pa.list_(pa.int64()))])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """A file set's rows with ``start``, the number of ids before each.

    The running total over the parts is one small window: there is a row for each writing task.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return files.join(F.broadcast(parts), "part").withColumn("start", F.col("before") + F.col("part_offset"))


def document_digests(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, from the decoded ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode_run(row).astype("<u4").tobytes()
                ends = np.cumsum(row["lengths"])
                starts = ends - np.array(row["lengths"])
                crcs = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["keys"], pa.int64()), pa.array(starts + row["start"], pa.int64()),
                     pa.array(row["lengths"], pa.int64()), pa.array(crcs, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.drop("part", "part_offset", "before").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, base: str, tokenizer_path: str, end_id: int = 2) -> DataFrame:
    """Write the token-id files of all documents and describe each document as read back."""
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, base, "documents"), path, tokenizer_json, end_id)
    return document_digests(read_token_files(spark, path))
