"""Replaying a table as a stream of file batches, and running a query to completion.

A stored table becomes a stream by staging it, part by part, into a folder that a file
source watches. Parts are cut by event-time ranges, so a replay delivers rows in roughly
the order they happened while rows that arrived late inside a part stay late within it.
Each part is written in parallel (as many files as tasks), and the streaming query runs
once per staged part with an ``availableNow`` trigger, resuming from its checkpoint: each
run picks up exactly the new part's files as one micro-batch, however many files it has.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def tag_parts(df: DataFrame, parts: int, ts_col: str) -> DataFrame | None:
    """``df`` with ``_part``: which of ``parts`` equal time ranges each row falls in
    (None when the table has no times)."""
    micros = F.unix_micros(F.col(ts_col).cast("timestamp"))
    bounds = df.agg(F.min(micros).alias("lo"), F.max(micros).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return None
    width = max(1, (hi - lo) // parts + 1)
    part = F.least(F.floor((micros - F.lit(lo)) / F.lit(width)), F.lit(parts - 1))
    return df.withColumn("_part", part.cast("int"))


def write_part(tagged: DataFrame, folder: str, i: int) -> None:
    """Append part ``i`` of a tagged table to ``folder`` as its own sub-folder."""
    tagged.where(F.col("_part") == i).drop("_part").write.mode("append") \
        .parquet(os.path.join(folder, f"part-{i:05d}"))


def stage_parts(df: DataFrame, folder: str, parts: int, ts_col: str, first: int = 0,
                last: int | None = None) -> None:
    """Append parts ``first .. last-1`` of ``df`` (cut into ``parts`` equal time ranges) to
    ``folder``, in time order."""
    tagged = tag_parts(df, parts, ts_col)
    if tagged is not None:
        for i in range(first, parts if last is None else last):
            write_part(tagged, folder, i)


def replay_parts(df: DataFrame, folder: str, parts: int, ts_col: str, run: Callable[[], None],
                 first: int = 0, last: int | None = None) -> None:
    """Stage parts ``first .. last-1`` one at a time, calling ``run`` (one ``availableNow``
    run of the query) after each, so every part is one micro-batch."""
    tagged = tag_parts(df, parts, ts_col)
    if tagged is None:
        return
    for i in range(first, parts if last is None else last):
        write_part(tagged, folder, i)
        run()


def replay_by_size(df: DataFrame, folder: str, part_rows: int, ts_col: str, run: Callable[[str], None]) -> None:
    """Stage ``df`` in time-ordered parts of about ``part_rows`` rows and call ``run`` with each part's folder.

    All parts are written in one pass, so their number may grow with the table. Rows of one time
    stay together, and rows without a time come last.
    """
    micros = F.unix_micros(F.col(ts_col).cast("timestamp"))
    parts = max(1, -(-df.count() // part_rows))
    bounds: list[int] = []
    if parts > 1:
        shares = [i / parts for i in range(1, parts)]
        bounds = sorted(set(df.agg(F.percentile_approx(micros, shares, max(10_000, 10 * parts))).first()[0] or []))
    earlier = F.filter(F.lit(bounds).cast("array<bigint>"), lambda bound: bound <= micros) if bounds else F.array()
    part = F.when(micros.isNull(), F.lit(len(bounds))).otherwise(F.size(earlier))
    df.withColumn("_part", part).write.partitionBy("_part").parquet(folder)
    if df.isEmpty():
        return
    for row in df.sparkSession.read.parquet(folder).select("_part").distinct().orderBy("_part").collect():
        run(os.path.join(folder, f"_part={row['_part']}"))


def replay_slices(slices: list[DataFrame], folder: str, run: Callable[[], None]) -> None:
    """Stage each DataFrame of ``slices`` as its own sub-folder and run after each."""
    for i, part in enumerate(slices):
        part.write.mode("append").parquet(os.path.join(folder, f"part-{i:05d}"))
        run()


def file_stream(spark: SparkSession, folder: str, schema, files_per_trigger: int | None = None,
                glob: str | None = None) -> DataFrame:
    """A streaming DataFrame over Parquet files under ``folder`` (recursively)."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def run_available(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` query has processed everything, however long it takes."""
    try:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    finally:
        if query.isActive:
            query.stop()
