"""CSV files read under typed columns, with a choice of what happens to malformed rows.

Spark's own typed CSV reader takes more than one spelling of a number or time (``NaN``, ``1d``,
padded text) and keeps the readable half of a malformed row. Here the files are read as text and
each column by a strict reader of its own, so a row is either read whole or malformed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.projection import evaluate_once

PERMISSIVE, DROP_MALFORMED, FAIL_FAST = "PERMISSIVE", "DROPMALFORMED", "FAILFAST"
CORRUPT = "corrupt_record"
Reader = Callable[[Column], Column]


def read_csv_records(spark: SparkSession, path: str, columns: dict[str, Reader | None], options: dict[str, str],
                     mode: str = PERMISSIVE) -> DataFrame:
    """The rows of the CSV files at ``path``: the typed ``columns`` and ``corrupt_record``.

    ``columns`` maps the file's columns, in order, to what turns their text into a value (null if it is
    unreadable), or to None for text. Null and empty fields are null. A row is malformed when a
    non-empty field is unreadable or the number of fields is wrong.

    ``PERMISSIVE`` keeps malformed rows, with null in every column and their CSV text in
    ``corrupt_record``; ``DROPMALFORMED`` leaves them out; ``FAILFAST`` fails the job at the first one.
    """
    if mode not in (PERMISSIVE, DROP_MALFORMED, FAIL_FAST):
        raise ValueError(f"unknown mode {mode}")
    schema = ", ".join(f"`{c}` string" for c in [*columns, CORRUPT])
    text = (spark.read.schema(schema).options(**options).option("mode", PERMISSIVE)
            .option("columnNameOfCorruptRecord", CORRUPT).csv(path))
    filled = {c: F.nullif(F.col(c), F.lit("")) for c in columns}
    rows = evaluate_once(text, {
        "_broken": F.col(CORRUPT), "_text": F.struct(*(F.col(c) for c in columns)),
        "_value": F.struct(*((read(filled[c]) if read else filled[c]).alias(c) for c, read in columns.items()))})
    unreadable = [F.col("_value")[c].isNull() & (F.col("_text")[c] != "") for c, read in columns.items() if read]
    any_unreadable = F.coalesce(F.array_contains(F.array(*unreadable), True), F.lit(False))
    written = {k: v for k, v in options.items() if k in ("sep", "quote", "escape", "ignoreLeadingWhiteSpace",
                                                        "ignoreTrailingWhiteSpace")}
    corrupt = F.coalesce("_broken", F.when(any_unreadable, F.to_csv("_text", written)))
    rows = evaluate_once(rows, {CORRUPT: corrupt, "_value": F.col("_value")})
    good = F.col(CORRUPT).isNull()
    if mode == DROP_MALFORMED:
        rows = rows.where(good)
    if mode == FAIL_FAST:
        rows = rows.where(F.assert_true(good, F.concat(F.lit("malformed CSV row: "), F.col(CORRUPT))).isNull())
    return rows.select(*(F.when(good, F.col("_value")[c]).alias(c) for c in columns), CORRUPT)
