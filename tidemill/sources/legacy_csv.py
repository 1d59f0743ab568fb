"""CSV files for systems that read ISO-8859-1, fields separated by thorns, and comment lines.

Any text can stand in a field: a tilde at its start, thorns, quotes, backslashes, line breaks and outer
white space are kept. Only characters that ISO-8859-1 lacks are lost; each becomes a question mark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMENT = "~"
DIALECT = {"encoding": "ISO-8859-1", "sep": "þ", "comment": COMMENT, "header": "true", "quote": '"', "escape": '"',
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
#: What a quoted empty field is read as, to tell it from null; the files can't hold this character.
EMPTY = "\uffff"


def write_legacy_csv(rows: DataFrame, path: str, comments: list[str]) -> None:
    """Write text columns to a new folder ``path``; the ``comments`` get a file of their own beside the rows."""
    if any("\n" in c or "\r" in c for c in comments):
        raise ValueError("a comment is one line")
    rows.write.mode("errorifexists").options(**DIALECT, emptyValue='""').csv(path)
    lines = rows.sparkSession.createDataFrame([(f"{COMMENT} {c}",) for c in comments], "line string").coalesce(1)
    # a separator that comments don't hold, so that they are not quoted
    lines.write.mode("append").options(encoding=DIALECT["encoding"], sep="\x1f", quote="\x1e").csv(path)


def read_legacy_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The rows of all files at ``path`` as text columns, without header and comment lines."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    rows = spark.read.schema(schema).options(**DIALECT, emptyValue=EMPTY, multiLine="true", mode="FAILFAST").csv(path)
    return rows.select(*(F.when(F.col(c) == EMPTY, "").otherwise(F.col(c)).alias(c) for c in columns))
