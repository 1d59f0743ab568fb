"""Streaming partitions through an external command.

Each partition's rows are formatted as text lines, written to the command's standard
input, and the command's output lines become the result rows. This needs the RDD
``pipe`` operator; the DataFrame API has no equivalent.
"""

from __future__ import annotations

import shlex

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pipe_rows(df: DataFrame, command: str | list[str], sep: str = "\t",
              env: dict[str, str] | None = None, header: str | None = None,
              check_code: bool = True) -> DataFrame:
    """Pipe every partition through ``command``; one output row (``line``) per output line.

    Rows are written as their columns joined by ``sep`` (nulls as empty text). With
    ``header``, each partition's input starts with that line. A non-zero exit status fails
    the task when ``check_code`` is set.
    """
    cmd = command if isinstance(command, str) else shlex.join(command)
    text = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    lines = df.select(text.alias("_line")).rdd.map(lambda r: r[0])
    if header is not None:
        first = header

        def with_header(index, rows):
            yield first
            yield from rows

        lines = lines.mapPartitionsWithIndex(with_header)
    out = lines.pipe(cmd, env=env or {}, checkCode=check_code)
    return df.sparkSession.createDataFrame(out.map(lambda s: (s,)), "line string")
