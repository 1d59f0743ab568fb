"""Projections: expensive column expressions computed once per row, and conforming to a declared record.

Catalyst pushes a filter below the projection it follows and substitutes each projected
alias by its expression. A parse (split, regular expression, JSON) that later filters
refer to therefore runs once per reference: a line-parsing job that checks four fields
re-splits its line five times. ``evaluate_once`` produces the values from a one-row
``inline`` generator instead. A filter on a generated column cannot move below the
generator, so the values are computed exactly once, and the generator stays inside
whole-stage generated code. Columns not listed are dropped, so the scan still reads only
the columns used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def evaluate_once(df: DataFrame, named: dict[str, Column], keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """The ``keep`` columns of ``df`` followed by each ``named`` expression, computed once
    per row however many later expressions refer to it."""
    fields = [F.col(c) for c in keep] + [expr.alias(name) for name, expr in named.items()]
    return df.select(F.inline(F.array(F.struct(*fields))))


def conform(df: DataFrame, record: StructType, prefix: str = "") -> DataFrame:
    """``df`` as rows of ``record``: its columns are matched by name, after ``prefix``, never by position.

    Fields that ``df`` lacks are null, and its further columns are left out. A value that does not fit the
    field's type fails the job.
    """
    named = [F.col(c).alias(c.removeprefix(prefix)) for c in df.columns if c.startswith(prefix)]
    return df.select(*named).to(record)
