"""What text columns hold, and which types they could have.

Every value falls into one class and the classes are counted, so partial counts merge and one pass
over the table profiles all its columns, whatever their number of distinct values.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .projection import evaluate_once

CLASSES = ("missing", "whole_numbers", "decimals", "times", "other")
WHOLE_NUMBER_RE = r"^[+-]?[0-9]{1,18}\z"
DECIMAL_NUMBER_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def value_class(text: Column, read_time: Callable[[Column], Column]) -> Column:
    """The place in ``CLASSES`` of one value; ``read_time`` gives null for text that is no time."""
    return (F.when(text.isNull() | (text == ""), 0).when(text.rlike(WHOLE_NUMBER_RE), 1)
            .when(text.rlike(DECIMAL_NUMBER_RE), 2).when(read_time(text).isNotNull(), 3).otherwise(4))


def inferred_type() -> Column:
    """The narrowest type that holds every value counted in a row of the profile."""
    numbers = F.col("whole_numbers") + F.col("decimals")
    return (F.when(F.col("other") > 0, "string").when(numbers + F.col("times") == 0, "string")
            .when(F.col("times") == 0, F.when(F.col("decimals") == 0, "bigint").otherwise("double"))
            .when(numbers == 0, "timestamp").otherwise("string"))


def profile_fields(df: DataFrame, fields: list[str], read_time: Callable[[Column], Column]) -> DataFrame:
    """One row per field: how many values of each class it holds, and ``inferred_type``."""
    classes = evaluate_once(df, {f"c{i}": value_class(F.col(f), read_time) for i, f in enumerate(fields)})
    counts = classes.agg(*(F.count_if(F.col(f"c{i}") == k).alias(f"n{i}_{k}")
                           for i in range(len(fields)) for k in range(len(CLASSES))))
    rows = [F.struct(F.lit(f).alias("field"), *(F.col(f"n{i}_{k}").alias(c) for k, c in enumerate(CLASSES)))
            for i, f in enumerate(fields)]
    return counts.select(F.inline(F.array(*rows))).withColumn("inferred_type", inferred_type())
