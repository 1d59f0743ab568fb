"""Counting how often each value occurs while the rows are written, without a second pass."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.accumulators import AccumulatorParam
from pyspark.sql import DataFrame


class Tally(AccumulatorParam):
    """Counts per value that tasks add to."""

    def zero(self, value: Counter) -> Counter:
        return Counter()

    def addInPlace(self, value1: Counter, value2: Counter) -> Counter:
        value1.update(value2)
        return value1


def tallied(df: DataFrame, column: str) -> tuple[DataFrame, Callable[[], dict]]:
    """``df`` unchanged, and a function that gives the rows per value of ``column`` once it was written.

    The values need not be known beforehand; the driver holds one count for each. The count is exact when the
    returned DataFrame is written once as it is: with no shuffle after it, Spark takes the counts of
    each finished task once, also if the task ran again after a failure.
    """
    counts = df.sparkSession.sparkContext.accumulator(Counter(), Tally())
    place = df.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pc.value_counts(batch.column(place))
            counts.add(Counter(dict(zip(found.field("values").to_pylist(), found.field("counts").to_pylist()))))
            yield batch

    return df.mapInArrow(run, df.schema), lambda: dict(counts.value)
