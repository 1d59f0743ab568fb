"""Confidence ranges from resamples drawn with replacement, without copying rows.

In a resample each row occurs a number of times that follows the Poisson distribution with mean one,
independently of the others. The ``n`` rows that hold one value then occur Poisson(n) times in all, so
one draw per distinct value and resample stands for any number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Draws held at a time, as a number of distinct values.
VALUES = 2_000


def bootstrap_means(df: DataFrame, group: str, value: str, resamples: int = 1000, confidence: float = 0.95,
                    seed: int = 42) -> DataFrame:
    """``group``, ``records``, ``mean``, ``low`` and ``high``: the mean of ``value`` and the range that holds the
    middle ``confidence`` of the resamples' means.

    Null values are left out, and so are groups with no other. Each value's draws depend only on the
    seed, the group and the value, so a task that runs again draws the same.
    """
    counted = (df.where(F.col(value).isNotNull()).groupBy(F.col(group).alias("g"), F.col(value).cast("double").alias("v"))
               .agg(F.count("*").alias("n")).withColumn("h", F.xxhash64("g", "v")))
    kind = counted.schema["g"].dataType.simpleString()

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, VALUES):
                rows = batch.slice(at, VALUES).to_pandas()
                place, groups = pd.factorize(rows["g"], use_na_sentinel=False)
                times = np.stack([np.append(n, np.random.default_rng([seed, h]).poisson(n, resamples))
                                  for n, h in zip(rows["n"], rows["h"].to_numpy().view(np.uint64))])
                total = np.zeros((2, len(groups), resamples + 1))
                np.add.at(total[0], place, times)
                np.add.at(total[1], place, times * rows["v"].to_numpy()[:, None])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(groups, resamples + 1), batch.schema.field("g").type),
                     pa.array(np.tile(np.arange(resamples + 1), len(groups))), pa.array(total[0].ravel()), pa.array(total[1].ravel())],
                    names=["g", "resample", "n", "total"])

    drawn = counted.mapInArrow(draw, f"g {kind}, resample long, n double, total double")
    # resample 0 is the sample itself; a resample of very few rows can be empty and then has no mean
    means = drawn.groupBy("g", "resample").agg(F.sum("n").alias("n"), F.sum("total").alias("total")) \
        .withColumn("mean", F.col("total") / F.nullif(F.col("n"), F.lit(0.0)))
    sample = F.col("resample") == 0
    tail = (1 - confidence) / 2
    return means.groupBy("g").agg(
        F.max(F.when(sample, F.col("n"))).cast("long").alias("records"), F.max(F.when(sample, F.col("mean"))).alias("mean"),
        F.percentile(F.when(~sample, F.col("mean")), F.lit(tail)).alias("low"),
        F.percentile(F.when(~sample, F.col("mean")), F.lit(1 - tail)).alias("high")).withColumnRenamed("g", group)
