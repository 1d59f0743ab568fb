"""Sliding time windows computed from pre-aggregated panes.

A window of length L sliding every S, aligned so that windows *end* at multiples of S
(counted from the epoch) and cover ``[end - L, end)``, is a union of panes of
``g = gcd(L, S)`` seconds. Rows are first aggregated per pane (with map-side partial
aggregation), and only the per-pane rows are copied into the L/S windows that contain
them. Spark's ``window()`` copies every input row L/S times instead, which at 600 s
sliding every 2 s is a 300-fold blow-up of the raw input.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MICROS = 1_000_000


def _pane_id(ts_col: str, pane_seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(ts_col)) / F.lit(pane_seconds * _MICROS)).cast("long")


def _window_ends(pane: Column, pane_seconds: int, length: int, slide: int) -> Column:
    """Ends (epoch seconds) of every window that contains the pane."""
    lo = F.ceil((pane + 1) * F.lit(pane_seconds) / F.lit(slide)).cast("long") * F.lit(slide)
    hi = F.floor((pane * F.lit(pane_seconds) + F.lit(length)) / F.lit(slide)).cast("long") * F.lit(slide)
    return F.sequence(lo, hi, F.lit(slide).cast("long"))


def _with_bounds(df: DataFrame, length: int) -> DataFrame:
    return df.withColumn("window_start", F.timestamp_seconds(F.col("_end") - F.lit(length))) \
             .withColumn("window_end", F.timestamp_seconds(F.col("_end")))


def sliding_sums(df: DataFrame, ts_col: str, keys: list[str], length: int, slide: int,
                 measures: dict[str, Column]) -> DataFrame:
    """Per (window, keys): the sum of each measure over the rows whose time is in the window.

    ``measures`` maps an output name to a per-row numeric expression (use ``F.lit(1)`` to
    count rows). Only windows with at least one row are returned.
    """
    g = gcd(length, slide)
    panes = df.select(_pane_id(ts_col, g).alias("_pane"), *keys,
                      *[m.alias(name) for name, m in measures.items()])
    panes = panes.groupBy("_pane", *keys).agg(*[F.sum(n).alias(n) for n in measures])
    expanded = panes.select(F.explode(_window_ends(F.col("_pane"), g, length, slide)).alias("_end"),
                            *keys, *measures)
    out = expanded.groupBy("_end", *keys).agg(*[F.sum(n).alias(n) for n in measures])
    return _with_bounds(out, length).drop("_end")


def sliding_distinct(df: DataFrame, ts_col: str, keys: list[str], value_col: str,
                     length: int, slide: int, out_col: str) -> DataFrame:
    """Per (window, keys): the exact number of distinct non-null ``value_col`` values."""
    g = gcd(length, slide)
    panes = df.where(F.col(value_col).isNotNull()).select(
        _pane_id(ts_col, g).alias("_pane"), *keys, value_col).distinct()
    expanded = panes.select(F.explode(_window_ends(F.col("_pane"), g, length, slide)).alias("_end"),
                            *keys, value_col).distinct()
    out = expanded.groupBy("_end", *keys).agg(F.count(F.lit(1)).alias(out_col))
    return _with_bounds(out, length).drop("_end")


def tumbling_start(ts_col: str, seconds: int) -> Column:
    """Start of the ``seconds``-long tumbling window holding the time (aligned to the epoch)."""
    return F.timestamp_micros(_pane_id(ts_col, seconds) * F.lit(seconds * _MICROS))
