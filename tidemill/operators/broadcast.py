"""Size-checked broadcast.

A side is broadcast only after a cheap job proves it holds at most ``max_rows`` rows
(the job stops reading after ``max_rows + 1`` rows). Beyond the bound the plain
DataFrame is returned and Spark plans a shuffle join, where AQE may still switch to a
broadcast at run time from measured sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS = 200_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads no more than ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when its row count is proven small, else ``df`` unchanged."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df
