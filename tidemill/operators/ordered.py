"""Order-dependent operators that stay parallel when one key holds a large share of rows.

A window partitioned by a key alone puts every row of that key into one task: a
crawler cookie or a shared taxi licence can hold a third of a table. The operators
here split each key's rows into time buckets, work inside ``(key, bucket)`` partitions,
and carry the little state that crosses a bucket boundary through a small per-bucket
summary table. A bucket in which a key has many rows is split by their number.

``sorted_rank`` numbers rows in a total order, optionally within groups, with a range
partitioned sort instead of a single-task window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .broadcast import broadcast_if_small
from .storage import stored

_MICROS = 1_000_000


def _micros(ts_col: str) -> Column:
    """Microseconds since the epoch; a time without zone is read in the session zone."""
    return F.unix_micros(F.col(ts_col).cast("timestamp"))


def _bucket(ts_col: str, bucket_seconds: int) -> Column:
    return F.floor(_micros(ts_col) / F.lit(bucket_seconds * _MICROS)).cast("long")


#: Rows of one key and time bucket that one task takes in order; a bucket with more is split.
MOST_ROWS = 1_000_000
_PARTS_BITS = 20


def _split_buckets(df: DataFrame, keys: list[str], time_col: str, bucket_seconds: int, most_rows: int) -> DataFrame:
    """Add ``_b``: the row's time bucket, in equal parts of its times where a key has over ``most_rows`` rows in it.

    Later times never have a smaller ``_b``. The table of split buckets has a row for every ``most_rows``
    rows of ``df`` at most.
    """
    counted = df.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], _bucket(time_col, bucket_seconds).alias("_kb"),
                        _micros(time_col).alias("_t"))
    names = counted.columns[:-1]
    large = counted.groupBy(*names).agg(F.count("*").alias("_n"), F.min("_t").alias("_from"), F.max("_t").alias("_to"))
    parts = F.least(F.ceil(F.col("_n") / most_rows), F.lit((1 << _PARTS_BITS) - 1))
    large = large.where(F.col("_n") > most_rows).select(*names, "_from", "_to", parts.alias("_parts"))
    same = [F.col(k) == F.col(f"_k{i}") for i, k in enumerate(keys)]
    found = df.withColumn("_b", _bucket(time_col, bucket_seconds))
    found = found.join(broadcast_if_small(stored(large, "large-buckets")), [*same, F.col("_b") == F.col("_kb")], "left")
    share = (_micros(time_col) - F.col("_from")) / (F.col("_to") - F.col("_from") + 1)
    part = F.coalesce(F.floor(share * F.col("_parts")), F.lit(0)).cast("long")
    return found.select(*df.columns, (F.shiftleft("_b", _PARTS_BITS) + part).alias("_b"))


def gap_session_start(df: DataFrame, keys: list[str], ts_col: str, gap_seconds: int,
                      bucket_seconds: int = 3600, out_col: str = "session_start",
                      most_rows: int = MOST_ROWS) -> DataFrame:
    """Add ``out_col``: the start of each row's gap session.

    Per key in ``ts_col`` order, a session starts at the key's first row and at every row
    more than ``gap_seconds`` after the key's previous row. Rows with equal times share a
    session. The result does not depend on ``bucket_seconds`` and ``most_rows``, which only set
    how finely a key's rows are spread over tasks.
    """
    gap_us = gap_seconds * _MICROS
    t = _micros(ts_col)
    ev = _split_buckets(df, keys, ts_col, bucket_seconds, most_rows).withColumn("_t", t)

    w_in = Window.partitionBy(*keys, "_b").orderBy("_t")
    prev_in = F.lag("_t").over(w_in)
    ev = ev.withColumn("_prev", prev_in)
    internal = F.when(F.col("_prev").isNotNull() & (F.col("_t") - F.col("_prev") > F.lit(gap_us)),
                      F.col("_t"))
    ev = ev.withColumn("_internal", internal)
    ev = ev.withColumn(
        "_run",
        F.last("_internal", ignorenulls=True).over(
            w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )

    buckets = ev.groupBy(*keys, "_b").agg(
        F.min("_t").alias("_first_t"),
        F.max("_t").alias("_last_t"),
        F.max("_internal").alias("_last_internal"),
    )
    w_b = Window.partitionBy(*keys).orderBy("_b")
    prev_last = F.lag("_last_t").over(w_b)
    buckets = buckets.withColumn(
        "_opens", prev_last.isNull() | (F.col("_first_t") - prev_last > F.lit(gap_us)))
    buckets = buckets.withColumn(
        "_bucket_last_start",
        F.coalesce(F.col("_last_internal"), F.when(F.col("_opens"), F.col("_first_t"))))
    carry = F.last("_bucket_last_start", ignorenulls=True).over(
        w_b.rowsBetween(Window.unboundedPreceding, -1))
    buckets = buckets.withColumn(
        "_start_at_entry", F.when(F.col("_opens"), F.col("_first_t")).otherwise(carry)
    ).select(*keys, "_b", "_start_at_entry")

    joined = ev.join(buckets, on=[*keys, "_b"], how="inner")
    start_us = F.coalesce(F.col("_run"), F.col("_start_at_entry"))
    return joined.select(*df.columns, F.timestamp_micros(start_us).alias(out_col))


def next_row_in_key(df: DataFrame, keys: list[str], order_cols: list[str], time_col: str,
                    carry_cols: list[str], bucket_seconds: int = 86_400,
                    prefix: str = "next_", most_rows: int = MOST_ROWS) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry_cols``: the values of the next row of
    the same key in ``order_cols`` order (``time_col`` must be the first order column).

    The key's last row gets nulls. Rows equal in every order column follow each other in
    an arbitrary but consistent order, so repeated rows are separate neighbours.
    """
    if order_cols[0] != time_col:
        raise ValueError("the first order column must be the bucketing time column")
    ev = _split_buckets(df, keys, time_col, bucket_seconds, most_rows)
    w_in = Window.partitionBy(*keys, "_b").orderBy(*order_cols)
    packed = F.struct(*[F.col(c).alias(c) for c in carry_cols])
    ev = ev.withColumn("_next_in", F.lead(packed).over(w_in))

    order_and_carry = list(dict.fromkeys(order_cols + carry_cols))
    first = F.min(F.struct(*[F.col(c) for c in order_and_carry])).alias("_first")
    buckets = ev.groupBy(*keys, "_b").agg(first)
    w_b = Window.partitionBy(*keys).orderBy("_b")
    buckets = buckets.withColumn("_next_first", F.lead("_first").over(w_b)).select(
        *keys, "_b",
        F.struct(*[F.col(f"_next_first.{c}").alias(c) for c in carry_cols]).alias("_next_b"),
        F.col("_next_first").isNull().alias("_no_next_b"),
    )
    joined = ev.join(buckets, on=[*keys, "_b"], how="inner")
    nxt = F.when(F.col("_next_in").isNotNull(), F.col("_next_in")).when(
        ~F.col("_no_next_b"), F.col("_next_b"))
    joined = joined.withColumn("_next", nxt)
    return joined.select(*df.columns, *[F.col(f"_next.{c}").alias(prefix + c) for c in carry_cols])


_LOCAL_BITS = 33


def sorted_rank(df: DataFrame, order: list[Column], group_cols: list[str] | None = None,
                out_col: str = "position") -> DataFrame:
    """Add ``out_col``: 1-based row number in ``order``, restarting per ``group_cols``.

    A range-partitioned sort spreads even one huge group over many tasks. The sorted rows
    are checkpointed to the shared checkpoint folder so that every later use sees the
    same partitions; each partition's rows per group are counted, and a row's number is
    its partition offset plus its place inside the partition. Rows equal in every sort
    column may take either order.
    """
    group_cols = group_cols or []
    checkpoint_root(df.sparkSession)
    sort_cols = [F.col(g).asc_nulls_first() for g in group_cols] + list(order)
    ordered = df.orderBy(*sort_cols).withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    ordered = ordered.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    stats = ordered.groupBy("_part", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first_local"))
    w = Window.partitionBy(*group_cols).orderBy("_part") if group_cols else Window.orderBy("_part")
    stats = stats.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_n")
    renamed = {g: f"_g{i}" for i, g in enumerate(group_cols)}
    stats = stats.select("_part", "_first_local", "_offset",
                         *[F.col(g).alias(a) for g, a in renamed.items()])
    cond = [ordered["_part"] == stats["_part"]] + [
        ordered[g].eqNullSafe(stats[a]) for g, a in renamed.items()]
    joined = ordered.join(broadcast_if_small(stats), on=cond, how="inner").drop(
        stats["_part"], *[stats[a] for a in renamed.values()])
    rank = F.col("_offset") + F.col("_local") - F.col("_first_local") + F.lit(1)
    return joined.withColumn(out_col, rank.cast("long")).drop(
        "_mid", "_part", "_local", "_first_local", "_offset")


def ranks_in_group(df: DataFrame, group_cols: list[str], value_col: str, descending: bool = True,
                   tiebreak: list[str] | None = None, tiles: int = 4) -> DataFrame:
    """Add ``row_number``, ``rank``, ``dense_rank``, ``percent_rank``, ``cume_dist`` and
    ``ntile`` of ``value_col`` within ``group_cols``, as the window functions of the same
    names define them, without putting a group's rows into one task.

    Row numbers come from ``sorted_rank`` (``tiebreak`` columns make them deterministic).
    The other ranks depend only on how many rows hold each value, so they are computed on
    one row per (group, value) and joined back: ``rank`` is the first row number of the
    value, ``dense_rank`` the value's row number among the group's distinct values,
    ``percent_rank`` (rank − 1)/(n − 1) and ``cume_dist`` the share of rows up to and
    including the value. ``ntile`` spreads n rows over ``tiles`` buckets, the first
    n mod tiles buckets one row larger.
    """
    if not group_cols:
        raise ValueError("ranks_in_group needs at least one group column")
    tiebreak = tiebreak or []
    value = F.col(value_col).desc_nulls_last() if descending else F.col(value_col).asc_nulls_first()
    numbered = sorted_rank(df, [value] + [F.col(c).asc_nulls_first() for c in tiebreak],
                           group_cols, out_col="row_number")
    keys = [*group_cols, value_col]
    ties = numbered.groupBy(*keys).agg(F.min("row_number").alias("rank"),
                                       F.count(F.lit(1)).alias("_ties"))
    ties = sorted_rank(ties, [value], group_cols, out_col="dense_rank")
    sizes = ties.groupBy(*group_cols).agg(F.sum("_ties").alias("_n"))
    sizes = sizes.select(*[F.col(c).alias(f"_s_{c}") for c in group_cols], "_n")
    ties = ties.join(sizes, on=[ties[c].eqNullSafe(sizes[f"_s_{c}"]) for c in group_cols],
                     how="inner").drop(*[f"_s_{c}" for c in group_cols])
    per_value = ties.select(*[F.col(c).alias(f"_t_{c}") for c in keys], F.col("rank").alias("_rank"),
                            F.col("dense_rank").alias("_dense"), F.col("_ties").alias("_tc"),
                            F.col("_n").alias("_gn"))
    cond = [numbered[c].eqNullSafe(per_value[f"_t_{c}"]) for c in keys]
    joined = numbered.join(per_value, on=cond, how="inner").drop(*[f"_t_{c}" for c in keys])
    joined = joined.withColumnRenamed("_rank", "rank").withColumnRenamed("_dense", "dense_rank") \
        .withColumnRenamed("_tc", "_ties").withColumnRenamed("_gn", "_n")
    n, rn, rank = F.col("_n"), F.col("row_number"), F.col("rank")
    q, r = F.floor(n / tiles).cast("long"), F.pmod(n, F.lit(tiles)).cast("long")
    big = r * (q + 1)
    ntile = F.when(rn <= big, F.floor((rn - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((rn - big - 1) / q) + 1).cast("int")
    return joined.select(
        *df.columns,
        rn.cast("int").alias("row_number"), rank.cast("int").alias("rank"),
        F.col("dense_rank").cast("int").alias("dense_rank"),
        F.when(n > 1, (rank - 1) / (n - 1)).otherwise(F.lit(0.0)).alias("percent_rank"),
        ((rank + F.col("_ties") - 1) / n).alias("cume_dist"),
        ntile.alias("ntile"),
    )
