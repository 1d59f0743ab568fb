"""Retail orders: joins, aggregates, grouping sets, ranks, top-k and set operations.

The jobs run over an orders star schema: ``customer``, ``orders``, ``lineitem``, ``part``,
``supplier``, ``nation`` and ``region``. Each is a report a retail analytics team runs:
customer spend, order revenue, status pivots, return-flag cubes, line-item statistics,
per-customer order ranks and the largest orders.

Scale notes. Line items are pre-aggregated per order before they meet orders, so the
join carries one row per order on both sides. Dimension tables (nation, region) are
broadcast only after a size check. A customer may hold a large share of all orders, so
ranks within a customer use the skew-safe ``ranks_in_group`` and next/previous orders use
``next_row_in_key``; the per-customer top three keeps three rows per customer in every map
task before the shuffle (Spark plans a partial window group limit).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.statistics import correlation
from ..operators.broadcast import broadcast_if_small, has_at_most
from ..operators.ordered import next_row_in_key, ranks_in_group, sorted_rank
from ..operators.partitioning import partition_profile
from ..sources.tables import read_table
from ..session import ensure_utc
from .clickstream import top_k_ranked

# Order statuses in the order their pivot columns appear.
ORDER_STATUSES = ("F", "O", "P")
URGENT = "1-URGENT"


def _money(col: str) -> Column:
    """An amount in cents as an exact decimal, so sums do not depend on summation order."""
    return F.col(col).cast("decimal(18,2)")


def _nations(nation: DataFrame) -> DataFrame:
    """One name per nation key (the least), so a repeated key never multiplies rows."""
    return nation.groupBy("n_nationkey").agg(F.min("n_name").alias("n_name"))


# ---------------------------------------------------------------------------------------
# Joins
# ---------------------------------------------------------------------------------------

def customer_order_summary(customer: DataFrame, orders: DataFrame, nation: DataFrame,
                           unknown: str = "UNKNOWN") -> DataFrame:
    """Every customer with its nation's name (``unknown`` when absent), order count, total
    spend (0 without orders) and latest order time (null without orders).

    Orders are aggregated per customer before the left join, so the join is one-to-one.
    """
    per_customer = orders.groupBy("o_custkey").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(_money("o_totalprice")).alias("spend"),
        F.max("o_orderdate").alias("last_order"))
    nations = broadcast_if_small(_nations(nation))
    joined = customer.join(per_customer, customer["c_custkey"] == per_customer["o_custkey"], "left") \
        .join(nations, F.col("c_nationkey") == F.col("n_nationkey"), "left")
    return joined.select(
        "c_custkey", "c_name", F.coalesce("n_name", F.lit(unknown)).alias("nation"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("spend", F.lit(0).cast("decimal(28,2)")).alias("spend"), "last_order")


def customers_without_orders(customer: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers with no order at all (anti join)."""
    return customer.join(orders, customer["c_custkey"] == orders["o_custkey"], "left_anti") \
        .select("c_custkey", "c_name")


def customers_with_urgent_orders(customer: DataFrame, orders: DataFrame,
                                 priority: str = URGENT) -> DataFrame:
    """Customers with at least one order of the given priority, each once (semi join)."""
    urgent = orders.where(F.col("o_orderpriority") == priority)
    return customer.join(urgent, customer["c_custkey"] == urgent["o_custkey"], "left_semi") \
        .select("c_custkey", "c_name")


def order_revenue(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Per order with line items: line count, quantity and discounted revenue.

    Line items are summed per order on the map side first; the join then matches one
    row per order on each side.
    """
    lines = lineitem.groupBy("l_orderkey").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("l_quantity").alias("quantity"),
        F.sum(_money("l_extendedprice") * (1 - _money("l_discount"))).alias("revenue"))
    return orders.join(lines, orders["o_orderkey"] == lines["l_orderkey"], "inner").select(
        "o_orderkey", "o_custkey", "o_orderdate", "lines", "quantity", "revenue")


def nation_region_pairs(nation: DataFrame, region: DataFrame) -> DataFrame:
    """Each nation row and region row matched on the region key, kept whole as structs
    ``nation`` and ``region``; an unmatched side is null (full outer join)."""
    n = nation.select(F.struct(*nation.columns).alias("nation"), F.col("n_regionkey").alias("_k"))
    r = region.select(F.struct(*region.columns).alias("region"), F.col("r_regionkey").alias("_rk"))
    return n.join(r, n["_k"] == r["_rk"], "full").select("nation", "region")


# ---------------------------------------------------------------------------------------
# Aggregates and grouping sets
# ---------------------------------------------------------------------------------------

def order_status_pivot(orders: DataFrame, statuses: tuple[str, ...] = ORDER_STATUSES) -> DataFrame:
    """Orders per year with one column per status; a year without a status shows null."""
    return orders.groupBy(F.year("o_orderdate").alias("year")) \
        .pivot("o_orderstatus", list(statuses)).agg(F.count(F.lit(1)))


def _label(col: str, rolled: Column) -> Column:
    return F.when(rolled == 1, F.lit("ALL")).otherwise(F.coalesce(F.col(col), F.lit("UNKNOWN")))


def lineitem_flag_cube(lineitem: DataFrame) -> DataFrame:
    """Line count, quantity and mean discount for every combination of return flag and
    line status, each subtotal labelled 'ALL' (a real null shows 'UNKNOWN')."""
    agg = lineitem.cube("l_returnflag", "l_linestatus").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("l_quantity").alias("quantity"),
        F.avg("l_discount").alias("avg_discount"),
        F.grouping("l_returnflag").alias("_gf"), F.grouping("l_linestatus").alias("_gs"),
        F.grouping_id().cast("int").alias("grouping_id"))
    return agg.select(_label("l_returnflag", F.col("_gf")).alias("returnflag"),
                      _label("l_linestatus", F.col("_gs")).alias("linestatus"),
                      "lines", "quantity", "avg_discount", "grouping_id")


def lineitem_yearly_rollup(lineitem: DataFrame) -> DataFrame:
    """Lines and gross price per ship year and return flag, per year, and overall."""
    base = lineitem.select(F.year("l_shipdate").cast("string").alias("year"), "l_returnflag",
                           "l_extendedprice")
    agg = base.rollup("year", "l_returnflag").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(_money("l_extendedprice")).alias("gross"),
        F.grouping("year").alias("_gy"), F.grouping("l_returnflag").alias("_gf"))
    return agg.select(_label("year", F.col("_gy")).alias("year"),
                      _label("l_returnflag", F.col("_gf")).alias("returnflag"), "lines", "gross")


def lineitem_stats(lineitem: DataFrame) -> DataFrame:
    """Per return flag: count, sum, mean, extremes, spread, shape and correlation of
    quantity and price, and the exact interpolated median quantity. Every aggregate but
    the median merges partially on the map side."""
    q, p = F.col("l_quantity"), F.col("l_extendedprice")
    return lineitem.groupBy("l_returnflag").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(q).alias("quantity"), F.avg(q).alias("avg_quantity"),
        F.min(p).alias("min_price"), F.max(p).alias("max_price"),
        F.stddev_samp(q).alias("stddev_samp"), F.stddev_pop(q).alias("stddev_pop"),
        F.var_samp(q).alias("var_samp"), F.var_pop(q).alias("var_pop"),
        F.skewness(q).alias("skewness"), F.kurtosis(q).alias("kurtosis"),
        correlation(q, p).alias("corr"), F.covar_pop(q, p).alias("covar_pop"),
        F.covar_samp(q, p).alias("covar_samp"),
        F.percentile(q, F.lit(0.5)).alias("median_quantity"),
    )


def approx_part_stats(lineitem: DataFrame, rsd: float = 0.02, accuracy: int = 10_000) -> DataFrame:
    """Per return flag: estimated distinct parts (HyperLogLog++) and approximate quartiles
    of price (each an actual input value within the rank error 1/accuracy)."""
    return lineitem.groupBy("l_returnflag").agg(
        F.approx_count_distinct("l_partkey", rsd).alias("approx_parts"),
        F.percentile_approx("l_extendedprice", [0.25, 0.5, 0.75], accuracy).alias("price_quartiles"))


# ---------------------------------------------------------------------------------------
# Ranks, neighbours and top-k
# ---------------------------------------------------------------------------------------

def customer_order_ranks(orders: DataFrame, tiles: int = 4) -> DataFrame:
    """Each order ranked within its customer by total price, largest first (order key
    breaks ties for the row number), with the previous and next order's price in time
    order (order time, then order key); orders without a time or customer have no
    neighbours."""
    base = orders.select("o_orderkey", "o_custkey", "o_orderdate", "o_totalprice")
    ranked = ranks_in_group(base, ["o_custkey"], "o_totalprice", descending=True,
                            tiebreak=["o_orderkey"], tiles=tiles)
    known = base.where(F.col("o_orderdate").isNotNull() & F.col("o_custkey").isNotNull())
    paired = next_row_in_key(known, ["o_custkey"],
                             ["o_orderdate", "o_orderkey"], "o_orderdate",
                             ["o_orderkey", "o_totalprice"])
    nxt = paired.select(F.col("o_orderkey").alias("_k"), F.col("next_o_totalprice").alias("next_totalprice"))
    prev = paired.where(F.col("next_o_orderkey").isNotNull()).select(
        F.col("next_o_orderkey").alias("_pk"), F.col("o_totalprice").alias("prev_totalprice"))
    out = ranked.join(nxt, ranked["o_orderkey"] == nxt["_k"], "left") \
        .join(prev, ranked["o_orderkey"] == prev["_pk"], "left")
    return out.select("o_custkey", "o_orderkey", "o_orderdate", "o_totalprice", "row_number", "rank",
                      "dense_rank", "percent_rank", "cume_dist", "ntile", "prev_totalprice",
                      "next_totalprice")


def top_orders(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest orders by total price (order key breaks ties), ranked."""
    return top_k_ranked(orders.select("o_orderkey", "o_custkey", "o_totalprice"),
                        [F.col("o_totalprice").desc(), F.col("o_orderkey").asc()], k) \
        .select("rank", "o_orderkey", "o_custkey", "o_totalprice")


def top_orders_per_customer(orders: DataFrame, k: int = 3) -> DataFrame:
    """Each customer's ``k`` largest orders; equal prices take separate places (order key
    breaks ties). ``row_number() <= k`` is planned with a partial group limit before the
    shuffle, so no task receives more than k rows of a customer per map task."""
    w = Window.partitionBy("o_custkey").orderBy(F.col("o_totalprice").desc(), F.col("o_orderkey").asc())
    return orders.select("o_custkey", "o_orderkey", "o_totalprice") \
        .withColumn("place", F.row_number().over(w)).where(F.col("place") <= k)


# ---------------------------------------------------------------------------------------
# Set operations, sampling and partitioning
# ---------------------------------------------------------------------------------------

def customers_in_both_statuses(orders: DataFrame, a: str = "F", b: str = "O") -> DataFrame:
    """Distinct customers with an order of status ``a`` and one of status ``b``."""
    key = F.col("o_custkey")
    return orders.where(F.col("o_orderstatus") == a).select(key) \
        .intersect(orders.where(F.col("o_orderstatus") == b).select(key))


def urgent_or_large_orders(orders: DataFrame, min_price: float = 300_000.0,
                           priority: str = URGENT) -> DataFrame:
    """Urgent orders followed by large orders, duplicates kept (an urgent large order
    appears twice), tagged with the list it came from."""
    cols = ["o_orderkey", "o_custkey", "o_totalprice", "o_orderpriority"]
    urgent = orders.where(F.col("o_orderpriority") == priority).select(*cols, F.lit("urgent").alias("list"))
    large = orders.where(F.col("o_totalprice") >= min_price).select(*cols, F.lit("large").alias("list"))
    return urgent.unionByName(large)


def order_sample_by_status(orders: DataFrame, fractions: dict[str, float], seed: int) -> DataFrame:
    """A Bernoulli sample of orders at a rate per status (statuses not listed are skipped)."""
    return orders.sampleBy("o_orderstatus", fractions, seed)


def order_key_ranges(orders: DataFrame, parts: int = 8) -> DataFrame:
    """Orders range-partitioned by order key into ``parts`` parts: each part's row count
    and key range. Ranges do not overlap, and the counts add up to the table."""
    ranged = orders.select("o_orderkey").repartitionByRange(parts, "o_orderkey")
    return ranged.groupBy(F.spark_partition_id().alias("part")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("o_orderkey").alias("min_key"),
        F.max("o_orderkey").alias("max_key"))


def order_partition_sizes(orders: DataFrame, parts: int = 8) -> DataFrame:
    """Rows per partition after hashing orders by customer: a skew report."""
    return partition_profile(orders.repartition(parts, "o_custkey"))


# ---------------------------------------------------------------------------------------
# Pairing, co-grouping, collected values, ordering and row checks
# ---------------------------------------------------------------------------------------

def customer_part_pairs(customer: DataFrame, part: DataFrame) -> DataFrame:
    """The i-th customer by key paired with the i-th part by key, for as many positions as
    the shorter table has. Positions come from range-partitioned sorts, not one task."""
    c = sorted_rank(customer.select("c_custkey", "c_name"), [F.col("c_custkey").asc()], out_col="position")
    p = sorted_rank(part.select("p_partkey", "p_name"), [F.col("p_partkey").asc()], out_col="_pos")
    return c.join(p, c["position"] == p["_pos"], "inner").select("position", "c_custkey", "c_name",
                                                                   "p_partkey", "p_name")


PEAKS_SCHEMA = "nation_key int, customers long, suppliers long, peak_balance_sum double"


def _peaks(cust: pd.DataFrame, supp: pd.DataFrame) -> pd.DataFrame:
    key = cust["k"].iloc[0] if len(cust) else supp["k"].iloc[0]
    c_max = cust["peak"].max() if len(cust) else None
    s_max = supp["peak"].max() if len(supp) else None
    both = None if c_max is None or s_max is None or pd.isna(c_max) or pd.isna(s_max) else c_max + s_max
    return pd.DataFrame({"nation_key": [key], "customers": [int(cust["n"].sum()) if len(cust) else 0],
                         "suppliers": [int(supp["n"].sum()) if len(supp) else 0],
                         "peak_balance_sum": [both]})


def nation_balance_peaks(customer: DataFrame, supplier: DataFrame) -> DataFrame:
    """Per nation key present on either side: customer and supplier counts and the sum of
    the largest customer balance and the largest supplier balance (null when a side has
    none); a null nation key is one group, on both sides. Each side is reduced to one row
    per nation on the map side before the two are co-grouped, so the Python function sees
    two one-row frames per nation."""
    c = customer.groupBy(F.col("c_nationkey").alias("k")).agg(
        F.max("c_acctbal").alias("peak"), F.count(F.lit(1)).alias("n"))
    s = supplier.groupBy(F.col("s_nationkey").alias("k")).agg(
        F.max("s_acctbal").alias("peak"), F.count(F.lit(1)).alias("n"))
    return c.groupBy("k").cogroup(s.groupBy("k")).applyInPandas(_peaks, PEAKS_SCHEMA)


def part_name_length_stats(part: DataFrame) -> DataFrame:
    """Parts, mean price and size range per length of the part name (grouping on an
    expression)."""
    return part.groupBy(F.length("p_name").alias("name_length")).agg(
        F.count(F.lit(1)).alias("parts"), F.avg("p_retailprice").alias("avg_price"),
        F.min("p_size").alias("min_size"), F.max("p_size").alias("max_size"))


def customer_first_last_orders(orders: DataFrame) -> DataFrame:
    """Per customer: order count and the keys and prices of its first and last orders by
    time (order key breaks ties); orders without a time are left out."""
    timed = orders.where(F.col("o_orderdate").isNotNull())
    order = F.struct("o_orderdate", "o_orderkey")
    return timed.groupBy("o_custkey").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min_by("o_orderkey", order).alias("first_order"), F.max_by("o_orderkey", order).alias("last_order"),
        F.min_by("o_totalprice", order).alias("first_price"), F.max_by("o_totalprice", order).alias("last_price"))


def region_nations(nation: DataFrame, region: DataFrame, max_nations: int = 10_000) -> DataFrame:
    """Per region: its nations' names sorted (repeats kept) and the number of distinct
    names. The lists are bounded by the nation table, which is checked to be small."""
    if not has_at_most(nation, max_nations):
        raise ValueError(f"more than {max_nations} nations; the name lists would not be bounded")
    names = nation.groupBy("n_regionkey").agg(
        F.sort_array(F.collect_list("n_name")).alias("nations"),
        F.size(F.collect_set("n_name")).alias("distinct_nations"))
    return region.join(names, region["r_regionkey"] == names["n_regionkey"], "left").select(
        "r_regionkey", "r_name", F.coalesce("nations", F.array().cast("array<string>")).alias("nations"),
        F.coalesce("distinct_nations", F.lit(0)).alias("distinct_nations"))


def events_in_user_order(events: DataFrame, parts: int = 16) -> DataFrame:
    """Events laid out so each partition holds a contiguous range of (user, time, event)
    in order: a user's events sit in one partition or in consecutive ones. Range
    partitioning, unlike hashing by user, splits a user with a huge share of events
    over several partitions."""
    keys = ["user_id", "ts", "event_id"]
    return events.select("user_id", "ts", "event_id", "event_type") \
        .repartitionByRange(parts, *keys).sortWithinPartitions(*keys)


def order_random_scores(orders: DataFrame, seed: int = 42) -> DataFrame:
    """A uniform [0, 1) and a standard normal score per order, repeatable for a seed and
    a fixed input layout."""
    return orders.select("o_orderkey", F.rand(seed).alias("uniform"), F.randn(seed).alias("normal"))


def lineitem_provenance(lineitem: DataFrame) -> DataFrame:
    """Where each line item was read: partition, file, a unique row id, the current
    database and date."""
    return lineitem.select(
        "l_orderkey", "l_linenumber", F.spark_partition_id().alias("partition"),
        F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("row_id"),
        F.current_database().alias("database"), F.current_date().alias("read_on"))


def checked_lineitem_quantities(lineitem: DataFrame) -> DataFrame:
    """Line items with their quantity, failing the job when a known quantity is not
    positive (``assert_true`` kept in the plan as a filter that always passes)."""
    ok = F.col("l_quantity").isNull() | (F.col("l_quantity") > 0)
    return lineitem.where(F.assert_true(ok, "line item with a quantity that is not positive").isNull()) \
        .select("l_orderkey", "l_linenumber", "l_quantity")


# ---------------------------------------------------------------------------------------
# Jobs over a table folder
# ---------------------------------------------------------------------------------------

def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, base, name)


def customer_order_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return customer_order_summary(_t(spark, base, "customer"), _t(spark, base, "orders"),
                                  _t(spark, base, "nation"))


def customers_without_orders_job(spark: SparkSession, base: str) -> DataFrame:
    return customers_without_orders(_t(spark, base, "customer"), _t(spark, base, "orders"))


def customers_with_urgent_orders_job(spark: SparkSession, base: str) -> DataFrame:
    return customers_with_urgent_orders(_t(spark, base, "customer"), _t(spark, base, "orders"))


def order_revenue_job(spark: SparkSession, base: str) -> DataFrame:
    return order_revenue(_t(spark, base, "orders"), _t(spark, base, "lineitem"))


def nation_region_pairs_job(spark: SparkSession, base: str) -> DataFrame:
    return nation_region_pairs(_t(spark, base, "nation"), _t(spark, base, "region"))


def order_status_pivot_job(spark: SparkSession, base: str) -> DataFrame:
    return order_status_pivot(_t(spark, base, "orders"))


def lineitem_flag_cube_job(spark: SparkSession, base: str) -> DataFrame:
    return lineitem_flag_cube(_t(spark, base, "lineitem"))


def lineitem_yearly_rollup_job(spark: SparkSession, base: str) -> DataFrame:
    return lineitem_yearly_rollup(_t(spark, base, "lineitem"))


def lineitem_stats_job(spark: SparkSession, base: str) -> DataFrame:
    return lineitem_stats(_t(spark, base, "lineitem"))


def approx_part_stats_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_part_stats(_t(spark, base, "lineitem"))


def customer_order_ranks_job(spark: SparkSession, base: str) -> DataFrame:
    return customer_order_ranks(_t(spark, base, "orders"))


def top_orders_job(spark: SparkSession, base: str) -> DataFrame:
    return top_orders(_t(spark, base, "orders"), 10)


def top_orders_per_customer_job(spark: SparkSession, base: str) -> DataFrame:
    return top_orders_per_customer(_t(spark, base, "orders"), 3)


def customers_in_both_statuses_job(spark: SparkSession, base: str) -> DataFrame:
    return customers_in_both_statuses(_t(spark, base, "orders"))


def urgent_or_large_orders_job(spark: SparkSession, base: str) -> DataFrame:
    return urgent_or_large_orders(_t(spark, base, "orders"))


def order_sample_by_status_job(spark: SparkSession, base: str) -> DataFrame:
    return order_sample_by_status(_t(spark, base, "orders"), {"F": 0.1, "O": 0.2}, seed=7)


def order_key_ranges_job(spark: SparkSession, base: str) -> DataFrame:
    return order_key_ranges(_t(spark, base, "orders"), 8)


def order_partition_sizes_job(spark: SparkSession, base: str) -> DataFrame:
    return order_partition_sizes(_t(spark, base, "orders"), 8)


def customer_part_pairs_job(spark: SparkSession, base: str) -> DataFrame:
    return customer_part_pairs(_t(spark, base, "customer"), _t(spark, base, "part"))


def nation_balance_peaks_job(spark: SparkSession, base: str) -> DataFrame:
    return nation_balance_peaks(_t(spark, base, "customer"), _t(spark, base, "supplier"))


def part_name_length_stats_job(spark: SparkSession, base: str) -> DataFrame:
    return part_name_length_stats(_t(spark, base, "part"))


def customer_first_last_orders_job(spark: SparkSession, base: str) -> DataFrame:
    return customer_first_last_orders(_t(spark, base, "orders"))


def region_nations_job(spark: SparkSession, base: str) -> DataFrame:
    return region_nations(_t(spark, base, "nation"), _t(spark, base, "region"))


def events_in_user_order_job(spark: SparkSession, base: str) -> DataFrame:
    return events_in_user_order(_t(spark, base, "events"))


def order_random_scores_job(spark: SparkSession, base: str) -> DataFrame:
    return order_random_scores(_t(spark, base, "orders"))


def lineitem_provenance_job(spark: SparkSession, base: str) -> DataFrame:
    return lineitem_provenance(_t(spark, base, "lineitem"))


def checked_lineitem_quantities_job(spark: SparkSession, base: str) -> DataFrame:
    return checked_lineitem_quantities(_t(spark, base, "lineitem"))
