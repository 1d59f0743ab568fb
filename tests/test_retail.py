"""Retail order jobs against reference SQL, and properties of the sampling and partitioning jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemill.operators.ordered import ranks_in_group
from tidemill.plans import retail as R
from tidemill.plans import retail_sql as Q

from .conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    ("customer_order_summary", R.customer_order_summary_job, Q.CUSTOMER_ORDER_SUMMARY_SQL),
    ("customers_without_orders", R.customers_without_orders_job, Q.CUSTOMERS_WITHOUT_ORDERS_SQL),
    ("customers_with_urgent_orders", R.customers_with_urgent_orders_job, Q.CUSTOMERS_WITH_URGENT_ORDERS_SQL),
    ("order_revenue", R.order_revenue_job, Q.ORDER_REVENUE_SQL),
    ("nation_region_pairs", R.nation_region_pairs_job, Q.NATION_REGION_PAIRS_SQL),
    ("order_status_pivot", R.order_status_pivot_job, Q.ORDER_STATUS_PIVOT_SQL),
    ("lineitem_flag_cube", R.lineitem_flag_cube_job, Q.LINEITEM_FLAG_CUBE_SQL),
    ("lineitem_yearly_rollup", R.lineitem_yearly_rollup_job, Q.LINEITEM_YEARLY_ROLLUP_SQL),
    ("lineitem_stats", R.lineitem_stats_job, Q.LINEITEM_STATS_SQL),
    ("customer_order_ranks", R.customer_order_ranks_job, Q.CUSTOMER_ORDER_RANKS_SQL),
    ("top_orders", R.top_orders_job, Q.TOP_ORDERS_SQL),
    ("top_orders_per_customer", R.top_orders_per_customer_job, Q.TOP_ORDERS_PER_CUSTOMER_SQL),
    ("customers_in_both_statuses", R.customers_in_both_statuses_job, Q.CUSTOMERS_IN_BOTH_STATUSES_SQL),
    ("urgent_or_large_orders", R.urgent_or_large_orders_job, Q.URGENT_OR_LARGE_ORDERS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


def test_ranks_with_ties_nulls_and_a_hot_group(spark):
    # Made-up rows: group 1 holds most rows, with repeated values and a null value; group
    # None is a null key; group 3 has a single row.
    rows = [(1, float(v % 7) if v % 11 else None, v) for v in range(200)]
    rows += [(None, 5.0, 1000), (None, 5.0, 1001), (None, 2.0, 1002), (3, 1.0, 2000)]
    df = spark.createDataFrame(rows, "g int, v double, id int")
    got = rows_of_spark(ranks_in_group(df, ["g"], "v", descending=True, tiebreak=["id"], tiles=4))
    con = duck_from_rows(rows)
    want = rows_of_duck(con, """
        SELECT g, v, id,
          row_number() OVER (PARTITION BY g ORDER BY v DESC NULLS LAST, id) AS row_number,
          rank() OVER (PARTITION BY g ORDER BY v DESC NULLS LAST) AS rank,
          dense_rank() OVER (PARTITION BY g ORDER BY v DESC NULLS LAST) AS dense_rank,
          percent_rank() OVER (PARTITION BY g ORDER BY v DESC NULLS LAST) AS percent_rank,
          cume_dist() OVER (PARTITION BY g ORDER BY v DESC NULLS LAST) AS cume_dist,
          ntile(4) OVER (PARTITION BY g ORDER BY v DESC NULLS LAST, id) AS ntile
        FROM t""")
    assert got == want


def duck_from_rows(rows):
    import duckdb
    import pandas as pd
    con = duckdb.connect()
    t = pd.DataFrame(rows, columns=["g", "v", "id"]).astype({"g": "Int64", "id": "Int64"})
    con.register("t", t)
    return con


def test_top_orders_per_customer_plans_a_partial_group_limit(spark, sf001):
    plan = R.top_orders_per_customer_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_approx_part_stats_within_bounds(spark, sf001):
    got = {r.l_returnflag: r for r in R.approx_part_stats_job(spark, sf001).collect()}
    con = duck(sf001)
    exact = dict(con.execute("SELECT l_returnflag, count(DISTINCT l_partkey) FROM lineitem GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for flag, n in exact.items():
        assert abs(got[flag].approx_parts - n) <= max(3, 0.08 * n)
        q = got[flag].price_quartiles
        assert q == sorted(q)
        for p, v in zip([0.25, 0.5, 0.75], q):
            below = con.execute(
                "SELECT avg(CASE WHEN l_extendedprice <= ? THEN 1.0 ELSE 0.0 END) FROM lineitem "
                "WHERE l_returnflag IS NOT DISTINCT FROM ?", [v, flag]).fetchone()[0]
            assert abs(below - p) < 0.01


def test_order_sample_by_status_rates(spark, sf001):
    sample = R.order_sample_by_status_job(spark, sf001)
    counts = dict(sample.groupBy("o_orderstatus").count().collect())
    totals = dict(duck(sf001).execute("SELECT o_orderstatus, count(*) FROM orders GROUP BY 1").fetchall())
    assert set(counts) <= {"F", "O"}
    assert abs(counts["F"] / totals["F"] - 0.1) < 0.03
    assert abs(counts["O"] / totals["O"] - 0.2) < 0.03
    # the sample is a subset of the table, each order at most once
    keys = [r.o_orderkey for r in sample.select("o_orderkey").collect()]
    assert len(keys) == len(set(keys))


def test_order_key_ranges_disjoint_and_complete(spark, sf001):
    parts = sorted(R.order_key_ranges_job(spark, sf001).collect(), key=lambda r: r.min_key)
    total = duck(sf001).execute("SELECT count(*) FROM orders").fetchone()[0]
    assert sum(p.rows for p in parts) == total
    for a, b in zip(parts, parts[1:]):
        assert a.max_key < b.min_key


def test_order_partition_sizes_cover_table(spark, sf001):
    sizes = R.order_partition_sizes_job(spark, sf001).collect()
    total = duck(sf001).execute("SELECT count(*) FROM orders").fetchone()[0]
    assert sum(r.rows for r in sizes) == total
    assert len(sizes) <= 8


MORE_CASES = [
    ("customer_part_pairs", R.customer_part_pairs_job, Q.CUSTOMER_PART_PAIRS_SQL),
    ("nation_balance_peaks", R.nation_balance_peaks_job, Q.NATION_BALANCE_PEAKS_SQL),
    ("part_name_length_stats", R.part_name_length_stats_job, Q.PART_NAME_LENGTH_STATS_SQL),
    ("customer_first_last_orders", R.customer_first_last_orders_job, Q.CUSTOMER_FIRST_LAST_ORDERS_SQL),
    ("region_nations", R.region_nations_job, Q.REGION_NATIONS_SQL),
    ("events_in_user_order", R.events_in_user_order_job, Q.EVENTS_IN_USER_ORDER_SQL),
    ("checked_lineitem_quantities", R.checked_lineitem_quantities_job, Q.CHECKED_LINEITEM_QUANTITIES_SQL),
]


@pytest.mark.parametrize("name,job,sql", MORE_CASES, ids=[c[0] for c in MORE_CASES])
def test_more_against_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


def test_events_in_user_order_partitions_are_ordered_ranges(spark, sf001):
    laid = R.events_in_user_order_job(spark, sf001)
    rows = laid.select(F.spark_partition_id().alias("p"), "user_id", "ts", "event_id").collect()
    by_part: dict = {}
    for r in rows:
        by_part.setdefault(r.p, []).append((r.user_id, r.ts, r.event_id))
    ranges = []
    for keys in by_part.values():
        assert keys == sorted(keys)
        ranges.append((keys[0], keys[-1]))
    ranges.sort()
    for a, b in zip(ranges, ranges[1:]):
        assert a[1] <= b[0]


def test_checked_quantities_fail_on_a_bad_row(spark):
    # Made-up line items, one with a negative quantity.
    bad = spark.createDataFrame([(1, 1, 3.0), (1, 2, -1.0)], "l_orderkey long, l_linenumber int, l_quantity double")
    with pytest.raises(Exception):
        R.checked_lineitem_quantities(bad).collect()


def test_random_scores_ranges(spark, sf001):
    rows = R.order_random_scores_job(spark, sf001).collect()
    u = [r.uniform for r in rows]
    z = [r.normal for r in rows]
    assert all(0.0 <= x < 1.0 for x in u)
    assert abs(sum(u) / len(u) - 0.5) < 0.02
    mean = sum(z) / len(z)
    assert abs(mean) < 0.05 and abs(sum((x - mean) ** 2 for x in z) / len(z) - 1.0) < 0.1


def test_lineitem_provenance(spark, sf001):
    rows = R.lineitem_provenance_job(spark, sf001).collect()
    assert len({r.row_id for r in rows}) == len(rows)
    assert all(r.file.endswith("lineitem.parquet") for r in rows)
    assert {r.database for r in rows} == {"default"}
