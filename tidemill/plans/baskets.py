"""Market-basket mining: baskets, frequent itemsets, association rules and the text report.

Baskets are comma-separated item lines. Frequent itemsets of any size come from Spark
MLlib's parallel FP-growth; itemsets up to a fixed size can also be found level by level
(Apriori), where each level extends the surviving itemsets of every basket by its later
items and keeps those above the threshold. Rules A => S−A are enumerated from subset
bit masks of each frequent itemset and joined back to the antecedent's count, so
consequents may hold several items.

Support thresholds are computed in exact decimal arithmetic (0.07·100 is 7, not a hair
over it) and report numbers are rounded half up from exact fractions.
"""

from __future__ import annotations

import math
import os
from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import fixed_decimals, is_blank
from ..operators.broadcast import broadcast_if_small
from ..session import checkpoint_root, scratch_path
from ..sources.tables import table_path


def parse_baskets(lines: DataFrame, line_col: str = "line", sep: str = ",",
                  with_id: bool = True) -> DataFrame:
    """One basket per non-blank line: the distinct trimmed items, sorted in binary order.

    Empty items (e.g. from a trailing separator) are dropped; case is kept. Identical lines
    stay separate baskets; ``basket_id`` is unique per basket (left out with
    ``with_id=False``, as streams need).
    """
    line = F.col(line_col)
    items = F.split(line, "\\" + sep if sep in ".|*+?^$()[]{}\\" else sep, -1)
    items = F.transform(items, lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
    items = F.array_sort(F.array_distinct(F.filter(items, lambda x: x != "")))
    kept = lines.where(line.isNotNull() & ~is_blank(line))
    if not with_id:
        return kept.select(items.alias("items"))
    return kept.select(F.monotonically_increasing_id().alias("basket_id"), items.alias("items"))


def support_threshold(min_support: float, n: int, at_least_one: bool = True) -> int:
    """``ceil(min_support · n)`` in exact decimal arithmetic (optionally at least 1)."""
    t = math.ceil(Decimal(str(min_support)) * Decimal(n))
    return max(1, t) if at_least_one else t


def frequent_itemsets(baskets: DataFrame, min_support: float, n: int | None = None) -> DataFrame:
    """Every non-empty itemset contained in at least ``ceil(min_support·N)`` baskets.

    MLlib's FP-growth computes its own threshold in floating point, so it is given a
    support half a basket lower and the result is filtered on the exact count. The mined
    itemsets are checkpointed to the shared checkpoint folder: the model holds them as a
    lazily recomputed result, and every consumer (the report, both sides of the rule
    join) would otherwise mine the baskets again.
    """
    n = baskets.count() if n is None else n
    threshold = support_threshold(min_support, n)
    if n == 0:
        return baskets.sparkSession.createDataFrame([], "items array<string>, support_count bigint")
    model = FPGrowth(itemsCol="items", minSupport=max(threshold - 0.5, 0.5) / n,
                     minConfidence=1.0).fit(baskets.select("items"))
    checkpoint_root(baskets.sparkSession)
    return model.freqItemsets.where(F.col("freq") >= threshold).select(
        F.array_sort("items").alias("items"), F.col("freq").cast("long").alias("support_count")) \
        .checkpoint(eager=True)


def bounded_itemsets(baskets: DataFrame, min_support: float = 0.0, max_size: int = 3,
                     n: int | None = None) -> DataFrame:
    """Itemsets of 1 to ``max_size`` items in at least ``max(1, ceil(min_support·N))`` baskets.

    Level by level: each basket's surviving k-itemsets carry the basket's items that sort
    after their last item; extending by one of those gives the (k+1)-itemsets, which are
    counted (with map-side partial counts) and kept above the threshold. Work per basket
    is bounded by the number of its subsets up to ``max_size``. Each level's frontier and
    counts are checkpointed to the shared checkpoint folder, so a level never recomputes
    the levels before it, and the search stops at the first level with nothing frequent
    (no larger itemset can then be frequent).
    """
    n = baskets.count() if n is None else n
    threshold = support_threshold(min_support, n)
    checkpoint_root(baskets.sparkSession)
    frontier = baskets.select(F.explode("items").alias("_x"), "items").select(
        F.array("_x").alias("itemset"), F.filter("items", lambda y: y > F.col("_x")).alias("rest"))
    results = []
    for size in range(1, max_size + 1):
        if size > 1:
            frontier = frontier.select("itemset", F.explode("rest").alias("_x"), "rest").select(
                F.concat("itemset", F.array("_x")).alias("itemset"),
                F.filter("rest", lambda y: y > F.col("_x")).alias("rest"))
        counts = frontier.groupBy("itemset").agg(F.count(F.lit(1)).alias("support_count")) \
            .where(F.col("support_count") >= threshold).checkpoint(eager=True)
        results.append(counts.select(F.col("itemset").alias("items"),
                                     F.lit(size).alias("size"), "support_count"))
        if size == max_size or counts.isEmpty():
            break
        if threshold > 1:
            frontier = frontier.join(broadcast_if_small(counts.select("itemset")), "itemset", "left_semi")
        frontier = frontier.checkpoint(eager=True)
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select("items", F.col("size").cast("int"), F.col("support_count").cast("long"))


def itemset_support(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Baskets containing every item of each given itemset (0 when none do).

    Each given itemset is taken as its distinct items, sorted; repeats give one row. The
    itemset list is joined to basket items by item (broadcast when proven small), and a
    basket contains an itemset when it matches all of its items.
    """
    sets = itemsets.select(F.array_sort(F.array_distinct("items")).alias("items")).distinct()
    set_items = sets.select("items", F.size("items").alias("_k"), F.explode("items").alias("item"))
    basket_items = baskets.select("basket_id", F.explode("items").alias("item"))
    matched = basket_items.join(broadcast_if_small(set_items), "item") \
        .groupBy("items", "_k", "basket_id").agg(F.count(F.lit(1)).alias("_m")) \
        .where(F.col("_m") == F.col("_k"))
    support = matched.groupBy("items").agg(F.count(F.lit(1)).alias("support_count"))
    empty_count = baskets.select(F.lit(1).alias("_one")).groupBy().count() \
        .select(F.array().cast("array<string>").alias("items"), F.col("count").alias("_all"))
    out = sets.join(support, "items", "left").join(empty_count, "items", "left")
    return out.select("items", F.coalesce("support_count", "_all", F.lit(0)).cast("long")
                      .alias("support_count"))


def association_rules(itemsets: DataFrame, n: int, min_confidence: float) -> DataFrame:
    """Rules A => S−A for every frequent S of two or more items and non-empty proper subset A.

    ``support = count(S)/N`` and ``confidence = count(S)/count(A)``; rules with confidence
    at least ``min_confidence`` (compared exactly) are kept. A subset is chosen by a bit
    mask over S's sorted items; A's count comes from joining back to the itemsets, which
    hold A because every subset of a frequent itemset is frequent.
    """
    k = F.size("items")
    multi = itemsets.where(k >= 2).select(
        "items", F.col("support_count").alias("_count_s"),
        F.explode(F.sequence(F.lit(1).cast("long"), F.pow(F.lit(2), k).cast("long") - 2)).alias("_mask"))

    def chosen(keep: int):
        # Item i is in the antecedent when bit i of the mask is set.
        return lambda x, i: (F.col("_mask") / F.pow(F.lit(2), i)).cast("long") % 2 == F.lit(keep)

    rules = multi.select(F.filter("items", chosen(1)).alias("antecedent"),
                         F.filter("items", chosen(0)).alias("consequent"), "_count_s")
    counts = itemsets.select(F.col("items").alias("antecedent"), F.col("support_count").alias("_count_a"))
    joined = rules.join(counts, "antecedent", "inner")
    # count(S)/count(A) >= p/q  <=>  count(S)·q >= count(A)·p, in exact whole numbers.
    p, q = Decimal(str(min_confidence)).as_integer_ratio()
    conf_ok = F.col("_count_s").cast("decimal(38,0)") * F.lit(q).cast("decimal(38,0)") >= \
        F.col("_count_a").cast("decimal(38,0)") * F.lit(p).cast("decimal(38,0)")
    return joined.where(conf_ok).select(
        "antecedent", "consequent",
        (F.col("_count_s") / F.lit(float(n))).alias("support"),
        (F.col("_count_s") / F.col("_count_a")).alias("confidence"),
        "_count_s", "_count_a")


def basket_report(lines: DataFrame, out_dir: str, min_support: float = 0.01,
                  min_confidence: float = 0.3, sep: str = ",") -> DataFrame:
    """The whole job: write the basket count, the frequent itemsets and the rules as text.

    Under ``out_dir``: ``count`` holds N; ``itemsets`` has ``items<TAB>count`` lines; ``rules``
    has ``[A] => C<TAB>(support, confidence)`` lines with six decimals, rounded half up.
    Returns the rule lines read back from storage.
    """
    spark = lines.sparkSession
    baskets = parse_baskets(lines, sep=sep)
    n = baskets.count()
    itemsets = frequent_itemsets(baskets, min_support, n)
    rules = association_rules(itemsets, n, min_confidence)
    spark.createDataFrame([(str(n),)], "value string").coalesce(1).write.mode("errorifexists") \
        .text(os.path.join(out_dir, "count"))
    itemsets.select(F.concat(F.array_join("items", sep), F.lit("\t"),
                             F.col("support_count").cast("string")).alias("value")) \
        .write.mode("errorifexists").text(os.path.join(out_dir, "itemsets"))
    line = F.concat(F.lit("["), F.array_join("antecedent", sep), F.lit("] => "),
                    F.array_join("consequent", sep), F.lit("\t("),
                    fixed_decimals(F.col("_count_s"), F.lit(n)), F.lit(", "),
                    fixed_decimals(F.col("_count_s"), F.col("_count_a")), F.lit(")"))
    rules.select(line.alias("value")).write.mode("errorifexists").text(os.path.join(out_dir, "rules"))
    return spark.read.text(os.path.join(out_dir, "rules")).select(F.col("value").alias("line"))


# ---------------------------------------------------------------------------------------
# Jobs over a table folder
# ---------------------------------------------------------------------------------------

def _baskets(spark: SparkSession, base: str) -> DataFrame:
    return parse_baskets(spark.read.schema("line string").parquet(table_path(base, "basket_lines")))


def basket_parse_job(spark: SparkSession, base: str) -> DataFrame:
    return _baskets(spark, base)


def frequent_itemsets_job(spark: SparkSession, base: str) -> DataFrame:
    return frequent_itemsets(_baskets(spark, base).cache(), 0.40)


def bounded_itemsets_job(spark: SparkSession, base: str) -> DataFrame:
    return bounded_itemsets(_baskets(spark, base), 0.0, 3)


# Itemsets asked about by the support query: common staples, a mixed pair, a triple,
# and an item absent from the catalogue (which must report zero).
SUPPORT_QUESTIONS = [
    ["daily bread"],
    ["carrier bag", "daily bread"],
    ["house coffee", "daily bread"],
    ["carrier bag", "daily bread", "house coffee"],
    ["daily bread", "daily bread", "oat soup"],
    ["no such item"],
]


def itemset_support_job(spark: SparkSession, base: str) -> DataFrame:
    questions = spark.createDataFrame([(q,) for q in SUPPORT_QUESTIONS], "items array<string>")
    return itemset_support(_baskets(spark, base), questions)


def association_rules_job(spark: SparkSession, base: str) -> DataFrame:
    baskets = _baskets(spark, base).cache()
    n = baskets.count()
    rules = association_rules(frequent_itemsets(baskets, 0.40, n), n, 0.60)
    return rules.select("antecedent", "consequent", "support", "confidence")


def basket_report_job(spark: SparkSession, base: str) -> DataFrame:
    lines = spark.read.schema("line string").parquet(table_path(base, "basket_lines"))
    return basket_report(lines, scratch_path(spark, "baskets"), 0.01, 0.3)
