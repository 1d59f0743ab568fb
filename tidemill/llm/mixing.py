"""Mixing sources to target weights.

Each source gets a budget of words from its weight. Documents have a fixed place from 0 to 2^64 by
the hash of their key and text, and a source's budget becomes a threshold on that place: words are summed
by source and bucket of the hash, the bucket in which the budget runs out is cut into finer
buckets, and so on until it holds one place. Words that are left before a document that is too long
go to shorter ones in the same way. No source is sorted, and reruns choose the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemill.operators.storage import stored
from tidemill.operators.broadcast import broadcast_if_small
from tidemill.sources.tables import read_table

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2
#: Each step splits a bucket of the hash into 2^BITS finer ones.
BITS = 12


def word_count(text: str = "text"):
    """Words of the whole text; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float = SHARE, weights: tuple = WEIGHTS,
                   repeats: int = MOST_REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target``: the words the mix should take from each source.

    Sources in code-point order, null last, weigh ``weights`` in turn. No target is above
    ``repeats`` times its source; what is cut goes to the others by weight. Sources are taken in
    the order in which they reach their limit, so one running sum settles all of them. The windows
    run over one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    limit = (repeats * F.col("source_size")).cast("double")
    ranked = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    ranked = ranked.withColumn("limit", limit)
    whole = Window.partitionBy()
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    budget = share * F.sum("source_size").over(whole)
    left = budget - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    levels = ranked.withColumn("level", left / weight_left)
    # the first source that stays under its limit has the highest such level, and it holds for all after it
    final = F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(whole)
    target = F.least(F.col("limit"), F.coalesce(final * F.col("weight"), F.col("limit")))
    return levels.select("source", "source_size", target.alias("target"))


def place_of(key: str | Column, text: str | Column) -> Column:
    """A fixed hash of 60 bits; with the text in it, documents without a key differ."""
    return F.shiftrightunsigned(F.xxhash64(key, text), 4)


def place_documents(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """``key, source, size, place`` of every row."""
    return docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(text).alias("size"),
                       place_of(key, text).alias("place"))


def boundary_step(placed: DataFrame, bounds: DataFrame, shift: int) -> DataFrame:
    """Cut the boundary bucket of each source in ``bounds`` into buckets of 2^shift places.

    ``bounds``: ``source``, ``rest`` (words still to spend from ``prefix`` on), ``prefix`` (the bucket, of
    2^(shift + BITS) places), ``docs`` in it, and the documents that count: from place ``start`` on, with
    ``least`` to ``most`` words. The result has the same columns, for the finer bucket in which the
    budget runs out; ``prefix`` is null if it doesn't, so that all documents that count are taken.
    """
    outer = bounds.select(F.col("source").alias("b_source"), "rest", "prefix", "start", "least", "most")
    inside = (F.col("source").eqNullSafe(F.col("b_source")) & (F.shiftright("place", shift + BITS) == F.col("prefix"))
              & (F.col("place") >= F.col("start")) & F.col("size").between(F.col("least"), F.col("most")))
    sums = (placed.join(broadcast_if_small(outer), inside)
            .groupBy("source", F.shiftright("place", shift).alias("bucket"))
            .agg(F.sum("size").alias("words"), F.count("*").alias("docs")))
    sums = sums.withColumn("so_far", F.sum("words").over(Window.partitionBy("source").orderBy("bucket")))
    sums = sums.join(broadcast_if_small(outer), F.col("source").eqNullSafe(F.col("b_source")), "right")
    over = F.min(F.when(F.col("so_far") > F.col("rest"), F.struct("bucket", "so_far", "words", "docs")))
    cut = (sums.groupBy(F.col("b_source").alias("source"), "rest", "start", "least", "most")
           .agg(over.alias("over"), F.coalesce(F.sum("words"), F.lit(0)).alias("all")))
    spent = F.when(F.col("over").isNull(), F.col("all")).otherwise(F.col("over.so_far") - F.col("over.words"))
    return cut.select("source", (F.col("rest") - spent).alias("rest"), F.col("over.bucket").alias("prefix"),
                      F.col("over.docs").alias("docs"), F.lit(shift).alias("shift"), "start", "least", "most")


def spend(placed: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find the place at which each source's ``rest`` runs out, among the documents that count.

    ``budgets`` has ``source, rest, start, least, most``. The result has ``upto`` as well, the place of the
    document that would overshoot, ``after``, the first place behind it, and the new ``rest``; both
    places are null if the documents run out first.
    """
    shift = 60 - BITS
    bounds = stored(boundary_step(placed, budgets.withColumn("prefix", F.lit(0).cast("long")), shift), "mix-bounds")
    unsettled = F.coalesce(F.col("docs") > 1, F.lit(False))
    while shift and not bounds.where(unsettled & (F.col("shift") == shift)).isEmpty():
        open_bounds = unsettled & (F.col("shift") == shift)
        finer = boundary_step(placed, bounds.where(open_bounds), shift - BITS)
        bounds = stored(bounds.where(~open_bounds).unionByName(finer), "mix-bounds")
        shift -= BITS
    return bounds.select("source", "rest", "start", "least", "most", F.expr("shiftleft(prefix, shift)").alias("upto"),
                         F.expr("shiftleft(prefix + 1, shift)").alias("after"))


def mix_rules(placed: DataFrame, share: float = SHARE) -> DataFrame:
    """One row per source: ``source_size``, ``target``, and which documents to take how often.

    Every document is taken ``copies`` times, and once more if one of ``ranges`` holds its place and size.
    Documents with more than half of the words left are set aside, and the others are taken by place until
    one would overshoot. What is left then is less than that document, so it has at least halved, and the
    same is done with it again. Where the smaller documents run out first, at most one of those set
    aside fits, and the largest such one is taken. In the end no untaken document fits.
    """
    targets = source_targets(placed, share)
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    targets = stored(targets.withColumn("copies", whole), "mix-targets")
    budget = F.round(F.col("target") - F.col("copies") * F.col("source_size")).cast("long")
    half = F.floor(F.col("rest") / 2)
    zero = F.lit(0).cast("long")
    budgets = targets.select("source", budget.alias("rest"), zero.alias("start"), zero.alias("least")).where("rest > 0")
    budgets = budgets.withColumn("most", half)
    taken = None
    while not budgets.isEmpty():
        spent = stored(spend(placed, budgets), "mix-spent")
        ran_out = F.col("upto").isNull()
        ranges = spent.select("source", "start", F.coalesce("upto", F.lit(2 ** 60)).alias("upto"), "least", "most")
        last = last_fitting(placed, spent.where(ran_out & (F.col("rest") > F.col("most"))))
        ranges = ranges.unionByName(last)
        taken = ranges if taken is None else taken.unionByName(ranges)
        budgets = spent.where(~ran_out & (F.col("rest") > 0)).select(
            "source", "rest", F.col("after").alias("start"), F.lit(1).cast("long").alias("least"), half.alias("most"))
    rules = targets.select(F.col("source").alias("r_source"), "source_size", "target", "copies")
    if taken is None:
        return rules.withColumn("ranges", F.expr("cast(array() as array<struct<start:bigint,upto:bigint,least:bigint,most:bigint>>)"))
    ranges = taken.groupBy("source").agg(F.sort_array(F.collect_list(F.struct("start", "upto", "least", "most"))).alias("ranges"))
    return stored(rules.join(ranges, F.col("r_source").eqNullSafe(F.col("source")), "left").drop("source"), "mix-rules")


def last_fitting(placed: DataFrame, spent: DataFrame) -> DataFrame:
    """For each source in ``spent`` the range of its largest document of more than ``most`` words that fits in ``rest``."""
    left = spent.select(F.col("source").alias("b_source"), "rest", "most")
    fits = F.col("source").eqNullSafe(F.col("b_source")) & (F.col("size") > F.col("most")) & (F.col("size") <= F.col("rest"))
    # equal rows share a place and are taken together
    best = (placed.join(broadcast_if_small(left), fits).groupBy("source", "place", "size", "rest").agg(F.count("*").alias("n"))
            .where(F.col("n") * F.col("size") <= F.col("rest"))
            .groupBy("source").agg(F.max(F.struct("size", "place")).alias("pick")))
    return best.select("source", F.col("pick.place").alias("start"), (F.col("pick.place") + 1).alias("upto"),
                       F.col("pick.size").alias("least"), F.col("pick.size").alias("most"))


def times_taken(place, size) -> Column:
    """How often the mix takes a row that has been joined to its source's rule."""
    more = F.exists("ranges", lambda r: (place >= r["start"]) & (place < r["upto"]) & size.between(r["least"], r["most"]))
    return (F.col("copies") + F.coalesce(more, F.lit(False)).cast("long")).cast("int")


def with_rules(rows: DataFrame, rules: DataFrame, source: str = "source") -> DataFrame:
    """Each row with the rule of its source; there is one rule per source."""
    return rows.join(broadcast_if_small(rules), F.col(source).eqNullSafe(F.col("r_source")))


def mix_documents(docs: DataFrame, share: float = SHARE) -> DataFrame:
    """The mix itself: the rows of ``docs`` that it takes, each as often as it takes them.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; all its columns are kept. Documents without a
    source form one source. Texts that are null or have no words are kept once with their source's
    whole copies: they cost nothing. An empty table gives an empty mix.
    """
    placed = stored(place_documents(docs), "mix-places")
    rules = broadcast_if_small(mix_rules(placed, share))
    # held together, so that no column of theirs clashes with one of the rules
    joined = docs.select(F.struct("*").alias("d")).join(rules, F.col("d.source").eqNullSafe(F.col("r_source")))
    times = times_taken(place_of("d.doc_id", "d.text"), word_count("d.text"))
    return joined.select("d", F.explode(F.array_repeat(F.lit(1), times))).select("d.*")


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """What the mix takes of every document, and its source's size and target."""
    placed = stored(place_documents(read_table(spark, base, "documents")), "mix-places")
    joined = with_rules(placed, mix_rules(placed))
    return joined.select(F.col("key").alias("doc_id"), "size", "source_size", "target",
                         (F.col("size") * times_taken(F.col("place"), F.col("size"))).alias("taken"))
