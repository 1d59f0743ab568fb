"""Removing repeated and nearly repeated lines.

Distinct lines get a MinHash signature over character shingles. Bands of the signature bring
similar lines together, the exact Jaccard similarity of their shingle sets decides, and the first
line of each connected group stays. All of it is DataFrame functions.

Lines that share a band are first compared with one of them and then with a few more, which connects
most groups of near copies at the price of a few comparisons per line and settles small bands. Only
what is still apart in large bands after that is compared with all of its band. Most comparisons end
at a sketch of the shingle set, which proves that two sets differ too much without reading either line.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.broadcast import broadcast_if_small
from tidemill.operators.components import connected_components
from tidemill.operators.storage import stored
from tidemill.sources.tables import read_table

SHINGLE = 8
SIMILARITY = 0.8
#: Pairs of similarity 0.8 meet in at least one of eight bands of four values in 98% of cases,
#: those of 0.9 in practically all.
BANDS, ROWS = 8, 4
#: So many neighbouring shingles update the minimums of their line at once.
BLOCK = 8
#: Line ids are 8 bytes, so this many are a broadcast of at most some tens of megabytes.
MOST_IDS = 1_000_000
#: Lines of a band with which all others are compared before what is left is compared in full.
PROBES = 8
#: A sketch is this many 64-bit numbers.
SKETCH = [f"sketch_{i}" for i in range(16)]


def line_table(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``doc_id, place, line, id`` of every line with a visible character; ``id`` is a 64-bit hash."""
    lines = docs.select(F.col(key).alias("doc_id"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    lines = lines.withColumn("line", F.trim("line")).where(F.rlike("line", F.lit(r"\S")))
    return lines.withColumn("id", F.xxhash64("line"))


def shingles(line: str | Column) -> Column:
    """The distinct character shingles of a line, one from each place, as hashes; a shorter line has none."""
    def hashes(text: Column) -> Column:  # text: four bytes for each character
        n = F.greatest((F.octet_length(text) / 4).cast("int") - (SHINGLE - 1), F.lit(0))
        return F.transform(F.slice(F.sequence(F.lit(0), n), F.lit(1), n),
                           lambda at: F.xxhash64(F.substring(text, 4 * at + 1, F.lit(4 * SHINGLE))))

    # as an element of an array the text is encoded once, not once for each shingle
    return F.array_distinct(F.transform(F.array(F.encode(line, "UTF-32")), hashes)[0])


def shingle_blocks(lines: DataFrame) -> DataFrame:
    """``id`` and ``h0, h1, ...``: hashes of ``BLOCK`` neighbouring shingles, for all shingles of every line.

    The last block of a line repeats its last shingle. Shingles are cut from bytes, so that no cut counts
    characters from the start of the line: where characters differ in length, each block is first taken
    from a copy with four bytes for each.
    """
    last, wide = F.char_length("line") - SHINGLE, F.octet_length("line") > F.char_length("line")
    rows = lines.where(last >= 0).select(
        "id", last.alias("last"), wide.alias("wide"),
        F.when(wide, F.encode("line", "UTF-32")).otherwise(F.col("line").cast("binary")).alias("bytes"))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.col("last"), F.lit(BLOCK))).alias("at"))
    block = F.decode(F.substring("bytes", 4 * F.col("at") + 1, F.lit(4 * (BLOCK + SHINGLE - 1))), "UTF-32")
    rows = rows.withColumn("block", F.when(F.col("wide"), block))

    def shingle(k: int) -> Column:
        here = F.least(F.col("at") + k, F.col("last"))
        return F.when(F.col("wide"), F.substring("block", here - F.col("at") + 1, F.lit(SHINGLE)).cast("binary")).otherwise(
            F.substring("bytes", here + 1, F.lit(SHINGLE)))

    return rows.select("id", *(F.xxhash64(shingle(k)).alias(f"h{k}") for k in range(BLOCK)))


def signatures(lines: DataFrame) -> DataFrame:
    """``id`` and ``bands`` (hashes of groups of minimums) of every distinct line with shingles."""
    # each constant gives another order of the hashes, and so another random pick from the set
    orders = [F.xxhash64(F.lit(i)) for i in range(BANDS * ROWS)]
    picks = [F.min(F.least(*(F.col(f"h{k}").bitwiseXOR(order) for k in range(BLOCK)))).alias(f"m{i}")
             for i, order in enumerate(orders)]
    bands = [F.xxhash64(F.lit(b), *(F.col(f"m{b * ROWS + r}") for r in range(ROWS))) for b in range(BANDS)]
    return shingle_blocks(lines).groupBy("id").agg(*picks).select("id", F.array(*bands).alias("bands"))


def profiles(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """``id, line, size`` and a sketch of the shingle set of the lines named in ``ids``.

    Each shingle flips one bit of the sketch, so two sketches differ in at most as many bits as
    there are shingles in only one of the two sets.
    """
    texts = lines.select("id", "line").join(broadcast_if_small(ids.select(F.col("id").alias("wanted")), MOST_IDS),
                                            F.col("id") == F.col("wanted"), "left_semi")
    texts = stored(texts.groupBy("id").agg(F.first("line").alias("line")), "line-texts")
    rows = texts.select("id", F.explode(shingles("line")).alias("h"))
    flip, part = F.expr("shiftleft(1L, cast(h & 63 as int))"), F.shiftright("h", 6).bitwiseAND(len(SKETCH) - 1)
    flips = [F.coalesce(F.bit_xor(F.when(part == i, flip)), F.lit(0)).alias(name) for i, name in enumerate(SKETCH)]
    sketches = stored(rows.groupBy("id").agg(F.count("*").alias("size"), *flips), "line-sketches")
    return texts.join(sketches, "id")


def may_be_similar(x: str, y: str) -> Column:
    """False only where sizes or sketches prove that the lines ``x`` and ``y`` are not similar.

    Sets of the wanted similarity s share s of their union, so at most (1 - s) / (1 + s) of their
    summed sizes is in only one of them.
    """
    size_x, size_y = F.col(f"{x}.size"), F.col(f"{y}.size")
    differing = reduce(add, (F.bit_count(F.col(f"{x}.{name}").bitwiseXOR(F.col(f"{y}.{name}"))) for name in SKETCH))
    near_sizes = F.least(size_x, size_y) >= SIMILARITY * F.greatest(size_x, size_y) - 1e-9
    return near_sizes & ((1 + SIMILARITY) * differing <= (1 - SIMILARITY) * (size_x + size_y) + 1e-9)


def similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those pairs ``(a, b)`` of line ids whose shingle sets have the wanted Jaccard similarity."""
    both = (pairs.distinct().join(texts.select(F.col("id").alias("a"), F.col("line").alias("x"), F.col("size").alias("n_x")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("line").alias("y"), F.col("size").alias("n_y")), "b"))
    shared = F.size(F.array_intersect(shingles("x"), shingles("y")))
    # shared / (n_x + n_y - shared) >= SIMILARITY, with the costly term named once
    alike = (1 + SIMILARITY) * shared >= SIMILARITY * (F.col("n_x") + F.col("n_y")) - 1e-9
    return both.where(alike).select("a", "b")


def meeting(left: DataFrame, right: DataFrame, apart: bool) -> DataFrame:
    """Pairs ``(a, b)`` of lines that share a band and may be similar; ``apart``: of different groups only."""
    met = (F.col("l.band") == F.col("r.band")) & (F.col("l.id") != F.col("r.id")) & may_be_similar("l", "r")
    if apart:
        met &= F.col("l.own") != F.col("r.own")
    pairs = left.alias("l").join(right.alias("r"), met)
    return pairs.select(F.least("l.id", "r.id").alias("a"), F.greatest("l.id", "r.id").alias("b"))


def still_apart(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` of bands that hold several groups, with ``own``, the band's largest group ``main`` and its lines ``n``."""
    groups = connected_components(links)
    named = members.join(groups, F.col("id") == F.col("vertex"), "left").select(
        *members.columns, F.coalesce("component", "id").alias("own"))
    sizes = named.groupBy("band", "own").agg(F.count("*").alias("n"))
    main = sizes.groupBy("band").agg(F.max_by("own", F.struct("n", "own")).alias("main"), F.sum("n").alias("n"),
                                     F.count("*").alias("groups"))
    return stored(named.join(main.where(F.col("groups") > 1).drop("groups"), "band"), "bands-apart")


def line_groups(lines: DataFrame) -> DataFrame:
    """``(vertex, component)`` for all line ids that are similar to another line."""
    signed = stored(signatures(lines), "line-signatures").select("id", F.explode("bands").alias("band"))
    signed = signed.repartition("band")  # once, for both the counts and the join
    bands = signed.groupBy("band").agg(F.count("*").alias("n"), F.min("id").alias("centre")).where(F.col("n") > 1)
    members = stored(signed.join(bands, "band"), "band-members")
    texts = profiles(lines, members.select("id").distinct())
    members = stored(members.join(texts.drop("line"), "id"), "band-lines")
    centres = members.where(F.col("id") == F.col("centre"))
    links = stored(similar(meeting(centres, members, apart=False), texts), "line-links")

    # centres have met all of their band, so the others are left, where there are several
    others = members.where((F.col("n") > 2) & (F.col("id") != F.col("centre"))).drop("centre", "n")
    apart = still_apart(others, links)
    # about PROBES lines of each band, the same in all bands that they share
    step = F.greatest(F.floor(F.col("n") / PROBES), F.lit(1))
    probes = apart.where(F.pmod(F.xxhash64("id"), step) == 0)
    links = stored(links.union(similar(meeting(probes, apart, apart=True), texts)), "line-links")

    # in smaller bands every line was a probe
    apart = still_apart(apart.where(step > 1).select(others.columns), links)
    rest = similar(meeting(apart.where(F.col("own") != F.col("main")), apart, apart=True), texts)
    return connected_components(links.union(rest))


def repeated_lines(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``doc_id`` and the ``places`` (from 0) of its lines that repeat an earlier line.

    Of each group of equal or similar lines the one with the smallest document and place stays.
    """
    lines = line_table(docs, key)
    groups = line_groups(lines)
    places = stored(lines.select("doc_id", "place", "id"), "line-places")
    owners = places.groupBy("id").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "place")).alias("first"))
    owners = owners.join(groups, F.col("id") == F.col("vertex"), "left")
    owners = stored(owners.where((F.col("n") > 1) | F.col("component").isNotNull())
                    .select("id", "first", F.coalesce("component", "id").alias("own")), "line-owners")
    kept = owners.groupBy("own").agg(F.min("first").alias("kept"))
    repeated = places.join(owners.select("id", "own").join(kept, "own"), "id")
    here = F.struct("doc_id", "place")
    return repeated.where(here != F.col("kept")).groupBy("doc_id").agg(F.collect_set("place").alias("places"))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` with all its columns, ``text`` without repeated lines, and ``n_lines`` and ``n_removed``.

    Blank lines stay where they are, and so do null texts. Lines are compared without the blanks at
    their ends. Rows with the same ``key`` are taken for one document: what goes from one goes from
    all. An empty table gives an empty result.
    """
    gone = repeated_lines(docs, key).select(F.col("doc_id").alias("__doc"), F.col("places").alias("__places"))
    joined = docs.join(gone, F.col(key) == F.col("__doc"), "left")
    parts = F.split("text", "\n")
    kept = F.filter(parts, lambda line, place: ~F.array_contains("__places", place))
    text = F.when(F.col("__places").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return joined.select(
        *(text.alias(name) if name == "text" else F.col(f"`{name}`") for name in docs.columns),
        F.coalesce(F.size(parts), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("__places"), F.lit(0)).cast("long").alias("n_removed"))


def documents_without_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document's text without the lines that repeat one elsewhere."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs)
