"""Basket, graph, word and device jobs against reference SQL and recorded small examples."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidemill.plans import baskets as B
from tidemill.plans import baskets_sql as BQ
from tidemill.plans import graph as G
from tidemill.plans import text as TX


def test_sql_level_depth_covers_the_deepest_itemset(spark, sf001):
    baskets = B.basket_parse_job(spark, sf001)
    deepest = B.frequent_itemsets(baskets, 0.01).agg(F.max(F.size("items"))).first()[0]
    assert deepest < BQ.FREQUENT_DEPTH


def _four_baskets(spark):
    return B.parse_baskets(spark.createDataFrame([("a,b,c",), ("a,b,d",), ("b,c",), ("b,c",)], "line string"))


def test_recorded_itemsets_and_rules(spark):
    baskets = _four_baskets(spark)
    sets = {tuple(r.items): r.support_count for r in B.frequent_itemsets(baskets, 0.0001).collect()}
    assert sets == {("a",): 2, ("b",): 4, ("c",): 3, ("d",): 1, ("a", "b"): 2, ("a", "c"): 1, ("a", "d"): 1,
                    ("b", "c"): 3, ("b", "d"): 1, ("a", "b", "c"): 1, ("a", "b", "d"): 1}
    all_rules = B.association_rules(B.frequent_itemsets(baskets, 0.0001), 4, 0.0).collect()
    assert len(all_rules) == 22
    assert sum(1 for r in all_rules if len(r.consequent) == 2) == 6
    kept = {(tuple(r.antecedent), tuple(r.consequent)) for r in
            B.association_rules(B.frequent_itemsets(baskets, 0.4), 4, 0.6).collect()}
    assert kept == {(("a",), ("b",)), (("b",), ("c",)), (("c",), ("b",))}


def test_basket_parse_rules(spark):
    lines = spark.createDataFrame([("fresh bread, oat soup,fresh bread,Oat Soup,",), ("  ",), ("",),
                                   ("x",), ("x",)], "line string")
    rows = B.parse_baskets(lines).collect()
    assert sorted(tuple(r.items) for r in rows) == [("Oat Soup", "fresh bread", "oat soup"), ("x",), ("x",)]
    assert len({r.basket_id for r in rows}) == 3


def test_support_threshold_is_exact():
    assert B.support_threshold(0.07, 100) == 7
    assert B.support_threshold(0.0, 10) == 1


def test_report_files(spark):
    lines = spark.createDataFrame([("a,b,c",), ("a,b,d",), ("b,c",), ("b,c",)], "line string")
    out = tempfile.mkdtemp(prefix="baskets-")
    rules = sorted(r.line for r in B.basket_report(lines, out, 0.4, 0.6).collect())
    assert rules == ["[a] => b\t(0.500000, 1.000000)", "[b] => c\t(0.750000, 0.750000)",
                     "[c] => b\t(0.750000, 1.000000)"]
    assert spark.read.text(os.path.join(out, "count")).first()[0] == "4"
    assert sorted(r.value for r in spark.read.text(os.path.join(out, "itemsets")).collect()) == \
        ["a\t2", "a,b\t2", "b\t4", "b,c\t3", "c\t3"]


def test_pagerank_recorded_example(spark):
    edges = spark.createDataFrame([(1, 2), (1, 3), (2, 1), (3, 4)], "src bigint, dst bigint")
    ranks = {r.vertex_id: round(r.rank, 6) for r in G.pagerank(edges, 9, 0.85).collect()}
    assert ranks == {1: 0.444074, 4: 0.444074, 2: 0.338731, 3: 0.338731}


def test_graph_recorded_example(spark):
    v = spark.createDataFrame([(3, "rxin", "student"), (7, "jgonzal", "postdoc"), (5, "franklin", "prof"),
                               (2, "istoica", "prof")], "vertex_id bigint, name string, role string")
    e = spark.createDataFrame([(3, 7, "collab"), (5, 3, "advisor"), (2, 5, "colleague"), (5, 7, "pi"), (5, 9, None)],
                              "src bigint, dst bigint, relation string")
    g = G.build_graph_vertices(v, e)
    assert g.count() == 5
    counts = G.graph_filter_counts(g, e, "postdoc").first()
    assert (counts.role_vertices, counts.descending_edges) == (1, 1)
    t = {(r.src, r.dst): r.sentence for r in G.graph_triplets(g, e).collect()}
    assert t[(3, 7)] == "rxin is the collab of jgonzal" and t[(5, 9)] is None


def test_word_count_rules(spark):
    docs = spark.createDataFrame([("welcome to spark\r\nthis my first spark app\r",), ("a  b\tc\r\r",)], "text string")
    got = {r.word: r.n for r in TX.word_count(docs).collect()}
    assert got["spark"] == 2 and got["app"] == 1 and got["b\tc\r"] == 1 and "" not in got
    top = TX.top_words(docs, 2).collect()
    assert [(r.rank, r.word, r.n) for r in top] == [(1, "spark", 2), (2, "a", 1)]


def _python_pagerank(edges, iterations=9, damping=0.85):
    links = sorted(set(edges))
    out = {}
    for s, _ in links:
        out[s] = out.get(s, 0) + 1
    ranks = {s: 1.0 for s in out}
    for _ in range(iterations):
        nxt = {}
        for s, d in links:
            if s in ranks:
                nxt[d] = nxt.get(d, 0.0) + ranks[s] / out[s]
        ranks = {v: (1 - damping) + damping * c for v, c in nxt.items()}
    return ranks


def test_pagerank_with_a_hub(spark):
    # A made-up graph where vertex 0 links to most vertices: a hub that is salted.
    edges = [(0, d) for d in range(1, 300)] + [(d, (d * 7) % 50) for d in range(1, 120)] + [(5, 0), (9, 0)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.vertex_id: r.rank for r in G.pagerank(df).collect()}
    want = _python_pagerank(edges)
    assert set(got) == set(want)
    assert all(abs(got[v] - want[v]) < 1e-9 for v in want)


def test_document_sentence_stats(spark):
    # Made-up documents: two English sentences, one German sentence, an empty text, a null.
    docs = spark.createDataFrame(
        [(1, "en", "The cat sat. It was happy!"), (2, "de", "Das ist gut."), (3, "en", ""), (4, "en", None)],
        "doc_id long, lang string, text string")
    got = {r.doc_id: (r.sentences, r.words) for r in TX.document_sentence_stats(docs).collect()}
    assert got == {1: (2, 6), 2: (1, 3), 3: (0, 0)}
