"""The corpus operators against brute-force versions on small rows, odd ones included."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tidemill.llm import (fuzzy_lines, host_rules, jobs, language, mixing, packing, passages, piece_counts,
                          simhash, simple8b, token_files, vptree)
from tidemill.llm.word_ids import WordIds

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, shard string, id long"


def prose(seed: int, words: int) -> str:
    """Made-up words with little in common between seeds."""
    r = np.random.default_rng(seed)
    return " ".join("".join(r.choice(list("abcdefghijklmnop"), 6)) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Texts made up for the tests, in columns whose names the operators use themselves."""
    long = prose(1, 6000)
    texts = [None, "", " \n ", "a", "A  b\tc\x0bd", "!!! 123", "don't STOP <|endoftext|> x", "İstanbul ΑΣ. \x1c é",
             long, long, prose(2, 300), prose(2, 300) + " end", prose(3, 40) + "\n" + prose(4, 40),
             prose(5, 40) + "\n" + prose(4, 40), prose(6, 50) + " " + prose(3, 40), "▁a ▁ b  c "]
    return [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", "x", i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(jobs.tokenizer_file(jobs.WORD_TOKENIZER), encoding="utf-8") as f:
        return f.read()


@pytest.fixture(scope="module")
def expected_ids(rows, tokenizer_json):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    found = tokenizer.encode_batch([r[1] or "" for r in rows], add_special_tokens=False)
    return {r[0]: np.array([*x.ids, 2], dtype="<u4") for r, x in zip(rows, found)}


def test_word_ids_equal_the_library(tokenizer_json):
    r = np.random.default_rng(3)
    alphabet = list("aB .,'!\n\t12é́Σσ|<>가日İI\u0307")
    texts = ["".join(r.choice(alphabet, r.integers(0, 40))) for _ in range(3000)]
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(texts, add_special_tokens=False)
    got = WordIds(tokenizer_json, max_words=50).encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in got] == [x.ids for x in expected]


def test_token_counts_equal_the_library(docs, rows):
    with open(jobs.tokenizer_file(jobs.PIECE_MODEL), "rb") as f:
        model = f.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in piece_counts.count_tokens(docs, model).collect()}
    for i, text, *_ in rows:
        n = len(library.encode(text or ""))
        assert got[i] == (len((text or "").encode()), n, n > 4096)


@pytest.mark.parametrize("top", [3, 300, 32_768, 49_408, 2 ** 32 - 1])
def test_simple8b_round_trip(top):
    r = np.random.default_rng(top)
    for n in (0, 1, 2, 31, 5000):
        ids = r.integers(0, top, n).astype(np.uint32)
        assert (simple8b.decode(*simple8b.encode(ids), n) == ids).all()


def test_token_files_round_trip(spark, docs, tmp_path, tokenizer_json, expected_ids):
    path = str(tmp_path / "ids")
    token_files.write_token_files(docs, path, tokenizer_json, 2)
    got = token_files.document_digests(token_files.read_token_files(spark, path)).orderBy("doc_id").collect()
    start = 0
    for row in got:
        ids = expected_ids[row.doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert len(got) == len(expected_ids)


def test_packing_holds_every_token_once(docs, tokenizer_json, expected_ids):
    pieces = packing.pack_documents(docs, tokenizer_json, 2, with_ids=True).collect()
    parts, windows = {}, {}
    for p in pieces:
        assert p.ids_crc32 == zlib.crc32(p.ids) and len(p.ids) == 4 * p.length
        parts.setdefault(p.doc_id, []).append((p.start, bytes(p.ids)))
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert {d: b"".join(x for _, x in sorted(v)) for d, v in parts.items()} == {
        d: x.tobytes() for d, x in expected_ids.items()}
    lengths = []
    for own in windows.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        lengths.append(at)
    assert max(lengths) <= 4096 and sum(n < 4096 for n in lengths) <= 1


def test_documents_of_a_topic_share_a_shard(spark):
    r = np.random.default_rng(9)
    common, rows = prose(20, 400).split(), []
    for i in range(1000):  # 50 topics of 20 documents
        own = prose(100 + i % 50, 5).split()
        rows.append((i, " ".join([*r.choice(common, 60), *r.choice(own, 12), *prose(1000 + i, 5).split()])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    shards = {row.doc_id: row.shard for row in packing.deal_documents(docs, 20_000).collect()}
    assert len(shards) == 1000 and len(set(shards.values())) > 10
    pairs = [shards[i] == shards[j] for i in range(1000) for j in range(i % 50, i, 50)]
    assert np.mean(pairs) > 0.5


def test_large_topics_are_split(spark):
    docs = spark.createDataFrame([(1, prose(21, 50))] * 2000, "doc_id long, text string")
    sizes = packing.deal_documents(docs, 20_000).groupBy("shard").count().collect()
    assert sum(x["count"] for x in sizes) == 2000 and max(x["count"] for x in sizes) < 500


def test_bm25_prefers_shared_words():
    texts = ["red fox runs", "blue sea", "red fox sleeps", "blue sky"]
    scores = packing.Bm25(texts).scores(0)
    assert scores[2] > scores[1] == scores[3] == 0


def test_quality_measures(docs, rows):
    got = {r.doc_id: r for r in host_rules.judge_documents(docs).collect()}
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        runs = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        covered = {k + j for k in range(len(words) - 4) if runs[tuple(words[k:k + 5])] > 1 for j in range(5)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert got[i].base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (got[i].base_failed and got[i].kept)
    assert host_rules.repeated_words("a b c d e x a b c d e".split()) == 10


def test_bad_host_costs_only_documents_that_fail_a_rule(spark):
    good = prose(8, 60)
    bad = " ".join(f"# {w}" for w in prose(9, 60).split())
    rows = [(i, bad, "bad") for i in range(40)] + [(40, good, "bad"), (41, bad, "good")] + [
        (i, good, "good") for i in range(50, 150)]
    got = dict(host_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
               .select("doc_id", "kept").collect())
    assert not any(got[i] for i in range(40)) and got[40] and got[41] and got[60]


def test_mix_meets_its_targets(spark):
    rows = [(i, " ".join(["w"] * (1 + i * 7 % 50)), [None, "a", "b", "c"][i % 4]) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = mixing.place_documents(docs)
    targets = {r.source: r for r in mixing.source_targets(sizes).collect()}
    assert sum(r.target for r in targets.values()) == pytest.approx(1.5 * sum(r.source_size for r in targets.values()))
    taken = mixing.mix_documents(docs).groupBy("source").agg(F.sum(mixing.word_count())).collect()
    for source, words in taken:
        assert words == pytest.approx(targets[source].target, abs=3)
    assert mixing.mix_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("long_id", [0, 1, 2])
def test_mix_fills_what_a_long_document_leaves(spark, long_id):
    rows = [(i, " ".join(["w"] * (10_000 if i == long_id else 10)), "a") for i in range(1001)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert mixing.mix_documents(docs).agg(F.sum(mixing.word_count())).first()[0] == 30_000


def test_mix_ends_when_no_untaken_document_fits(spark):
    sizes = [int(2 ** x) for x in np.random.default_rng(4).uniform(0, 12, 300)]
    # without ids, documents are told apart by their texts
    rows = [(None, f"w{i} " + "w " * (n - 1), "a") for i, n in enumerate(sizes)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = Counter(r.text for r in mixing.mix_documents(docs).collect())
    left = round(1.5 * sum(sizes)) - sum(n * len(text.split()) for text, n in taken.items())
    assert 0 <= left < min(len(text.split()) for _, text, _ in rows if taken[text] < 2)


def test_recurring_passages(docs, rows):
    words = {i: WORD.findall(text or "") for i, text, *_ in rows}
    seen = Counter(tuple(w[k:k + 35]) for w in words.values() for k in range(len(w) - 34))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in passages.drop_recurring_passages(docs).collect()}
    for i, own in words.items():
        gone = {k + j for k in range(len(own) - 34) if seen[tuple(own[k:k + 35])] > 1 for j in range(35)}
        assert got[i] == (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))


def test_vantage_point_search_is_exact(spark):
    r = np.random.default_rng(5)
    vectors = r.normal(size=(1500, 8))
    vectors[100:500] = vectors[100]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2050, [0.0] * 8), (2100, [float("nan")] + [1.0] * 7), (2150, [None] + [1.0] * 7)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vptree.nearest(vptree.build_index(df), df.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    expected = []
    for q in range(0, 1500, 50):
        score = np.round(unit @ unit[q], 12)
        score[q] = -2
        expected += [(q, i) for i in np.lexsort((np.arange(1500), -score))[:5]]
    assert [(r.query_id, r.vec_id) for r in got] == expected


def test_simhash_groups(docs, rows):
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = {}
    for i, text, *_ in rows:
        words = [w.lower() if w.isascii() else w for w in WORD.findall(text or "")]
        runs = [" ".join(words[k:k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(x, 42) for x in runs]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    component = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    component[a] = min(component[a], component[b])
    for i in prints:
        if all(ord(c) < 128 for c in rows[i][1] or ""):
            assert got[i][0] == prints[i]
        assert got[i][1] == component[i]


def test_trie_join_finds_every_group():
    r = np.random.default_rng(2)
    prints = np.repeat(r.integers(0, 2 ** 63, 30).astype(np.uint64), 20)
    for _ in range(3):
        prints ^= np.where(r.random(len(prints)) < 0.7, np.uint64(1) << r.integers(0, 64, len(prints)).astype(np.uint64), np.uint64(0))
    prints = np.unique(prints)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    group = np.arange(len(prints))
    for _ in prints:
        group = np.array([group[row].min() for row in near])
    assert (simhash.trie_links(prints, 0, 3) == group).all()


def test_language_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    field = language.fit_to_sample(docs, 400)
    joined = language.identify(docs, field).join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null")
    assert joined.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    assert field.predict([None, "", "123 !"]) == (["und"] * 3, [0.0] * 3)


def test_rare_language_is_learned(spark):
    """Words made up for the test, from one alphabet for each language."""
    r = np.random.default_rng(8)
    letters = {"aa": "abcdefgh", "bb": "ijklmnop"}
    langs = ["bb" if i % 100 == 0 else "aa" for i in range(10_000)]
    rows = [(i, " ".join("".join(r.choice(list(letters[x]), 5)) for _ in range(12)), x) for i, x in enumerate(langs)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    field = language.fit_to_sample(docs, 40)
    found = language.identify(docs, field).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    right = dict(found.groupBy("lang").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).collect())
    assert right["aa"] > 0.95 and right["bb"] > 0.95


def test_fuzzy_lines_keep_one_of_each_group(spark):
    base = prose(11, 60)
    near = base.replace(base.split()[20], "changed")
    other = prose(12, 60)
    rows = [(1, base + "\n" + other, "x"), (2, near, "x"), (3, "  " + base + " \n\nown line", "x"), (4, None, "x"), (5, "", "x"),
            (6, "own line", "x"), (7, prose(13, 60), "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line string")
    got = {r.doc_id: (r.text, r.n_removed) for r in fuzzy_lines.drop_repeated_lines(docs).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("", 1), 3: ("\nown line", 1), 4: (None, 0), 5: ("", 0), 6: ("", 1), 7: (rows[6][1], 0)}
    assert fuzzy_lines.drop_repeated_lines(docs.limit(0)).count() == 0


def test_lines_that_change_at_word_starts_meet(spark):
    """Table and log rows made up for the test: one-digit fields that all change, and a long address."""
    r = np.random.default_rng(6)
    rows = []
    for i in range(200):
        address = "https://" + "".join(r.choice(list("abcdefghijklmnop"), 152))
        first = r.integers(0, 5, 6)
        rows += [(2 * i, " ".join(map(str, first)) + " " + address), (2 * i + 1, " ".join(map(str, first + 5)) + " " + address)]
    signed = fuzzy_lines.signatures(spark.createDataFrame(rows, "id long, line string"))
    bands = {row.id: set(row.bands) for row in signed.collect()}
    assert sum(bool(bands[2 * i] & bands[2 * i + 1]) for i in range(200)) >= 0.98 * 200
    docs = spark.createDataFrame(rows[:20], "doc_id long, text string")
    assert fuzzy_lines.drop_repeated_lines(docs).agg(F.sum("n_removed")).first()[0] == 10


def test_lines_that_differ_are_compared_once(spark, monkeypatch):
    compared = []

    def none_alike(pairs, texts):
        compared.extend(map(tuple, pairs.distinct().collect()))
        return pairs.limit(0)

    monkeypatch.setattr(fuzzy_lines, "similar", none_alike)
    lines = [line for i in range(20, 25) for line in (prose(i, 60), prose(i, 60) + " end")]
    groups = fuzzy_lines.line_groups(spark.createDataFrame(list(enumerate(lines)), "id long, line string"))
    assert groups.count() == 0
    assert sorted(compared) == [(i, i + 1) for i in range(0, 10, 2)]


def test_shingles_are_hashed_in_blocks(spark):
    text = prose(16, 10)
    lines = [text[:n] for n in (*range(1, 26), 60)] + ["aä€😀" * n for n in range(1, 8)] + [text[:30] + "é" + text[30:50]]
    blocks = fuzzy_lines.shingle_blocks(spark.createDataFrame(list(enumerate(lines)), "id long, line string")).collect()
    got = {}
    for i, *hashes in blocks:
        got.setdefault(i, set()).update(h % 2 ** 64 for h in hashes)
    sets = {i: {xxhash.xxh64_intdigest(line[k:k + 8].encode(), 42) for k in range(len(line) - 7)} for i, line in enumerate(lines)}
    assert got == {i: hashes for i, hashes in sets.items() if hashes}
    assert len(blocks) == sum(-(-(len(line) - 7) // fuzzy_lines.BLOCK) for line in lines if len(line) > 7)


def test_sketches_reject_only_dissimilar_lines(spark):
    r = np.random.default_rng(5)
    lines = []
    for _ in range(60):
        words = prose(14, 40).split()
        for at in r.choice(40, r.integers(0, 9), replace=False):
            words[at] = "changed"
        lines.append(" ".join(words))
    lines = sorted({*lines, prose(15, 40), "a" * 500})
    frame = spark.createDataFrame(list(enumerate(lines)), "id long, line string")
    known = fuzzy_lines.profiles(frame, frame.select("id"))
    passed = known.alias("x").join(known.alias("y"), (F.col("x.id") < F.col("y.id")) & fuzzy_lines.may_be_similar("x", "y"))
    passed = passed.select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    found = {tuple(p) for p in fuzzy_lines.similar(passed, known).collect()}
    sets = [{line[i:i + 8] for i in range(len(line) - 7)} for line in lines]
    pairs = [(a, b) for b in range(len(lines)) for a in range(b)]
    assert found == {(a, b) for a, b in pairs if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert 0 < len(found) <= passed.count() < len(pairs)


def test_pipeline_keeps_one_of_rows_with_the_same_id(spark):
    texts = [prose(30 + i, 40) for i in range(30)]
    rows = [(None if i % 10 == 0 else i, text, "a") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows * 2, "doc_id long, text string, source string").withColumn("n_chars", F.length("text").cast("long"))
    judged = corpus_pipeline.quality(spark, docs, "")
    assert judged.count() == 60
    for stage in (corpus_pipeline.unique_lines, corpus_pipeline.unique_documents):
        assert sorted(row.text for row in stage(spark, judged, "").collect()) == sorted(texts)


def test_mix_keeps_columns_named_like_its_own(spark):
    docs = spark.createDataFrame([(i, f"a b c {i}", "s", i, "r", 5, "d") for i in range(8)],
                                 "doc_id long, text string, source string, copies int, ranges string, target int, d string")
    taken = mixing.mix_documents(docs)
    assert taken.columns == docs.columns and taken.count() == 12
    assert all(r.copies == r.doc_id and (r.ranges, r.target, r.d) == ("r", 5, "d") for r in taken.collect())
