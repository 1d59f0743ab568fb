"""The draw against a version that counts every run of words by itself."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from tidemill.llm import resampling, slices

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}
SCHEMA = "doc_id long, text string, score string, place long, n_words long, bucket long"


def runs(text):
    words = WORD.findall((text or "").translate(LOWER))
    return len(words), [zlib.crc32(" ".join(words[i:i + k]).encode()) % 10_000
                        for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def expected(docs, target):
    found = [(i, *runs(text)) for i, text in docs]
    s = Counter(b for _, _, own in found for b in own)
    t = Counter(b for text in target for b in runs(text)[1])
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in s}
    out, fit = {}, []
    for i, n, own in found:
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in own)
        out[i] = [i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None]
        if n >= 20:
            fit.append(i)
    for place, i in enumerate(sorted(fit, key=lambda i: (-out[i][3], i))[:len(fit) // 20]):
        out[i][4] = place + 1
    return sorted(map(tuple, out.values()))


def test_draw_equals_counting_every_run(spark, monkeypatch):
    monkeypatch.setattr(resampling, "WORDS", 50)  # runs cross the parts
    monkeypatch.setattr(slices.text_slices, "__defaults__", (0, 2000))
    r = np.random.default_rng(5)
    words = ["the", "The", "élan", "x1", "ΑΒ", "don't", "a-b", " ", "zu", "Ärger"]
    texts = [" ".join(r.choice(words, r.integers(0, 60))) for _ in range(300)]
    texts += [None, "", "...", "one", " lead and trail. ", " ".join(r.choice(words, 5000)), texts[0]]
    docs = list(enumerate(texts))
    target = ["the x1 zu", None, "Ärger the the"]
    got = resampling.resample(spark.createDataFrame([(i, t, "x", 1, 1, 1) for i, t in docs], SCHEMA),
                              spark.createDataFrame([(t,) for t in target], "text string"))
    assert sorted(map(tuple, got.collect())) == expected(docs, target)


def test_empty_tables_and_missing_keys(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert resampling.resample(none, none).count() == 0
    rows = spark.createDataFrame([(None, "a " * 30, "x", 1, 1, 1)] * 20 + [(5, "b", "x", 1, 1, 1)], SCHEMA)
    got = resampling.resample(rows, none).collect()
    assert len(got) == 21 and [r["rank"] for r in got if r["rank"]] == [1]
