"""The chain of the language field against enumerating all labellings, and texts that switch their language."""

from __future__ import annotations

from itertools import product

import numpy as np

from tidemill.llm import language


def test_probabilities_equal_enumeration():
    r = np.random.default_rng(6)
    sizes, k = np.array([4, 1, 3]), 3
    evidence, transitions = r.normal(0, 2, (8, k)), r.normal(0, 2, (k, k))
    parts = language.forward_backward(evidence, sizes, transitions)
    words = language.posteriors(evidence, sizes, transitions)
    second = np.array([1, 2, 3, 6, 7])
    pairs = language.pair_posteriors(*parts, transitions, second)
    for start, size in zip(np.cumsum(sizes) - sizes, sizes):
        own, both, total = np.zeros((size, k)), np.zeros((size, k, k)), 0.0
        for labels in product(range(k), repeat=int(size)):
            weight = np.exp(sum(evidence[start + i, x] for i, x in enumerate(labels)) + sum(transitions[x, y] for x, y in zip(labels, labels[1:])))
            total += weight
            for i, x in enumerate(labels):
                own[i, x] += weight
                if i:
                    both[i, labels[i - 1], x] += weight
        assert np.allclose(words[start:start + size], own / total)
        for i in range(1, size):
            assert np.allclose(pairs[second.tolist().index(start + i)], both[i] / total)


def made_up(r, alphabet: str, words: int) -> str:
    return " ".join("".join(r.choice(list(alphabet), 5)) for _ in range(words))


def test_words_of_a_switching_text_get_their_language():
    # Made-up languages that share half of their letters.
    r = np.random.default_rng(9)
    alphabets = {"one": "abcdefgh", "two": "efghijkl"}
    langs = ["one", "two"] * 150
    field = language.fit([made_up(r, alphabets[x], 80) for x in langs], langs)
    stay, switch = np.diag(field.transitions).mean(), (field.transitions[0, 1] + field.transitions[1, 0]) / 2
    assert stay > switch
    found = field.label_words(made_up(r, alphabets["one"], 40) + " efgh fghe " + made_up(r, alphabets["two"], 40))
    assert np.mean([label == "one" for _, label in found[:40]]) > 0.97
    assert np.mean([label == "two" for _, label in found[42:]]) > 0.97


def test_text_without_letters_is_undetermined():
    r = np.random.default_rng(1)
    field = language.fit([made_up(r, "abc", 50), made_up(r, "xyz", 50)], ["a", "x"])
    found, score = field.predict(["12 ² ½ ③ _", "", None, "abc abc", "٣ !"])
    assert found == ["und", "und", "und", "a", "und"] and score[0] == 0 and score[3] > 0.5
