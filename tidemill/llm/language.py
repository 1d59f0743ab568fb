"""Language identification with a linear-chain conditional random field.

Every word of a text gets a label. What speaks for a language is the word's affixes, its character
n-grams and, for frequent words, the word itself; learned transitions say how seldom a text
switches. Forward-backward gives each word's label probabilities in the light of the whole text,
and a document's language is the one with the highest mean over its words, so a text with a
foreign passage is still named by what most of it is written in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.broadcast import broadcast_if_small
from tidemill.sources.tables import read_table

UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
#: Rows of the weight table that character n-grams share by hash.
NGRAM_ROWS = 2 ** 17
#: Labelled documents of each language that the model is fitted to, about; drawn by a hash of key and
#: text. A language with fewer gives all it has.
SAMPLE = 750
#: Words that get a weight of their own if they occur this often in the sample.
LEXICON_COUNT = 5
SPLICE = 64


@dataclass
class Field:
    """A fitted model: weights of n-grams and lexicon words per label, and of label transitions."""

    labels: list[str]
    lexicon: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language and its mean probability for each text."""
        known = [bool(self.labels) and bool(text) and bool(LETTER.search(text)) for text in texts]
        if not any(known):
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        words, place, sizes = split_words([text if ok else "" for text, ok in zip(texts, known)])
        features, owner = word_features(words, self.lexicon)
        evidence = emissions(self.weights, features, owner, len(words))
        lettered = np.bincount(owner, minlength=len(words)) > 0
        chance = posteriors(evidence[place], sizes, self.transitions)
        chance *= lettered[place][:, None]
        sums = np.concatenate([np.zeros((1, len(self.labels))), np.cumsum(chance, axis=0)])
        ends = np.cumsum(sizes)
        total = sums[ends] - sums[ends - sizes]
        share = total / np.maximum(total.sum(axis=1, keepdims=True), 1e-12)
        best = share.argmax(axis=1)
        score = np.clip(share[np.arange(len(best)), best], 0, 1)
        return ([self.labels[b] if ok else UNKNOWN for b, ok in zip(best, known)],
                [float(s) if ok else 0.0 for s, ok in zip(score, known)])


    def label_words(self, text: str) -> list[tuple[str, str]]:
        """Each lower-case word of ``text`` with its most probable language in the light of the whole text."""
        words, place, sizes = split_words([text])
        if not self.labels or not len(place):
            return [(words[i], UNKNOWN) for i in place]
        evidence = emissions(self.weights, *word_features(words, self.lexicon), len(words))
        best = posteriors(evidence[place], sizes, self.transitions).argmax(axis=1)
        return [(words[i], self.labels[b]) for i, b in zip(place, best)]


def split_words(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct lower-case words, the number of each word in turn, and the words in each text."""
    split = pc.utf8_split_whitespace(pc.utf8_lower(pa.array(texts, pa.large_string())))
    numbered = split.values.dictionary_encode()
    return numbered.dictionary.to_pylist(), numbered.indices.to_numpy(), np.diff(split.offsets.to_numpy())


def word_features(words: list[str], lexicon: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Weight rows of every word's features, and which word each belongs to.

    Words stand between marks, so n-grams with a mark are prefixes and suffixes. Words without a
    letter have no features.
    """
    text = "".join(f"\x02{word}\x03" if LETTER.search(word) else "\x02\x03" for word in words)
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    word = np.cumsum(code == 2) - 1
    empty = np.bincount(word, minlength=len(words))[word] == 2
    rows, owners = [], []
    key = code.copy()
    for n in (2, 3, 4):
        key = key[:-1] * np.uint64(0x9E3779B97F4A7C15) + code[n - 1:]
        inside = (word[:len(key)] == word[n - 1:]) & ~empty[:len(key)]
        if n == 4:  # only affixes of three letters
            inside &= (code[:len(key)] == 2) | (code[n - 1:] == 3)
        mixed = (key[inside] ^ (key[inside] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        rows.append((mixed >> np.uint64(47)).astype(np.int64) % NGRAM_ROWS)
        owners.append(word[:len(key)][inside])
    listed = [(i, lexicon[w]) for i, w in enumerate(words) if w in lexicon]
    rows.append(np.array([NGRAM_ROWS + row for _, row in listed], dtype=np.int64))
    owners.append(np.array([i for i, _ in listed], dtype=np.int64))
    return np.concatenate(rows), np.concatenate(owners)


def emissions(weights: np.ndarray, features: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Each word's evidence for each label."""
    return np.stack([np.bincount(owner, weights=weights[features, k], minlength=n)
                     for k in range(weights.shape[1])], axis=1)


def forward_backward(evidence: np.ndarray, sizes: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What each word says by itself, with all words before it, and what those after it say, for each label.

    All texts are walked side by side. Every row has a scale of its own.
    """
    chance = np.exp(evidence - evidence.max(axis=1, keepdims=True))
    order = np.argsort(-sizes, kind="stable")
    first = (np.cumsum(sizes) - sizes)[order]
    longest = int(sizes.max()) if len(sizes) else 0
    running = np.searchsorted(-sizes[order], -np.arange(longest), side="left")  # texts longer than t
    step = np.exp(transitions)
    forward, backward = np.empty_like(chance), np.ones_like(chance)
    for t in range(longest):
        at = first[:running[t]] + t
        now = chance[at] if t == 0 else chance[at] * (forward[at - 1] @ step)
        forward[at] = now / now.sum(axis=1, keepdims=True)
    for t in range(longest - 2, -1, -1):
        at = first[:running[t + 1]] + t
        now = (chance[at + 1] * backward[at + 1]) @ step.T
        backward[at] = now / now.sum(axis=1, keepdims=True)
    return chance, forward, backward


def posteriors(evidence: np.ndarray, sizes: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Label probabilities of each word in the light of its whole text."""
    _, forward, backward = forward_backward(evidence, sizes, transitions)
    both = forward * backward
    return both / np.maximum(both.sum(axis=1, keepdims=True), 1e-300)


def pair_posteriors(chance: np.ndarray, forward: np.ndarray, backward: np.ndarray, transitions: np.ndarray,
                    second: np.ndarray) -> np.ndarray:
    """Probabilities of the label pairs of the words before ``second`` and ``second`` themselves."""
    pair = forward[second - 1][:, :, None] * np.exp(transitions) * (chance * backward)[second][:, None, :]
    return pair / np.maximum(pair.sum(axis=(1, 2), keepdims=True), 1e-300)


def fit(texts: list[str], langs: list[str], passes: int = 3, rate: float = 0.3, seed: int = 7) -> Field:
    """Fit the field by stochastic gradient ascent on the likelihood of labelled word sequences.

    Sequences are runs of words spliced from several documents, each word with its document's
    label, so that the transitions see switches.
    """
    labels = sorted(set(langs))
    words, place, sizes = split_words(texts)
    counts = np.bincount(place, minlength=len(words)) if len(place) else np.zeros(len(words))
    frequent = [w for w, c in zip(words, counts) if c >= LEXICON_COUNT and LETTER.search(w)]
    lexicon = {w: i for i, w in enumerate(frequent)}
    k = len(labels)
    field = Field(labels, lexicon, np.zeros((NGRAM_ROWS + len(lexicon), k)), np.zeros((k, k)))
    features, owner = word_features(words, lexicon)
    by_word = np.argsort(owner, kind="stable")
    features, per_word = features[by_word], np.bincount(owner, minlength=len(words))
    first = np.cumsum(per_word) - per_word
    label = np.repeat([labels.index(x) for x in langs], sizes)
    random = np.random.default_rng(seed)
    squares, transition_squares = np.full_like(field.weights, 1e-6), np.full((k, k), 1e-6)
    run = SPLICE // 4
    starts = np.arange(0, max(len(place) - run, 1), run)
    for _ in range(passes):
        mixed = random.permutation(starts)
        for i in range(0, len(mixed), 1_024):
            some = mixed[i:i + 1_024]
            some = some[:len(some) // 4 * 4] if len(some) >= 4 else some
            at = (some[:, None] + np.arange(min(run, len(place)))).ravel()
            length = min(SPLICE, len(at))
            number = place[at]
            own = per_word[number]
            rows = features[np.repeat(first[number] - (np.cumsum(own) - own), own) + np.arange(own.sum())]
            token = np.repeat(np.arange(len(at)), own)
            evidence = emissions(field.weights, rows, token, len(at))
            lengths = np.full(len(at) // length, length)
            used = lengths.sum()
            parts = forward_backward(evidence[:used], lengths, field.transitions)
            both = parts[1] * parts[2]
            truth = np.eye(k)[label[at[:used]]]
            gap = np.zeros((len(at), k))
            gap[:used] = truth - both / both.sum(axis=1, keepdims=True)
            touched, where = np.unique(rows, return_inverse=True)
            gradient = np.stack([np.bincount(where, weights=gap[token, j], minlength=len(touched)) for j in range(k)], axis=1)
            squares[touched] += gradient ** 2
            field.weights[touched] += rate * gradient / np.sqrt(squares[touched])
            second = np.flatnonzero(np.arange(used) % length)
            seen = truth[second - 1].T @ truth[second]
            slope = (seen - pair_posteriors(*parts, field.transitions, second).sum(axis=0)) / max(used, 1)
            transition_squares += slope ** 2
            field.transitions += rate * slope / np.sqrt(transition_squares)
    return field


def held_out(key: str = "doc_id") -> Column:
    """A fixed fifth of all keys, which fitting never sees."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def fit_to_sample(docs: DataFrame, sample: int = SAMPLE) -> Field:
    """Fit to about ``sample`` labelled documents of each language outside the held-out fifth.

    So a language is learned however small its share of the documents is.
    """
    labelled = docs.where(~F.coalesce(held_out(), F.lit(False)) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    shares = labelled.groupBy(F.col("lang").alias("label")).agg(F.least(F.lit(1.0), sample / F.count("*")).alias("share"))
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(2 ** 30))
    drawn = labelled.join(broadcast_if_small(shares), (F.col("lang") == F.col("label")) & (place < F.col("share") * 2 ** 30))
    rows = drawn.select("doc_id", "text", "lang").collect()
    rows.sort(key=lambda row: (row["doc_id"] is None, row["doc_id"], row["text"]))
    if not rows:
        return Field([], {}, np.zeros((NGRAM_ROWS, 0)), np.zeros((0, 0)))
    return fit([row["text"] for row in rows], [row["lang"] for row in rows])


def identify(docs: DataFrame, field: Field, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every row of ``docs``.

    Texts that are null or have no letter get ``und`` and score 0, as does everything if the field was
    fitted to nothing. Repeated rows are all returned; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(  # its size is set by SAMPLE and the number of languages
        (field.labels, field.lexicon, field.weights.astype(np.float32), field.transitions))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Field(*shared.value)
        for batch in batches:
            for i in range(0, batch.num_rows, 4_000):
                some = batch.slice(i, 4_000)
                langs, scores = own.predict(some.column(2).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), some.column(1), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                    names=["doc_id", "held_out", "lang_pred", "score"])

    rows = docs.select(F.col(key).alias("doc_id"), F.coalesce(held_out(key), F.lit(False)).alias("held_out"),
                       F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, held_out boolean, lang_pred string, score double")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, from a model fitted to the labelled ones."""
    docs = read_table(spark, base, "documents")
    return identify(docs, fit_to_sample(docs))
