"""Token ids of whole texts, worked out once per distinct word.

A lower-casing, white-space-dropping BPE tokenizer gives a text the ids of its white-space
separated words one after another, and closing punctuation is a piece of its own. ``WordIds``
therefore numbers the distinct words of many texts, asks the tokenizer about each once, and copies
the ids to wherever a word occurs. Texts with characters for which that could differ from the
library (control separators, a letter that changes its length in lower case, special-token
strings) go to the library whole.
"""

from __future__ import annotations

import os
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers

WHOLE_TEXT_ONLY = ["\x0b", "\x1c", "\x1d", "\x1e", "\x1f", "\x85", "İ", "<|"]
TAIL = ".,;:!?"
WORDS_AT_ONCE = 500
CHARACTERS_AT_ONCE = 2_000_000


class WordIds:
    """Encodes texts with the tokenizer given as the text of its JSON file.

    Ids are returned as little-endian unsigned 32-bit integers, one ``bytes`` object per text.
    """

    def __init__(self, tokenizer_json: str, max_words: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = False
        self.lower_case = Tokenizer.from_str(tokenizer_json)
        self.lower_case.normalizer = normalizers.Sequence([])
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
        self.max_words = max_words
        self.known: dict[str, bytes] = {"": b""}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each whole text."""
        out, some, size = [], [], 0
        for text in texts:
            some.append(text)
            size += len(text)
            if size > CHARACTERS_AT_ONCE:
                out += self._encode(some)
                some, size = [], 0
        return out + self._encode(some) if some else out

    def _encode(self, texts: list[str]) -> list[bytes]:
        plain = [normalize("NFC", text) for text in texts]  # which can make such a letter of two characters
        whole = [i for i, text in enumerate(plain) if any(x in text for x in WHOLE_TEXT_ONLY)]
        direct = dict(zip(whole, _direct(self.tokenizer, [texts[i] for i in whole])))
        for i in whole:
            plain[i] = ""
        words = pc.utf8_split_whitespace(pa.array(plain, pa.large_string()))
        numbered = words.values.dictionary_encode()
        lower = pc.utf8_lower(numbered.dictionary)
        stems = pc.utf8_rtrim(lower, characters=TAIL)
        # where the letters end; other words are looked up as they are
        parted = pc.utf8_is_alpha(stems)
        stems = pc.if_else(parted, stems, lower).dictionary_encode()
        tails = pc.if_else(parted, pc.replace_substring_regex(lower, f"^[^{TAIL}]*", ""), "").dictionary_encode()
        ids = [x for part in (stems, tails) for x in self._look_up(part.dictionary.to_numpy(zero_copy_only=False).tolist())]

        parts = np.stack([stems.indices.to_numpy(), tails.indices.to_numpy() + len(stems.dictionary)], axis=1)
        place = parts[numbered.indices.to_numpy()].reshape(-1)
        lengths = np.fromiter(map(len, ids), dtype=np.int32, count=len(ids)) // 4
        own = lengths[place]
        ends = np.cumsum(own, dtype=np.int64)
        source = np.repeat((np.cumsum(lengths) - lengths)[place] - (ends - own), own)
        source += np.arange(len(source))
        joined = memoryview(np.frombuffer(b"".join(ids), dtype="<u4")[source]).cast("B")
        bounds = 4 * np.concatenate([[0], ends])[2 * words.offsets.to_numpy()]
        return [direct[i] if i in direct else bytes(joined[a:b])
                for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist()))]

    def _look_up(self, words: list[str]) -> list[bytes]:
        if len(self.known) > self.max_words:  # words asked about again are simply encoded again
            self.known = {"": b""}
        found = list(map(self.known.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None] if None in found else []
        new = [words[i] for i in missing]
        letters = [word for word in new if word.isalpha()]
        groups = [letters[i:i + WORDS_AT_ONCE] for i in range(0, len(letters), WORDS_AT_ONCE)]
        for group, ids in zip(groups, _direct(self.lower_case, [" ".join(group) for group in groups])):
            # many words are encoded as one text, and the ids cut where a word ends
            ends = (4 * np.flatnonzero(self.ends_word[np.frombuffer(ids, dtype="<u4")]) + 4).tolist()
            if len(ends) == len(group):
                self.known.update(zip(group, map(ids.__getitem__, map(slice, [0, *ends], ends))))
            else:
                self.known.update(zip(group, _direct(self.lower_case, group)))
        other = [word for word in new if not word.isalpha()]
        self.known.update(zip(other, _direct(self.lower_case, other)))
        for i in missing:
            found[i] = self.known[words[i]]
        return found


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> WordIds:
    """An encoder that later tasks of the same Python worker use again, with the words it knows."""
    return WordIds(tokenizer_json)


def _direct(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return [np.array(x.ids, dtype="<u4").tobytes() for x in found]
