"""Simple-8b coding of token ids.

A 64-bit word holds a 4-bit selector and 60 bits of ids. The selector says how many ids share
the 60 bits, from thirty ids of two bits to two ids of thirty, so runs of small ids take less
room. An id of ``ESCAPED`` or more is stored apart, and the largest value of its place marks
where it belongs. All words with the same selector are read by one vectorised step.
"""

from __future__ import annotations

import numpy as np

#: Ids in a word, by selector; each takes 60 / n bits.
COUNTS = np.array([30, 20, 15, 12, 10, 6, 5, 4, 3, 2])
#: Ids from here on cost less as an escape than by making their neighbours' places wider.
ESCAPED = 2 ** 15 - 1


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``ids`` (unsigned 32-bit) as 64-bit words and the list of escaped ids."""
    n = len(ids)
    escaped = ids >= ESCAPED
    value = np.where(escaped, 0, ids).astype(np.uint64)
    taken = np.full(n, 2, dtype=np.int64)
    selector = np.full(n, len(COUNTS) - 1, dtype=np.uint8)
    for k in range(len(COUNTS) - 2, -1, -1):
        count, wide = int(COUNTS[k]), value >= (1 << (60 // int(COUNTS[k]))) - 1
        before = np.zeros(n + count + 1, dtype=np.int32)
        np.cumsum(wide, out=before[1:n + 1])
        before[n + 1:] = before[n]
        fits = before[count:count + n] == before[:n]
        if not fits.any():  # then still more ids don't fit into a word either
            break
        taken[fits], selector[fits] = count, k
    starts, at, steps = [], 0, taken.tolist()
    while at < n:
        starts.append(at)
        at += steps[at]
    start = np.array(starts, dtype=np.int64)
    chosen = selector[start]
    words = chosen.astype(np.uint64) << np.uint64(60)
    padded = np.concatenate([value, np.zeros(int(COUNTS[0]), dtype=np.uint64)])
    marks = np.concatenate([escaped, np.zeros(int(COUNTS[0]), dtype=bool)])
    for k in np.unique(chosen):
        rows, count = np.flatnonzero(chosen == k), int(COUNTS[k])
        bits, top = 60 // count, np.uint64((1 << (60 // count)) - 1)
        for i in range(count):
            place = start[rows] + i
            words[rows] |= np.where(marks[place], top, padded[place]) << np.uint64(bits * i)
    return words, ids[escaped].astype(np.uint32)


def decode(words: np.ndarray, escapes: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids that ``encode`` was given."""
    chosen = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[chosen]
    start = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), dtype=np.uint32)
    marked = np.zeros(len(out), dtype=bool)
    for k in np.unique(chosen):
        rows, count = np.flatnonzero(chosen == k), int(COUNTS[k])
        bits, top = 60 // count, np.uint64((1 << (60 // count)) - 1)
        for i in range(count):
            value = (words[rows] >> np.uint64(bits * i)) & top
            out[start[rows] + i] = value
            marked[start[rows] + i] = value == top
    out, marked = out[:n], marked[:n]
    out[marked] = escapes
    return out
