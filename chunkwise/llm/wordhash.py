"""Hashes of words and of runs of words, computed on whole Arrow columns.

Texts are taken as bytes, where words are the stretches between white space.
Every step works on arrays of bounded length, so a very long text needs no
more memory for its bytes than many short ones; only the hashes of its words,
8 bytes each, are held together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

STEP = 1 << 17
ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the result depends on every bit given."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_POWERS = mix(np.arange(1, 1025, dtype=np.uint64) * ODD) | np.uint64(1)


def _factors(places: np.ndarray) -> np.ndarray:
    """A random odd factor for each place in a word."""
    if places.size and places.max() >= len(_POWERS):
        return mix((places + np.uint64(1)) * ODD) | np.uint64(1)
    return _POWERS[places.astype(np.int64)]


def _byte_classes(fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    codes = np.arange(256)
    white = (codes == 32) | ((codes >= 9) & (codes <= 13))
    folded = np.where(fold_case & (codes >= 65) & (codes <= 90), codes + 32, codes)
    return white, mix((folded + 1).astype(np.uint64) * ODD)


def word_hashes(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every word, and for each text the place of its first (one more at the end).

    A null text has no words.  With ``fold_case``, A to Z count as a to z.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[:offsets[-1]]
    white, values = _byte_classes(fold_case)
    hashes: list[np.ndarray] = []
    starts: list[np.ndarray] = []
    carry, length = np.uint64(0), 0  # of a word that goes on in the next step
    at = int(offsets[0])
    while at < len(data):
        end = min(at + STEP, len(data))
        part = data[at:end]
        gap = white[part]
        cuts = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, end)] - at
        first = ~gap
        first[1:] &= gap[:-1]
        if length:
            first[0] = False
        cuts = cuts[cuts < len(part)]
        first[cuts] = ~gap[cuts]
        if length and (gap[0] or first[0]):  # the word ended with the last step
            hashes.append(np.array([carry]))
            carry, length = np.uint64(0), 0
        begins = np.flatnonzero(first)
        inside = np.flatnonzero(~gap)
        word = np.cumsum(first)[inside]  # 0: the word carried over
        begin = np.concatenate(([-length], begins))[word]
        terms = values[part[inside]] * _factors((inside - begin).astype(np.uint64))
        if inside.size:
            edge = np.flatnonzero(np.diff(word, prepend=-1))
            sums = np.add.reduceat(terms, edge)
            if word[0] == 0:
                sums[:1] += carry
            if gap[-1]:
                carry, length = np.uint64(0), 0
            else:
                carry, sums = sums[-1], sums[:-1]
                length = int(len(part) - begin[-1])
            hashes.append(sums)
        starts.append(begins + at)
        at = end
    if length:
        hashes.append(np.array([carry]))
    every = np.concatenate(starts) if starts else np.empty(0, np.int64)
    found = mix(np.concatenate(hashes)) if hashes else np.empty(0, np.uint64)
    return found, np.searchsorted(every, offsets)


def runs_of(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of every run of ``n`` words that starts in the array and fits in it."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    size = len(words) - n + 1
    total = np.zeros(size, np.uint64)
    for k in range(n):
        total += words[k:k + size] * _POWERS[k]
    return mix(total)


def batches(texts: pa.Array, most_bytes: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``most_bytes`` each; a longer text stands alone."""
    sizes = np.cumsum(np.asarray(pc.binary_length(texts).fill_null(0), dtype=np.int64))
    at = 0
    while at < len(texts):
        before = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, before + most_bytes, side="right")))
        yield at, end
        at = end
