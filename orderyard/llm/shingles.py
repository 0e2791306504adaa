"""Hashes of word shingles, computed on the UTF-8 bytes of whole texts."""

from __future__ import annotations

import numpy as np

_BYTES = np.arange(256)
_IS_SPACE = (_BYTES == 0x20) | (_BYTES >= 0x09) & (_BYTES <= 0x0D)
#: Lower case for A-Z only; 1 is added so that no byte counts as nothing.
_VALUE = (np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES) + 1).astype(np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        _powers = np.multiply.accumulate(np.full(2 * n, _BASE, np.uint64))
    return _powers


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash per word, in order; words are runs of characters other than ASCII white space."""
    data = np.frombuffer(text, np.uint8)
    inside = np.concatenate([[False], ~_IS_SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    if not len(edges):
        return np.empty(0, np.uint64)
    lengths = edges[1::2] - edges[::2]
    starts = np.cumsum(lengths) - lengths
    place = np.arange(starts[-1] + lengths[-1]) - np.repeat(starts, lengths)
    values = _VALUE[data[inside[1:-1]]] * _power_table(int(lengths.max()))[place]
    return mix(np.add.reduceat(values, starts))


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of so many words; of a shorter text, the hash of all its words."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    words = min(words, len(hashes))
    last = len(hashes) - words + 1
    shingles = hashes[:last]
    for i in range(1, words):
        shingles = mix(shingles * _BASE + hashes[i:last + i])
    return np.unique(shingles)
