"""Word hashes: words are runs of anything but ASCII white space, A-Z lower-cased."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of the words of a UTF-8 text, in order."""
    words = text.lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every bit."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


def shingle_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``length`` words; a shorter text
    gives one shingle of all its words, a text without words none."""
    if not len(words):
        return words
    length = min(length, len(words))
    total = np.zeros(len(words) - length + 1, np.uint64)
    for i in range(length):
        total = mixed(total ^ words[i:len(words) - length + 1 + i])
    total.sort()
    return total[np.append(True, total[1:] != total[:-1])]


def range_cuts(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Where sorted hashes pass from one of ``parts`` equal ranges to the next."""
    step = (1 << 64) // parts + 1
    return np.concatenate([[0], np.searchsorted(hashes, np.array([step * p for p in range(1, parts)], np.uint64)), [len(hashes)]])
