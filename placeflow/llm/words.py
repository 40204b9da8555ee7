"""Words, word shingles and their hashes, computed inside Python tasks.

A word is a run of bytes without ASCII white space, with A-Z lower-cased.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import xxhash

#: Words a Python worker remembers the hash of before it starts afresh; bounds its memory.
REMEMBERED_WORDS = 150_000

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Word to 64-bit hash, remembered."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, text: bytes | None) -> np.ndarray:
        """The hash of each word of a text in order; none for a null text."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        words = text.lower().split() if text else []
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


@cache
def word_hashes() -> WordHashes:
    """The one table of word hashes that all tasks and columns of a Python worker share."""
    return WordHashes()


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all others (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(hashes: np.ndarray, length: int = 5) -> np.ndarray:
    """The distinct shingles of ``length`` words, sorted, as 64-bit hashes.

    A shorter text is one shingle of all its words; a text without words has none.
    """
    length = min(length, len(hashes))
    if not length:
        return np.empty(0, np.uint64)
    windows = len(hashes) - length + 1
    combined = np.zeros(windows, np.uint64)
    for i in range(length):
        combined = combined * _MULTIPLIER + hashes[i : i + windows]
    return np.unique(mix(combined))
