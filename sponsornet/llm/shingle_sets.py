"""Texts as sets of word shingles, each shingle a 64-bit hash."""

from __future__ import annotations

import numpy as np
import xxhash

# Words whose hashes a task remembers at a time.
KNOWN_WORDS = 200_000
# Odd factors that spread a shingle's words, and then its bits, over 64 bits.
FACTOR = np.uint64(0x9E3779B97F4A7C15)
MIXER = np.uint64(0xD6E8FEB86659FD93)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def mix(values: np.ndarray) -> np.ndarray:
    """``values`` with their bits spread, so that any of them can serve as a random choice."""
    values = (values ^ (values >> np.uint64(32))) * MIXER
    return values ^ (values >> np.uint64(29))


class Shingles:
    """Turns texts into sorted arrays of distinct shingle hashes.

    Words are separated by ASCII white space and compared after lower-casing
    A-Z. A text with fewer words than a shingle is one shingle; one without
    words has none.
    """

    def __init__(self, words: int):
        self.words = words
        self._hashes = _WordHashes()

    def __call__(self, text: bytes | None) -> np.ndarray:
        words = (text or b"").lower().split()
        hashed = np.fromiter(map(self._hashes.__getitem__, words), dtype=np.uint64, count=len(words))
        span = min(self.words, len(words))
        if not span:
            return hashed
        count = len(words) - span + 1
        joined = np.full(count, span, dtype=np.uint64)
        for k in range(span):
            joined = joined * FACTOR + hashed[k:k + count]
        return np.unique(mix(joined))


def set_name(items: np.ndarray) -> int:
    """A 64-bit name of a set, equal for equal sets; 0 for the empty one."""
    return xxhash.xxh3_64_intdigest(items.tobytes()) if len(items) else 0
