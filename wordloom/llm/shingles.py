"""Word shingles as sets of 64-bit hashes, and b-bit MinHash signatures of such sets.

These helpers run inside Spark tasks on one text at a time. A shingle of
``size`` consecutive words is one 64-bit number, so a whole set is a sorted
numpy array and two sets can be compared exactly up to 64-bit hash collisions
(about one in 10^11 for the largest texts).
"""

from __future__ import annotations

import numpy as np
import xxhash

_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# Bounds the memory of the word cache of one Python worker; results don't depend on it.
_CACHED_WORDS = 1 << 18
# Bounds the working memory when a very long text is hashed.
_STRIDE = 1 << 15


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_word_hashes = _WordHashes()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def seeds(count: int, start: int = 1) -> np.ndarray:
    return mix(np.arange(start, start + count, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def word_hashes(text: str | None) -> np.ndarray:
    """One number for each word. A-Z count as a-z; words end at ASCII white space."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter(map(_word_hashes.__getitem__, words), np.uint64, len(words))


def shingles_in_order(hashed: np.ndarray, size: int) -> np.ndarray:
    """One number for each run of ``size`` words; fewer words are one run, no words none."""
    if not len(hashed):
        return hashed
    size = min(size, len(hashed))
    factors = seeds(size) | np.uint64(1)
    count = len(hashed) - size + 1
    total = np.full(count, size, np.uint64)
    for i in range(size):
        total += hashed[i : i + count] * factors[i]
    return mix(total)


def word_shingles(text: str | None, size: int) -> np.ndarray:
    """The distinct ``size``-word shingles of ``text``, sorted.

    A text with fewer words is one shingle; NULL or a text without words has none.
    """
    return np.unique(shingles_in_order(word_hashes(text), size))


def minhash(shingles: np.ndarray, length: int) -> np.ndarray:
    """``length`` MinHash values of a non-empty set, 16 bits of each."""
    salts = seeds(length, 1000)[:, None]
    lowest = np.full(length, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), _STRIDE):
        part = (shingles[None, at : at + _STRIDE] ^ salts) * _MIX_1
        part ^= part >> np.uint64(32)
        part *= _MIX_2
        lowest = np.minimum(lowest, part.min(axis=1))
    return (lowest >> np.uint64(20)).astype(np.uint16)


def jaccard(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """Sizes of the intersection and the union of two sorted sets."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common, len(a) + len(b) - common
