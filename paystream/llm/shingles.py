"""Word shingles of whole texts as arrays of 64-bit hashes, for use inside Spark tasks.

A text is a sequence of words; a shingle is a run of consecutive words. Words are hashed once and
shingle hashes are combined from them with array arithmetic, so a text costs one pass whatever the
shingle length.
"""

from __future__ import annotations

import numpy as np
import xxhash

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def space_words(text: bytes | None) -> list[bytes]:
    """Words of UTF-8 text between ASCII white space, with A-Z in lower case; null has none."""
    return text.lower().split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` words, in text order; none if there are fewer words."""
    n = len(hashes) - length + 1
    if n < 1 or length < 1:
        return np.empty(0, np.uint64)
    out = np.full(n, length, np.uint64)
    for i in range(length):
        out = out * _STEP + hashes[i : i + n]
        out ^= out >> np.uint64(29)
    out = out * _MIX
    return out ^ (out >> np.uint64(32))


def shingle_set(hashes: np.ndarray, length: int = 5) -> np.ndarray:
    """Sorted distinct shingles; a text of fewer words is one shingle, and one without words has none."""
    return np.unique(runs(hashes, min(length, len(hashes))))
