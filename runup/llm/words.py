"""Words of a text as hashed numbers, for operators that compare or weigh word sequences."""

from __future__ import annotations

import numpy as np
import xxhash

#: Words whose hashes a Python worker remembers at most.
WORD_CACHE = 300_000
#: Every ASCII character but letters and digits, as a space.
PLAIN = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


class WordHashes(dict):
    """63-bit hashes by word, computed when first asked for.  The same on every machine."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word) >> 1
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > WORD_CACHE:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words)).view(np.uint64)


def mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One hash for each pair of hashes; the order of a pair counts."""
    out = first * np.uint64(0x9E3779B97F4A7C15) + second
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(32)
    return out


def shingle_set(hashes: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words.

    Fewer words, but not none, form one shingle.
    """
    width = max(1, min(width, len(hashes)))
    out = hashes
    for k in range(1, width):
        out = mixed(out[: len(hashes) - k], hashes[k:])
    return np.unique(out)
