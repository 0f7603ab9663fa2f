"""Hashes of words, in numpy arrays, for the operators that work on whole corpora."""

from __future__ import annotations

import numpy as np
import xxhash

#: Odd 64-bit constant that tells positions and levels apart.
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of the words met so far."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def spread(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on each other."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def words_of(text: str | None) -> list[bytes]:
    """Words between white space, with A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").lower().split()
