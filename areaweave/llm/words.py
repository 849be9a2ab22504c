"""Words and their hashes, shared by the operators that compare texts word by word.

A word is a run of bytes other than space and the control characters 9 to 13, with
A to Z lower-cased; both rules are what ``bytes.split`` and ``bytes.lower`` do.
"""

from __future__ import annotations

import numpy as np
import xxhash

#: Words remembered per task; the memory is emptied when it is full, which only costs time.
REMEMBERED_WORDS = 500_000
#: Odd multipliers for the places of a word sequence.
PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                   0x85EBCA77C2B2AE63], dtype=np.uint64)


class WordHashes(dict):
    """64-bit hash of each word, computed once per distinct word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = self.hash(word)
        return value

    def hash(self, word: bytes) -> int:
        return xxhash.xxh64_intdigest(word)

    def of(self, text: bytes | None) -> np.ndarray:
        words = text.lower().split() if text else []
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


class PlainWordHashes(WordHashes):
    """Hashes of words in lower case without punctuation; 0 where nothing is left."""

    def hash(self, word: bytes) -> int:
        letters = "".join(filter(str.isalnum, word.decode("utf-8", "replace").lower()))
        return super().hash(letters.encode()) if letters else 0

    def of(self, text: bytes | None) -> np.ndarray:
        words = super().of(text)
        return words[words != 0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that their order is as good as random."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(words: np.ndarray, width: int = 5) -> np.ndarray:
    """Hash of every run of ``width`` words, in text order; a shorter text is one run."""
    if not len(words):
        return words
    width = min(width, len(words))
    total = words[:len(words) - width + 1] * PLACES[0]
    for k in range(1, width):
        total = total + words[k:len(words) - width + 1 + k] * PLACES[k]
    return mix(total)
