"""Texts as arrays of word hashes, for jobs that compare passages."""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import xxhash

WORDS = re.compile(r"\w+")
MIX = 0x9E3779B97F4A7C15


class Remembered(dict):
    """The results of a function, kept until there are too many."""

    def __init__(self, function: Callable, most: int = 200_000):
        super().__init__()
        self.function, self.most = function, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        found = self[key] = self.function(key)
        return found


WORD_HASHES = Remembered(lambda word: xxhash.xxh64_intdigest(word.encode(errors="replace")))


def hash_words(text: str) -> np.ndarray:
    """One 64-bit hash for each word; case and punctuation don't count."""
    return np.array(list(map(WORD_HASHES.__getitem__, WORDS.findall(text.lower()))), np.uint64)


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finisher of splitmix64)."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def window_hashes(words: np.ndarray, places: tuple[int, ...]) -> np.ndarray:
    """For each window, one hash of the words at ``places`` in it."""
    count = len(words) - max(places)
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for place in places:
        total = total * np.uint64(MIX) + words[place : place + count]
    return scramble(total)
