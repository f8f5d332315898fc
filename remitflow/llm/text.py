"""NumPy representations of the characters and words in a chunk of texts."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from remitflow.llm.arrays import HASH_MULTIPLIER, lengths_to_offsets, to_binary

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Words:
    """The words of a chunk in order, as `ids` into a vocabulary of UTF-32 bytes. `bounds` holds per-text offsets."""

    vocabulary: pa.Array
    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Characters:
    """The code points of a chunk in order. `bounds` holds per-text offsets."""

    points: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> "Characters":
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        return cls(code_points, lengths_to_offsets([len(text) for text in texts]))

    def each(self, func: Callable[[str], int], dtype: type = bool) -> np.ndarray:
        """Map `func` over all characters, calling it once per distinct character."""
        counts = np.bincount(self.points)
        lookup_table = np.zeros(len(counts), dtype)
        lookup_table[counts > 0] = [
            func(chr(code_point)) for code_point in np.flatnonzero(counts)
        ]
        return lookup_table.take(self.points)

    def translated(self, func: Callable[[str], str]) -> "Characters":
        """Return a copy with each character replaced by the single character that `func` maps it to."""
        return Characters(
            self.each(lambda character: ord(func(character)), np.uint32), self.bounds
        )

    def words(self, word_mask: np.ndarray) -> Words:
        """Split each text into words: maximal runs of characters for which `word_mask` is true."""
        continues_word = np.zeros(len(word_mask) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        encoded = to_binary(
            self.points[word_mask], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        ids = encoded.indices.to_numpy().astype(np.int64)
        return Words(
            encoded.dictionary, ids, starts, ends, np.searchsorted(starts, self.bounds)
        )


def hash_ngrams(unigrams: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Hash the n-gram of length `order` ending at each position, truncated at the start of its text."""
    text_starts = offsets[offsets < len(unigrams)]
    hashes = np.zeros(len(unigrams), np.uint64)
    for _ in range(order):
        hashes = np.roll(hashes, 1)
        hashes[text_starts] = 0
        hashes += unigrams
        hashes *= HASH_MULTIPLIER
    return hashes
