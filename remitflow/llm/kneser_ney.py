"""An interpolated Kneser-Ney character language model, stored as sorted hash arrays.

Chen and Goodman, "An empirical study of smoothing techniques for language modeling", 1998.
Each n-gram is a row of code points; the last one is predicted from the preceding context.
"""

import sys
from dataclasses import dataclass

import numpy as np

from remitflow.llm.arrays import HASH_MULTIPLIER

ALPHABET_SIZE = sys.maxunicode + 1
# Clip the discount to this range, since it may be estimated from very few n-grams.
_DISCOUNT_LIMITS = (0.1, 0.9)


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for code_points in ngrams.T:
        hashes = (hashes + code_points) * HASH_MULTIPLIER
    return hashes


@dataclass(frozen=True)
class _HashLookupTable:
    """A lookup table from n-gram hash to value, sorted by hash for binary search."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, ngrams: np.ndarray, default: float) -> np.ndarray:
        query_hashes = _hash_ngrams(ngrams)
        indices = np.searchsorted(self.hashes, query_hashes).clip(
            max=len(self.hashes) - 1
        )
        return np.where(
            self.hashes[indices] == query_hashes, self.values[indices], default
        )


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities and context backoff weights for each order, starting with unigrams."""

    levels: tuple[tuple[_HashLookupTable, _HashLookupTable], ...]

    @classmethod
    def from_counts(cls, ngrams: np.ndarray, counts: np.ndarray) -> "CharacterModel":
        """Build a model from distinct n-grams and their counts. Lower orders use continuation counts."""
        levels = []
        while ngrams.shape[1]:
            hashes, first_indices, ngram_ids = np.unique(
                _hash_ngrams(ngrams), return_index=True, return_inverse=True
            )
            ngrams = ngrams[first_indices]
            counts = np.bincount(ngram_ids, counts)
            n_singletons = np.sum(counts == 1)
            n_doubletons = np.sum(counts == 2)
            discount = np.clip(
                n_singletons / max(n_singletons + 2 * n_doubletons, 1),
                *_DISCOUNT_LIMITS
            )

            context_hashes, context_ids = np.unique(
                _hash_ngrams(ngrams[:, :-1]), return_inverse=True
            )
            totals = np.bincount(context_ids, counts)
            discounted_probs = _HashLookupTable(
                hashes, (counts - discount) / totals[context_ids]
            )
            levels.append(
                (
                    discounted_probs,
                    _HashLookupTable(
                        context_hashes, discount * np.bincount(context_ids) / totals
                    ),
                )
            )
            ngrams, counts = ngrams[:, 1:], np.ones(len(ngrams))
        return cls(tuple(reversed(levels)))

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal (negative log2 probability) of each n-gram's last character given its context."""
        probabilities = np.full(len(ngrams), 1 / ALPHABET_SIZE)
        for order, (discounted_probs, backoff_weights) in enumerate(self.levels, 1):
            suffixes = ngrams[:, -order:]
            probabilities = (
                discounted_probs.get(suffixes, 0.0)
                + backoff_weights.get(suffixes[:, :-1], 1.0) * probabilities
            )
        return -np.log2(probabilities)
