"""Generate edit-distance-1 neighbourhoods of words over a reduced alphabet (Boytsov, 2011).

A reduced word is a list of integer symbols starting at 1, identified by its polynomial hash. Any neighbour's hash can
be derived from it in constant time, so the cost of a neighbourhood is linear in its size, regardless of word length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE_HASH_BASE = np.uint64(pow(int(_HASH_BASE), -1, 2**64))
# Sentinel appended to each word. It does not affect the hash.
_END_SYMBOL = 0


class ReducedWords:
    """A batch of reduced words, flattened into arrays with one position per symbol and per end-of-word sentinel."""

    def __init__(self, words: pa.ListArray):
        lengths = words.value_lengths().to_numpy()
        self._symbol = np.insert(
            words.flatten().to_numpy(), lengths.cumsum(), _END_SYMBOL
        ).astype(np.uint64)
        self._word = np.arange(len(words)).repeat(lengths + 1)
        offsets = (lengths + 1).cumsum() - lengths - 1
        self._weight = _HASH_BASE ** (
            np.arange(len(self._word)) - offsets[self._word]
        ).astype(np.uint64)
        terms = self._symbol * self._weight
        prefix_sums = terms.cumsum() - terms
        self._head = prefix_sums - prefix_sums[offsets][self._word]
        self._hash = self._head[offsets + lengths]

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return self._hash.view(np.int64)

    def neighbourhoods(self, n_symbols: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield arrays of word indices and neighbour hashes, covering each neighbour within one edit exactly once.

        The word itself is included, since substituting a letter that maps to the same symbol leaves it unchanged.
        """
        yield np.arange(len(self._hash)), self.hashes()
        word_hash = self._hash[self._word]
        is_symbol = self._symbol != _END_SYMBOL
        suffix_hash = word_hash - self._head
        prev_symbol = np.roll(self._symbol, 1)

        def select_hashes(
            mask: np.ndarray, hashes: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            return self._word[mask], hashes[mask].view(np.int64)

        # Deleting or inserting a symbol anywhere in a run of that symbol gives the same word, so use only the run start.
        deletion_hash = (
            self._head
            + (suffix_hash - self._symbol * self._weight) * _INVERSE_HASH_BASE
        )
        yield select_hashes(is_symbol & (prev_symbol != self._symbol), deletion_hash)
        for symbol in np.arange(1, n_symbols + 1, dtype=np.uint64):
            yield select_hashes(
                is_symbol & (self._symbol != symbol),
                word_hash + (symbol - self._symbol) * self._weight,
            )
            yield select_hashes(
                prev_symbol != symbol,
                self._head + symbol * self._weight + suffix_hash * _HASH_BASE,
            )
