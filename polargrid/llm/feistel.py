"""A keyed pseudo-random permutation of an integer range of any size, with no lookup table or sort."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np

_NUM_ROUNDS = 8
# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Permutation:
    """A pseudo-random permutation of the integers 0 to ``size`` - 1, determined by ``key``.

    A Feistel network permutes the range up to the next power of four. Out-of-range results are re-encrypted until they
    fall below ``size`` (cycle walking), which takes fewer than four iterations on average.
    """

    def __init__(self, size: int, key: str):
        self.size = size
        self._half_bits = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
        self._half_mask = (np.uint64(1) << self._half_bits) - np.uint64(1)
        self._keys = np.frombuffer(
            hashlib.blake2b(key.encode(), digest_size=8 * _NUM_ROUNDS).digest(), "<u8"
        )

    def forward(self, numbers: np.ndarray) -> np.ndarray:
        """Apply the permutation to each number."""
        return self._walk(numbers, self._encrypt)

    def backward(self, numbers: np.ndarray) -> np.ndarray:
        """Apply the inverse permutation to each number."""
        return self._walk(numbers, self._decrypt)

    def _walk(
        self, numbers: np.ndarray, cipher: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        numbers = np.asarray(numbers, np.int64).astype(np.uint64)
        if (numbers >= self.size).any():
            raise ValueError(f"numbers must lie between 0 and {self.size - 1}")
        pending = np.arange(len(numbers))
        while len(pending):
            numbers[pending] = cipher(numbers[pending])
            pending = pending[numbers[pending] >= self.size]
        return numbers.astype(np.int64)

    def _encrypt(self, numbers: np.ndarray) -> np.ndarray:
        left = numbers >> self._half_bits
        right = numbers & self._half_mask
        for key in self._keys:
            left, right = right, left ^ self._scrambled(right, key)
        return left << self._half_bits | right

    def _decrypt(self, numbers: np.ndarray) -> np.ndarray:
        left = numbers >> self._half_bits
        right = numbers & self._half_mask
        for key in self._keys[::-1]:
            left, right = right ^ self._scrambled(left, key), left
        return left << self._half_bits | right

    def _scrambled(self, half: np.ndarray, key: np.uint64) -> np.ndarray:
        mixed = half + key
        mixed = (mixed ^ mixed >> 30) * _MIX_MULTIPLIERS[0]
        mixed = (mixed ^ mixed >> 27) * _MIX_MULTIPLIERS[1]
        return (mixed ^ mixed >> 31) & self._half_mask
