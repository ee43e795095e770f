"""A keyed permutation of 0..n-1 that any task can evaluate for any element, without a lookup table or a sort."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np

from tallyweir.llm.batches import splitmix64_finalize


class FeistelPermutation:
    """Eight Feistel rounds over the smallest even bit width that covers `size` values (Black and Rogaway, 2002).

    Uses cycle walking: a result of `size` or more is permuted again until it is in range, which takes fewer
    than four passes on average. Suitable for shuffling, but not cryptographically secure.
    """

    def __init__(self, size: int, key: str):
        self._size = size
        self._half = np.uint64(max(((size - 1).bit_length() + 1) // 2, 1))
        self._mask = (np.uint64(1) << self._half) - np.uint64(1)
        self._round_keys = np.frombuffer(hashlib.sha512(key.encode()).digest(), "<u8")

    def apply(self, values: np.ndarray) -> np.ndarray:
        """Apply the permutation to each value."""
        return self._walk(values, self._forward)

    def invert(self, values: np.ndarray) -> np.ndarray:
        """Apply the inverse permutation to each value."""
        return self._walk(values, self._backward)

    def _forward(self, values: np.ndarray) -> np.ndarray:
        left = values >> self._half
        right = values & self._mask
        for key in self._round_keys:
            left, right = right, left ^ (splitmix64_finalize(right + key) & self._mask)
        return left << self._half | right

    def _backward(self, values: np.ndarray) -> np.ndarray:
        left = values >> self._half
        right = values & self._mask
        for key in self._round_keys[::-1]:
            left, right = right ^ (splitmix64_finalize(left + key) & self._mask), left
        return left << self._half | right

    def _walk(
        self, values: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self._size).any():
            raise ValueError(f"Values must lie between 0 and {self._size - 1}")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self._size]
        return values.astype(np.int64)
