"""A keyed permutation of an arbitrary integer range, computed without a lookup table or a sort."""

from collections.abc import Callable

import numpy as np

from fairfold.llm.arrays import mix64

ROUNDS = 6


class Permutation:
    """A pseudo-random permutation of ``0 .. size - 1``, seeded by ``key``. It is not cryptographically secure.

    A Feistel network permutes the smallest power-of-four domain that covers the range. Out-of-range results are
    permuted again until they are in range (cycle-walking; Black and Rogaway, 2002), which takes fewer than four
    iterations on average.
    """

    def __init__(self, size: int, key: int):
        self.size = size
        self.half_bits = max(((size - 1).bit_length() + 1) // 2, 1)
        self.mask = (1 << self.half_bits) - 1
        self.round_keys = mix64(
            mix64(np.array([key % 2**64], np.uint64))
            + np.arange(ROUNDS, dtype=np.uint64)
        )

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Return the permuted position of each index."""
        return self._walk(
            indices, lambda values: self._network(values, self.round_keys)
        )

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Return the original index at each permuted position. This is the inverse of :meth:`forward`."""
        return self._walk(
            positions, lambda values: self._network(values, self.round_keys[::-1])
        )

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        left = values >> self.half_bits
        right = values & self.mask
        for round_key in round_keys:
            left, right = right, left ^ mix64(right ^ round_key) & self.mask
        return right << self.half_bits | left

    def _walk(
        self, indices: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.array(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers from 0 to {self.size - 1} can be permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)
