"""A keyed pseudorandom permutation of 0 to size - 1 that needs no lookup table or sort (Black and Rogaway, 2002).

A Feistel network permutes integers of an even bit width. An out-of-range result is passed through the network again
until it is below `size` (cycle-walking), which takes fewer than four passes on average.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from stopboard.llm.arrays import splitmix64_mix

_ROUNDS = 8


@dataclass(frozen=True)
class Permutation:
    size: int
    key: int

    def apply(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, iter)

    def invert(self, permuted_indices: np.ndarray) -> np.ndarray:
        return self._walk(permuted_indices, reversed)

    def _walk(self, values: np.ndarray, order_keys: Callable) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only 0 to {self.size - 1} are permuted")
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = 2**half_bits - 1
        round_keys = splitmix64_mix(
            splitmix64_mix(np.full(_ROUNDS, self.key % 2**64, np.uint64))
            + np.arange(_ROUNDS, dtype=np.uint64)
        )
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for round_key in order_keys(round_keys):
                left, right = right, left ^ (splitmix64_mix(right + round_key) & mask)
            values[pending] = (right << half_bits) | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)
