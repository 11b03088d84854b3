"""A keyed permutation of 0 .. size - 1 that needs no lookup table (Black and Rogaway, CT-RSA 2002)."""

import hashlib

import numpy as np

_NUM_ROUNDS = 8
# The multipliers and shifts of the SplitMix64 finaliser.
_MIXING_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
_LAST_SHIFT = 31


class FeistelPermutation:
    """A Feistel network over the smallest even bit width that can represent ``size`` values.

    Outputs of ``size`` or more are permuted again until they are in range (cycle walking), which keeps the mapping
    bijective and takes under four passes on average. Suitable for shuffling, but not cryptographically secure.
    """

    def __init__(self, size: int, key: int):
        self.size = size
        self._half_bits = max(((size - 1).bit_length() + 1) // 2, 1)
        self._keys = np.frombuffer(
            hashlib.shake_256(str(key).encode()).digest(8 * _NUM_ROUNDS), "<u8"
        )

    def forward(self, values: np.ndarray) -> np.ndarray:
        """Map ``values`` to their permuted positions."""
        return self._walk(values, self._keys)

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map permuted ``positions`` back to their original values."""
        return self._walk(positions, self._keys[::-1])

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Values must be from 0 to {self.size - 1}")
        pending_idxs = np.arange(len(values))
        while len(pending_idxs):
            values[pending_idxs] = self._network(values[pending_idxs], round_keys)
            pending_idxs = pending_idxs[values[pending_idxs] >= self.size]
        return values.astype(np.int64)

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        mask = (1 << self._half_bits) - 1
        left = values >> self._half_bits
        right = values & mask
        for round_key in round_keys:
            left, right = right, left ^ (_mix(right + round_key) & mask)
        return (right << self._half_bits) | left


def _mix(values: np.ndarray) -> np.ndarray:
    for shift, multiplier in _MIXING_STEPS:
        values = (values ^ (values >> shift)) * np.uint64(multiplier)
    return values ^ (values >> _LAST_SHIFT)
