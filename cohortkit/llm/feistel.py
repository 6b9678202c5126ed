"""A keyed permutation of ``0 .. size - 1`` that any task can evaluate for any index."""

import hashlib
from dataclasses import dataclass

import numpy as np

_NUM_ROUNDS = 8


def _splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudorandom permutation that needs no sort or lookup table (Black and Rogaway, 2002).

    A Feistel network permutes a domain rounded up to the next power of four. Results of ``size`` or
    more are re-encrypted until they are in range (cycle-walking), which takes fewer than four
    iterations on average.
    """

    size: int
    key: str

    def _encipher(self, values: np.ndarray) -> np.ndarray:
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = np.uint64((1 << half_bits) - 1)
        round_keys = hashlib.shake_128(self.key.encode()).digest(8 * _NUM_ROUNDS)
        left, right = values >> half_bits, values & mask
        for round_key in np.frombuffer(round_keys, "<u8"):
            left, right = right, left ^ (_splitmix64_mix(right ^ round_key) & mask)
        return (left << half_bits) | right

    def __call__(self, indices: np.ndarray) -> np.ndarray:
        """Return the permuted position of each index."""
        if len(indices) and not (0 <= indices.min() and indices.max() < self.size):
            raise ValueError(f"Only numbers from 0 to {self.size - 1} can be permuted")
        permuted = self._encipher(indices.astype(np.uint64))
        while len(out_of_range := np.flatnonzero(permuted >= self.size)):
            permuted[out_of_range] = self._encipher(permuted[out_of_range])
        return permuted.astype(np.int64)
