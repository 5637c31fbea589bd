"""Polynomial rolling hash for hashing any substring of a byte string in constant time."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# Any odd base has an inverse modulo 2**64. This one is the golden ratio in fixed point.
BASE = 0x9E3779B97F4A7C15


class RollingHash:
    """Hashes substrings. Equal substrings hash equally, regardless of offset or source string."""

    def __init__(self, data: np.ndarray) -> None:
        powers, self._inverses = _powers(len(data).bit_length())
        self._sums = np.zeros(len(data) + 1, np.uint64)
        # Add one to each byte so that trailing zero bytes affect the hash.
        np.cumsum((data + np.uint64(1)) * powers[: len(data)], out=self._sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each substring ``[start, end)``."""
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]

    def sliding(self, length: int) -> np.ndarray:
        """Return the hash of every full sliding window of ``length`` bytes."""
        sums = self._sums[length:] - self._sums[:-length]
        return sums * self._inverses[: len(sums)]


@lru_cache(maxsize=4)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    bases, inverses = (
        np.full(1 << bits, x, np.uint64) for x in (BASE, pow(BASE, -1, 2**64))
    )
    return np.cumprod(bases) * bases, np.cumprod(inverses)
