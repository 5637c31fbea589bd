"""Binary quantization of vectors and exact Hamming range search over a block of codes."""

from __future__ import annotations

import numpy as np

from tieout.llm.support.arrays import concat_ranges

_ROTATION_STEPS = 30
_MIN_SUBSTRING_BITS, _MAX_SUBSTRING_BITS = 4, 16


def learn_rotation(sample: np.ndarray, num_bits: int) -> np.ndarray:
    """Learn a rotation into ``num_bits`` dimensions that minimizes the sample's quantization error.

    Uses iterative quantization (Gong and Lazebnik, 2011), which alternates between taking the signs
    of the rotated vectors and finding the rotation that best fits them.
    """
    target = np.random.default_rng(0).normal(size=(sample.shape[1], num_bits))
    for _ in range(_ROTATION_STEPS):
        u, _, vt = np.linalg.svd(target, full_matrices=False)
        rotation = u @ vt
        target = sample.T @ np.sign(sample @ rotation)
    return rotation


def to_codes(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Pack the signs of the rotated vectors into rows of 64-bit words."""
    return np.packbits(vectors @ rotation > 0, axis=1).view(np.uint64)


def hamming_distances(codes: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from each of ``codes`` to ``query``."""
    return np.bitwise_count(codes ^ query) @ np.ones(len(query), np.int32)


class MultiIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) for a fixed ``radius``.

    Codes are split into substrings, each indexed in its own hash table, and the radius is divided
    among the tables. A code within the radius must be within the per-table radius on at least one
    substring, so probing each table to its own radius finds every match.
    """

    def __init__(self, codes: np.ndarray, radius: int) -> None:
        self._codes, self._radius = codes, radius
        num_bits = 64 * codes.shape[1]
        # About one code per bucket balances probing cost against candidate verification cost.
        self._width = int(
            np.clip(np.log2(len(codes)), _MIN_SUBSTRING_BITS, _MAX_SUBSTRING_BITS)
        )
        self._substrings = np.array_split(
            np.arange(num_bits), -(-num_bits // self._width)
        )
        num_tables = len(self._substrings)

        buckets = self.buckets(codes).ravel()
        self._members = np.argsort(buckets) // num_tables
        self._sizes = np.bincount(buckets, minlength=num_tables << self._width)
        self._starts = np.cumsum(self._sizes) - self._sizes

        # Choose per-table radii so that the sum of (table radius + 1) equals radius + 1.
        base_radius, remainder = divmod(radius, num_tables)
        popcounts = np.bitwise_count(np.arange(1 << self._width))
        flip_masks = [
            np.flatnonzero(
                popcounts[: 1 << len(columns)] <= base_radius - (table_idx > remainder)
            )
            for table_idx, columns in enumerate(self._substrings)
        ]
        self._flips = np.concatenate(flip_masks)
        self._flips_per_table = list(map(len, flip_masks))

    def buckets(self, codes: np.ndarray) -> np.ndarray:
        """Return each code's bucket id in every hash table."""
        bits = np.unpackbits(codes.view(np.uint8), axis=1)
        values = [
            bits[:, columns] @ (1 << np.arange(len(columns)))
            for columns in self._substrings
        ]
        return np.column_stack(values) | np.arange(len(values)) << self._width

    def within_radius(self, query: np.ndarray, query_buckets: np.ndarray) -> np.ndarray:
        """Return the indices of all codes within the radius of ``query``, in ascending order."""
        probes = np.repeat(query_buckets, self._flips_per_table) ^ self._flips
        is_candidate = np.zeros(len(self._codes), bool)
        is_candidate[
            self._members[concat_ranges(self._starts[probes], self._sizes[probes])]
        ] = True
        candidates = np.flatnonzero(is_candidate)
        return candidates[
            hamming_distances(self._codes.take(candidates, axis=0), query)
            <= self._radius
        ]
