"""Build word shingle sets and cluster a bounded number of them by Jaccard similarity."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from xxhash import xxh3_64_intdigest

from tieout.llm.support.arrays import is_run_start, concat_ranges, splitmix64
from tieout.llm.support.rolling import BASE

_MATRIX_CELLS = 1 << 22
_IS_SPACE = bytes(bytes([byte]).isspace() for byte in range(256))
# Words up to this size use vectorized hashing, 8 bytes at a time; longer ones are hashed in a loop.
_SHORT_WORD_BYTES = 32


def build_shingle_sets(
    texts: Sequence[bytes], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute 64-bit hashes of each text's distinct ``width``-word shingles, lowercasing ASCII.

    A text with fewer than ``width`` words yields one shingle; a text with no words yields none.

    Returns:
        The hashes concatenated in text order, and the number of hashes per text.
    """
    word_hashes, n_words = _hash_words(texts)
    # Zero-pad each text so that short texts still form a complete shingle.
    text_starts = np.cumsum(n_words + width) - (n_words + width)
    padded = np.zeros(len(word_hashes) + len(texts) * width, np.uint64)
    padded[concat_ranges(text_starts, n_words)] = word_hashes
    shingles = padded.copy()
    for offset in range(1, width):
        shingles *= np.uint64(BASE)
        shingles[:-offset] += padded[offset:]

    counts = np.maximum(n_words - width + 1, n_words > 0)
    hashes = shingles[concat_ranges(text_starts, counts)]
    text_idx = np.repeat(np.arange(len(texts)), counts)
    for text_hashes in np.split(hashes, np.cumsum(counts)):
        text_hashes.sort()
    is_first = is_run_start(hashes, text_idx)
    return hashes[is_first], counts - np.bincount(
        text_idx[~is_first], minlength=len(texts)
    )


def find_component_roots(sets: Sequence[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Return the lowest index in each non-empty set's connected component.

    Two sets are adjacent if their Jaccard similarity is at least ``threshold``.
    """
    sizes = np.array(list(map(len, sets)))
    intersections = _intersection_sizes(sets, sizes)
    unions = sizes[:, None] + sizes - intersections
    adjacency = intersections * threshold.denominator >= unions * threshold.numerator

    roots = np.full(len(sets), -1)
    for root in range(len(sets)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    data = b" ".join([b"", *texts, b" " * 8]).lower()
    is_space = np.frombuffer(data.translate(_IS_SPACE), bool)
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    hashes = lengths.astype(np.uint64) * np.uint64(BASE)
    pending = slice(None)
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        excess_bits = 8 * np.maximum(offset + 8 - lengths[pending], 0).view(np.uint64)
        blocks = uint64_view[starts[pending] + offset] << excess_bits
        hashes[pending] = splitmix64(hashes[pending] ^ blocks)
        pending = np.flatnonzero(lengths > offset + 8)
    for idx in pending:
        hashes[idx] = xxh3_64_intdigest(data[starts[idx] : starts[idx] + lengths[idx]])

    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def _intersection_sizes(sets: Sequence[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of sets.

    Multiplies the incidence matrix of shared shingles by its transpose, in column blocks.
    """
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    is_first = is_run_start(shingles[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    rows = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1

    intersections = np.zeros((len(sets), len(sets)), np.int64)
    splits = np.flatnonzero(is_run_start(columns // (_MATRIX_CELLS // len(sets))))
    for block_rows, block_columns in zip(
        np.split(rows, splits)[1:], np.split(columns, splits)[1:]
    ):
        incidence = np.zeros(
            (len(sets), block_columns[-1] - block_columns[0] + 1), np.float32
        )
        incidence[block_rows, block_columns - block_columns[0]] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
