"""Apply byte-pair encoding (BPE) merges to words by scanning contiguous rank arrays."""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np

# Scanning once per merge is quadratic in word length, so longer words use a min-heap of ranks.
SHORT_WORD_SYMBOLS = 64


class MergeTable:
    """BPE merge rules as ``(left, right, merged)`` token ids. Earlier rules take priority."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        self._rank_of = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._merged = np.array([merged for *_, merged in merges], np.int64)
        self._no_merge = len(merges)
        pairs = sorted(self._rank_of)
        # A trailing sentinel greater than every pair keeps binary search results in bounds.
        self._pairs = np.array(
            [*(left << 32 | right for left, right in pairs), 2**63 - 1]
        )
        self._ranks = np.array(
            [*map(self._rank_of.get, pairs), self._no_merge], np.int32
        )

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply merges within each word, given the concatenated symbols and the word lengths.

        Returns:
            For each symbol, the id of the token that begins there, or -1 inside a token.
        """
        tokens = symbols.astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        is_short = lengths <= SHORT_WORD_SYMBOLS
        self._merge_short(tokens, starts[is_short], lengths[is_short])
        for start, end in zip(starts[~is_short], (starts + lengths)[~is_short]):
            tokens[start:end] = self._merge_long(tokens[start:end].tolist())
        return tokens

    def _merge_short(
        self, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply merges in place, vectorised across short words.

        Each word has a row in ``offsets`` (token start positions) and in ``ranks`` (merge ranks of
        adjacent pairs). Every iteration removes one token per row. A word is added to the batch
        when the row width equals its length, and removed when none of its pairs can merge.
        """
        max_length = int(lengths.max(initial=1))
        offsets, ranks = np.empty((0, max_length), np.int64), np.empty(
            (0, max_length), np.int32
        )
        for width in range(max_length, 1, -1):
            new_offsets = starts[lengths == width, None] + np.arange(width)
            new_ranks = np.full(new_offsets.shape, self._no_merge, np.int32)
            new_ranks[:, :-1] = self._rank(
                tokens[new_offsets[:, :-1]], tokens[new_offsets[:, 1:]]
            )
            offsets, ranks = np.vstack([offsets, new_offsets]), np.vstack(
                [ranks, new_ranks]
            )

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            rows = np.flatnonzero(min_ranks != self._no_merge)
            merge_pos = merge_pos[rows]
            tokens[offsets[rows, merge_pos]] = self._merged[min_ranks[rows]]
            tokens[offsets[rows, merge_pos + 1]] = -1

            keep_mask = np.zeros(offsets.shape, bool)
            keep_mask[rows] = np.arange(width) != merge_pos[:, None] + 1
            offsets, ranks = (
                array[keep_mask].reshape(-1, width - 1) for array in (offsets, ranks)
            )

            ranks[:, -1] = self._no_merge
            for left in (merge_pos - 1, merge_pos):
                rows = np.flatnonzero((left >= 0) & (left < width - 2))
                left = left[rows]
                pair = tokens[offsets[rows, left]], tokens[offsets[rows, left + 1]]
                ranks[rows, left] = self._rank(*pair)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._ranks[indices], self._no_merge
        )

    def _merge_long(self, tokens: list[int]) -> list[int]:
        """Apply merges to one word in rank order, using a heap and a linked list with a sentinel."""
        size = len(tokens)
        tokens.append(-1)
        next_pos = [*range(1, size + 1), size]
        prev_pos = [size, *range(size)]

        def rank_at(pos: int) -> int | None:
            return self._rank_of.get((tokens[pos], tokens[next_pos[pos]]))

        heap = [
            (rank, pos) for pos in range(size) if (rank := rank_at(pos)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank_at(pos) != rank:
                continue
            right_pos = next_pos[pos]
            tokens[pos], tokens[right_pos] = int(self._merged[rank]), -1
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for changed_pos in (prev_pos[pos], pos):
                if (rank := rank_at(changed_pos)) is not None:
                    heapq.heappush(heap, (rank, changed_pos))
        return tokens[:size]
