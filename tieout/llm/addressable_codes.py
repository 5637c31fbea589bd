"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for a sequence of token ids.

Each id is split into chunks of bits, least significant first. Level 1 holds the first chunk of
every id, level 2 the second chunk of the ids that need one, and so on. A bitmap per level marks the
ids that continue, and the rank of an id's bit (the number of set bits before it) is its index in
the next level. A rank directory answers that query in constant time, which allows random access
without decoding neighbouring ids.

The serialized format is a sequence of little-endian 64-bit words::

    magic, number of levels, (chunk width, chunk count) per level,
    then per level: packed chunks, and in all but the last, the bitmap and its rank directory
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAGIC = int.from_bytes(b"TOKDAC01", "little")
_WORD = np.dtype("<u8")
# The rank directory stores one count per this many bitmap words, a 12.5% space overhead.
_WORDS_PER_RANK_BLOCK = 8
_BITS_PER_FLAG = 1 + 1 / _WORDS_PER_RANK_BLOCK


@dataclass(frozen=True)
class _Level:
    width: int
    count: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        word_idx = bit_offsets >> 6
        shift = (bit_offsets & 63).view(np.uint64)
        # In NumPy a shift by 64 bits yields zero, which is correct for a word-aligned chunk.
        combined = self.chunks[word_idx] >> shift | self.chunks[word_idx + 1] << (
            64 - shift
        )
        return combined & np.uint64(2**self.width - 1)

    def continues(self, indices: np.ndarray) -> np.ndarray:
        return (self.bitmap[indices >> 6] >> (indices & 63).view(np.uint64) & 1).astype(
            bool
        )

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the ids before each index that continue in the next level."""
        word_idx = indices >> 6
        block_idx, words_before = np.divmod(word_idx, _WORDS_PER_RANK_BLOCK)
        popcounts = np.bitwise_count(
            self.bitmap.reshape(-1, _WORDS_PER_RANK_BLOCK)[block_idx]
        )
        is_before = np.arange(_WORDS_PER_RANK_BLOCK) < words_before[:, None]
        word_rank = np.bitwise_count(
            self.bitmap[word_idx] << (64 - (indices & 63)).view(np.uint64)
        )
        return (
            self.directory[block_idx] + (popcounts * is_before).sum(axis=1) + word_rank
        ).view(np.int64)


class AddressableCodes:
    """A view over serialized codes. The constructor reads only the header."""

    def __init__(self, data: bytes) -> None:
        words = np.frombuffer(data, _WORD, len(data) // _WORD.itemsize)
        offset = 0

        def read_words(size: int) -> np.ndarray:
            nonlocal offset
            offset += size
            if offset > len(words):
                raise ValueError("The stored token ids are cut short")
            return words[offset - size : offset]

        magic, num_levels = read_words(2).tolist()
        if magic != _MAGIC:
            raise ValueError("These bytes are not stored token ids")
        level_headers = read_words(2 * num_levels).reshape(-1, 2).tolist()
        self._levels = [
            _read_level(read_words, width, count, is_last=level_num == num_levels)
            for level_num, (width, count) in enumerate(level_headers, start=1)
        ]

    def __len__(self) -> int:
        return self._levels[0].count

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at ``positions``. Lookup time is independent of the sequence length."""
        indices = np.asarray(positions, np.int64)
        if ((indices < 0) | (indices >= len(self))).any():
            raise IndexError("A position lies outside the stored token ids")
        ids = np.zeros(len(indices), np.uint64)
        pending = np.arange(len(indices))
        shift = 0
        for level in self._levels:
            ids[pending] |= level.chunks_at(indices) << shift
            if level is not self._levels[-1]:
                has_more = level.continues(indices)
                pending = pending[has_more]
                indices = level.rank(indices[has_more])
                shift += level.width
        return ids.astype(np.uint32)

    def all(self) -> np.ndarray:
        """Decode all ids in order, without using the rank directory."""
        high_bits = None
        for level in reversed(self._levels):
            ids = level.chunks_at(np.arange(level.count))
            if high_bits is not None:
                flags = np.unpackbits(level.bitmap.view(np.uint8), bitorder="little")
                ids[np.flatnonzero(flags.view(bool))] |= high_bits << level.width
            high_bits = ids
        return high_bits.astype(np.uint32)


def encode_ids(ids: np.ndarray) -> bytes:
    """Serialize unsigned 32-bit ids using the chunk widths that minimize the encoded size."""
    remaining = ids.astype(np.uint64)
    widths = _choose_chunk_widths(ids)
    header, body = [_MAGIC, len(widths)], []
    for level_num, width in enumerate(widths, start=1):
        header += [width, len(remaining)]
        body.append(_pack_chunks(remaining & np.uint64(2**width - 1), width))
        if level_num < len(widths):
            remaining = remaining >> width
            bitmap = np.zeros(
                _count_rank_blocks(len(remaining)) * _WORDS_PER_RANK_BLOCK, _WORD
            )
            flags = np.packbits(remaining > 0, bitorder="little")
            bitmap.view(np.uint8)[: len(flags)] = flags
            popcounts = (
                np.bitwise_count(bitmap).reshape(-1, _WORDS_PER_RANK_BLOCK).sum(axis=1)
            )
            body += [bitmap, np.cumsum(popcounts) - popcounts]
            remaining = remaining[remaining > 0]
    return np.concatenate([np.array(header, _WORD), *body], dtype=_WORD).tobytes()


def _choose_chunk_widths(ids: np.ndarray) -> list[int]:
    """Choose the widths that minimize total size, by dynamic programming from the highest bit."""
    bit_length_counts = np.bincount(np.frexp(ids | 1)[1], minlength=2)
    max_bits = len(bit_length_counts) - 1
    num_longer = len(ids) - np.cumsum(bit_length_counts)
    best: dict[int, tuple[float, list[int]]] = {max_bits: (0, [])}
    for low in reversed(range(max_bits)):
        best[low] = min(
            (
                num_longer[low] * (high - low + _BITS_PER_FLAG * (high < max_bits))
                + best[high][0],
                [high - low, *best[high][1]],
            )
            for high in range(low + 1, max_bits + 1)
        )
    return best[0][1]


def _pack_chunks(chunks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack 64 chunks per ``width`` words. One padding word keeps two-word reads in bounds."""
    groups = np.pad(chunks, (0, -len(chunks) % 64)).reshape(-1, 64).T.copy()
    words = np.zeros((width + 1, groups.shape[1]), np.uint64)
    for chunk_idx, values in enumerate(groups):
        word_idx, shift = divmod(chunk_idx * width, 64)
        words[word_idx] |= values << shift
        words[word_idx + 1] |= values >> (64 - shift)
    return np.pad(words[:width].T.ravel(), (0, 1))


def _count_rank_blocks(count: int) -> int:
    return -(-count // (64 * _WORDS_PER_RANK_BLOCK))


def _read_level(
    read_words: Callable[[int], np.ndarray], width: int, count: int, is_last: bool
) -> _Level:
    chunks = read_words(-(-count // 64) * width + 1)
    num_blocks = 0 if is_last else _count_rank_blocks(count)
    return _Level(
        width,
        count,
        chunks,
        read_words(num_blocks * _WORDS_PER_RANK_BLOCK),
        read_words(num_blocks),
    )
