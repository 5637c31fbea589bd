"""Distributed suffix sorting with the DC3 (skew) algorithm (Kärkkäinen and Sanders, 2003).

The text is a table of blocks, and suffixes do not cross block boundaries. The DC3 sample consists
of the suffixes at offsets 1 and 2 modulo 3, which is two thirds of the total:

1. The leading triple of each sample suffix is sorted and assigned a lexicographic name, an integer
   that preserves the sort order.
2. The names form a reduced string, whose suffixes are ranked recursively.
3. The remaining suffixes are merged in. After skipping at most two symbols, any two suffixes both
   reach sampled offsets, whose ranks determine their order.

Each sort is a distributed sample sort, and each recursion level is materialized in the shared
folder. A name represents three symbols, so the recursion ends once a triple covers the required
prefix length. Suffixes that share that whole prefix end up adjacent, in arbitrary order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tieout.llm.support.arrays import is_run_start, records, sort_key
from tieout.llm.support.packets import PACKET_SCHEMA, gather, pack, scatter, unpack
from tieout.llm.support.rolling import RollingHash
from tieout.llm.support.steps import stored_briefly
from tieout.llm.support.tasks import map_batches, iter_rows

# High and low bits: "place" packs (block id, offset); a name or rank packs (partition id, local rank).
_LOW_BITS = 32
_LOW_MASK = 2**_LOW_BITS - 1
_SAMPLES_PER_RANGE = 64

_TRIPLE_DTYPE = np.dtype(
    [(name, "i8") for name in ("place", "symbol0", "symbol1", "symbol2")]
)
_VALUE_DTYPE = np.dtype([("place", "i8"), ("value", "i8")])
_SUFFIX_DTYPE = np.dtype(
    [
        (name, "i8")
        for name in ("place", "symbol0", "symbol1", "rank0", "rank1", "rank2", "prefix")
    ]
)
# The sort fields used to compare suffixes, for each pair of residues (offset modulo 3).
_COMPARISON_FIELDS = {
    (0, 1): ("symbol0", "rank1"),
    (1, 2): ("rank0",),
    (2, 0): ("symbol0", "symbol1", "rank2"),
}


def find_repeated_prefixes(
    blocks_df: DataFrame, num_partitions: int, length: int, stack: ExitStack
) -> DataFrame:
    """Sort suffixes to find those that share their first ``length`` bytes with another suffix.

    Args:
        blocks_df: A materialized table of ``part`` (zero-based), ``text`` and ``starts``, the packed
            offsets of the suffixes to compare. Each suffix must have at least ``length`` bytes.
        num_partitions: An upper bound on ``part``. Every sort uses this many range partitions,
            each about the size of a block.
        length: The prefix length. Adjacent suffixes are compared by a 64-bit hash of the prefix.
        stack: Manages the lifetime of the temporary tables that the result depends on.

    Returns:
        ``part, records``, with the packed, ascending offsets of the matching suffixes in each block.
    """
    names_df = map_batches(
        blocks_df.select("part", "text"), _name_byte_triples, PACKET_SCHEMA
    )
    names_df = stack.enter_context(stored_briefly(names_df, "names"))
    sample_ranks_df = _rank_suffixes(
        names_df, num_partitions, math.ceil(length / 3), stack
    )
    joined_df = blocks_df.select("part", "text", "starts").join(sample_ranks_df, "part")
    sorter = _SampleSort(
        joined_df, num_partitions, partial(_build_text_suffixes, length), _SUFFIX_DTYPE
    )

    def to_sorted_offsets(part: int, positions: np.ndarray) -> pa.RecordBatch:
        return _to_block_batch(part, np.unique(positions) & _LOW_MASK)

    return gather(
        sorter.each_range(_compare_neighbours),
        num_partitions,
        np.dtype("i8"),
        to_sorted_offsets,
    )


def _rank_suffixes(
    strings_df: DataFrame, num_partitions: int, depth: int, stack: ExitStack
) -> DataFrame:
    """Return ``part, ranks`` with a positive rank per suffix, accurate to the first ``depth`` symbols."""
    with ExitStack() as level_stack:
        if depth <= 3:
            sorter = _SampleSort(
                strings_df,
                num_partitions,
                partial(_build_triples, np.arange),
                _TRIPLE_DTYPE,
            )
        else:
            triple_sorter = _SampleSort(
                strings_df,
                num_partitions,
                partial(_build_triples, _sampled_offsets),
                _TRIPLE_DTYPE,
            )
            names_df = gather(
                triple_sorter.each_range(_name_triples),
                num_partitions,
                _VALUE_DTYPE,
                _to_reduced_string_batch,
            )
            names_df = level_stack.enter_context(stored_briefly(names_df, "names"))
            sample_ranks_df = _rank_suffixes(
                names_df, num_partitions, math.ceil(depth / 3), level_stack
            )
            sorter = _SampleSort(
                strings_df.join(sample_ranks_df, "part"),
                num_partitions,
                _build_reduced_suffixes,
                _SUFFIX_DTYPE,
            )
        ranks_df = gather(
            sorter.each_range(_rank), num_partitions, _VALUE_DTYPE, _to_rank_batch
        ).toDF("part", "ranks")
        return stack.enter_context(stored_briefly(ranks_df, "ranks"))


class _SampleSort:
    """Range-partitions the triples or suffixes of all blocks using sampled splitters."""

    def __init__(
        self,
        blocks_df: DataFrame,
        num_partitions: int,
        build_records: Callable[[dict, int | None], np.ndarray],
        dtype: np.dtype,
    ) -> None:
        def sample_records(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_rows(batches):
                yield _to_block_batch(
                    block["part"], build_records(block, _SAMPLES_PER_RANGE)
                )

        splitters = np.zeros(0, dtype)
        if num_partitions > 1:
            sample_rows = map_batches(
                blocks_df, sample_records, PACKET_SCHEMA
            ).collect()
            sample = np.unique(unpack(dtype, *(row.records for row in sample_rows)))
            order = np.argsort(_sorted_positions(sample))
            splitters = sample[
                order[
                    np.unique(
                        np.arange(1, num_partitions) * len(sample) // num_partitions
                    )
                ]
            ]

        def partition_records(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_rows(batches):
                combined = np.concatenate([splitters, build_records(block, None)])
                splitters_before = _count_preceding(
                    combined, np.arange(len(combined)) < len(splitters)
                )
                yield scatter(
                    combined[len(splitters) :], splitters_before[len(splitters) :]
                )

        self._packets = map_batches(blocks_df, partition_records, PACKET_SCHEMA)
        self._splitters = splitters

    def each_range(self, func: Callable[..., pa.RecordBatch]) -> DataFrame:
        """Apply ``func(splitters, part, records)`` to each range partition and return its packets."""
        splitters = self._splitters
        return gather(
            self._packets, len(splitters) + 1, splitters.dtype, partial(func, splitters)
        )


def _sampled_offsets(size: int) -> np.ndarray:
    return np.concatenate([np.arange(1, size, 3), np.arange(2, size, 3)])


def _subsample_offsets(
    block: dict, offsets: np.ndarray, draws: int | None
) -> np.ndarray:
    """Sample ``draws`` offsets with replacement, or return all offsets if ``draws`` is None or 0."""
    return (
        np.random.default_rng(block["part"]).choice(offsets, draws)
        if draws
        else offsets
    )


def _compact_sort_key(*columns: np.ndarray) -> np.ndarray:
    """Build a ``sort_key`` from packed positions, names or ranks, dropping unused bits to fit better."""
    lows = [column & _LOW_MASK for column in columns]
    highs = (column >> _LOW_BITS for column in columns)
    return sort_key(
        *(high * (low.max(initial=0) + 1) + low for high, low in zip(highs, lows))
    )


def _build_reduced_string(names: np.ndarray) -> np.ndarray:
    """Build the reduced string from sampled triple names, with a zero between the two residues."""
    return np.insert(names, math.ceil(len(names) / 2), 0)


def _name_byte_triples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name each sampled byte triple by its big-endian value, which already preserves sort order."""
    for block in iter_rows(batches):
        padded = np.frombuffer(block["text"] + bytes(2), np.uint8).astype(np.int64)
        offsets = _sampled_offsets(len(block["text"]))
        names = (
            padded[offsets] << 16 | padded[offsets + 1] << 8 | padded[offsets + 2]
        ) + 1
        yield _to_block_batch(block["part"], _build_reduced_string(names))


def _build_triples(
    offsets_of: Callable[[int], np.ndarray], block: dict, draws: int | None
) -> np.ndarray:
    symbols = unpack(np.int64, block["records"])
    offsets = _subsample_offsets(block, offsets_of(len(symbols)), draws)
    padded = np.pad(symbols, (0, 2))
    symbol_columns = {f"symbol{step}": padded[offsets + step] for step in range(3)}
    return records(
        _TRIPLE_DTYPE, place=block["part"] << _LOW_BITS | offsets, **symbol_columns
    )


def _triple_key(triples: np.ndarray) -> np.ndarray:
    return _compact_sort_key(triples["symbol0"], triples["symbol1"], triples["symbol2"])


def _count_preceding_triples(triples: np.ndarray, counted: np.ndarray) -> np.ndarray:
    """Count preceding ``counted`` triples. Ties break by position so hot keys can span partitions."""
    order = np.argsort(
        sort_key(_triple_key(triples), _compact_sort_key(triples["place"]))
    )
    num_preceding = np.empty(len(triples), np.int64)
    num_preceding[order] = np.cumsum(counted[order]) - counted[order]
    return num_preceding


def _name_triples(
    splitters: np.ndarray, part: int, triples: np.ndarray
) -> pa.RecordBatch:
    """Assign lexicographic names. A triple that spans partitions is named by its first splitter."""
    keys = _triple_key(np.concatenate([triples, splitters]))
    distinct_keys, ranks = np.unique(keys, return_inverse=True)
    names = (part << _LOW_BITS) + 1 + np.arange(len(distinct_keys))
    splitter_ranks, first_indices = np.unique(ranks[len(triples) :], return_index=True)
    names[splitter_ranks] = (first_indices + 1) << _LOW_BITS
    return _scatter_to_source_blocks(triples["place"], names[ranks[: len(triples)]])


def _build_suffixes(
    block: dict, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Build a record for the suffix at each offset, with the symbols and ranks needed to compare it."""
    sampled_offsets = _sampled_offsets(len(symbols))
    ranks = np.zeros(len(symbols) + 2, np.int64)
    ranks[sampled_offsets] = np.delete(
        unpack(np.int64, block["ranks"]), math.ceil(len(sampled_offsets) / 2)
    )
    return records(
        _SUFFIX_DTYPE,
        place=block["part"] << _LOW_BITS | offsets,
        symbol0=symbols[offsets],
        symbol1=np.pad(symbols, (0, 1))[offsets + 1] * (offsets % 3 != 1),
        **{f"rank{step}": ranks[offsets + step] for step in range(3)},
    )


def _build_reduced_suffixes(block: dict, draws: int | None) -> np.ndarray:
    symbols = unpack(np.int64, block["records"])
    offsets_by_residue = np.concatenate(
        [np.arange(0, len(symbols), 3), _sampled_offsets(len(symbols))]
    )
    return _build_suffixes(
        block, symbols, _subsample_offsets(block, offsets_by_residue, draws)
    )


def _build_text_suffixes(length: int, block: dict, draws: int | None) -> np.ndarray:
    text = np.frombuffer(block["text"], np.uint8)
    starts = _subsample_offsets(block, unpack(np.int64, block["starts"]), draws)
    suffixes = _build_suffixes(block, text, starts)
    suffixes["prefix"] = (
        RollingHash(text).between(starts, starts + length).view(np.int64)
    )
    return suffixes


def _count_preceding_suffixes(suffixes: np.ndarray, counted: np.ndarray) -> np.ndarray:
    """Count preceding ``counted`` suffixes by merging the residues pairwise and summing the counts."""
    residues = (suffixes["place"] & _LOW_MASK) % 3
    num_preceding = np.zeros(len(suffixes), np.int64)
    for (left, right), fields in _COMPARISON_FIELDS.items():
        indices = np.flatnonzero((residues == left) | (residues == right))
        # Break ties with splitters deterministically so a retried task assigns the same partitions.
        key = _compact_sort_key(*(suffixes[name][indices] for name in fields))
        indices = indices[np.argsort(sort_key(key, counted[indices].view(np.uint8)))]
        is_left = residues[indices] == left
        is_counted = counted[indices]
        num_preceding[indices] += np.where(
            is_left, np.cumsum(is_counted) - is_counted, np.cumsum(is_counted & is_left)
        )
    return num_preceding


def _count_preceding(held: np.ndarray, counted: np.ndarray) -> np.ndarray:
    """For each triple or suffix, count the records in the ``counted`` mask that sort before it."""
    return (
        _count_preceding_triples
        if held.dtype == _TRIPLE_DTYPE
        else _count_preceding_suffixes
    )(held, counted)


def _sorted_positions(held: np.ndarray) -> np.ndarray:
    return _count_preceding(held, np.ones(len(held), bool))


def _rank(splitters: np.ndarray, part: int, held: np.ndarray) -> pa.RecordBatch:
    return _scatter_to_source_blocks(
        held["place"], (part << _LOW_BITS) + 1 + _sorted_positions(held)
    )


def _compare_neighbours(
    splitters: np.ndarray, part: int, suffixes: np.ndarray
) -> pa.RecordBatch:
    """Emit the positions of suffixes that share a prefix hash with a neighbour in sort order.

    A run of equal prefixes that spans partitions includes a splitter, so nearby splitters are
    compared too.
    """
    nearby_splitters = splitters[max(part - 2, 0) : part + 2]
    non_splitters = suffixes.compress(
        ~np.isin(suffixes["place"], nearby_splitters["place"])
    )
    suffixes = np.concatenate([non_splitters, nearby_splitters])
    suffix_array = np.argsort(_sorted_positions(suffixes))
    matches_previous = ~is_run_start(suffixes["prefix"][suffix_array])
    positions = suffixes["place"][
        suffix_array[matches_previous | np.roll(matches_previous, -1)]
    ]
    return scatter(positions, positions >> _LOW_BITS)


def _scatter_to_source_blocks(
    positions: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    return scatter(
        records(_VALUE_DTYPE, place=positions, value=values), positions >> _LOW_BITS
    )


def _values_by_offset(held: np.ndarray) -> np.ndarray:
    offsets = held["place"] & _LOW_MASK
    values = np.zeros(offsets.max() + 1, np.int64)
    values[offsets] = held["value"]
    return values


def _to_rank_batch(part: int, ranks: np.ndarray) -> pa.RecordBatch:
    return _to_block_batch(part, _values_by_offset(ranks))


def _to_reduced_string_batch(part: int, names: np.ndarray) -> pa.RecordBatch:
    names = _values_by_offset(names)
    return _to_block_batch(
        part, _build_reduced_string(names[_sampled_offsets(len(names))])
    )


def _to_block_batch(part: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"part": np.array([part], np.int32), "records": [pack(values)]}
    )
