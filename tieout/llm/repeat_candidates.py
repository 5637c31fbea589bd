"""Prefilter a corpus to the text needed by the suffix array, without missing any duplicates.

A window is a substring of the target length. Its anchor is its minimizer: the core (a long k-gram)
with the lowest fingerprint. Identical windows have the same anchor. Consecutive windows that share
an anchor form a segment (also called a piece), and segments are compared by anchor:

- If an anchor is unique in the corpus, none of its windows is a duplicate.
- Identical segments are full duplicates and need only one representative. They are combined
  map-side before the shuffle, so a heavily duplicated passage or document does not cause skew.
- Different segments with the same anchor are ambiguous (``_CONTESTED``) and need a suffix sort to
  find their duplicate windows. The sort input replaces their shared core with its fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from tieout.llm.support.arrays import (
    is_run_start,
    reduce_over_runs,
    coalesce_arrays,
    records,
    splitmix64,
    sort_key,
)
from tieout.llm.support.packets import (
    PACKET_SCHEMA,
    gather,
    estimate_num_partitions,
    scatter,
)
from tieout.llm.support.rolling import RollingHash
from tieout.llm.support.tasks import chunks, flatten_bytes, map_batches

_MAX_CORES = 40
_FINGERPRINT_BYTES = 8
# Scan windows in slices that fit in the CPU cache, regardless of document length.
_WINDOWS_PER_SLICE = 60_000
_INDEX_MASK = 2**16 - 1
_COMBINE_BATCH_SIZE = 400_000

_REPEATED, _CONTESTED, _SPARE = 1, 2, 4
_SEGMENT_DTYPE = np.dtype(
    [
        ("anchor", "u8"),
        ("content", "u8"),
        ("doc_key", "i8"),
        ("text_crc", "u4"),
        ("start", "u4"),
        ("windows", "u1"),
        ("lead", "u1"),
        ("flags", "u1"),
    ]
)
_OUTPUT_FIELDS = ("doc_key", "text_crc", "start", "windows", "lead")


@dataclass(frozen=True)
class WindowLayout:
    """Size parameters for windows of ``length`` bytes."""

    length: int

    @property
    def cores(self) -> int:
        """The number of overlapping cores (anchor candidates) in a window."""
        return max(1, min(_MAX_CORES, self.length // 5))

    @property
    def core_length(self) -> int:
        """The core length in bytes."""
        return self.length - self.cores + 1

    @property
    def abridged_length(self) -> int:
        """The window length in bytes after replacing the anchor with its fingerprint."""
        return self.cores - 1 + _FINGERPRINT_BYTES

    def abridge(
        self, text: bytes, start: int, windows: int, lead: int, anchor: int
    ) -> bytes:
        """Extract a segment of ``text``, replacing the anchor with its fingerprint."""
        core_start = start + lead
        end = start + windows - 1 + self.length
        fingerprint = anchor.to_bytes(_FINGERPRINT_BYTES, signed=True)
        return (
            text[start:core_start]
            + fingerprint
            + text[core_start + self.core_length : end]
        )


def find_candidate_segments(docs: DataFrame, windows: WindowLayout) -> DataFrame:
    """Find ambiguous segments and runs of duplicate segments in ``doc_key, text_crc, text`` rows.

    Returns:
        ``doc_key, text_crc, start, windows, lead, anchor``. ``lead`` is the anchor's byte offset
        within the segment. ``anchor`` is its fingerprint, or null for a run of duplicates.
    """
    (total_bytes,) = docs.agg(F.sum(octet_length("text"))).first()
    parts = estimate_num_partitions(
        docs.sparkSession, 2 * (total_bytes or 0) / (windows.cores + 1)
    )
    # Sort for determinism: a retried task must pick the same representative segments.
    sorted_docs = docs.sortWithinPartitions("doc_key", "text_crc")
    packets = map_batches(
        sorted_docs, partial(_partition_segments, windows, parts), PACKET_SCHEMA
    )
    schema = ", ".join(f"{name} long" for name in (*_OUTPUT_FIELDS, "anchor"))
    candidates = gather(
        packets, parts, _SEGMENT_DTYPE, partial(_route_candidate_segments, parts)
    )
    return gather(candidates, parts, _SEGMENT_DTYPE, _to_candidate_batch, schema)


def _partition_segments(
    windows: WindowLayout, parts: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route one segment per anchor to that anchor's partition; spread the rest, already flagged."""
    segment_arrays = (
        segments for chunk in chunks(batches) for segments in _cut(chunk, windows)
    )
    for segments in map(
        _flag_segments, coalesce_arrays(segment_arrays, _COMBINE_BATCH_SIZE)
    ):
        location_keys = _hash_row_keys(segments) + segments["start"]
        is_redundant = (segments["flags"] & _SPARE) > 0
        fallback_keys = np.where(is_redundant, location_keys, segments["content"])
        shuffle_keys = np.where(
            is_run_start(segments["anchor"]), segments["anchor"], fallback_keys
        )
        doc_order = _order_by_document(segments, is_redundant)
        yield scatter(
            segments.take(doc_order), splitmix64(shuffle_keys[doc_order]) % parts
        )


def _cut(chunk: pa.RecordBatch, windows: WindowLayout) -> Iterator[np.ndarray]:
    """Split the chunk's concatenated texts into segments, clipped to document boundaries."""
    data, offsets = flatten_bytes(chunk["text"])
    keys = chunk["doc_key"].to_numpy()
    checksums = chunk["text_crc"].to_numpy()
    for offset in range(0, len(data) - windows.length + 1, _WINDOWS_PER_SLICE):
        hasher = RollingHash(
            data[offset : offset + _WINDOWS_PER_SLICE + windows.length - 1]
        )
        core_hashes = hasher.sliding(windows.core_length)
        anchor_offsets = _sliding_argmin(core_hashes, windows.cores)
        starts = np.flatnonzero(is_run_start(anchor_offsets))
        ends = np.append(starts[1:], len(anchor_offsets))

        doc_bounds = offsets - offset
        doc_idx = np.searchsorted(doc_bounds, ends) - 1
        starts = np.maximum(starts, doc_bounds[doc_idx])
        ends = np.minimum(ends, doc_bounds[doc_idx + 1] - windows.length + 1)
        doc_idx, starts, ends = (
            column[starts < ends] for column in (doc_idx, starts, ends)
        )
        yield records(
            _SEGMENT_DTYPE,
            anchor=core_hashes[anchor_offsets[starts]],
            content=hasher.between(starts, ends + windows.length - 1),
            doc_key=keys[doc_idx],
            text_crc=checksums[doc_idx],
            start=starts - doc_bounds[doc_idx],
            windows=ends - starts,
            lead=anchor_offsets[starts] - starts,
        )


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window, comparing high bits only."""
    minima = values & ~np.uint64(_INDEX_MASK) | np.arange(len(values), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima.view(np.int64) & _INDEX_MASK


def _flag_segments(pieces: np.ndarray) -> np.ndarray:
    """Sort segments by anchor and flag duplicates, redundant copies and ambiguous segments."""
    key = sort_key(pieces["anchor"], pieces["content"] >> 44, np.arange(len(pieces)))
    pieces = pieces.take(np.argsort(key))
    is_new_anchor = is_run_start(pieces["anchor"])
    is_duplicate = ~is_run_start(pieces["anchor"], pieces["content"])
    is_ambiguous = (~is_new_anchor & ~is_duplicate) | (
        (pieces["flags"] & _CONTESTED) > 0
    )
    pieces["flags"][is_duplicate] |= _SPARE
    pieces["flags"][is_duplicate | np.roll(is_duplicate, -1)] |= _REPEATED
    pieces["flags"][
        reduce_over_runs(np.logical_or, is_ambiguous, is_new_anchor)
    ] |= _CONTESTED
    return pieces


def _route_candidate_segments(
    parts: int, part: int, arrived: np.ndarray
) -> pa.RecordBatch:
    """Select duplicate and ambiguous segments and repartition them by document slice."""
    is_redundant = (arrived["flags"] & _SPARE) > 0
    flagged = _flag_segments(arrived.compress(~is_redundant))
    segments = np.concatenate(
        [arrived.compress(is_redundant), flagged.compress(flagged["flags"] > 0)]
    )
    is_resolved = (segments["flags"] & (_CONTESTED | _SPARE)) != _CONTESTED
    segments["flags"][is_resolved] = _REPEATED
    # Zero out fields that are no longer needed so they compress away in the shuffle packet.
    segments["content"] = segments["anchor"][is_resolved] = 0
    order = _order_by_document(segments, is_resolved)
    segments = segments.take(order[np.argsort(is_resolved[order], kind="stable")])
    shuffle_keys = _hash_row_keys(segments) + segments["start"] // _WINDOWS_PER_SLICE
    return scatter(segments, shuffle_keys % parts)


def _hash_row_keys(pieces: np.ndarray) -> np.ndarray:
    return splitmix64(pieces["doc_key"]) + pieces["text_crc"]


def _order_by_document(pieces: np.ndarray, is_resolved: np.ndarray) -> np.ndarray:
    """Return indices in document order, deduplicating resolved segments from duplicate rows."""
    order = np.argsort(
        sort_key(pieces["doc_key"], pieces["text_crc"] + pieces["start"])
    )
    is_first = is_run_start(
        *(pieces[name][order] for name in (*_OUTPUT_FIELDS, "flags"))
    )
    return order[is_first | ~is_resolved[order]]


def _to_candidate_batch(part: int, pieces: np.ndarray) -> pa.RecordBatch:
    ambiguous = pieces.compress(pieces["flags"] & _CONTESTED)
    duplicates = pieces.compress(pieces["flags"] & _REPEATED)
    duplicates = duplicates.take(
        _order_by_document(duplicates, np.ones(len(duplicates), bool))
    )
    window_counts = duplicates["windows"].astype(np.int64)
    # Gaps and islands: start minus the preceding window count is constant within a run.
    run_keys = duplicates["start"] - (np.cumsum(window_counts) - window_counts)
    run_starts = np.flatnonzero(
        is_run_start(duplicates["doc_key"], duplicates["text_crc"], run_keys)
    )

    output = np.concatenate([duplicates.take(run_starts), ambiguous])
    columns = {
        name: output[name].astype(np.int64) for name in (*_OUTPUT_FIELDS, "anchor")
    }
    columns["windows"][: len(run_starts)] = np.add.reduceat(window_counts, run_starts)
    columns["anchor"] = pa.array(
        columns["anchor"], mask=np.arange(len(output)) < len(run_starts)
    )
    return pa.record_batch(columns)
