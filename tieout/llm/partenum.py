"""Jaccard join candidate generation using PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

Set sizes are banded by powers of two. A pair is matched in the band of its smaller set, where the
similarity threshold bounds the size of its symmetric difference. Each band splits the shingles into
parts, and each part into three cells. A set has one signature per pair of cells in each part.
Similar sets differ in too few shingles to change two cells of every part, so they share a signature.

Using more parts than this guarantee requires lets a set prune its most frequent signatures, which
come from boilerplate and empty cells. Frequencies are counted over the whole corpus, and each set
keeps enough of its rarest signatures that any similar set must match one. There are no false
negatives, since both sets in a pair keep their rarest shared signature. A set with enough unique
signatures produces no candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, octet_length

from tieout.distributed.frames import union_by_name
from tieout.distributed.joins import SAMPLED_ROWS_PER_HOT_KEY
from tieout.distributed.settings import get_hot_group_threshold
from tieout.llm.shingles import build_shingle_sets
from tieout.llm.support import arrays
from tieout.llm.support.packets import (
    PACKET_SCHEMA,
    gather,
    estimate_num_partitions,
    scatter,
)
from tieout.llm.support.steps import stored, stored_briefly
from tieout.llm.support.tasks import chunks, map_batches, map_chunks

_CELLS = 3
# 0.5 parts per differing shingle would suffice. The surplus allows signatures to be pruned.
_PARTS_PER_DIFFERENCE = 0.6
_EXTRA_PARTS = 8
# Used only to estimate the partition count.
_TEXT_BYTES_PER_SIGNATURE = 8
_SIGNATURE_CHUNK_BYTES = 3 << 20
# Caps the broadcast list of hot signatures. Any beyond the cap are counted as regular signatures.
_MAX_HOT_SIGNATURES = 500_000
_HOT_FLAG = 1 << 31
# Signatures use more disk than the source text, so a large corpus is counted in multiple passes.
_MAX_PASSES = 3
_MIN_PARTS_PER_PASS = 8

_POSTING_FIELDS = [("doc_id", "i8"), ("size", "u4"), ("slot", "u4")]
# A digest collision within a partition only adds a candidate, so a short digest is enough.
_SIGNATURE_DTYPE = np.dtype([*_POSTING_FIELDS, ("digest", "u4")])
_SIGNATURE_COUNT_DTYPE = np.dtype(
    [*_POSTING_FIELDS, ("holders", "u4"), ("group", "i8")]
)


@dataclass(frozen=True)
class PartEnum:
    """The signature scheme for shingles of ``width`` words and a similarity ``threshold``.

    A signature's ``slot`` encodes its band offset and the cells it covers.
    """

    width: int
    threshold: Fraction

    @property
    def bands_per_set(self) -> int:
        """The number of bands, at or below a set's own, that can contain a similar set."""
        return math.ceil(math.log2(1 / self.threshold)) + 1

    def parts(self, upper_bounds: np.ndarray) -> np.ndarray:
        """Return the number of parts for the bands with the given upper bounds."""
        max_differences = self.differences(upper_bounds, upper_bounds)
        return (
            np.ceil(max_differences * _PARTS_PER_DIFFERENCE).astype(np.int64)
            + _EXTRA_PARTS
        )

    def differences(self, sizes: np.ndarray, upper_bounds: np.ndarray) -> np.ndarray:
        """Return each set's maximum symmetric difference from a similar set matched in its given band."""
        intersection, union = self.threshold.as_integer_ratio()
        max_match_size = np.where(
            sizes <= upper_bounds, sizes * union // intersection, upper_bounds
        )
        return (
            (sizes + max_match_size) * (union - intersection) // (union + intersection)
        )

    def sign(self, chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return all signatures for a chunk of documents, and a posting for each signature."""
        shingles, sizes = build_shingle_sets(chunk["text"].to_pylist(), self.width)
        shingles = arrays.splitmix64(shingles)
        signatures, postings = [], []
        for band_offset in range(self.bands_per_set):
            upper_bounds = _band_upper_bounds(sizes, band_offset)
            eligible = (
                upper_bounds * self.threshold.denominator
                >= sizes * self.threshold.numerator
            )
            eligible &= sizes > 0
            band_shingles = shingles[np.repeat(eligible, sizes)]
            band_signatures, n_cells = self._sign_band(
                band_shingles, sizes[eligible], upper_bounds[eligible]
            )
            posting_fields = {
                "doc_id": np.repeat(chunk["doc_id"].to_numpy()[eligible], n_cells),
                "size": np.repeat(sizes[eligible], n_cells),
                "slot": arrays.concat_ranges(0, n_cells) * self.bands_per_set
                + band_offset,
            }
            signatures.append(band_signatures)
            postings.append(arrays.records(_SIGNATURE_DTYPE, **posting_fields))
        return np.concatenate(signatures), np.concatenate(postings)

    def _sign_band(
        self, shingles: np.ndarray, sizes: np.ndarray, upper_bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the leave-one-cell-out signatures of each part, and the signature count per set."""
        n_cells = self.parts(upper_bounds) * _CELLS
        cell_ids = (shingles >> 32).view(np.int64) * np.repeat(n_cells, sizes) >> 32
        sums = np.zeros((n_cells.sum() // _CELLS, _CELLS), np.uint64)
        np.add.at(
            sums.ravel(),
            np.repeat(np.cumsum(n_cells) - n_cells, sizes) + cell_ids,
            shingles,
        )
        subset_sums = (sums.sum(axis=1, keepdims=True) - sums).ravel()
        band_and_cell = arrays.concat_ranges(upper_bounds << 32, n_cells).view(
            np.uint64
        )
        return arrays.splitmix64(subset_sums + band_and_cell).view(np.int64), n_cells


def find_candidate_groups(docs: DataFrame, scheme: PartEnum) -> DataFrame:
    """Assign ``doc_id, text`` rows to overlapping groups so that every similar pair shares one.

    Each signature that a document keeps assigns it to a group, keyed by that signature's minimum id.

    Returns:
        ``group, doc_id, size, typicality``. Typicality is high for sets with frequent signatures.
    """
    spark = docs.sparkSession
    (total_bytes,) = docs.agg(F.sum(octet_length("text"))).first()
    signatures_per_byte = (
        max(1, 3 * float(1 / scheme.threshold - 1)) / _TEXT_BYTES_PER_SIGNATURE
    )
    n_partitions = estimate_num_partitions(
        spark,
        (total_bytes or 0) * signatures_per_byte + docs.count() * _EXTRA_PARTS * _CELLS,
    )
    hot = spark.sparkContext.broadcast(_find_hot_signatures(docs, scheme))

    n_passes = min(_MAX_PASSES, math.ceil(n_partitions / _MIN_PARTS_PER_PASS))
    with ExitStack() as stack:
        pass_results = []
        for pass_index in range(n_passes):
            partition_ids = range(pass_index, n_partitions, n_passes)
            partition_fn = partial(
                _partition_signatures, scheme, hot, n_partitions, partition_ids
            )
            postings = map_batches(docs, partition_fn, PACKET_SCHEMA)
            counts = gather(
                postings,
                len(partition_ids),
                _SIGNATURE_DTYPE,
                partial(_count_signature_frequencies, hot, n_partitions),
            )
            pass_results.append(
                stack.enter_context(stored_briefly(counts, "counted-signatures"))
            )
        schema = "group long, doc_id long, size long, typicality double"
        members = gather(
            union_by_name(pass_results),
            n_partitions,
            _SIGNATURE_COUNT_DTYPE,
            partial(_select_rarest_signatures, scheme),
            schema,
        )
        return stored(members, "groups")


def _band_upper_bounds(sizes: np.ndarray, band_offset: np.ndarray | int) -> np.ndarray:
    """Return the upper bound of the band ``band_offset`` bands below each size's own."""
    return np.int64(1) << np.frexp(sizes - 1)[1] >> band_offset


def _find_hot_signatures(docs: DataFrame, scheme: PartEnum) -> dict[str, np.ndarray]:
    """Return the signatures too frequent for one task, estimated from a sample, in sorted order.

    Hot signatures rank as more frequent than all others. Correctness only requires that all sets
    use the same ordering, so the sample affects only load balancing.
    """

    def compute_signatures(chunk: pa.RecordBatch) -> dict:
        signatures, postings = scheme.sign(chunk)
        return {"signature": signatures, "doc_id": postings["doc_id"].copy()}

    hot_threshold = get_hot_group_threshold(docs.sparkSession)
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / hot_threshold)
    hot_signatures = (
        map_chunks(
            docs.sample(fraction=fraction, seed=0),
            compute_signatures,
            "signature long, doc_id long",
        )
        .groupBy("signature")
        .agg(count("*").alias("holders"), F.min("doc_id").alias("group"))
        .filter(col("holders") > hot_threshold * fraction)
        .orderBy(desc("holders"), "signature")
        .limit(_MAX_HOT_SIGNATURES)
        .toArrow()
        .sort_by("signature")
    )
    return {
        name: hot_signatures[name].to_numpy() for name in hot_signatures.column_names
    }


def _partition_signatures(
    scheme: PartEnum,
    hot: Broadcast,
    parts: int,
    share: range,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Partition postings by signature, or by document for hot signatures, which need no counting.

    Only the partitions in ``share`` are emitted, renumbered by their position in that range.
    """
    hot_signatures = hot.value["signature"]
    for signatures, postings in map(
        scheme.sign, chunks(batches, limit=_SIGNATURE_CHUNK_BYTES)
    ):
        postings["digest"] = signatures & (_HOT_FLAG - 1)
        partition_keys = signatures.view(np.uint64) >> 32
        if len(hot_signatures):
            hot_indices = np.searchsorted(hot_signatures[:-1], signatures)
            is_hot = hot_signatures[hot_indices] == signatures
            postings["digest"][is_hot] = hot_indices[is_hot] | _HOT_FLAG
            partition_keys[is_hot] = arrays.splitmix64(postings["doc_id"][is_hot])
        position, pass_index = np.divmod(partition_keys % parts, share.step)
        in_current_pass = pass_index == share.start
        yield scatter(postings.compress(in_current_pass), position[in_current_pass])


def _count_signature_frequencies(
    hot: Broadcast, parts: int, part: int, signed: np.ndarray
) -> pa.RecordBatch:
    """Add the frequency and group id to each non-unique signature, and repartition by document."""
    # Sorting keys with the row index packed into the low bits is several times faster than argsort.
    keys = signed["digest"].astype(np.uint64) << 32 | np.arange(
        len(signed), dtype=np.uint64
    )
    keys.sort()
    run_starts = arrays.is_run_start(keys >> 32)
    is_shared = ~(run_starts & np.roll(run_starts, -1)) | (keys >= _HOT_FLAG << 32)
    row_indices = keys[is_shared].astype(np.uint32).astype(np.int64)
    run_starts = run_starts[is_shared]
    signed = signed.take(row_indices)
    counted = arrays.records(
        _SIGNATURE_COUNT_DTYPE,
        **{name: signed[name] for name, _ in _POSTING_FIELDS},
        holders=arrays.reduce_over_runs(np.add, np.ones_like(row_indices), run_starts),
        group=arrays.reduce_over_runs(np.minimum, signed["doc_id"].copy(), run_starts),
    )

    is_hot = signed["digest"] >= _HOT_FLAG
    hot_indices = signed["digest"][is_hot] - _HOT_FLAG
    counted["holders"][is_hot] = hot.value["holders"][hot_indices] | _HOT_FLAG
    counted["group"][is_hot] = hot.value["group"][hot_indices]

    # Restore the input order so that each document's records are contiguous and compress well.
    counted = counted.take(np.argsort(row_indices))
    return scatter(counted, arrays.splitmix64(counted["doc_id"]) % parts)


def _select_rarest_signatures(
    scheme: PartEnum, part: int, counted: np.ndarray
) -> pa.RecordBatch:
    """Prune each set's signatures, most frequent first, as long as no similar set can be missed.

    Changing all three signatures of a part takes two differing shingles, and changing one or two
    takes one. Pruning a part's first or third signature therefore reduces by one the number of
    differences needed to change all remaining signatures.
    """
    cell_ids, band_offset = np.divmod(
        counted["slot"].astype(np.int64), scheme.bands_per_set
    )
    frequency_key = arrays.sort_key(counted["holders"], counted["group"], cell_ids)
    order = np.argsort(arrays.sort_key(counted["doc_id"], band_offset, -frequency_key))
    counted = counted.take(order)
    cell_ids = cell_ids[order]
    band_offset = band_offset[order]
    run_starts = arrays.is_run_start(counted["doc_id"], band_offset)

    part_keys = arrays.sort_key(np.cumsum(run_starts), cell_ids // _CELLS)
    part_order = np.argsort(part_keys, kind="stable")
    rank_in_part = np.empty_like(part_order)
    rank_in_part[part_order] = arrays.running_sums(
        np.ones_like(part_order), arrays.is_run_start(part_keys[part_order])
    )

    sizes = counted["size"].astype(np.int64)
    upper_bounds = _band_upper_bounds(sizes, band_offset)
    n_parts = scheme.parts(upper_bounds)
    differences_to_miss = 2 * n_parts - arrays.running_sums(
        rank_in_part != 2, run_starts
    )
    selected = np.flatnonzero(
        differences_to_miss <= scheme.differences(sizes, upper_bounds)
    )
    membership_keys = arrays.sort_key(
        counted["doc_id"][selected], counted["group"][selected]
    )
    selected = selected[np.unique(membership_keys, return_index=True)[1]]

    typicality = (
        arrays.reduce_over_runs(np.add, np.frexp(counted["holders"])[1] - 1, run_starts)
        / n_parts
    )
    members = {
        "group": counted["group"][selected],
        "doc_id": counted["doc_id"][selected],
        "size": sizes[selected],
        "typicality": typicality[selected],
    }
    return pa.record_batch(members)
