"""Size-balanced sharding over fixed virtual slots, using only DataFrame functions.

Each document hashes to one of a few thousand slots, and a small persisted map assigns slots to
shards. Rebalancing recomputes slot sizes and publishes a new map version with few changed entries,
so only documents in the reassigned slots have to move.

Hashing on the text co-locates duplicates. If whole slots cannot produce balanced shards, the map
also records the hot slots, whose documents are redistributed across all slots by id. Every row is
counted and assigned, including duplicate rows and rows with null ids. Ties are broken by the
lowest slot and shard.
"""

from __future__ import annotations

import heapq
import json
from bisect import bisect_right, insort
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    from_json,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from tieout.distributed.ordered import running_totals
from tieout.distributed.versions import VersionStore
from tieout.llm.support.columns import doc_id, text_bytes, text_or_empty
from tieout.llm.support.steps import stored

DEFAULT_SLOTS = 4096
# Shard size difference, as a fraction of the mean, tolerated to keep duplicates co-located.
_DEFAULT_SKEW_TOLERANCE = 0.05
# Fractions of the mean shard size, tried in order while skew exceeds the tolerance.
# Slots above the threshold are redistributed by id.
_HOT_SLOT_THRESHOLDS = (1, 1 / 4, 1 / 32)


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard assignment.

    Attributes:
        version: The version number, starting at 1.
        shards: The number of shards.
        owners: The shard assigned to each slot.
        overfull: The hot slots whose documents are redistributed by id.
    """

    version: int
    shards: int
    owners: list[int]
    overfull: list[int]

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> SlotMap:
        """Load a slot map, defaulting to the latest version."""
        store = VersionStore(spark, folder)
        return cls(**store.read(version or store.newest()))

    def slot(self) -> Column:
        """Return a column expression for the document's virtual slot."""
        return _virtual_slot(len(self.owners), self.overfull)

    def shard(self) -> Column:
        """Return a column expression for the document's shard."""
        return from_json(lit(json.dumps(self.owners)), "array<int>")[self.slot()]


def balance_shards(
    docs: DataFrame,
    folder: str,
    shards: int,
    *,
    slots: int = DEFAULT_SLOTS,
    tolerance: float = 0.01,
) -> SlotMap:
    """Balance the slot map for ``docs`` and publish it as the next version in ``folder``.

    Args:
        docs: The full current corpus.
        folder: The directory that stores the slot map versions.
        shards: The number of shards, which may differ from the previous version.
        slots: The number of slots for a new map. Ignored if a map already exists.
        tolerance: The shard size difference, as a fraction of the mean, allowed before slots move.
    """
    spark = docs.sparkSession
    store = VersionStore(spark, folder)
    version = store.newest()
    previous = (
        SlotMap.load(spark, folder, version)
        if version
        else SlotMap(0, 0, [-1] * slots, [])
    )
    if not 1 <= shards <= len(previous.owners):
        raise ValueError(
            f"The number of shards must be from 1 to {len(previous.owners)}"
        )

    slot_sizes, splittable_sizes = _compute_slot_sizes(
        docs, len(previous.owners), previous.overfull
    )
    owners = _rebalance_slots(previous.owners, slot_sizes, shards, tolerance)
    hot_slots = previous.overfull
    mean_size = sum(slot_sizes) / shards
    for fraction in _HOT_SLOT_THRESHOLDS:
        if (
            _shard_imbalance(owners, slot_sizes, shards)
            <= max(_DEFAULT_SKEW_TOLERANCE, tolerance) * mean_size
        ):
            break
        oversized = {
            slot
            for slot, size in enumerate(splittable_sizes)
            if size > fraction * mean_size
        }
        if not oversized.issubset(hot_slots):
            hot_slots = sorted(oversized.union(hot_slots))
            slot_sizes, _ = _compute_slot_sizes(docs, len(previous.owners), hot_slots)
            owners = _rebalance_slots(previous.owners, slot_sizes, shards, tolerance)

    new_map = SlotMap(version + 1, shards, owners, hot_slots)
    store.publish(new_map.version, asdict(new_map))
    return new_map


def find_moved_documents(docs: DataFrame, before: SlotMap, after: SlotMap) -> DataFrame:
    """Return the rows whose shard differs between two slot map versions."""
    return docs.filter(before.shard() != after.shard())


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, replacing any existing ``shard`` column."""
    sharded = docs.withColumn("shard", slot_map.shard())
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def build_shard_manifest(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Build a manifest with each row's shard assignment and checksum.

    Returns:
        ``doc_id, size, text_crc32, virtual_slot, shard, position``. ``size`` is the text length in
        bytes plus one for a separator. ``position`` is zero-based within a shard, ordered by slot
        and then id.
    """
    assigned = docs.select(
        doc_id(),
        _document_size().alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        slot_map.slot().alias("virtual_slot"),
        slot_map.shard().alias("shard"),
    )
    order_by = ["virtual_slot", "doc_id", "text_crc32"]
    ranked = running_totals(
        stored(assigned, "placed"), ["shard"], order_by, {"position": lit(1)}
    )
    return ranked.withColumn("position", col("position") - 1)


def _document_size() -> Column:
    return octet_length(text_or_empty()).cast("long") + 1


def _virtual_slot(slots: int, hot_slots: Sequence[int]) -> Column:
    by_text, by_id = (
        pmod(xxhash64(key), lit(slots)) for key in (text_or_empty(), doc_id())
    )
    return when(by_text.isin(list(hot_slots)), by_id).otherwise(by_text).cast("int")


def _compute_slot_sizes(
    docs: DataFrame, slots: int, hot_slots: Sequence[int]
) -> tuple[list[int], list[int]]:
    """Return each slot's byte size with and without its largest document, which cannot be split."""
    slot_stats = docs.groupBy(_virtual_slot(slots, hot_slots)).agg(
        F.sum(_document_size()), F.max(_document_size())
    )
    slot_sizes = [0] * slots
    splittable_sizes = [0] * slots
    for slot, size, max_doc_size in slot_stats.collect():
        slot_sizes[slot], splittable_sizes[slot] = size, size - max_doc_size
    return slot_sizes, splittable_sizes


def _shard_imbalance(
    owners: Sequence[int], slot_sizes: Sequence[int], shards: int
) -> int:
    shard_sizes = [0] * shards
    for shard, size in zip(owners, slot_sizes):
        shard_sizes[shard] += size
    return max(shard_sizes) - min(shard_sizes)


def _rebalance_slots(
    owners: Sequence[int], slot_sizes: Sequence[int], shards: int, tolerance: float
) -> list[int]:
    """Allocate unassigned slots, then move slots from the largest shards to the smallest."""
    shard_slots: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    unassigned = []
    for size, slot in sorted(zip(slot_sizes, range(len(slot_sizes)))):
        (
            shard_slots[owners[slot]] if 0 <= owners[slot] < shards else unassigned
        ).append((size, slot))
    shard_sizes = [sum(size for size, _ in slots) for slots in shard_slots]

    min_heap = sorted(zip(shard_sizes, range(shards)))
    for size, slot in reversed(unassigned):
        # Assign currently empty slots round-robin so that future documents spread evenly.
        shard = min_heap[0][1] if size else slot % shards
        insort(shard_slots[shard], (size, slot))
        shard_sizes[shard] += size
        if size:
            heapq.heapreplace(min_heap, (shard_sizes[shard], shard))

    while _move_one_slot(shard_slots, shard_sizes, tolerance):
        pass
    slot_to_shard = {
        slot: shard for shard, slots in enumerate(shard_slots) for _, slot in slots
    }
    return [slot_to_shard[slot] for slot in range(len(owners))]


def _move_one_slot(
    shard_slots: list[list[tuple[int, int]]], shard_sizes: list[int], tolerance: float
) -> bool:
    """Move a slot to the smallest shard from the largest shard where a move narrows their gap."""
    mean_size = sum(shard_sizes) / len(shard_sizes)
    target, *sources = sorted(range(len(shard_sizes)), key=shard_sizes.__getitem__)
    for source in reversed(sources):
        gap = shard_sizes[source] - shard_sizes[target]
        slots = shard_slots[source]
        if gap <= tolerance * mean_size:
            break
        ideal_move_size = min(
            shard_sizes[source] - mean_size, mean_size - shard_sizes[target]
        )
        best_fit_idx = (
            bisect_right(slots, ideal_move_size, key=lambda entry: entry[0]) - 1
        )
        first_nonempty_idx = bisect_right(slots, 0, key=lambda entry: entry[0])
        move_idx = max(best_fit_idx, first_nonempty_idx)
        if slots[move_idx][0] < gap:
            size, slot = slots.pop(move_idx)
            insort(shard_slots[target], (size, slot))
            shard_sizes[source] -= size
            shard_sizes[target] += size
            return True
    return False
