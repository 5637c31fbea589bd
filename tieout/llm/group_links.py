"""Build similarity edges within candidate groups of any size, without materializing all pairs.

Each task takes a bounded block (tile) of a group, computes exact overlaps within it, and emits one
edge per document, which is enough to preserve the connected components. Groups larger than one tile
are processed in three steps:

1. Split the group into tiles and replicate its most representative member (the hub) to each.
   Duplicates and near-duplicates connect through the hub in linear time. Members not connected to
   the hub are flagged as unmatched (``is_stray``).
2. Deduplicate identical sets, and prune those with too many exclusive shingles to be similar to any
   other member. This removes documents that only share a template in linear time.
3. Compare the remaining unmatched members with all remaining members, one tile of each at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_and,
    ceil,
    col,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from tieout.distributed.frames import union_by_name
from tieout.distributed.joins import lookup_join, null_safe_join
from tieout.llm.shingles import find_component_roots
from tieout.llm.support.arrays import is_run_start, records, splitmix64
from tieout.llm.support.packets import (
    PACKET_SCHEMA,
    gather,
    estimate_num_partitions,
    scatter,
)
from tieout.llm.support.steps import broadcast_if_small, stored_briefly
from tieout.llm.support.tasks import chunks, flatten_bytes, map_batches, iter_rows

_TILE_KEY = ("group", "tile", "lane")
_SET_KEY = ["group", "digest"]
# When sizing tiles, this many shingles count as one additional document.
_SHINGLES_PER_SLOT = 500
_COMBINED_BYTES = 4 << 20
# Each set is replicated to all of its groups. Processing tiles in several passes reduces disk usage.
_TILE_PASSES = 2
_OCCURRENCE_DTYPE = np.dtype([("shingle", "u8"), ("member", "i8"), ("is_shared", "?")])


def count_required_tiles(size: str, tile_seats: int) -> Column:
    """Return an aggregate for the number of tiles needed, given set sizes in column ``size``."""
    num_slots = count(size) + F.sum(size) / _SHINGLES_PER_SLOT
    return least(ceil(num_slots / tile_seats), count(size)).cast("int")


def build_similarity_edges(
    group_members: DataFrame, threshold: Fraction, tile_seats: int, scope: ExitStack
) -> DataFrame:
    """Return ``node, other`` edges with the same connected components as the full similarity graph.

    Args:
        group_members: ``doc_id, shingles, group, tiles, is_hub`` for each member of each group.
        threshold: Minimum Jaccard similarity for a pair to match.
        tile_seats: Approximate tile capacity, in short documents.
        scope: Manages the lifetime of the temporary tables the result depends on.
    """
    tile_ids = when(col("is_hub"), _all_bucket_ids("tiles")).otherwise(
        array(_hash_bucket_id("tiles"))
    )
    tiled_members = group_members.withColumn("tile", explode(tile_ids)).withColumn(
        "lane", lit(0)
    )
    pass_id = pmod(xxhash64(*_TILE_KEY), lit(_TILE_PASSES))
    pass_results = (
        _link_tiles(tiled_members.filter(pass_id == n), threshold)
        for n in range(_TILE_PASSES)
    )
    roots = union_by_name(
        scope.enter_context(stored_briefly(df, "tile-links")) for df in pass_results
    )
    edge_dfs = [roots]

    unresolved_groups = roots.filter("is_stray").select("group").distinct()
    if not unresolved_groups.isEmpty():
        members = lookup_join(roots.drop("root"), unresolved_groups, "group", "inner")
        distinct_sets = members.groupBy(*_SET_KEY, "size").agg(
            F.min("doc_id").alias("doc_id"), bool_and("is_stray").alias("is_stray")
        )
        unresolved_sets = group_members.filter("tiles > 1").join(
            broadcast_if_small(unresolved_groups), "group", "left_semi"
        )
        sets = distinct_sets.join(
            unresolved_sets.select("group", "doc_id", "shingles"), ["group", "doc_id"]
        )
        sets = scope.enter_context(stored_briefly(sets, "unsettled-sets"))
        representatives = sets.select(*_SET_KEY, col("doc_id").alias("root"))
        edge_dfs.append(null_safe_join(members, representatives, _SET_KEY))

        candidates = scope.enter_context(
            stored_briefly(_filter_candidate_sets(sets, threshold, scope), "viable")
        )
        edge_dfs.append(
            _link_tiles(_strays_against_all(candidates, tile_seats), threshold)
        )
    edges = union_by_name(
        df.selectExpr("doc_id AS node", "root AS other") for df in edge_dfs
    )
    return edges.filter("node != other").distinct()


def _filter_candidate_sets(
    sets: DataFrame, threshold: Fraction, scope: ExitStack
) -> DataFrame:
    """Keep sets that share enough shingles with their group to possibly match another member."""
    sets = sets.withColumns(
        {
            "member": xxhash64(*_SET_KEY, "shingles"),
            "size": expr("length(shingles) div 8"),
        }
    )
    size, (numerator, denominator) = col("size"), threshold.as_integer_ratio()
    num_shared = size - zeroifnull("own")

    def can_meet_threshold(other_size: Column) -> Column:
        return num_shared * (denominator + numerator) >= (size + other_size) * numerator

    exclusive_counts = scope.enter_context(
        stored_briefly(_count_exclusive_shingles(sets), "own-shingles")
    )
    candidates = sets.join(exclusive_counts, "member", "left").filter(
        num_shared * denominator >= size * numerator
    )
    # The smaller set of a similar pair also meets the overlap bound for a set of its own size.
    min_sizes = (
        candidates.filter(can_meet_threshold(size))
        .groupBy("group")
        .agg(F.min(size).alias("smallest"))
    )
    return lookup_join(candidates, min_sizes, "group", "inner").filter(
        can_meet_threshold(col("smallest"))
    )


def _count_exclusive_shingles(sets: DataFrame) -> DataFrame:
    """Return ``member, own``, where ``own`` counts shingles found in no other set of the group."""
    (total_shingles,) = sets.agg(F.sum("size")).first()
    parts = estimate_num_partitions(sets.sparkSession, total_shingles)
    sorted_df = sets.select("group", "member", "shingles").sortWithinPartitions(
        "group", "member"
    )
    packets = map_batches(sorted_df, partial(_partition_shingles, parts), PACKET_SCHEMA)
    partial_counts = gather(
        packets,
        parts,
        _OCCURRENCE_DTYPE,
        _count_exclusive_in_partition,
        "member long, own long",
    )
    return partial_counts.groupBy("member").agg(F.sum("own").alias("own"))


def _strays_against_all(sets: DataFrame, tile_seats: int) -> DataFrame:
    """Hash all members into tiles and unmatched ones into lanes, then cross tiles with lanes."""
    bucket_counts = (
        sets.withColumn("stray_size", when(col("is_stray"), col("size")))
        .groupBy("group")
        .agg(
            count_required_tiles("size", tile_seats).alias("tiles"),
            count_required_tiles("stray_size", tile_seats).alias("lanes"),
        )
        .filter("lanes > 0")
    )
    member_keys = transform(
        _all_bucket_ids("lanes"),
        lambda lane: _tile_lane_struct(_hash_bucket_id("tiles"), lane),
    )
    unmatched_keys = transform(
        _all_bucket_ids("tiles"),
        lambda tile: _tile_lane_struct(tile, _hash_bucket_id("lanes")),
    )
    tile_keys = when(
        col("is_stray"), array_union(member_keys, unmatched_keys)
    ).otherwise(member_keys)
    sets_with_counts = lookup_join(sets, bucket_counts, "group", "inner")
    return sets_with_counts.select("*", inline(tile_keys), lit(False).alias("is_hub"))


def _link_tiles(tiled_members: DataFrame, threshold: Fraction) -> DataFrame:
    input_df = tiled_members.select(*_TILE_KEY, "doc_id", "shingles", "tiles", "is_hub")
    sorted_df = input_df.repartition(*_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, "doc_id"
    )
    schema = (
        "group long, doc_id long, size long, digest binary, root long, is_stray boolean"
    )
    return map_batches(sorted_df, partial(_link_each_tile, threshold), schema)


def _all_bucket_ids(num_buckets_col: str) -> Column:
    return sequence(lit(0), col(num_buckets_col) - 1)


def _hash_bucket_id(num_buckets_col: str) -> Column:
    return pmod(F.hash("doc_id"), col(num_buckets_col))


def _tile_lane_struct(tile: Column, lane: Column) -> Column:
    return struct(tile.alias("tile"), lane.alias("lane"))


def _link_each_tile(
    threshold: Fraction, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (group, *_), tile in groupby(iter_rows(batches), itemgetter(*_TILE_KEY)):
        rows = list(tile)
        ids, is_hub = (
            np.array([row[name] for row in rows]) for name in ("doc_id", "is_hub")
        )
        sets = [np.frombuffer(row["shingles"], np.uint64) for row in rows]
        roots = find_component_roots(sets, threshold)
        edges = {
            "group": np.full(len(rows), group),
            "doc_id": ids,
            "size": list(map(len, sets)),
            "digest": list(map(xxh3_128_digest, sets)),
            "root": ids[roots],
            "is_stray": ~np.isin(roots, roots[is_hub]) & (rows[0]["tiles"] > 1),
        }
        yield pa.record_batch(edges)


def _partition_shingles(
    parts: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, "shingles", _COMBINED_BYTES):
        data, offsets = flatten_bytes(chunk["shingles"])
        sizes = np.diff(offsets) // 8
        salted_shingles = data.view(np.uint64) + np.repeat(
            splitmix64(chunk["group"].to_numpy()), sizes
        )
        members = np.repeat(chunk["member"].to_numpy(), sizes)
        occurrences = _deduplicate_occurrences(
            records(
                _OCCURRENCE_DTYPE, shingle=splitmix64(salted_shingles), member=members
            )
        )
        yield scatter(occurrences, occurrences["shingle"] % parts)


def _deduplicate_occurrences(sightings: np.ndarray) -> np.ndarray:
    sightings = sightings.take(np.argsort(sightings["shingle"]))
    is_first = is_run_start(sightings["shingle"])
    sightings["is_shared"] |= ~np.roll(is_first, -1)
    return sightings.compress(is_first)


def _count_exclusive_in_partition(part: int, sightings: np.ndarray) -> pa.RecordBatch:
    sightings = _deduplicate_occurrences(sightings)
    members, counts = np.unique(
        sightings["member"][~sightings["is_shared"]], return_counts=True
    )
    return pa.record_batch({"member": members, "own": counts})
