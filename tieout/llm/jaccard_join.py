"""Exact Jaccard similarity self-join on word shingles, reported as connected components.

PartEnum signatures place every similar pair in a common candidate group (see ``partenum``). Exact
overlaps are then computed within each group (see ``group_links``), so there are no false negatives
or false positives, barring collisions between 64-bit shingle hashes.

Documents with no words or a null id are never matched. Rows that share an id are treated as one
document with the union of their edges.
"""

from __future__ import annotations

from contextlib import ExitStack
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    struct,
)

from tieout.distributed.frames import union_by_name
from tieout.distributed.graphs import connected_components
from tieout.distributed.joins import lookup_join
from tieout.distributed.key_filter import KeyBloomFilter
from tieout.llm.group_links import build_similarity_edges, count_required_tiles
from tieout.llm.partenum import PartEnum, find_candidate_groups
from tieout.llm.shingles import build_shingle_sets
from tieout.llm.support.columns import doc_id, text_bytes
from tieout.llm.support.steps import broadcast_if_small, stored, stored_briefly
from tieout.llm.support.tasks import map_chunks

_MAX_BROADCAST_SEATS = 500_000


def similarity_components(
    docs: DataFrame, *, width: int = 5, threshold: float = 0.75, tile_seats: int = 400
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Args:
        docs: Input documents.
        width: Number of words per shingle. A shorter text forms a single shingle.
        threshold: Minimum Jaccard similarity, rounded to six decimal places.
        tile_seats: Approximate tile capacity, in short documents. Does not affect the result.

    Returns:
        ``doc_id, n_shingles, component_id`` for every row. ``component_id`` is the smallest id in
        the document's connected component, which may be its own.
    """
    if width < 1 or not 1e-6 <= threshold <= 1:
        raise ValueError(
            "The width must be at least 1, and the threshold above 0 and at most 1"
        )
    scheme = PartEnum(width, Fraction(f"{threshold:.6f}"))
    input_df = docs.select(doc_id(), text_bytes())

    with ExitStack() as scope:
        members = find_candidate_groups(input_df.filter("doc_id IS NOT NULL"), scheme)
        sets = _build_grouped_shingle_sets(input_df, members, width, tile_seats, scope)
        sets = scope.enter_context(stored_briefly(sets, "sets"))
        group_members = sets.select("doc_id", "shingles", inline("groups"))
        edges = build_similarity_edges(
            group_members, scheme.threshold, tile_seats, scope
        )

        labels = scope.enter_context(
            stored_briefly(connected_components(edges), "components")
        )
        min_ids = labels.groupBy("component").agg(F.min("node").alias("lowest"))
        doc_labels = lookup_join(labels, min_ids, "component").withColumnRenamed(
            "node", "doc_id"
        )
        components = sets.join(doc_labels, "doc_id", "left").select(
            "doc_id", "n_shingles", coalesce("lowest", "doc_id").alias("component_id")
        )
        return stored(components, "similar-documents")


def drop_near_duplicates(
    docs: DataFrame, *, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the rows with the smallest id in each component, and all rows with a null id."""
    components = similarity_components(docs, width=width, threshold=threshold)
    duplicate_ids = components.filter("doc_id != component_id").select("doc_id")
    keyed_docs = docs.select(doc_id(), struct("*").alias("row"))
    return keyed_docs.join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    ).select("row.*")


def _build_grouped_shingle_sets(
    docs: DataFrame, members: DataFrame, width: int, tile_seats: int, scope: ExitStack
) -> DataFrame:
    """Return ``doc_id, n_shingles`` for all rows, plus ``shingles, groups`` for group members.

    Group memberships are broadcast when small enough. Otherwise, a Bloom filter limits the shuffle
    to documents that may belong to a group.
    """
    groups = (
        members.groupBy("group")
        .agg(
            count("*").alias("members"),
            count_required_tiles("size", tile_seats).alias("tiles"),
            F.max(struct("typicality", "doc_id"))["doc_id"].alias("hub"),
        )
        .filter("members > 1")
    )
    membership = struct("group", "tiles", (col("doc_id") == col("hub")).alias("is_hub"))
    memberships = lookup_join(members, groups, "group", "inner").groupBy("doc_id")
    memberships = memberships.agg(collect_list(membership).alias("groups"))
    if members.count() <= _MAX_BROADCAST_SEATS:
        docs_with_groups = docs.join(broadcast(memberships), "doc_id", "left")
    else:
        bloom_filter = KeyBloomFilter(members, ["doc_id"], scope)
        joined = bloom_filter.candidates(docs).join(memberships, "doc_id", "left")
        docs_with_groups = union_by_name([joined, bloom_filter.others(docs)])
    fields = (
        "shingles binary, groups array<struct<group long, tiles int, is_hub boolean>>"
    )
    return map_chunks(
        docs_with_groups,
        partial(_shingle_chunk, width),
        f"doc_id long, n_shingles long, {fields}",
    )


def _shingle_chunk(width: int, chunk: pa.RecordBatch) -> dict:
    shingles, sizes = build_shingle_sets(chunk["text"].to_pylist(), width)
    sets = np.split(shingles, np.cumsum(sizes))
    member_mask = chunk["groups"].is_valid().to_pylist()
    serialized_sets = (
        hashes.tobytes() if is_member else None
        for hashes, is_member in zip(sets, member_mask)
    )
    return {
        "doc_id": chunk["doc_id"],
        "n_shingles": sizes,
        "shingles": pa.array(serialized_sets, pa.binary()),
        "groups": chunk["groups"],
    }
