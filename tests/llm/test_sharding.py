"""Test that shards are balanced and complete, and that rebalancing limits data movement."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    with_clashing_columns,
)
from tieout.llm.queries import balanced_shards
from tieout.llm.sharding import (
    SlotMap,
    balance_shards,
    find_moved_documents,
    build_shard_manifest,
    write_shards,
)


def make_corpus(count: int) -> list[tuple]:
    rng = random.Random(0)
    return [(n, f"{n % 2500} " * rng.choice([1, 2, 50])) for n in range(count)]


def assert_complete_and_balanced(manifest, rows, tolerance: float) -> None:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded]
    assert to_multiset(row[:3] for row in manifest) == to_multiset(expected)
    shard_sizes = Counter()
    positions_by_shard = defaultdict(list)
    for row in manifest:
        shard_sizes[row.shard] += row.size
        positions_by_shard[row.shard].append(row.position)
    assert sorted(shard_sizes) == list(range(len(shard_sizes)))
    assert max(shard_sizes.values()) <= (1 + tolerance) * min(shard_sizes.values())
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_query_builds_eight_balanced_shards_and_colocates_duplicates(
    spark, small_dir, small_corpus
):
    manifest = (
        balanced_shards(spark, small_dir)
        .withColumnRenamed("slot", "position")
        .collect()
    )
    assert_complete_and_balanced(manifest, small_corpus, 0.02)
    assert {(row.law, row.grown_shard) for row in manifest} == {("bytes", None)}
    assert len({row.shard for row in manifest}) == 8
    assert len({(row.text_crc32, row.shard) for row in manifest}) == len(
        {t for _, t in small_corpus}
    )


def test_handles_edge_case_rows_and_oversized_duplicate_group(spark, tmp_path):
    rows = [*make_corpus(3000), *((5000 + n, "the same " * 20) for n in range(1000))]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (None, "no id"),
        (9000, "long " * 10_000),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    slot_map = balance_shards(docs, tmp_path / "map", 8)
    assert len(slot_map.overfull) == 1
    manifest = build_shard_manifest(docs, slot_map).collect()
    assert_complete_and_balanced(manifest, rows, 0.02)

    write_shards(docs, slot_map, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_multiset(written_df.select("doc_id", "shard")) == to_multiset(
        (row.doc_id, row.shard) for row in manifest
    )
    assert to_multiset(written_df.select("doc_id", "text")) == to_multiset(rows)


@pytest.mark.parametrize("groups", [9, 41])
def test_balances_groups_that_fit_a_shard_but_do_not_divide_evenly(
    spark, tmp_path, groups
):
    rows = [(n, f"copy of text {n % groups:02}") for n in range(groups * 300)]
    docs = documents(spark, rows)
    manifest = build_shard_manifest(docs, balance_shards(docs, tmp_path, 8)).collect()
    assert_complete_and_balanced(manifest, rows, 0.02)


def test_rebalancing_updates_slot_map_incrementally_and_retains_versions(
    spark, tmp_path
):
    rows = make_corpus(6000)
    docs = documents(spark, rows)
    initial_map = balance_shards(docs.filter("doc_id < 5000"), tmp_path, 8)
    rebalanced_map, rerun_map, nine_shard_map, seven_shard_map = (
        balance_shards(docs, tmp_path, n) for n in (8, 8, 9, 7)
    )

    def get_moved_fraction(before: SlotMap, after: SlotMap) -> float:
        moved_rows = find_moved_documents(docs, before, after).collect()
        return sum(len(row.text) for row in moved_rows) / sum(
            len(text) for _, text in rows
        )

    assert (
        0 < get_moved_fraction(initial_map, rebalanced_map) < 0.03
        and rerun_map.owners == rebalanced_map.owners
    )
    assert get_moved_fraction(rebalanced_map, nine_shard_map) == pytest.approx(
        1 / 9, rel=0.1
    )
    assert get_moved_fraction(nine_shard_map, seven_shard_map) == pytest.approx(
        2 / 9, rel=0.1
    )
    assert_complete_and_balanced(
        build_shard_manifest(docs, nine_shard_map).collect(), rows, 0.02
    )
    assert (
        SlotMap.load(spark, tmp_path) == seven_shard_map
        and SlotMap.load(spark, tmp_path, 1) == initial_map
    )


def test_empty_table_produces_uniform_slot_map(spark, tmp_path):
    docs = documents(spark, [])
    slot_map = balance_shards(docs, tmp_path, 8)
    assert set(Counter(slot_map.owners).values()) == {512}
    assert build_shard_manifest(docs, slot_map).isEmpty()
    with pytest.raises(ValueError, match="from 1 to 4096"):
        balance_shards(docs, tmp_path, 5000)
