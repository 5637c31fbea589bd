"""Test the Jaccard join's connected components against an all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    random_text,
    with_clashing_columns,
    words,
)
from tests.support.events import recorded_tasks, rows_per_task
from tests.support.settings import session_settings
from tieout.distributed.scratch import materialize
from tieout.llm import group_links
from tieout.llm.jaccard_join import drop_near_duplicates, similarity_components
from tieout.llm.partenum import PartEnum, find_candidate_groups
from tieout.llm.queries import near_copy_components
from tieout.llm.shingles import build_shingle_sets
from tieout.llm.support.columns import text_bytes
from tieout.llm.support.packets import TASK_RECORDS_SETTING


def shingles(text: str | None, width: int) -> set:
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - width, 0) + 1) if tokens else ()
    return {tuple(tokens[start : start + width]) for start in starts}


def brute_force(rows, width: int = 5, percent: int = 75) -> list[tuple]:
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    labels = {doc_id: doc_id for doc_id, _ in rows}
    candidates = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingle_sets
        if doc_id is not None and shingle_set
    ]
    for (left_id, left), (right_id, right) in combinations(candidates, 2):
        overlap = len(left & right)
        if 100 * overlap >= percent * (len(left) + len(right) - overlap):
            low, high = sorted((labels[left_id], labels[right_id]))
            labels = {
                key: low if value == high else value for key, value in labels.items()
            }
    return [
        (doc_id, len(shingle_set), labels[doc_id])
        for doc_id, shingle_set in shingle_sets
    ]


def apply_random_edits(
    base_words: list[str], num_edits: int, rng: random.Random
) -> str:
    edited = list(base_words)
    for _ in range(num_edits):
        edited[rng.randrange(0, len(edited), 9)] = rng.choice(["x", "y"])
    return " ".join(edited)


def test_query_matches_brute_force(spark, small_dir, small_corpus):
    expected = brute_force(small_corpus)
    assert any(doc_id != component for doc_id, _, component in expected)
    assert to_multiset(near_copy_components(spark, small_dir)) == to_multiset(expected)


def test_shingles_map_one_to_one_to_hashes():
    rng = random.Random(1)
    vocabulary = [
        char * size + suffix
        for char in "a\0"
        for size in range(42)
        for suffix in "\0aAb"
    ]
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    texts += (
        " \n".join(rng.choices(vocabulary, k=rng.randrange(5))) for _ in range(3000)
    )
    hashes, sizes = build_shingle_sets([text.encode() for text in texts], 2)
    expected = [shingles(text, 2) for text in texts]
    assert sizes.tolist() == list(map(len, expected))
    assert len(set(hashes.tolist())) == len(set().union(*expected))


def test_large_candidate_groups_across_tiles_match_brute_force(cramped_spark):
    rng = random.Random(0)
    base_words = words(70, 1)
    passage = random_text(60, 2)
    chain_words = words(400, 3)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        # Variants of one text. Heavily edited variants match only each other, if at all.
        *(apply_random_edits(base_words, rng.randint(0, 5), rng) for _ in range(120)),
        *(
            f"{passage} {random_text(rng.randint(5, 25), 100 + n // 2)}"
            for n in range(60)
        ),
        # Sliding windows, each similar only to the adjacent windows.
        *(" ".join(chain_words[start : start + 74]) for start in range(0, 320, 10)),
        *(random_text(9_000, 4), random_text(7_000, 4), random_text(5_000, 4)),
    ]
    ids = rng.sample(range(-(2**62), 2**62, 2**40), len(texts))
    rows = [
        *zip(ids, texts),
        (None, passage),
        (7, random_text(30, 5)),
        (7, random_text(30, 5)),
    ]
    rows += [
        (7, random_text(200, 6)),
        (8, random_text(190, 6)),
        (9, random_text(31, 5)),
    ]
    docs = with_clashing_columns(documents(cramped_spark, rows))
    assert to_multiset(similarity_components(docs, tile_seats=12)) == to_multiset(
        brute_force(rows)
    )


@pytest.mark.parametrize("percent", [40, 75, 100])
def test_no_false_negatives_at_threshold(spark, percent):
    """Check subsets and symmetric overlaps of varying sizes, at and just below the threshold."""
    rows = []
    for union_size in range(1, 140):
        min_overlap = -(-union_size * percent // 100)
        for overlap, left_only in (
            (min_overlap, 0),
            (min_overlap, (union_size - min_overlap) // 2),
            (min_overlap - 1, 0),
        ):
            tokens = [f"w{len(rows)}-{n}" for n in range(union_size)]
            pair = (
                tokens[: overlap + left_only],
                tokens[:overlap] + tokens[overlap + left_only :],
            )
            rows += [
                (len(rows) + side, " ".join(doc_tokens))
                for side, doc_tokens in enumerate(pair)
            ]
    components_df = similarity_components(
        documents(spark, rows), width=1, threshold=percent / 100
    )
    assert to_multiset(components_df) == to_multiset(brute_force(rows, 1, percent))


def test_shared_boilerplate_alone_produces_no_candidates(spark):
    rows = [
        (n, f"{random_text(30, -1)} {random_text(100 + n, n + 2)}") for n in range(200)
    ]
    texts_df = documents(spark, rows).select("doc_id", text_bytes())
    assert find_candidate_groups(texts_df, PartEnum(5, Fraction(3, 4))).isEmpty()


def test_templated_and_heavily_duplicated_texts_skip_tiled_comparison(
    spark, monkeypatch
):
    template = random_text(80, -1)
    compared_counts = []
    texts = [f"{template} {random_text(20, n + 2)}" for n in range(150)]
    rows = list(enumerate([*texts, *texts[:2] * 75]))
    original_compare = group_links._strays_against_all

    def compare_spy(sets_df, tile_size):
        compared_counts.append(sets_df.count())
        return original_compare(sets_df, tile_size)

    monkeypatch.setattr(group_links, "_strays_against_all", compare_spy)
    components_df = similarity_components(documents(spark, rows), tile_seats=12)
    assert to_multiset(components_df) == to_multiset(
        brute_force(rows)
    ) and compared_counts == [0]


def test_multiple_passes_reduce_peak_signature_shuffle_without_changing_groups(
    spark, monkeypatch
):
    rows = [(n, random_text(300 + n % 2, max(n, 1))) for n in range(200)]
    texts_df = documents(spark, rows).select("doc_id", text_bytes()).coalesce(1)

    def get_groups_and_peak_shuffle_bytes():
        small_task_settings = {TASK_RECORDS_SETTING: "2000"}
        with session_settings(spark, small_task_settings), recorded_tasks(
            spark
        ) as tasks:
            groups = to_multiset(
                find_candidate_groups(texts_df, PartEnum(5, Fraction(3, 4)))
            )
        task_bytes_by_stage = rows_per_task(
            tasks, "Shuffle Write Metrics", "Shuffle Bytes Written"
        )
        return groups, max(map(sum, task_bytes_by_stage))

    groups, multi_pass_bytes = get_groups_and_peak_shuffle_bytes()
    monkeypatch.setattr("tieout.llm.partenum._MAX_PASSES", 1)
    expected, single_pass_bytes = get_groups_and_peak_shuffle_bytes()
    assert groups and groups == expected and multi_pass_bytes < single_pass_bytes / 2


@pytest.mark.parametrize("broadcast_seats", [0, 1000])
def test_non_candidate_texts_are_not_shuffled(spark, monkeypatch, broadcast_seats):
    monkeypatch.setattr("tieout.llm.jaccard_join._MAX_BROADCAST_SEATS", broadcast_seats)
    # Use a few long random words per text, so the texts are much larger than their signatures.
    texts = [
        random.Random(seed).randbytes(20_000).hex(" ", 1000) for seed in range(100)
    ]
    rows = list(enumerate([*texts, texts[0]]))
    docs = materialize(documents(spark, rows), "documents")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, settings), recorded_tasks(spark) as tasks:
        actual = to_multiset(similarity_components(docs))
    shuffle_bytes = sum(
        map(sum, rows_per_task(tasks, "Shuffle Write Metrics", "Shuffle Bytes Written"))
    )
    assert (
        actual == to_multiset(brute_force(rows))
        and shuffle_bytes < sum(map(len, texts)) / 4
    )


def test_dedup_keeps_one_document_per_component(spark):
    rows = [
        (3, random_text(50, 1)),
        (2, random_text(52, 1)),
        (1, random_text(50, 2)),
        (4, None),
        (5, None),
    ]
    docs = with_clashing_columns(documents(spark, [*rows, (None, random_text(50, 1))]))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_multiset(deduped_df) == to_multiset(docs.filter("NOT doc_id <=> 3"))


def test_empty_table(spark):
    assert similarity_components(documents(spark, [])).isEmpty()
