"""Test source mixing against a reference budget allocation and sort-based sampling."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    with_clashing_columns,
)
from tieout.llm import mixing
from tieout.llm.mixing import plan_mix
from tieout.llm.queries import cyclic_source_weights, source_mix


def expected_targets(sizes: dict, weights: dict) -> dict:
    targets, budget = {}, sum(sizes.values())
    while True:
        uncapped = [source for source in sizes if source not in targets]
        budget_per_weight = Fraction(
            budget - sum(targets.values()), sum(weights[source] for source in uncapped)
        )
        capped = {
            s: 3 * sizes[s]
            for s in uncapped
            if budget_per_weight * weights[s] > 3 * sizes[s]
        }
        if not capped:
            return targets | {
                source: budget_per_weight * weights[source] for source in uncapped
            }
        targets |= capped


def assert_meets_cycling_targets(report) -> None:
    rows_by_source = defaultdict(list)
    for row in report:
        rows_by_source[row.source].append(row)
    sorted_sources = sorted(rows_by_source, key=lambda source: (source is None, source))
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    targets = expected_targets(
        sizes, {source: n % 3 + 1 for n, source in enumerate(sorted_sources)}
    )
    for source, rows in rows_by_source.items():
        assert {row.source_size for row in rows} == {sizes[source]}
        assert all(row.target == pytest.approx(float(targets[source])) for row in rows)
        assert all(
            0 <= row.copies <= 3 and row.taken == row.copies * row.size for row in rows
        )
        error = abs(sum(row.taken for row in rows) - targets[source])
        assert error <= max(row.size for row in rows) / 2


@pytest.fixture(scope="module")
def docs(spark):
    """Corpus with one dominant source, two that hit the upsampling cap in turn, and one with no words."""
    rng = random.Random(0)
    counts = {"Zed": 5000, "a": 10, "b": 450, "é": 1500, "\U0001f600": 900, "～": 900}
    sources = [source for source, count in counts.items() for _ in range(count)]
    texts = ["word " * rng.randrange(30) for _ in sources] + [
        *EDGE_CASE_TEXTS,
        "w " * 9000,
        None,
    ]
    sources += [None] * (len(EDGE_CASE_TEXTS) + 1) + [""]
    return with_clashing_columns(documents(spark, enumerate(texts), sources))


@pytest.fixture(scope="module")
def mix(docs):
    return plan_mix(docs, cyclic_source_weights(docs))


def test_query_counts_words_and_meets_targets(spark, small_dir, small_corpus):
    report = source_mix(spark, small_dir).collect()
    expected = [(doc_id, len(text.encode().split())) for doc_id, text in small_corpus]
    assert sorted((row.doc_id, row.size) for row in report) == expected
    assert_meets_cycling_targets(report)


def test_redistributes_excess_budget_from_capped_sources(mix):
    report = mix.report().collect()
    assert_meets_cycling_targets(report)
    edge_case_sizes = [row.size for row in sorted(report) if row.source is None]
    assert edge_case_sizes[:-1] == [
        len((text or "").encode().split()) for text in EDGE_CASE_TEXTS
    ]


def test_thresholds_match_sort_based_reference(mix):
    sizes = mix.sizes.collect()
    for quota in mix.quotas.collect():
        sorted_draws = sorted(
            (row.draw, row.size) for row in sizes if row.source == quota.source
        )
        remainder = quota.target - quota.passes * quota.source_size
        min_error = min(
            abs(total - remainder)
            for total in accumulate((s for _, s in sorted_draws), initial=0)
        )
        assert (
            abs(
                sum(size for draw, size in sorted_draws if draw < quota.threshold)
                - remainder
            )
            == min_error
        )


def test_apply_replicates_entire_rows(docs, mix):
    copies_by_id = dict(mix.report().select("doc_id", "copies").collect())
    expected = Counter({tuple(row): copies_by_id[row.doc_id] for row in docs.collect()})
    assert to_multiset(mix.apply(docs)) == expected


def test_smaller_budget_samples_subset_and_excludes_unweighted_sources(
    docs, monkeypatch
):
    monkeypatch.setattr(mixing, "_MAX_BROADCAST_SOURCES", 0)
    weights = {"Zed": 2.5, None: 0.1, "b": 0, "absent": 9}
    small_sample, large_sample = (
        to_multiset(
            plan_mix(docs, weights, budget_share=fraction)
            .apply(docs)
            .select("source", "doc_id")
        )
        for fraction in (0.1, 0.7)
    )
    assert small_sample < large_sample and {source for source, _ in large_sample} == {
        "Zed",
        None,
    }


def test_meets_targets_with_null_or_duplicate_ids(spark):
    rows = [(doc_id, f"text number {n}") for doc_id in (None, 7) for n in range(300)]
    docs = documents(spark, rows, ["unnamed"] * 300 + ["namesakes"] * 300)
    assert_meets_cycling_targets(
        plan_mix(docs, cyclic_source_weights(docs)).report().collect()
    )


def test_duplicate_rows_are_sampled_together(spark):
    docs = documents(spark, [(1, "a b"), (1, "a b"), (None, "c d"), (None, "c d")])
    sampled_ids = to_multiset(
        plan_mix(docs, {"web": 1}, budget_share=0.5).apply(docs).select("doc_id")
    )
    assert sampled_ids in ({(1,): 2}, {(None,): 2})


def test_empty_table(spark):
    docs = documents(spark, [])
    assert plan_mix(docs, cyclic_source_weights(docs)).apply(docs).isEmpty()
