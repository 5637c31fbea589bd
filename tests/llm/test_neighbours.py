"""Test nearest-neighbour search against a brute-force reference."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import to_multiset
from tieout.llm import neighbours
from tieout.llm.binary_codes import MultiIndex, hamming_distances, learn_rotation
from tieout.llm.neighbours import VectorIndex, measure_recall
from tieout.llm.queries import nearest_neighbours, read_table


def embeddings(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>"
    ).coalesce(2)


def brute_force_neighbours(vectors: np.ndarray, query_id: int, k: int) -> list[int]:
    ranked_ids = np.argsort(-(vectors @ vectors[query_id]), kind="stable")
    return ranked_ids[ranked_ids != query_id][:k].tolist()


def test_query_meets_recall_target_with_exact_scores(spark, small_dir):
    rows = read_table(spark, small_dir, "embeddings").orderBy("vec_id").collect()
    vectors = np.array([row.embedding for row in rows])
    results = nearest_neighbours(spark, small_dir).collect()
    query_ids = range(0, len(vectors), 20)
    assert [(r.query_id, r.rank) for r in results] == [
        (q, n) for q in query_ids for n in range(1, 21)
    ]
    assert [r.score for r in results] == pytest.approx(
        [vectors[r.query_id] @ vectors[r.vec_id] for r in results], abs=1e-14
    )
    assert (
        np.mean(
            [
                r.vec_id in brute_force_neighbours(vectors, r.query_id, 20)
                for r in results
            ]
        )
        >= 0.9
    )


def test_searches_clustered_vectors_with_varying_norms_across_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_BLOCK_COMPONENTS", 128 * 200)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(10, 16))[np.arange(1200) % 10] + rng.normal(
        size=(1200, 16)
    )
    vectors *= rng.lognormal(sigma=0.4, size=(1200, 1))
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    index = VectorIndex.build(embeddings_df, sample_rows=300)
    queries_df = embeddings_df.filter("vec_id < 300")

    exact_df = index.search_exactly(queries_df, 10).cache()
    expected = [
        (q, vec_id)
        for q in range(300)
        for vec_id in brute_force_neighbours(vectors, q, 10)
    ]
    assert to_multiset(exact_df.select("query_id", "vec_id")) == to_multiset(expected)
    approx_df = index.search(queries_df, 10, calibration_queries=50)
    assert approx_df.count() == 3000
    assert measure_recall(approx_df, exact_df) >= 0.9
    exact_df.unpersist()


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (4, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (2, [-1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    embeddings_df = embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])]
    )
    embeddings_df = embeddings_df.withColumns(
        {name: lit(0) for name in ("vector", "code", "block", "score")}
    )
    result_df = VectorIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id = 1 OR vec_id >= 10"), 5
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 1, 3, 2.0),
        (1, 2, 4, 2.0),
        (1, 3, 2, -1.0),
    ]


def test_empty_table(spark):
    embeddings_df = embeddings(spark, [])
    assert VectorIndex.build(embeddings_df).search(embeddings_df, 3).isEmpty()


@pytest.mark.parametrize("rows", [1, 40, 3000])
@pytest.mark.parametrize("radius", [0, 9, 31, 52, 64, 128])
def test_hamming_radius_search_matches_brute_force(rows, radius):
    rng = np.random.default_rng(rows)
    codes = np.packbits(rng.random((rows, 128)) < rng.random((rows, 1)), axis=1).view(
        "u8"
    )
    index = MultiIndex(codes, radius)
    for code, buckets in zip(codes[:20], index.buckets(codes[:20])):
        expected = np.flatnonzero(hamming_distances(codes, code) <= radius)
        assert index.within_radius(code, buckets).tolist() == expected.tolist()


def test_learned_rotation_outperforms_random_rotation():
    rng = np.random.default_rng(1)
    sample = rng.normal(size=(500, 64)) * np.linspace(0.1, 3, 64)
    learned_rotation, (random_rotation, _) = learn_rotation(sample, 64), np.linalg.qr(
        rng.normal(size=(64, 64))
    )
    assert learned_rotation @ learned_rotation.T == pytest.approx(np.eye(64))
    assert (
        np.abs(sample @ learned_rotation).sum()
        > 1.03 * np.abs(sample @ random_rotation).sum()
    )
