"""End-to-end tests for the corpus pipeline. The toxic sentence is synthetic test data."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    random_text,
    with_clashing_columns,
)
from tieout.distributed.scratch import materialize


def test_each_stage_transforms_previous_stage_output(spark, medium_dir, tokenizer):
    clean_rows = [(n, random_text(60, n)) for n in range(100, 160)]
    toxic_row = (
        200,
        f"{random_text(60, 200)} you stupid, worthless idiot, pathetic loser and moron",
    )
    exact_dup = (201, clean_rows[0][1].replace(" ", "\n "))
    near_dup = (202, f"{clean_rows[1][1]} and so on")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *clean_rows,
        clean_rows[2],
        (None, random_text(60, 300)),
        toxic_row,
        exact_dup,
        near_dup,
    ]
    sources = [("books", "news", None)[i % 3] for i in range(len(rows))]
    docs = with_clashing_columns(documents(spark, rows, sources))

    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = materialize(
            stage(spark, [docs, *results.values()][-1], medium_dir), name
        )
    *filtered_dfs, tokens_df = results.values()
    for stage_df in filtered_dfs:
        assert stage_df.columns == docs.columns and set(to_multiset(stage_df)) <= set(
            to_multiset(docs)
        )

    input_ids, non_toxic_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = (
        to_multiset(df.select("doc_id")) for df in (docs, *filtered_dfs)
    )
    assert input_ids - non_toxic_ids == {(200,): 1}
    assert sorted(non_toxic_ids - exact_dedup_ids) == [(1,), (3,), (4,), (102,), (201,)]
    assert sorted(exact_dedup_ids - near_dedup_ids) == [(6,), (202,)]
    assert near_dedup_ids - mixed_ids and mixed_ids - near_dedup_ids

    expected = (
        (row.doc_id, tokenizer.encode(row.text or "").ids)
        for row in filtered_dfs[-1].collect()
    )
    actual = ((row.doc_id, *row.ids) for row in tokens_df.collect())
    assert to_multiset(actual) == to_multiset(
        (doc_id, *ids) for doc_id, ids in expected
    )


@pytest.mark.parametrize("rows", [200, 0])
def test_run_produces_tokens_from_dataset_directory(spark, small_dir, tmp_path, rows):
    for table in ("documents", "labels"):
        input_df = spark.read.parquet(f"{small_dir}/{table}.parquet")
        input_df.limit(rows).write.parquet(f"{tmp_path}/{table}.parquet")
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens_df.columns == ["doc_id", "n_tokens", "ids", "decoded_sha256"]
    assert rows / 2 <= tokens_df.count() <= rows * 3
