"""Test line deduplication against brute-force line counts, and the underlying levelled index."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    random_text,
    query_duckdb,
    with_clashing_columns,
)
from tests.support.faults import inject_task_failure
from tieout.llm.line_dedup import dedup_lines
from tieout.llm.line_index import LineIndex
from tieout.llm.queries import common_line_removal
from tieout.llm.statements import COMMON_LINE_REMOVAL


def key(line: str) -> str:
    return line.encode().strip().lower().decode()


def brute_force(rows) -> list[tuple]:
    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    doc_ids_by_line = defaultdict(list)
    for doc_id, lines in doc_lines:
        for line_key in set(map(key, lines)) if doc_id is not None else ():
            doc_ids_by_line[line_key].append(doc_id)
    owner_by_line = {
        line_key: max(ids)
        for line_key, ids in doc_ids_by_line.items()
        if len(line_key) >= 20 and len(ids) >= 3
    }
    results = []
    for doc_id, lines in doc_lines:
        retained_lines = [
            line
            for line in lines
            if doc_id in (None, owner_by_line.get(key(line), doc_id))
        ]
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


def holdings(spark, doc_id: int, line_hashes: str):
    hex_literals = ", ".join(f"X'{ord(char):x}'" for char in line_hashes)
    return spark.sql(
        f"SELECT {doc_id}L AS doc_id, explode(array({hex_literals})) AS line_hash"
    )


def test_query_matches_reference_sql(spark, small_dir):
    expected = query_duckdb(COMMON_LINE_REMOVAL, small_dir)
    assert any(num_dropped for _, _, num_dropped, _ in expected)
    assert to_multiset(common_line_removal(spark, small_dir)) == expected


@pytest.mark.parametrize("batches", [1, 5])
def test_edge_case_rows_match_brute_force_for_any_batch_count(spark, batches):
    rng = random.Random(0)
    notice = "All rights reserved, everywhere"
    line_pool = [random_text(6, seed) for seed in range(90)]
    line_pool += [
        "",
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "x" * 19 + " ",
        f"\t{notice.upper()} \r",
    ] * 2
    texts = ["\n".join([*rng.choices(line_pool, k=4), notice]) for _ in range(60)]
    texts += [*EDGE_CASE_TEXTS, notice, "\n".join(line_pool * 500)]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [
        (None, notice),
        (600, f"{notice}\n{notice}\n"),
        rows[0],
        (rows[1][0], line_pool[0]),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    assert to_multiset(dedup_lines(docs, batches=batches)) == to_multiset(
        brute_force(rows)
    )


def test_index_resumes_and_compacts_across_jobs(spark, tmp_path):
    batches = ["ab", "bc", "abd", "ce", "ace"]
    for batch_id, expected_levels in enumerate([[0], [1], [1, 0], [2], [2, 0]]):
        index = LineIndex(spark, tmp_path, fanout=2)
        for _ in range(2):
            index.add(holdings(spark, batch_id, batches[batch_id]), f"batch {batch_id}")
        assert index.levels == expected_levels
    assert to_multiset(index.common_lines(3)) == to_multiset(
        [(b"a", 0), (b"b", 0), (b"c", 1)]
    )
    assert index.common_lines(1).count() == 5 and index.common_lines(4).isEmpty()
    assert not spark.catalog.listTables(pattern="line_run*")


def test_failed_batch_is_not_committed_and_runs_are_not_shuffled(
    spark, tmp_path, capsys
):
    index = LineIndex(spark, tmp_path)
    index.add(holdings(spark, 1, "ab"), "first")
    with pytest.raises(Exception, match="stopped by the test"):
        index.add(inject_task_failure(holdings(spark, 2, "bc")), "second")
    assert LineIndex(spark, tmp_path).common_lines(1).count() == 2

    index._without(
        holdings(spark, 2, "bc"), index._state["runs"][0]["hashes"]
    ).explain()
    plan = capsys.readouterr().out
    assert re.search("SortMergeJoin.*LeftAnti", plan) and plan.count("Exchange") == 1


def test_empty_table(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()
