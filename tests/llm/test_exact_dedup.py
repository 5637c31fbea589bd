"""Test exact deduplication against a reference that groups by normalized text."""

from __future__ import annotations

import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    random_text,
    query_duckdb,
    with_clashing_columns,
)
from tieout.llm import exact_dedup
from tieout.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tieout.llm.queries import exact_copies
from tieout.llm.statements import EXACT_DUPLICATES

COMMON_PREFIX = random_text(10, 0)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *("a b", "a \t\r\n b", "a\x0bb", " a b", "a b ", "a b"),
    *["one third of all rows"] * 300,
    *(f"{COMMON_PREFIX} {i % 250}" for i in range(600)),
    *(random_text(500, 1) * 400 + suffix for suffix in "xxy"),
]
ROWS = [*enumerate(TEXTS), (5, "one"), (5, "other")]
ROWS += [(None, "one"), (None, "no id"), (None, "no  id")]


def brute_force(rows) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        ids_by_text[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), i == 0, sha256(text.encode()).hexdigest())
        for text, ids in ids_by_text.items()
        for i, doc_id in enumerate(ids)
    ]


@pytest.fixture
def docs(spark):
    return with_clashing_columns(documents(spark, reversed(ROWS)))


def test_query_matches_reference_sql(spark, small_dir):
    assert to_multiset(exact_copies(spark, small_dir)) == query_duckdb(
        EXACT_DUPLICATES, small_dir
    )


def test_handles_edge_case_rows_and_hot_key(docs):
    assert to_multiset(find_exact_duplicates(docs)) == to_multiset(brute_force(ROWS))


def test_key_collisions_do_not_merge_distinct_texts(docs, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_content_key", lambda content: lit("0" * 48))
    assert to_multiset(find_exact_duplicates(docs)) == to_multiset(brute_force(ROWS))


def test_hot_key_is_split_across_range_partitions(docs):
    partitioned_df = exact_dedup._RangePartitioner.sampled_from(docs).place(docs)
    assert max(to_multiset(partitioned_df.select("range")).values()) < len(ROWS) / 5


def test_dedup_returns_unmodified_rows_without_python_udfs(docs, capsys):
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns and not to_multiset(
        deduped_df
    ) - to_multiset(docs)
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(
        row[:1] for row in brute_force(ROWS) if row[3]
    )
    deduped_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_empty_table(spark):
    docs = documents(spark, [])
    assert (
        find_exact_duplicates(docs).isEmpty() and drop_exact_duplicates(docs).isEmpty()
    )
