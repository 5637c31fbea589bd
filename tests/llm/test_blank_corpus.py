"""Test that every query has a defined result when all columns except the IDs are null."""

from __future__ import annotations

import zlib
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import to_multiset
from tieout.llm import queries

EMPTY_SHA256 = sha256(b"").hexdigest()
END_TOKEN_CRC32 = zlib.crc32((2).to_bytes(4, "little"))
EXPECTED = {
    "bpe_round_trip": [(n, 0, EMPTY_SHA256, EMPTY_SHA256) for n in range(2)],
    "exact_copies": [(n, 0, 2, n == 0, EMPTY_SHA256) for n in range(2)],
    "near_copy_components": [(n, 0, n) for n in range(2)],
    "common_line_removal": [(n, 1, 0, EMPTY_SHA256) for n in range(2)],
    "token_stream": [(n, n, 1, END_TOKEN_CRC32) for n in range(2)],
    "repeated_passage_removal": [(n, 0, 0, 0, EMPTY_SHA256) for n in range(2)],
    "source_mix": [(n, 0, 0, 0.0, 0) for n in range(2)],
    "nearest_neighbours": [],
    "balanced_shards": [(n, 1, 0, "bytes") for n in range(2)],
    "toxicity_scores": [(n, False, 0.0, 0.0) for n in range(2)],
}


@pytest.fixture(scope="module")
def results(spark, small_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("blank")
    for table in ("documents", "labels", "embeddings"):
        id_field, *other_fields = queries.read_table(spark, small_dir, table).schema
        null_columns = (
            lit(None).cast(field.dataType).alias(field.name) for field in other_fields
        )
        df = spark.range(0, 2, 1, 1).select(
            col("id").alias(id_field.name), *null_columns
        )
        df.write.parquet(f"{data_dir}/{table}.parquet")

    def run_query(name: str) -> list:
        return getattr(queries, name)(spark.newSession(), str(data_dir)).collect()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_handles_all_null_columns(results, name):
    expected = EXPECTED[name]
    num_columns = len(expected[0]) if expected else None
    assert to_multiset(
        row[:num_columns] for row in results[name].result()
    ) == to_multiset(expected)
