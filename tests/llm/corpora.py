"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that collide with the operators' internal columns or require quoting.
CLASHING_NAMES = (
    "row key range run content is_cut number size draw weight passes threshold shard position "
    "group part kept all column_0 lost a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "one",
    "One",
    "nul\x00inside \x00",
    "no\u00a0break\u2003em\u0085next\u2028line\x1cfile",
    "ÉCOLE école e\u0301cole İstanbul ΟΔΟΣ ǅ ẞ",
    "日本語のテキスト 한국어 \u1112\u1161\u11ab 👩‍👩‍👧 \U0001fae8 \U00011f04",
    "it's IT'S they'll 'd ''s 1234 ½ ٣",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> </w>",
]


def words(count: int, seed: int) -> list[str]:
    """Generate random words that are unlikely to overlap between seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(3, 9)))
        for _ in range(count)
    ]


def random_text(count: int, seed: int) -> str:
    return " ".join(words(count, seed))


def documents(spark: SparkSession, rows, sources=None) -> DataFrame:
    """Create a multi-partition documents DataFrame from ``(doc_id, text)`` rows."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "source": pa.array(sources or ["web"] * len(rows), pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.select(*(lit(name).alias(name) for name in CLASHING_NAMES), "*")


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def query_duckdb(sql: str, data_dir: str) -> Counter:
    """Run a DuckDB query on the documents in ``data_dir`` and return the rows as a multiset."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return to_multiset(connection.sql(sql).fetchall())
