"""Corpus pipeline that filters, deduplicates, mixes and tokenizes raw documents for training.

Each stage is a function ``(spark, docs, sf_dir)`` applied to the previous stage's output. All but
the last return rows of ``docs`` with their columns unchanged, and support the same inputs as their
operators: nulls, empty and very long texts, duplicate rows, extra columns and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from tieout.llm.bpe import encode_and_decode
from tieout.llm.exact_dedup import drop_exact_duplicates
from tieout.llm.jaccard_join import drop_near_duplicates
from tieout.llm.mixing import plan_mix
from tieout.llm.queries import (
    TOXICITY_THRESHOLD,
    cyclic_source_weights,
    train_moderation_chain,
    read_table,
)
from tieout.llm.support.steps import stored
from tieout.llm.tokenizing import default_tokenizer_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a moderation chain on the dataset's labels and drop toxic rows, scored independently."""
    return train_moderation_chain(spark, sf_dir).drop_flagged(
        docs, "toxic", TOXICITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the smallest ID."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster, plus all rows with no words or no ID."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, emitting each row zero to three times."""
    return plan_mix(docs, cyclic_source_weights(docs)).apply(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, n_tokens, ids, decoded_sha256`` for every row, including duplicates."""
    return encode_and_decode(docs, default_tokenizer_path()).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each intermediate result."""
    docs = read_table(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    for name, stage in filter_stages:
        docs = stored(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)
