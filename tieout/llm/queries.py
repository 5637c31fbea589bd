"""Named queries that run the corpus operators on a directory of tables with production settings.

Texts and token ids are returned as digests so that runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from tieout.distributed.ordered import running_totals
from tieout.distributed.scratch import resolve_output_folder
from tieout.llm.bpe import encode_and_decode
from tieout.llm.exact_dedup import find_exact_duplicates
from tieout.llm.jaccard_join import similarity_components
from tieout.llm.line_dedup import dedup_lines
from tieout.llm.mixing import plan_mix
from tieout.llm.neighbours import VectorIndex
from tieout.llm.sharding import balance_shards, build_shard_manifest
from tieout.llm.suffix_dedup import remove_duplicate_substrings
from tieout.llm.token_files import write_tokens
from tieout.llm.tokenizing import default_tokenizer_path
from tieout.llm.toxicity import ClassifierChain, train_chain
from tieout.sources.folders import table_path

END_OF_DOCUMENT_ID = 2
NUM_SHARDS = 8
WEIGHT_CYCLE = 3
NUM_NEIGHBOURS = 20
QUERY_ID_STEP = 20
TOXICITY_THRESHOLD = 0.5


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table))


def cyclic_source_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, ... to the sources in code point order, nulls last."""
    sources = docs.select("source").distinct()
    ranked = running_totals(sources, [], [asc_nulls_last("source")], {"number": lit(1)})
    return ranked.select(
        "source", ((col("number") - 1) % WEIGHT_CYCLE + 1).alias("weight")
    )


def train_moderation_chain(spark: SparkSession, data_dir: str) -> ClassifierChain:
    """Train a classifier chain on the ``labels`` table to predict junk, then toxic."""
    labels = read_table(spark, data_dir, "labels")
    labels = labels.selectExpr("doc_id", "quality = 0 AS junk", "toxic")
    return train_chain(read_table(spark, data_dir), labels, ["junk", "toxic"])


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    return encode_and_decode(
        read_table(spark, data_dir), default_tokenizer_path()
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return find_exact_duplicates(read_table(spark, data_dir))


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates with Jaccard similarity of at least 0.75 on five-word shingles."""
    return similarity_components(read_table(spark, data_dir))


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines found in at least three documents and summarize each document's result."""
    return dedup_lines(read_table(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def token_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the corpus as a token stream, then read it back and summarize each document."""
    docs = read_table(spark, data_dir)
    output_path = resolve_output_folder(spark, out_dir, "tokens")
    tokens = write_tokens(
        docs, output_path, default_tokenizer_path(), END_OF_DOCUMENT_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return tokens.documents().select("doc_id", "start", "n_tokens", checksum)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicate 200-byte substrings and summarize each document's result."""
    return remove_duplicate_substrings(read_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources using cyclic weights and report the words taken from each document."""
    docs = read_table(spark, data_dir)
    return plan_mix(docs, cyclic_source_weights(docs)).report()


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding among all embeddings."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_ID_STEP == 0)
    return (
        VectorIndex.build(embeddings)
        .search(queries, NUM_NEIGHBOURS)
        .orderBy("query_id", "rank")
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each document to one of eight shards of roughly equal byte size.

    ``slot`` is the document's position within its shard. ``grown_shard`` is null because adding a
    ninth shard would reassign documents by measured size rather than by key.
    """
    docs = read_table(spark, data_dir)
    slot_map = balance_shards(
        docs, resolve_output_folder(spark, out_dir, "slot-map"), NUM_SHARDS
    )
    return build_shard_manifest(docs, slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(slot_map.version).alias("map_version"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labels, then score every document and flag the toxic ones."""
    scores = train_moderation_chain(spark, data_dir).score(read_table(spark, data_dir))
    is_toxic = (col("toxic_probability") > TOXICITY_THRESHOLD).alias("is_toxic")
    return scores.select("doc_id", is_toxic, "toxic_probability", "junk_probability")
