"""Line-level deduplication of boilerplate such as menus, notices and signatures.

Texts are split on line feeds; an empty text is one empty line. Each line is normalised by stripping
surrounding whitespace and lowercasing ASCII letters, then identified by a 128-bit hash. A line that
meets the minimum length and document frequency is kept only in its owner document.

Every row counts as a document, so duplicate rows add to the frequency. Rows with the same id own
the same lines. Rows with a null id are excluded from deduplication and returned unchanged.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, percentile_approx
from xxhash import xxh3_128_digest

from tieout.distributed.joins import lookup_join
from tieout.distributed.scratch import create_temporary_folder
from tieout.llm.line_index import LineIndex
from tieout.llm.support.columns import doc_id, text_bytes
from tieout.llm.support.steps import stored, stored_briefly
from tieout.llm.support.tasks import map_chunks

MIN_DOCS = 3
MIN_CHARS = 20
_MAX_BYTES_PER_CHAR = 4


def dedup_lines(
    docs: DataFrame,
    *,
    min_docs: int = MIN_DOCS,
    min_chars: int = MIN_CHARS,
    batches: int = 4,
) -> DataFrame:
    """Deduplicate common lines, keeping each only in the highest-id document that contains it.

    The corpus is added to a new ``LineIndex`` in ``batches`` id ranges, in descending order. The
    batch count does not affect the result. For incremental loads, add the ``extract_line_hashes``
    output of each load to a persistent index and call ``drop_common_lines`` with that index.

    Returns:
        ``doc_id, text, n_lines, n_dropped`` for every row. ``n_lines`` is the original line count.
    """
    spark = docs.sparkSession
    with (
        stored_briefly(extract_line_hashes(docs, min_chars), "lines") as line_hashes,
        create_temporary_folder(spark, "line-index") as folder,
    ):
        index = LineIndex(spark, folder)
        quantiles = [i / batches for i in range(batches)]
        (starts,) = line_hashes.agg(percentile_approx("doc_id", quantiles, 100)).first()
        remaining = line_hashes
        for start in sorted(set(starts or []))[:0:-1]:
            index.add(remaining.filter(col("doc_id") >= start), f"from {start}")
            remaining = remaining.filter(col("doc_id") < start)
        index.add(remaining, "lowest")
        return drop_common_lines(docs, line_hashes, index, min_docs)


def extract_line_hashes(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return ``doc_id, line_hash`` per document and distinct normalised line of ``min_chars`` or more."""
    rows = docs.select(doc_id(), text_bytes()).filter("doc_id IS NOT NULL")
    return map_chunks(
        rows, partial(_hash_chunk_lines, min_chars), "doc_id long, line_hash binary"
    )


def drop_common_lines(
    docs: DataFrame, line_hashes: DataFrame, index: LineIndex, min_docs: int = MIN_DOCS
) -> DataFrame:
    """Deduplicate lines as ``dedup_lines`` does, for ``docs`` whose ``line_hashes`` are in ``index``."""
    hashes_to_drop = (
        lookup_join(line_hashes, index.common_lines(min_docs), "line_hash", "inner")
        .filter("doc_id != owner")
        .groupBy("doc_id")
        .agg(collect_set("line_hash").alias("lost"))
    )
    joined = docs.select(doc_id(), text_bytes()).join(
        stored(hashes_to_drop, "losses"), "doc_id", "left"
    )
    schema = "doc_id long, text binary, n_lines long, n_dropped long"
    return map_chunks(joined, _drop_chunk_lines, schema).withColumn(
        "text", col("text").cast("string")
    )


def _normalise_lines(text: bytes) -> list[bytes]:
    """Return stripped, lowercased lines. Using ``bytes`` limits both operations to ASCII."""
    return [line.strip() for line in text.lower().split(b"\n")]


def _hash_chunk_lines(min_chars: int, chunk: pa.RecordBatch) -> dict:
    max_prefix_bytes = _MAX_BYTES_PER_CHAR * min_chars
    hashes = [
        [
            xxh3_128_digest(key)
            for key in dict.fromkeys(_normalise_lines(text))
            if len(key[:max_prefix_bytes].decode(errors="replace")) >= min_chars
        ]
        for text in chunk["text"].to_pylist()
    ]
    return {
        "doc_id": np.repeat(chunk["doc_id"].to_numpy(), list(map(len, hashes))),
        "line_hash": pa.array(hashes, pa.list_(pa.binary())).flatten(),
    }


def _drop_chunk_lines(chunk: pa.RecordBatch) -> dict:
    texts = chunk["text"].to_pylist()
    n_lines = np.array([text.count(b"\n") + 1 for text in texts], np.int64)
    n_dropped = np.zeros_like(n_lines)
    for row, hashes in enumerate(chunk["lost"].to_pylist()):
        if hashes:
            to_drop, lines = set(hashes), zip(
                texts[row].split(b"\n"), _normalise_lines(texts[row])
            )
            retained = [
                line for line, key in lines if xxh3_128_digest(key) not in to_drop
            ]
            texts[row], n_dropped[row] = b"\n".join(retained), n_lines[row] - len(
                retained
            )
    return {
        "doc_id": chunk["doc_id"],
        "text": pa.array(texts, pa.binary()),
        "n_lines": n_lines,
        "n_dropped": n_dropped,
    }
