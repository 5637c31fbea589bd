"""Remove long duplicate substrings from a corpus using a suffix array.

Texts are treated as UTF-8 bytes. A byte is removed if it falls within a ``min_bytes`` substring
that also occurs at another position, in the same document or a different one. All occurrences are
removed, including overlapping ones, and substrings never cross document boundaries. Duplicates are
detected in the original input, not in the text remaining after removal.

A prefilter drops text that provably has no duplicates and keeps one representative of identical
segments (see ``repeat_candidates``). The rest is packed into blocks, whose suffixes are sorted
across the cluster and compared with adjacent suffixes (see ``suffix_sort``).

Each row is a separate document regardless of its id, so duplicate rows match each other and all
have their text removed. They share one list of repeats, which does not grow with the row count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    collect_set,
    crc32,
    explode,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tieout.llm.repeat_candidates import WindowLayout, find_candidate_segments
from tieout.llm.suffix_sort import find_repeated_prefixes
from tieout.llm.support.arrays import is_run_start, concat_ranges, records
from tieout.llm.support.columns import doc_id, text_bytes
from tieout.llm.support.packets import pack, estimate_num_partitions, unpack
from tieout.llm.support.steps import stored, stored_briefly
from tieout.llm.support.tasks import flatten_bytes, map_batches, map_chunks, iter_rows

# Rows are keyed by id and checksum. A null id falls back to a hash of the text.
_ROW_KEY = ["doc_key", "text_crc"]
_ORIGIN_DTYPE = np.dtype([(name, "i8") for name in (*_ROW_KEY, "start", "offset")])
# Memory used by one suffix during the sort, relative to a regular record.
_RECORDS_PER_SUFFIX = 1.3
_REPEAT_SCHEMA = "doc_key long, text_crc long, start long, windows long"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_duplicate_substrings(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove duplicate substrings of at least ``min_bytes`` bytes from every document.

    Returns:
        ``doc_id, n_bytes, spans, kept`` for every row. ``spans`` are the maximal removed ranges as
        ``start, end`` byte offsets. ``kept`` is binary because a span may end mid-character.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    windows = WindowLayout(min_bytes)
    keyed_docs = docs.select(doc_id(), text_bytes()).withColumns(
        {"doc_key": coalesce("doc_id", xxhash64("text")), "text_crc": crc32("text")}
    )
    with ExitStack() as stack:
        candidates = find_candidate_segments(keyed_docs.drop("doc_id"), windows)
        segments = stack.enter_context(stored_briefly(candidates, "pieces"))
        duplicates = segments.filter("anchor IS NULL").select(
            *_ROW_KEY, "start", "windows"
        )
        resolved = _resolve_ambiguous_segments(
            keyed_docs, segments.filter("anchor IS NOT NULL"), windows, stack
        )
        repeats = duplicates.unionByName(resolved).groupBy(*_ROW_KEY)
        repeats = repeats.agg(collect_set(struct("start", "windows")).alias("repeats"))
        repeats = stored(repeats, "repeats")

    docs_with_repeats = keyed_docs.join(repeats, _ROW_KEY, "left").drop(*_ROW_KEY)
    schema = "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary"
    return map_chunks(
        docs_with_repeats, partial(_remove_repeated_spans, min_bytes), schema
    )


def _resolve_ambiguous_segments(
    docs: DataFrame, ambiguous: DataFrame, windows: WindowLayout, stack: ExitStack
) -> DataFrame:
    """Find runs of duplicate windows in the ambiguous segments using a suffix sort."""
    (total_bytes,) = ambiguous.agg(
        F.sum(col("windows") + (windows.abridged_length - 1))
    ).first()
    num_partitions = estimate_num_partitions(
        docs.sparkSession, (total_bytes or 0) * _RECORDS_PER_SUFFIX
    )
    doc_segments = ambiguous.groupBy(*_ROW_KEY).agg(
        collect_list(struct("start", "windows", "lead", "anchor")).alias("pieces")
    )
    abridged = map_chunks(
        docs.join(doc_segments, _ROW_KEY),
        partial(_extract_segments, windows),
        f"{_REPEAT_SCHEMA}, text binary",
    )
    blocks = (
        _limit_to_two_copies(abridged)
        .withColumn("part", pmod(F.hash(*_ROW_KEY, "start"), lit(num_partitions)))
        .repartitionById(num_partitions, "part")
        .groupBy("part")
        .applyInArrow(
            _build_block, "part int, text binary, starts binary, origins binary"
        )
    )
    blocks = stack.enter_context(stored_briefly(blocks, "blocks"))
    repeats = find_repeated_prefixes(
        blocks, num_partitions, windows.abridged_length, stack
    )
    repeats_with_origins = repeats.join(blocks.select("part", "origins"), "part")
    return map_batches(repeats_with_origins, _map_offsets_to_documents, _REPEAT_SCHEMA)


def _limit_to_two_copies(pieces: DataFrame) -> DataFrame:
    """Keep at most two copies of each segment from duplicate rows, enough to detect a repeat."""
    counts = pieces.groupBy(*pieces.columns).count()
    copies = least("count", lit(2)).cast("int")
    return counts.select("*", explode(array_repeat(lit(0), copies))).select(
        *pieces.columns
    )


def _extract_segments(windows: WindowLayout, chunk: pa.RecordBatch) -> dict:
    texts = chunk["text"].to_pylist()
    segments = chunk["pieces"].flatten()
    row_indices = chunk["pieces"].value_parent_indices()
    row_segments = zip(row_indices.to_pylist(), segments.to_pylist())
    return {
        **{name: chunk[name].take(row_indices) for name in _ROW_KEY},
        "start": segments.field("start"),
        "windows": segments.field("windows"),
        "text": pa.array(
            (windows.abridge(texts[row], **segment) for row, segment in row_segments),
            pa.binary(),
        ),
    }


def _build_block(pieces: pa.Table) -> pa.Table:
    """Concatenate segments into a block, recording window offsets and each segment's origin."""
    text, offsets = flatten_bytes(pieces["text"].combine_chunks())
    origins = {name: pieces[name].to_numpy() for name in (*_ROW_KEY, "start")}
    block = {
        "part": pieces["part"][:1],
        "text": [text.tobytes()],
        "starts": [pack(concat_ranges(offsets[:-1], pieces["windows"].to_numpy()))],
        "origins": [pack(records(_ORIGIN_DTYPE, offset=offsets[:-1], **origins))],
    }
    return pa.table(block)


def _map_offsets_to_documents(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each run of consecutive block offsets to a run of windows in its source document."""
    for block in iter_rows(batches):
        offsets, origins = unpack(np.int64, block["records"]), unpack(
            _ORIGIN_DTYPE, block["origins"]
        )
        run_starts = np.flatnonzero(is_run_start(offsets - np.arange(len(offsets))))
        origins = origins.take(
            np.searchsorted(origins["offset"], offsets[run_starts], "right") - 1
        )
        runs = {
            **{name: origins[name].copy() for name in _ROW_KEY},
            "start": origins["start"] + offsets[run_starts] - origins["offset"],
            "windows": np.diff(run_starts, append=len(offsets)),
        }
        yield pa.record_batch(runs)


def _remove_repeated_spans(min_bytes: int, chunk: pa.RecordBatch) -> dict:
    texts = chunk["text"].to_pylist()
    repeats = chunk["repeats"].flatten()
    n_bytes = np.array(list(map(len, texts)), np.int64)
    # Merge all intervals using chunk-wide offsets, with a one-byte gap to keep documents separate.
    offsets = np.cumsum(n_bytes + 1) - (n_bytes + 1)
    starts = (
        offsets[chunk["repeats"].value_parent_indices()]
        + repeats.field("start").to_numpy()
    )
    ends = starts + repeats.field("windows").to_numpy() + (min_bytes - 1)
    starts, ends = np.sort(starts), np.sort(ends)
    is_span_start = starts > np.append(-1, ends)[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]

    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    for row, start, end in zip(
        np.searchsorted(offsets, starts, "right") - 1, starts, ends
    ):
        spans[row].append((int(start - offsets[row]), int(end - offsets[row])))
    return {
        "doc_id": chunk["doc_id"],
        "n_bytes": n_bytes,
        "spans": pa.array(spans, _SPANS_TYPE),
        "kept": pa.array(map(_remove_spans, texts, spans), pa.binary()),
    }


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
