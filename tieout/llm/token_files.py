"""Store a corpus on disk as a single stream of token ids with random access.

Documents are concatenated in ascending id order, each terminated by an end-of-document token. The
stream is split at document boundaries into segments of directly addressable codes. A token folder
contains:

- ``segments/``: uncompressed Parquet with one row per segment, holding the codes as one binary value
  and the ids and lengths of its documents. Spark commits the files, so retried tasks leave no
  partial output. Offsets are relative to the start of each partition.
- ``manifest.json``: each partition's start position, the end token id and the tokenizer's digest.
  It is written last as a commit marker, and a folder without it cannot be opened.

No rows are dropped. Null ids sort first, and rows with the same id are ordered by text.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    from_json,
    lit,
    sequence,
    shiftright,
    spark_partition_id,
)

from tieout.distributed.files import FileSystem, join_path
from tieout.distributed.settings import get_shuffle_partitions
from tieout.llm.addressable_codes import AddressableCodes, encode_ids
from tieout.llm.support.columns import doc_id, text_bytes
from tieout.llm.support.steps import step_settings
from tieout.llm.support.tasks import (
    CHUNK_BYTES,
    chunks,
    list_array,
    map_batches,
    iter_rows,
)
from tieout.llm.tokenizing import TokenizerFile, WordwiseEncoder

_SEGMENTS_DIR = "segments"
_MANIFEST_FILE = "manifest.json"
_SEGMENT_SCHEMA = "part int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, codes binary"
# Rows are large, so flush row groups early. Readers then hold only a few segments in memory.
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
}
# Positions are matched to segments by an equi-join on buckets of 2**_TOKEN_RANGE_BITS tokens.
_TOKEN_RANGE_BITS = 19


def write_tokens(
    docs_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    segment_bytes: int = CHUNK_BYTES,
) -> TokenFolder:
    """Tokenize ``docs_df`` into a new token folder, with about ``segment_bytes`` of text per segment."""
    if not 0 <= end_id < 2**31:
        raise ValueError("The end id must be a non-negative 32-bit integer")
    spark = docs_df.sparkSession
    tokenizer_file = TokenizerFile(spark, tokenizer_path)

    def to_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for chunk in chunks(batches, limit=segment_bytes):
            encoded = tokenizer_file.load(WordwiseEncoder).encode(chunk["text"])
            doc_offsets = encoded.offsets.to_numpy().astype(np.int64)
            ids = np.insert(encoded.values.to_numpy(), doc_offsets[1:], end_id)
            segment = {
                "part": chunk["part"][:1],
                "offset": [offset],
                "n_tokens": [len(ids)],
                "doc_ids": list_array(chunk["doc_id"], [chunk.num_rows]),
                "lengths": list_array(np.diff(doc_offsets) + 1, [chunk.num_rows]),
                "codes": [encode_ids(ids)],
            }
            yield pa.record_batch(segment)
            offset += len(ids)

    num_partitions = get_shuffle_partitions(spark)
    path = join_path(folder, _SEGMENTS_DIR)
    sorted_df = (
        docs_df.select(doc_id(), text_bytes())
        .repartitionByRange(num_partitions, "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("part", spark_partition_id())
    )
    with step_settings(spark):
        segments_df = map_batches(sorted_df, to_segments, _SEGMENT_SCHEMA, afresh=False)
        segments_df.write.options(**_WRITE_OPTIONS).parquet(path)

    written_df = spark.read.schema(_SEGMENT_SCHEMA).parquet(path)
    token_counts = dict(written_df.groupBy("part").sum("n_tokens").collect())
    starts = list(
        accumulate(
            (token_counts.get(part, 0) for part in range(num_partitions)), initial=0
        )
    )
    manifest = {
        "starts": starts,
        "end_id": end_id,
        "tokenizer_sha256": tokenizer_file.sha256,
    }
    FileSystem(spark, folder).publish_text(
        join_path(folder, _MANIFEST_FILE), json.dumps(manifest)
    )
    return TokenFolder(spark, folder)


class TokenFolder:
    """The finished token stream in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        fs = FileSystem(spark, folder)
        manifest_path = join_path(folder, _MANIFEST_FILE)
        if not fs.exists(manifest_path):
            raise FileNotFoundError(f"{folder} holds no finished token stream")
        manifest = json.loads(fs.read_text(manifest_path))
        self.n_tokens: int = manifest["starts"][-1]
        self.end_id: int = manifest["end_id"]
        self.tokenizer_sha256: str = manifest["tokenizer_sha256"]

        starts = from_json(lit(json.dumps(manifest["starts"])), "array<long>")
        segments_df = spark.read.schema(_SEGMENT_SCHEMA).parquet(
            join_path(folder, _SEGMENTS_DIR)
        )
        self._segments = segments_df.withColumn(
            "start", starts[col("part")] + col("offset")
        )

    def documents(self) -> DataFrame:
        """Decode the token stream into one row per document.

        Returns:
            ``doc_id, start, n_tokens, ids``. ``ids`` is binary, in the format a training loader
            expects: little-endian unsigned 32-bit integers, including the end token id.
        """
        segments_df = self._segments.select("start", "doc_ids", "lengths", "codes")
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return map_batches(segments_df, _to_documents, schema)

    def tokens_at(self, positions_df: DataFrame) -> DataFrame:
        """Return ``position, id`` for each distinct in-range position, without decoding segments."""
        position = col("position").cast("long")
        start = col("start")
        last = start + col("n_tokens") - 1
        bucketed_df = positions_df.groupBy(
            shiftright(position, _TOKEN_RANGE_BITS).alias("stretch")
        ).agg(collect_set(position).alias("positions"))
        buckets = sequence(
            *(shiftright(bound, _TOKEN_RANGE_BITS) for bound in (start, last))
        )
        segment_positions = F.filter(
            "positions", lambda pos: pos.between(start, last)
        ).alias("positions")
        joined_df = self._segments.withColumn("stretch", explode(buckets)).join(
            bucketed_df, "stretch"
        )
        joined_df = joined_df.select("start", "codes", segment_positions)
        return map_batches(joined_df, _look_up, "position long, id long")


def _to_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for segment in iter_rows(batches):
        ids = AddressableCodes(segment["codes"]).all().astype("<u4", copy=False)
        lengths = np.array(segment["lengths"])
        ends = np.cumsum(lengths)
        documents = {
            "doc_id": pa.array(segment["doc_ids"], pa.int64()),
            "start": segment["start"] + ends - lengths,
            "n_tokens": lengths,
            "ids": [document.tobytes() for document in np.split(ids, ends[:-1])],
        }
        yield pa.record_batch(documents)


def _look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for segment in iter_rows(batches):
        positions = np.array(segment["positions"], np.int64)
        ids = AddressableCodes(segment["codes"]).at(positions - segment["start"])
        yield pa.record_batch({"position": positions, "id": ids.astype(np.int64)})
