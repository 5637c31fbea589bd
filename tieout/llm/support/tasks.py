"""Run this package's array code inside Spark tasks, on bounded chunks of text."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

import tieout
from tieout.distributed.files import FileSystem, join_path, unique_name
from tieout.distributed.scratch import create_temporary_folder
from tieout.llm.support.workers import release_worker_memory

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 4096
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Configure the Arrow batch size and ship this package to the executors.

    The batch size is lowered unless the session already sets it. Tasks process a few megabytes at a
    time, so larger batches would only waste memory in both the JVM and the Python worker.
    """
    spark.conf.set(_BATCH_BYTES_SETTING, spark.conf.get(_BATCH_BYTES_SETTING, "8m"))
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Distribute this library as a zip so that executors can import it without installing it."""
    package_dir = Path(tieout.__file__).parent
    # A package that is not a directory came from --py-files, so the executors already have it.
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = join_path(
        create_temporary_folder(spark, "library").path,
        f"{unique_name(package_dir.name)}.zip",
    )
    fs = FileSystem(spark, path)
    fs.publish_bytes(path, buffer.getvalue())
    spark.sparkContext.addPyFile(fs.absolute(path))
    _contexts_with_library.add(spark.sparkContext)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
    *,
    afresh: bool = True,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this library available on the executors.

    ``afresh`` clears the worker cache and frees unused memory before each task. It must be False
    if ``func`` uses ``get_or_build_cached``.
    """

    def run_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if afresh:
            release_worker_memory()
        yield from func(batches)

    prepare_session(df.sparkSession)
    return df.mapInArrow(run_task, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    sized_by: str = "text",
    *,
    afresh: bool = True,
) -> DataFrame:
    """Apply ``func`` to each small chunk of rows. It must return its columns in schema order."""

    def process_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, sized_by):
            yield pa.record_batch(func(chunk))

    return map_batches(df, process_chunks, schema, afresh=afresh)


def chunks(
    batches: Iterable[pa.RecordBatch], sized_by: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most ``limit`` bytes or elements in column ``sized_by``.

    A row that exceeds the limit gets its own chunk.
    """
    for batch in batches:
        offsets = get_offsets(batch[sized_by])
        start = 0
        while start < batch.num_rows:
            rows_within_limit = (
                int(np.searchsorted(offsets, offsets[start] + limit, "right"))
                - 1
                - start
            )
            num_rows = min(max(rows_within_limit, 1), CHUNK_ROWS)
            yield batch.slice(start, num_rows)
            start += num_rows


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield one row at a time as a dict, for tables whose rows are whole blocks of data."""
    for batch in batches:
        columns = dict(zip(batch.schema.names, batch.columns))
        for index in range(batch.num_rows):
            yield {name: column[index].as_py() for name, column in columns.items()}


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the buffer offset of each string or list, followed by the final end offset."""
    is_large = values.type in (pa.large_binary(), pa.large_string())
    offsets = np.frombuffer(values.buffers()[1], np.int64 if is_large else np.int32)
    return offsets[values.offset : values.offset + len(values) + 1].astype(np.int64)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat, zero-copy byte view of non-null texts and the offsets that delimit them."""
    offsets = get_offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
