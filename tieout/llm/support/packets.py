"""Batched Spark shuffles for small fixed-width records.

Per-row overhead is many times the size of a record of a few bytes, so each task sends a single row
(a packet) to each target partition. Packets store their records as byte planes. The unused bytes of
a field become all-zero planes, which are omitted, and the remaining planes compress well.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tieout.llm.support.arrays import is_run_start
from tieout.llm.support.tasks import prepare_session

PACKET_SCHEMA = "part int, records binary"
TASK_RECORDS_SETTING = "spark.tieout.taskRecords"
_DEFAULT_TASK_RECORDS = 750_000


def estimate_num_partitions(spark: SparkSession, records: float) -> int:
    """Estimate how many partitions a record count needs for each to fit in a task's memory."""
    records_per_task = int(
        spark.conf.get(TASK_RECORDS_SETTING, str(_DEFAULT_TASK_RECORDS))
    )
    return int(records // records_per_task) + 1


def pack(records: np.ndarray) -> bytes:
    """Serialize records as one presence flag per byte plane, followed by the flagged planes.

    Plane ``i`` contains byte ``i`` of every record.
    """
    planes = (
        np.ascontiguousarray(records)
        .view(np.uint8)
        .reshape(-1, records.itemsize)
        .T.copy()
    )
    is_used = planes.max(axis=1, initial=0) > 0
    # Always keep one plane so that unpack can infer the record count.
    is_used[0] = True
    return b"".join([is_used, *compress(planes, is_used)])


def unpack(dtype: np.dtype | type, *payloads: bytes) -> np.ndarray:
    """Deserialize one or more ``pack`` payloads into a single array of records."""
    record_size, chunks = np.dtype(dtype).itemsize, []
    for payload in payloads:
        is_used, planes = np.split(np.frombuffer(payload, np.uint8), [record_size])
        planes = planes.reshape(np.count_nonzero(is_used), -1)
        chunk = np.zeros((planes.shape[1], record_size), np.uint8)
        chunk.T[is_used.view(bool)] = planes
        chunks.append(chunk)
    return np.concatenate(chunks).ravel().view(dtype)


def scatter(records: np.ndarray, partition_ids: np.ndarray) -> pa.RecordBatch:
    """Pack ``records`` into one packet per non-empty partition, preserving order within each."""
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
        kind="stable",
    )
    records = records.take(order)
    partition_ids = partition_ids[order]
    starts = np.flatnonzero(is_run_start(partition_ids))
    payloads = pa.array(map(pack, np.split(records, starts)[1:]), pa.binary())
    return pa.record_batch(
        {"part": partition_ids[starts].astype(np.int32), "records": payloads}
    )


def gather(
    packets_df: DataFrame,
    num_partitions: int,
    dtype: np.dtype,
    func: Callable[[int, np.ndarray], pa.RecordBatch],
    schema: str = PACKET_SCHEMA,
) -> DataFrame:
    """Shuffle packets by ``part`` and call ``func(part, records)`` in one task per partition."""

    def process_partition(packets: pa.Table) -> pa.Table:
        records = unpack(dtype, *(packet.as_buffer() for packet in packets["records"]))
        return pa.Table.from_batches([func(packets["part"][0].as_py(), records)])

    prepare_session(packets_df.sparkSession)
    return (
        packets_df.repartitionById(num_partitions, "part")
        .groupBy("part")
        .applyInArrow(process_partition, schema)
    )
