"""Scale the task count with the input to keep task size bounded. This does not affect results.

Spark sizes tasks by compressed bytes. IDs, dates and amounts take over ten times as much space in a
hash table or a sort, so default-sized tasks fill executor memory and spill.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tieout.distributed.frames import union_by_name
from tieout.distributed.settings import get_shuffle_partitions

TASK_ROWS_SETTING = "spark.tieout.taskRows"
_DEFAULT_TASK_ROWS = 500_000

_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Each size limit is this many bytes multiplied by the target number of rows per task.
_BYTES_PER_ROW = {
    "spark.sql.files.maxPartitionBytes": 64,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": 2,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 64,
}


@dataclass
class _SessionOverride:
    """A session's original settings and the task count required by each active context."""

    settings: dict[str, str | None]
    tasks: list[int] = field(default_factory=list)


_session_overrides: dict[SparkSession, _SessionOverride] = {}
_OVERRIDES_LOCK = Lock()


@contextmanager
def sized_tasks(*inputs: DataFrame) -> Iterator[int]:
    """Temporarily limit task size, yielding the number of tasks that ``inputs`` need.

    The inputs are counted, so they should be plain table scans. Existing settings for smaller tasks
    are preserved. Contexts may nest or overlap; the last to exit restores the original settings.
    """
    spark = inputs[0].sparkSession
    row_count = union_by_name(df.select() for df in inputs).count()
    num_tasks = max(
        row_count // _get_task_rows(spark) + 1, spark.sparkContext.defaultParallelism
    )
    with _OVERRIDES_LOCK:
        original_conf = {
            key: spark.conf.get(key, None) for key in (_PARTITIONS, *_BYTES_PER_ROW)
        }
        override = _session_overrides.setdefault(spark, _SessionOverride(original_conf))
        override.tasks.append(num_tasks)
        _apply(spark, override)
    try:
        yield num_tasks
    finally:
        with _OVERRIDES_LOCK:
            override.tasks.remove(num_tasks)
            _apply(spark, override if override.tasks else _session_overrides.pop(spark))


def _apply(spark: SparkSession, override: _SessionOverride) -> None:
    settings = dict(override.settings)
    if override.tasks:
        partitions = int(settings[_PARTITIONS] or get_shuffle_partitions(spark))
        settings[_PARTITIONS] = str(max(partitions, *override.tasks))
        for key, bytes_per_row in _BYTES_PER_ROW.items():
            max_bytes = bytes_per_row * _get_task_rows(spark)
            if settings[key] is None or _parse_byte_size(settings[key]) > max_bytes:
                settings[key] = str(max_bytes)
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def _get_task_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))


def _parse_byte_size(size: str) -> int:
    """Parse a size string such as ``64MB`` into bytes."""
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
