"""Materialize the steps of a long job in the shared folder so that they survive executor loss.

In total, a corpus job shuffles several times its input size. Each step's shuffle files are deleted
as soon as its result is written, so the job only needs enough disk space for its largest step.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tieout.distributed.scratch import materialize, temporary_table
from tieout.distributed.settings import default_settings

_MAX_BROADCAST_IDS = 1_000_000
_STEP_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


@contextmanager
def step_settings(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action inside the ``with`` block."""
    with default_settings(spark, _STEP_SETTINGS):
        yield


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``frame`` for the lifetime of the application."""
    with step_settings(frame.sparkSession):
        return materialize(frame, purpose)


@contextmanager
def stored_briefly(frame: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize ``frame`` for the duration of the ``with`` block."""
    with ExitStack() as stack:
        with step_settings(frame.sparkSession):
            materialized_df = stack.enter_context(temporary_table(frame, purpose))
        yield materialized_df


def broadcast_if_small(ids_df: DataFrame) -> DataFrame:
    """Add a broadcast join hint to a materialized DataFrame of ids if it is small enough."""
    return broadcast(ids_df) if ids_df.count() <= _MAX_BROADCAST_IDS else ids_df
