"""Fault injection helpers for failing a job mid-run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, lit, rand


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Return ``df`` with a filter that passes planning but raises when a task evaluates a row."""
    return df.filter(assert_true(rand() > 1, lit("stopped by the test")).isNull())
