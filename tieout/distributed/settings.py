"""Session settings that control how work is partitioned. They do not affect results."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

HOT_GROUP_ROWS_SETTING = "spark.tieout.hotGroupRows"
_DEFAULT_HOT_GROUP_ROWS = 50_000


def get_hot_group_threshold(spark: SparkSession) -> int:
    """Return the row count above which a group is split across several tasks."""
    return int(spark.conf.get(HOT_GROUP_ROWS_SETTING, str(_DEFAULT_HOT_GROUP_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
