"""Detect hot groups (too large for one task) so that they can be processed separately."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count

from tieout.distributed.joins import (
    SAMPLED_ROWS_PER_HOT_KEY,
    lookup_join,
    null_safe_join,
)
from tieout.distributed.scratch import materialize
from tieout.distributed.settings import get_hot_group_threshold

_MAX_BROADCAST_GROUPS = 100_000


def find_hot_groups(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame | None:
    """Return the groups estimated by sampling to be too large for one task, or None if none are.

    Sampling only selects a group's execution path; both paths produce the same rows. Any
    ``aggregates`` are computed over a group's sampled rows.
    """
    threshold = get_hot_group_threshold(df.sparkSession)
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / threshold)
    groups = (
        df.sample(fraction=fraction, seed=0)
        .groupBy(*keys)
        .agg(count("*").alias("_sampled"), *aggregates)
        .filter(col("_sampled") > threshold * fraction)
        .drop("_sampled")
    )
    groups = materialize(groups, "hot-groups")
    group_count = groups.count()
    if not group_count:
        return None
    return broadcast(groups) if group_count <= _MAX_BROADCAST_GROUPS else groups


def split_by_groups(
    df: DataFrame, groups: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into ``(unmatched, matched)`` rows by membership in ``groups``."""
    return (
        null_safe_join(df, groups, keys, "left_anti"),
        null_safe_join(df, groups, keys, "left_semi"),
    )


def split_join(
    rows: DataFrame, per_key: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Run ``lookup_join`` on a table that may be skewed by many exact duplicates of a row.

    Duplicates have no column to salt by, and compress too well for AQE to detect the skew.
    Their matching lookup rows are broadcast instead, which avoids shuffling the duplicates.
    """
    hot_keys = find_hot_groups(rows, [key])
    if hot_keys is None or hot_keys.count() > _MAX_BROADCAST_GROUPS:
        return lookup_join(rows, per_key, key, how)
    regular_df, hot_df = split_by_groups(rows, hot_keys, [key])
    _, hot_lookup = split_by_groups(per_key, hot_keys, [key])
    hot_joined = lookup_join(hot_df, broadcast(hot_lookup), key, how)
    return lookup_join(regular_df, per_key, key, how).unionByName(hot_joined)
