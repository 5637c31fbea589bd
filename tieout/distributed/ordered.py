"""Ordered window calculations for groups that are too large for one task.

A window function sends a whole group to one task. This module range-partitions a large group into
ordered slices instead. The window runs within each slice, using one extra carry row per group that
holds the state needed from the other slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    first,
    lead,
    least,
    lit,
    min_by,
    sequence,
    spark_partition_id,
    struct,
)

from tieout.distributed.frames import hash_prefixed_keys, union_by_name
from tieout.distributed.hot_groups import find_hot_groups, split_by_groups
from tieout.distributed.joins import null_safe_join
from tieout.distributed.scratch import materialize
from tieout.distributed.settings import get_hot_group_threshold, get_shuffle_partitions

_SLICE = "_slice"
_IS_CARRY = "_is_carry"


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    running: Mapping[str, Column],
    overall: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running and overall sums of non-null values within each group of ``keys``.

    Args:
        df: The input rows, evaluated once when this function is called.
        keys: The grouping columns. A single group may span the whole table.
        order: The sort order within a group. Must have no ties.
        running: New columns that sum a value up to and including each row.
        overall: New columns that sum a value over the row's whole group.
    """
    overall = overall or {}
    sliced = _assign_range_slices(df, keys, order).withColumns({**running, **overall})

    group_window = Window.partitionBy(*keys)
    preceding_slices = group_window.orderBy(_SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_rows = (
        sliced.groupBy(*keys, _SLICE)
        .agg(*(F.sum(name).alias(name) for name in (*running, *overall)))
        .select(
            *keys,
            _SLICE,
            *(F.sum(name).over(preceding_slices).alias(name) for name in running),
            *(F.sum(name).over(group_window).alias(name) for name in overall),
        )
    )

    running_window = (
        Window.partitionBy(_SLICE, *keys)
        .orderBy(desc(_IS_CARRY), *order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {name: F.sum(name).over(running_window) for name in running}
    group_totals = {name: first(name).over(running_window) for name in overall}
    return _apply_slice_windows(sliced, carry_rows, {**running_sums, **group_totals})


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Number each group's rows from 1, even if one group or one repeated row fills the table.

    The number is a long, since such a group can outgrow an int. ``sized_like`` may name a cheaper
    table whose large groups are about as large.
    """
    hot_groups = find_hot_groups(df if sized_like is None else sized_like, keys)
    row_number = F.row_number().over(_group_window(keys, order))
    if hot_groups is None:
        return df.withColumn(output_col, row_number.cast("long"))

    regular_df, hot_df = split_by_groups(df, hot_groups, keys)
    return regular_df.withColumn(output_col, row_number).unionByName(
        _number_hot_rows(hot_df, keys, order, output_col)
    )


def drop_first_per_group(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Drop one row per group with the minimum value of the non-null column ``order``.

    A row that sorts after any sampled row of its group cannot be the first. This resolves most of
    a hot group without a shuffle, and only the remainder is shuffled and numbered. ``df`` is read
    at most three times: for the sample, the regular groups and the hot groups.
    """
    hot_groups = find_hot_groups(df, keys, F.min(order).alias("_lowest_sampled"))
    row_number = F.row_number().over(_group_window(keys, [order]))
    if hot_groups is None:
        return (
            df.withColumn("_number", row_number).filter("_number > 1").drop("_number")
        )

    regular_df = null_safe_join(df, hot_groups, keys, "left_anti").withColumn(
        "_number", row_number
    )
    hot_df = materialize(null_safe_join(df, hot_groups, keys), "hot-rows")
    above_min = col(order) > col("_lowest_sampled")
    numbered = union_by_name(
        [
            regular_df,
            _number_hot_rows(hot_df.filter(~above_min), keys, [order], "_number"),
        ]
    )
    return union_by_name(
        [hot_df.filter(above_min), numbered.filter("_number > 1")]
    ).select(*df.columns)


def with_next_value(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    column: str,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Add ``next_<column>``, the ``lead`` of ``column`` within each group; null in the last row.

    ``order`` must have no ties. If ``df`` is expensive to compute, pass a table with similar group
    sizes, such as its source, as ``sized_like``; ``df`` is then computed only once.
    """
    output_col = f"next_{column}"
    hot_groups = find_hot_groups(df if sized_like is None else sized_like, keys)
    next_value = lead(column).over(_group_window(keys, order))
    if hot_groups is None:
        return df.withColumn(output_col, next_value)

    if sized_like is not None:
        df = materialize(df, "ordered-rows")
    regular_df, hot_df = split_by_groups(df, hot_groups, keys)
    sliced = _assign_range_slices(hot_df, keys, order)
    carry_rows = (
        sliced.groupBy(*keys, _SLICE)
        .agg(min_by(column, struct(*order)).alias(column))
        .withColumn(
            column, lead(column).over(Window.partitionBy(*keys).orderBy(_SLICE))
        )
    )
    slice_window = Window.partitionBy(_SLICE, *keys).orderBy(_IS_CARRY, *order)
    hot_result = _apply_slice_windows(
        sliced, carry_rows, {output_col: lead(column).over(slice_window)}
    )
    return regular_df.withColumn(output_col, next_value).unionByName(hot_result)


def _number_hot_rows(
    hot_df: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Number the rows of hot groups.

    Range partitioning cannot split identical rows, so they are counted and then exploded in chunks.
    """
    tiebreakers = [column for column in hot_df.columns if column not in (*keys, *order)]
    row_counts = hot_df.groupBy(*hot_df.columns).agg(count("*").alias("_copies"))
    ranges = running_totals(
        row_counts, keys, [*order, *tiebreakers], {"_last": col("_copies")}
    )

    spark = hot_df.sparkSession
    chunk_size = get_hot_group_threshold(spark)
    last = col("_last")
    chunk_starts = sequence(last - col("_copies") + 1, last, lit(chunk_size))
    chunk = sequence("_first", least(col("_first") + (chunk_size - 1), last))
    return (
        ranges.withColumn("_first", explode(chunk_starts))
        .repartition(get_shuffle_partitions(spark), *keys, "_first")
        .withColumn(output_col, explode(chunk))
        .select(*hot_df.columns, output_col)
    )


def _group_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*hash_prefixed_keys(*keys)).orderBy(*order)


def _assign_range_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition the rows into slices of similar size and add each row's slice ID.

    Spark resamples the range bounds on each evaluation, so the result is materialized to keep the
    IDs stable.
    """
    partitioned = df.repartitionByRange(*keys, *order)
    return materialize(partitioned.withColumn(_SLICE, spark_partition_id()), "slices")


def _apply_slice_windows(
    sliced: DataFrame, carry_rows: DataFrame, window_exprs: Mapping[str, Column]
) -> DataFrame:
    """Evaluate ``window_exprs`` over the slices and their carry rows, then drop the carry rows.

    Slices are partitioned by ID, because hash collisions would put several of them in one task.
    """
    dfs = [
        sliced.withColumn(_IS_CARRY, lit(False)),
        carry_rows.withColumn(_IS_CARRY, lit(True)),
    ]
    return (
        union_by_name(dfs)
        .repartitionById(get_shuffle_partitions(sliced.sparkSession), _SLICE)
        .withColumns(window_exprs)
        .filter(~col(_IS_CARRY))
        .drop(_SLICE, _IS_CARRY)
    )
