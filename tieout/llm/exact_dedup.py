"""Sort-based exact deduplication using only built-in DataFrame functions.

Texts are duplicates if they are identical after collapsing each whitespace run to a single space.
The normalised texts are range-partitioned on sampled boundaries (splitters). Spark's external sort
makes duplicates adjacent, and each text is compared in full with the previous one. Hashes are used
for ordering but never to establish equality.

The sort key ends in a hash of the id, which salts large duplicate groups across many ranges. Only
groups that span a range boundary need to be merged afterwards, using one row per range.

The row with the smallest id in each duplicate group is kept, with null ids sorted last. Only one
copy of a repeated row is kept.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    count_if,
    from_json,
    lag,
    lit,
    lpad,
    regexp_replace,
    row_number,
    rpad,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)

from tieout.distributed.settings import get_shuffle_partitions
from tieout.llm.support.columns import WHITESPACE_CHARS, doc_id, text_or_empty
from tieout.llm.support.steps import stored

_SAMPLED_ROWS_PER_RANGE = 64
# Length of the text prefix stored in a splitter. A hash of the full text represents the rest.
_LEADING_BYTES = 16
_CONTENT_KEY_DIGITS = 2 * _LEADING_BYTES + 16
# Matches any whitespace run that is not already a single space.
_EXTRA_WHITESPACE_PATTERN = rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]"


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Map each row to the row that is kept from its duplicate group.

    Returns:
        ``doc_id, keep_id, group_size, kept, text_sha256``; the digest is of the normalised text.
    """
    input_df = docs.select(doc_id(), text_or_empty())
    partitioner = _RangePartitioner.sampled_from(input_df)
    run_window = Window.partitionBy("range", "run")
    runs = partitioner.sort(partitioner.place(input_df)).select(
        "doc_id",
        "range",
        "run",
        "is_head",
        sha2("content", 256).alias("text_sha256"),
        when(col("is_head") & col("is_cut"), col("content")).alias("cut_content"),
    )
    run_stats = {
        "run_id": F.min("doc_id").over(run_window),
        "run_size": count("*").over(run_window),
    }
    runs = stored(runs.withColumns(run_stats), "sorted-runs")

    group_window = Window.partitionBy("cut_content")
    boundary_runs = runs.filter(col("cut_content").isNotNull()).select(
        "range",
        "run",
        F.min("doc_id").over(group_window).alias("group_id"),
        F.sum("run_size").over(group_window).alias("group_size"),
        (row_number().over(group_window.orderBy(*_dedup_order())) == 1).alias(
            "is_first_run"
        ),
    )
    return runs.join(boundary_runs, ["range", "run"], "left").select(
        "doc_id",
        coalesce("group_id", "run_id").alias("keep_id"),
        coalesce("group_size", "run_size").alias("group_size"),
        (col("is_head") & coalesce("is_first_run", lit(True))).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows ``find_exact_duplicates`` keeps. They are shuffled once, with no join."""
    partitioner = _RangePartitioner.sampled_from(docs)
    # Use positional column names, since Parquet cannot store names that differ only in case.
    text_idx = [name.lower() for name in docs.columns].index("text")
    columns = [
        "text" if i == text_idx else f"column_{i}" for i in range(len(docs.columns))
    ]
    docs_with_ranges = partitioner.place(
        docs.select(doc_id(), "*").toDF("doc_id", *columns)
    )
    run_heads = (
        partitioner.sort(docs_with_ranges)
        .filter("is_head")
        .select("row.*", "range", "is_cut")
    )
    run_heads = stored(run_heads, "run-heads")

    group_window = Window.partitionBy(_normalise_whitespace(col("text"))).orderBy(
        *_dedup_order()
    )
    boundary_heads = run_heads.filter("is_cut").withColumn(
        "number", row_number().over(group_window)
    )
    deduplicated = (
        run_heads.filter("NOT is_cut")
        .select(*columns)
        .union(boundary_heads.filter("number = 1").select(*columns))
    )
    return deduplicated.toDF(*docs.columns)


@dataclass(frozen=True)
class _RangePartitioner:
    """Range partitioner over sort keys, with ``splitters`` as the partition boundaries."""

    splitters: list[str]

    @classmethod
    def sampled_from(cls, docs: DataFrame) -> _RangePartitioner:
        """Build one range per shuffle partition. Sample size depends only on the range count."""
        num_ranges = get_shuffle_partitions(docs.sparkSession)
        fraction = min(1.0, num_ranges * _SAMPLED_ROWS_PER_RANGE / max(docs.count(), 1))
        sample_df = docs.select(doc_id(), "text").sample(fraction=fraction, seed=0)
        sort_key = _sort_key(
            _content_key(_normalise_whitespace(col("text"))), col("doc_id")
        )
        keys = sorted(value for (value,) in sample_df.select(sort_key).collect())
        return cls(
            [keys[i * len(keys) // num_ranges] for i in range(1, num_ranges) if keys]
        )

    def place(self, docs: DataFrame) -> DataFrame:
        """Assign each row to a range by binary search over the splitters.

        Returns:
            ``row, doc_id, key, range, is_cut``; ``is_cut`` marks keys shared with a splitter.
        """
        num_steps = len(self.splitters).bit_length()
        # Range i lies between bounds i and i + 1. A tilde sorts after every hex digit.
        padded = ["", *self.splitters, *["~"] * (2**num_steps - len(self.splitters))]
        bounds = from_json(lit(json.dumps(padded)), "array<string>")
        strides = lit([2**step for step in reversed(range(num_steps))]).cast(
            "array<int>"
        )

        def advance_lower_bound(low: Column, stride: Column) -> Column:
            should_advance = bounds[low + stride] <= col("position")
            return when(should_advance, low + stride).otherwise(low)

        def matches_bound(bound_idx: Column) -> Column:
            return substring(bounds[bound_idx], 1, _CONTENT_KEY_DIGITS) == col("key")

        key = _content_key(_normalise_whitespace(col("text")))
        return (
            docs.select(struct("*").alias("row"), doc_id(), key.alias("key"))
            .withColumn("position", _sort_key(col("key"), col("doc_id")))
            .withColumn("range", aggregate(strides, lit(0), advance_lower_bound))
            .withColumn(
                "is_cut", matches_bound(col("range")) | matches_bound(col("range") + 1)
            )
            .drop("position")
        )

    def sort(self, docs_with_ranges: DataFrame) -> DataFrame:
        """Sort each range and label its runs of identical text.

        Adds ``content`` (normalised text), ``run`` (run number) and ``is_head`` (first in its run).
        """
        range_window = Window.partitionBy("range").orderBy(
            "key", "content", asc_nulls_last("doc_id")
        )
        cumulative_window = range_window.rowsBetween(Window.unboundedPreceding, 0)
        return (
            docs_with_ranges.repartitionById(len(self.splitters) + 1, "range")
            .withColumn("content", _normalise_whitespace(col("row.text")))
            .withColumn(
                "is_head", ~lag("content").over(range_window).eqNullSafe(col("content"))
            )
            .withColumn("run", count_if("is_head").over(cumulative_window))
        )


def _normalise_whitespace(text: Column) -> Column:
    return regexp_replace(coalesce(text, lit("")), _EXTRA_WHITESPACE_PATTERN, " ")


def _content_key(content: Column) -> Column:
    """Build a hex key that sorts by the text's leading bytes and is equal for equal texts."""
    prefix = F.hex(substring(content.cast("binary"), 1, _LEADING_BYTES))
    return concat(rpad(prefix, 2 * _LEADING_BYTES, "0"), _hex_hash(content))


def _sort_key(key: Column, id_col: Column) -> Column:
    return concat(key, _hex_hash(id_col))


def _hex_hash(value: Column) -> Column:
    return lpad(F.hex(xxhash64(value)), 16, "0")


def _dedup_order() -> list[Column]:
    return [asc_nulls_last("doc_id"), asc("range")]
