"""An exact similarity self-join for strings at an edit distance of one or two.

If a string is split into three segments, two edits must leave one segment intact, so only strings
that share a segment need comparing (Li, Deng, Wang and Feng, "Pass-Join", 2011). However, many
company names share a segment such as "consultingltd". Oversized buckets are therefore not compared
pairwise: the shared segment is removed and the remainder is segmented again. No pair is missed,
and the number of comparisons per entry stays bounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    count_if,
    expr,
    floor,
    inline,
    least,
    levenshtein,
    lit,
    split,
    struct,
    when,
    zip_with,
)

from tieout.distributed.frames import literal_array, union_by_name
from tieout.distributed.joins import lookup_join
from tieout.distributed.scratch import materialize

MAX_EDITS = 2
_SEGMENTS = MAX_EDITS + 1
_DEFAULT_BUCKET_LIMIT = 64

# Each string is indexed as the shorter side of a pair, and probes for matches up to two characters
# shorter than itself.
_ROLES = [{"probe": False, "excess": 0}] + [
    {"probe": True, "excess": length_diff} for length_diff in range(MAX_EDITS + 1)
]


def find_similar_text_pairs(
    texts: DataFrame, bucket_limit: int = _DEFAULT_BUCKET_LIMIT
) -> DataFrame:
    """Find pairs of strings in the same block with an edit distance of one or two.

    Args:
        texts: Distinct ``(block, text)`` rows.
        bucket_limit: A bucket is split further if its index and probe sides both exceed this size.

    Returns:
        One row per pair, with columns ``block, text, other_text, distance``.
    """
    roles = literal_array(_ROLES, "probe boolean, excess int")
    entries = (
        texts.select("block", "text", _bigram_bitmask(col("text")).alias("bigrams"))
        .select("*", inline(roles))
        .selectExpr(
            "*", "xxhash64(block, length(text) - excess) AS bucket", "text AS rest"
        )
        .filter("length(text) >= excess")
    )

    # Two characters cannot form three segments, and strings that differ only there are true matches.
    is_splittable = F.length("rest") - col("excess") >= _SEGMENTS
    final_entries = [entries.filter(~is_splittable)]
    entries = entries.filter(is_splittable)
    while True:
        refined = _split_buckets_by_segment(entries)
        # Every string probes its own bucket, so a pair requires at least two probes.
        bucket_sizes = (
            refined.groupBy("bucket")
            .agg(
                count_if("probe").alias("probes"),
                count_if(~col("probe")).alias("standing"),
            )
            .filter("standing > 0 AND probes > 1")
        )
        needs_split = (least("probes", "standing") > bucket_limit) & is_splittable
        refined = lookup_join(refined, bucket_sizes, "bucket", "inner").withColumn(
            "crowded", needs_split
        )
        refined = materialize(refined, "segments")
        final_entries.append(refined.filter("NOT crowded"))
        entries = refined.filter("crowded")
        if entries.isEmpty():
            return _compare_within_buckets(union_by_name(final_entries))


def _split_buckets_by_segment(entries: DataFrame) -> DataFrame:
    """Assign each entry to one sub-bucket per segment that it could share with a match."""
    length = F.length("rest")
    shorter_len = length - col("excess")
    outer_len = floor((shorter_len + 1) / _SEGMENTS).cast("int")
    middle_len = shorter_len - 2 * outer_len

    def make_segment(
        index: int, start: Column, size: Column, condition: Column | None = None
    ) -> Column:
        segment = struct(
            lit(index).alias("segment"), start.alias("start"), size.alias("size")
        )
        return segment if condition is None else when(condition, segment)

    def is_valid_shift(shift: int) -> Column:
        # If only the middle segment is intact, there is one edit on each side, and together they
        # must account for the length difference.
        if shift == 0:
            return col("excess") <= 1
        return col("probe") & (F.abs(col("excess") - shift) <= 1)

    segments = array(
        make_segment(0, lit(1), outer_len),
        *(
            make_segment(1, outer_len + 1 + shift, middle_len, is_valid_shift(shift))
            for shift in (-1, 0, 1)
        ),
        make_segment(2, length - outer_len + 1, outer_len),
    )
    return (
        entries.select("*", inline(segments))
        .filter(col("segment").isNotNull())
        .selectExpr(
            "block",
            "text",
            "bigrams",
            "probe",
            "excess",
            "xxhash64(bucket, segment, substring(rest, start, size)) AS bucket",
            "overlay(rest PLACING '' FROM start FOR size) AS rest",
        )
    )


def _bigram_bitmask(text: Column) -> Column:
    """Return a 64-bit mask with one hashed bit set for each character bigram."""
    next_chars = F.slice(split(text, ""), 2, F.length(text))
    hashes = zip_with(
        split(text, ""), next_chars, lambda left, right: F.hash(left, right)
    )
    one_bit = lit(1).cast("long")
    return aggregate(
        hashes,
        lit(0).cast("long"),
        lambda acc, position: acc.bitwiseOR(
            call_function("shiftleft", one_bit, position)
        ),
    )


def _compare_within_buckets(entries: DataFrame) -> DataFrame:
    index_df = entries.filter("NOT probe").select("bucket", "block", "text", "bigrams")
    probe_df = entries.filter("probe").selectExpr(
        "bucket", "block", "text AS other_text", "bigrams AS other_bigrams", "excess"
    )
    # An edit removes at most two bigrams, which prunes most pairs before the expensive Levenshtein
    # calculation.
    bigram_diff = expr(
        "greatest(bit_count(bigrams & ~other_bigrams), bit_count(other_bigrams & ~bigrams))"
    )
    distance = when(
        bigram_diff <= 2 * MAX_EDITS, levenshtein("text", "other_text", MAX_EDITS)
    )
    return (
        index_df.join(probe_df, ["bucket", "block"])
        .filter("excess > 0 OR text < other_text")
        .select("block", "text", "other_text", distance.alias("distance"))
        .filter("distance > 0")
        .distinct()
    )
