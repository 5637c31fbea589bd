"""Mix sources to target weights by hash-based sampling, without sorting or shuffling documents.

Each document has a deterministic sampling hash (``draw``) of its id and text. A source is repeated
in full as often as its target allows, then sampled once more up to a hash threshold. The threshold
is found from a histogram of word counts by source and hash range, refining only the boundary bucket.
Samples are nested: with the same seed, a smaller budget selects a subset of a larger one's sample.

Documents are never split, so a source misses its target by at most half a document. A null source
is treated like any other, and ids may be null or duplicated. Only rows with the same id and text
share a hash: all of them are counted, and they are included or excluded together, as one document.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tieout.distributed.frames import literal_rows
from tieout.distributed.joins import null_safe_join
from tieout.llm.support.columns import doc_id, text_or_empty, word_count
from tieout.llm.support.steps import stored

_SAMPLING_HASH_BITS = 60
_HISTOGRAM_BITS = 12
_MAX_BROADCAST_SOURCES = 100_000


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan that determines the number of copies of each document.

    Attributes:
        sizes: ``doc_id, source, size, draw`` for every row of the corpus.
        quotas: ``source, source_size, target, passes, threshold`` for every source.
        seed: The seed of the sampling hash.
    """

    sizes: DataFrame
    quotas: DataFrame
    seed: int

    def report(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, copies, source`` for every row."""
        return null_safe_join(self.sizes, self.quotas, ["source"]).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (col("size") * _copies()).alias("taken"),
            _copies().alias("copies"),
            "source",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, with the planned number of copies of each row of ``docs``."""
        rows = docs.select(
            struct("*").alias("row"), _source_column(), _sampling_hash(self.seed)
        )
        repeats = explode(array_repeat(lit(0), _copies().cast("int")))
        return (
            null_safe_join(rows, self.quotas, ["source"])
            .select("row", repeats)
            .select("row.*")
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    *,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Allocate a word budget across sources and compute each source's sampling threshold.

    Args:
        docs: Documents with a ``source`` column.
        weights: One ``weight`` per ``source``. Sources without a positive weight are excluded.
        budget_share: The target word count, as a multiple of the total word count of ``docs``.
        max_repeats: The maximum number of passes over a source. Any shortfall caused by this cap
            is redistributed to the other sources by weight.
        seed: The seed for sampling the final, partial pass over each source.
    """
    if budget_share < 0 or max_repeats < 1:
        raise ValueError(
            "The budget cannot be negative, and max_repeats must be at least 1"
        )
    if not isinstance(weights, DataFrame):
        weight_rows = (
            {"source": source, "weight": weight} for source, weight in weights.items()
        )
        weights = literal_rows(
            docs.sparkSession, weight_rows, "source string, weight double"
        )

    doc_stats = docs.select(
        doc_id(), _source_column(), word_count().alias("size"), _sampling_hash(seed)
    )
    sizes = stored(doc_stats, "sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = null_safe_join(
        totals, weights.select(_source_column(), "weight"), ["source"], "left"
    )
    weight = greatest(col("weight").cast("double"), lit(0.0))
    sources = stored(weighted.withColumn("weight", weight), "sources")
    can_broadcast = sources.count() <= _MAX_BROADCAST_SOURCES

    passes = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = _with_targets(sources, budget_share, max_repeats).withColumn(
        "passes", passes
    )
    remainders = targets.selectExpr("source", "target - passes * source_size AS wanted")
    thresholds = _find_sampling_thresholds(
        sizes, remainders.filter("wanted > 0"), can_broadcast
    )
    quotas = null_safe_join(targets, thresholds, ["source"], "left").fillna(
        {"threshold": 0}
    )
    return MixPlan(sizes, broadcast(quotas) if can_broadcast else quotas, seed)


def _with_targets(
    sources: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Add ``target`` by water-filling: scale up uncapped sources until the budget is met."""
    weight = col("weight")
    cap = col("source_size") * max_repeats
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (cap <= weight * words_per_weight)
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight.cast("decimal(38,18)"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(cap.cast("double"), weight * words_per_weight)
            )
        next_words_per_weight = (total_words * budget_share - capped_words) / float(
            uncapped_weight
        )
        words_per_weight = max(words_per_weight, next_words_per_weight)
        prev_n_capped = n_capped


def _find_sampling_thresholds(
    sizes: DataFrame, remainders: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Find the hash threshold per source whose sampled word count is closest to ``wanted``."""
    cumulative_window = Window.partitionBy("source").orderBy("bucket")
    boundaries = remainders.withColumn("bucket", lit(0))
    for bits_left in range(_SAMPLING_HASH_BITS - _HISTOGRAM_BITS, -1, -_HISTOGRAM_BITS):
        boundary = boundaries.select("source", "wanted", "bucket")
        histogram = (
            null_safe_join(
                sizes, broadcast(boundary) if can_broadcast else boundary, ["source"]
            )
            .filter(shiftright("draw", bits_left + _HISTOGRAM_BITS) == col("bucket"))
            .groupBy("source", "wanted", shiftright("draw", bits_left).alias("bucket"))
            .agg(
                F.sum("size").alias("held"),
                (F.min("draw") < F.max("draw")).alias("divisible"),
            )
        )
        preceding_words = F.sum("held").over(cumulative_window) - col("held")
        residuals = histogram.withColumn("wanted", col("wanted") - preceding_words)
        boundaries = stored(
            residuals.filter("wanted >= 0 AND wanted < held"), "boundaries"
        )
        if boundaries.filter("divisible").isEmpty():
            break
    cutoff_bucket = col("bucket") + (2 * col("wanted") > col("held")).cast("long")
    return boundaries.select(
        "source", shiftleft(cutoff_bucket, bits_left).alias("threshold")
    )


def _source_column() -> Column:
    return col("source").cast("string").alias("source")


def _sampling_hash(seed: int) -> Column:
    hashed = xxhash64(lit(seed), doc_id(), text_or_empty())
    return shiftrightunsigned(hashed, 64 - _SAMPLING_HASH_BITS).alias("draw")


def _copies() -> Column:
    return col("passes") + (col("draw") < col("threshold")).cast("long")
