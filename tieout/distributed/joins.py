"""Many-to-one joins that stay parallel when the join key is skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    nvl2,
    pmod,
    sequence,
    xxhash64,
)

from tieout.distributed.settings import get_hot_group_threshold, get_shuffle_partitions

# Expected number of sampled rows for a key that is exactly at the hot group threshold.
SAMPLED_ROWS_PER_HOT_KEY = 100
# Caps the broadcast list of salted keys. Any further key holds under 0.01% of the rows and is
# joined unsalted.
_MAX_SALTED_KEYS = 10_000
# Salts are hash-partitioned, so many salts per task are needed to balance the load.
_SALTS_PER_TASK = 32


def null_safe_join(
    rows: DataFrame, per_group: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a table that is unique on ``keys``, using null-safe equality."""
    aliases = {key: f"_joined_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(per_group.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup_join(
    rows: DataFrame, per_key: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a table that is unique on ``key``, allowing AQE skew join optimization.

    AQE splits a skewed partition only if both inputs come directly from a shuffle and no later
    step relies on the join's partitioning. An aggregate on ``key`` just before or after a plain
    equi-join prevents this. A null-safe condition avoids the problem because it has its own
    partitioning. Null keys still never match.
    """
    return null_safe_join(rows, per_key.filter(col(key).isNotNull()), [key], how)


def salted_join(
    rows: DataFrame,
    per_key: DataFrame,
    key: str,
    salt_by: str,
    how: str = "inner",
    *,
    distinct: Sequence[Column | str] = (),
) -> DataFrame:
    """Join ``rows`` to a table that is unique on ``key``, salting hot keys across many tasks.

    Each hot key's size is estimated from a sample of ``rows``. Its rows are salted by ``salt_by``
    in proportion to that size, and only its lookup row is replicated. Sampling and salting are
    hash-based, so a retried task sends every row to the same partition. ``rows`` is read twice and
    should be a plain table scan.

    ``distinct`` lists columns to select and deduplicate on, and must include ``key`` and
    ``salt_by``. Duplicates share a salt, so this needs no additional shuffle.
    """
    spark = rows.sparkSession
    rows_per_task = get_hot_group_threshold(spark)
    sample_stride = max(1, rows_per_task // SAMPLED_ROWS_PER_HOT_KEY)
    max_salts = _SALTS_PER_TASK * get_shuffle_partitions(spark)
    salts_needed = least(
        F.round(count("*") * sample_stride / rows_per_task), lit(max_salts)
    )
    hot_keys = broadcast(
        rows.filter(
            col(key).isNotNull() & (pmod(F.hash(salt_by), lit(sample_stride)) == 0)
        )
        .groupBy(key)
        .agg(salts_needed.cast("int").alias("_salts"))
        .filter(col("_salts") > 1)
        .orderBy(desc("_salts"), key)
        .limit(_MAX_SALTED_KEYS)
    )
    # Null keys never match, so they can be spread across all salts.
    num_salts = nvl2(key, coalesce("_salts", lit(1)), lit(max_salts))
    salted = rows.join(hot_keys, key, "left").select(
        *rows.columns, pmod(xxhash64(salt_by), num_salts).cast("int").alias("_salt")
    )
    replicated = per_key.join(hot_keys, key, "left").select(
        *per_key.columns, explode(sequence(lit(0), num_salts - 1)).alias("_salt")
    )
    joined = salted.join(replicated, [key, "_salt"], how)
    if distinct:
        joined = joined.select(*distinct, "_salt").distinct()
    return joined.drop("_salt")
