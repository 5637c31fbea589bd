"""Streaming deduplication that handles heavily skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tieout.distributed.settings import get_shuffle_partitions

# Salt buckets are hashed to tasks, so several buckets per task are needed to balance the load.
_BUCKETS_PER_TASK = 16


def deduplicate_feed(feed_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a Parquet stream, emitting a row only the first time its ``key`` is seen.

    Streaming deduplication has no map-side combine, so all rows for a hot key would go to one task.
    Rows are therefore deduplicated within salt buckets first, leaving one per key and bucket. The
    salt is derived from the file path and row index, so it is deterministic across retries.
    """
    num_buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(feed_df.sparkSession)
    salt = pmod(F.hash("_metadata.file_path", "_metadata.row_index"), lit(num_buckets))
    partially_deduped_df = (
        feed_df.withColumn("_lane", salt).dropDuplicates([key, "_lane"]).drop("_lane")
    )
    return partially_deduped_df.dropDuplicates([key])
