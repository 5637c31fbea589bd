"""Replay stored tables through a streaming job to backfill it before live files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod

from tieout.distributed.files import FileSystem, join_path, unique_name
from tieout.distributed.frames import map_concurrently
from tieout.distributed.settings import default_settings
from tieout.sources.folders import to_export_schema
from tieout.sources.staging import Tables
from tieout.streaming.base import FileStreamJob


def replay(job: FileStreamJob, feeds: Tables, num_batches: int = 3) -> DataFrame:
    """Split ``feeds`` into ``num_batches`` batches, run the job on each and return its result.

    The job stops after each batch and resumes from its checkpoint, so a long history is processed
    incrementally. Rows are assigned to batches regardless of date; jobs accept out-of-order data.
    """
    fs = FileSystem(job.spark, job.inbox)
    partition_expr = pmod(F.hash(monotonically_increasing_id()), lit(num_batches))
    with fs.make_temporary_folder(job.inbox, "_replay") as staging_dir:

        def write_partitioned_feed(table: str) -> None:
            feed_df = to_export_schema(feeds[table], table).withColumn(
                "delivery", partition_expr
            )
            feed_df.write.partitionBy("delivery").parquet(join_path(staging_dir, table))
            fs.make_folder(join_path(job.inbox, table))

        # Allow one open writer per output partition; otherwise each task sorts all its rows first.
        writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": str(num_batches + 1)}
        with default_settings(job.spark, writer_conf):
            map_concurrently(job.spark, write_partitioned_feed, job.feeds)
        for batch_index in range(num_batches):
            for table in job.feeds:
                partition_path = join_path(
                    staging_dir, table, f"delivery={batch_index}"
                )
                if fs.exists(partition_path):
                    fs.move(
                        partition_path,
                        join_path(job.inbox, table, unique_name("replay")),
                    )
            job.catch_up()
    return job.result()
