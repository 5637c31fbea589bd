"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tieout.distributed.files import FileSystem, TemporaryFolder, join_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave it unset, and then gets a local folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tieout-"))
    return sc.getCheckpointDir()


def create_temporary_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """Create a shared folder that is deleted when its ``with`` block or the application exits."""
    root = get_shared_folder(spark)
    return FileSystem(spark, root).make_temporary_folder(root, purpose)


def resolve_output_folder(spark: SparkSession, folder: str | None, purpose: str) -> str:
    """Return ``folder`` if given, otherwise the path of a new temporary folder."""
    return str(folder) if folder else create_temporary_folder(spark, purpose).path


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` to temporary Parquet files and read it back.

    This truncates the lineage like ``checkpoint()``, but also allows column pruning and gives the
    optimizer accurate size statistics.
    """
    spark = frame.sparkSession
    return _materialize_to_parquet(
        frame, create_temporary_folder(spark, purpose).path, spark
    )


@contextmanager
def temporary_table(
    frame: DataFrame, purpose: str, spark: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Materialize ``frame`` for one ``with`` block, optionally reading it in another session."""
    spark = spark or frame.sparkSession
    with create_temporary_folder(spark, purpose) as folder:
        yield _materialize_to_parquet(frame, folder, spark)


def _materialize_to_parquet(
    frame: DataFrame, folder: str, spark: SparkSession
) -> DataFrame:
    path = join_path(folder, "rows")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
