"""An incremental index of line hashes, stored as LSM-style levels of sorted runs.

A run is a Parquet folder, bucketed and sorted by hash. Each hash is stored in exactly one run, with
its owner document. A new batch is sort-merge anti-joined against the runs without shuffling them,
and the unmatched hashes become a level 0 run. A full level is compacted into one run at the next
level, so each batch joins against a logarithmic number of runs. Occurrences of existing hashes are
written to small count tables (tallies), which are compacted along with the runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tieout.distributed.files import FileSystem, join_path, unique_name
from tieout.distributed.frames import literal_rows, union_by_name
from tieout.distributed.settings import get_shuffle_partitions
from tieout.distributed.versions import VersionStore
from tieout.llm.support.steps import step_settings

_RUN_FIELDS = "line_hash binary, owner long, holders long"
_COUNT_FIELDS = "line_hash binary, holders long"


class LineIndex:
    """A line hash index, created or reopened in ``folder``. Supports one writer at a time.

    Args:
        spark: The session. Its shuffle partition count sets the bucket count of a new index.
        folder: The location of the runs, count tables and manifest.
        fanout: The number of runs at which a level is compacted.
    """

    def __init__(self, spark: SparkSession, folder: str, fanout: int = 3) -> None:
        if fanout < 2:
            raise ValueError("The fanout must be at least 2")
        self._spark = spark
        self._folder = str(folder)
        self._fanout = fanout
        self._versions = VersionStore(spark, join_path(folder, "_versions"))
        self._version = self._versions.newest()
        initial_state = {
            "buckets": get_shuffle_partitions(spark),
            "runs": [],
            "batches": [],
        }
        self._state = (
            self._versions.read(self._version) if self._version else initial_state
        )

    @property
    def levels(self) -> list[int]:
        """The level of each run, oldest first."""
        return [run["level"] for run in self._state["runs"]]

    def add(self, line_hashes: DataFrame, batch_id: str) -> None:
        """Add a batch of ``doc_id, line_hash`` rows, one per document and distinct line.

        A line's owner is the highest-id document containing it in the batch where it first appears.
        The write is atomic and idempotent: a ``batch_id`` that is already committed is skipped, so
        a failed job can safely be rerun.
        """
        if batch_id in self._state["batches"]:
            return
        runs = self._state["runs"]
        entries = line_hashes.groupBy("line_hash").agg(
            F.max("doc_id").alias("owner"), count("*").alias("holders")
        )
        with step_settings(self._spark):
            new_run = self._write_run(
                reduce(self._without, (run["hashes"] for run in runs), entries)
            )
            count_tables = (
                [self._write_tally(self._without(entries, new_run))] if runs else []
            )
            runs = self._compacted(
                [*runs, {"level": 0, "hashes": new_run, "tallies": count_tables}]
            )
        state = {
            **self._state,
            "runs": runs,
            "batches": [*self._state["batches"], batch_id],
        }
        self._versions.publish(self._version + 1, state)
        self._version, self._state = self._version + 1, state

    def common_lines(self, min_docs: int) -> DataFrame:
        """Return ``line_hash, owner`` for lines that occur in at least ``min_docs`` documents."""
        runs = self._state["runs"]
        later_counts = self._tallies(runs).withColumnRenamed("holders", "later")
        is_common = col("holders") + coalesce("later", lit(0)) >= min_docs
        common_dfs = [
            self._read_run(run["hashes"])
            .join(later_counts, "line_hash", "left")
            .filter(is_common)
            for run in runs
        ]
        empty_df = literal_rows(self._spark, [], _RUN_FIELDS)
        return union_by_name(common_dfs or [empty_df]).select("line_hash", "owner")

    def _without(self, hashes: DataFrame, run_name: str) -> DataFrame:
        return hashes.join(
            self._read_run(run_name).hint("merge"), "line_hash", "left_anti"
        )

    def _compacted(self, runs: list[dict]) -> list[dict]:
        """Compact the most recent runs until no level is full."""
        while (
            len(runs) >= self._fanout
            and runs[-self._fanout]["level"] == runs[-1]["level"]
        ):
            runs, to_merge = runs[: -self._fanout], runs[-self._fanout :]
            merged = self._write_run(
                union_by_name(self._read_run(run["hashes"]) for run in to_merge)
            )
            count_table = self._write_tally(self._tallies(to_merge))
            runs.append(
                {
                    "level": to_merge[0]["level"] + 1,
                    "hashes": merged,
                    "tallies": [count_table],
                }
            )
        return runs

    def _tallies(self, runs: list[dict]) -> DataFrame:
        paths = [
            join_path(self._folder, name) for run in runs for name in run["tallies"]
        ]
        counts = self._spark.read.schema(_COUNT_FIELDS).parquet(*paths)
        return counts.groupBy("line_hash").agg(F.sum("holders").alias("holders"))

    def _write_tally(self, counts: DataFrame) -> str:
        name = unique_name("tally")
        counts.select("line_hash", "holders").write.parquet(
            join_path(self._folder, name)
        )
        return name

    # Spark keeps bucketing metadata only in its catalog, so each run is registered as an external
    # table just long enough to write it or plan its scan.

    def _write_run(self, entries: DataFrame) -> str:
        name = unique_name("run")
        table = _unique_table_name()
        n_buckets = self._state["buckets"]
        writer = entries.repartition(n_buckets, "line_hash").write
        writer = writer.bucketBy(n_buckets, "line_hash").sortBy("line_hash")
        writer.saveAsTable(table, format="parquet", path=self._location(name))
        self._spark.sql(f"DROP TABLE {table}")
        return name

    def _read_run(self, name: str) -> DataFrame:
        table = _unique_table_name()
        location = self._location(name).replace("'", r"\'")
        self._spark.sql(
            f"CREATE TABLE {table} ({_RUN_FIELDS}) USING parquet CLUSTERED BY (line_hash) "
            f"SORTED BY (line_hash) INTO {self._state['buckets']} BUCKETS LOCATION '{location}'"
        )
        try:
            return self._spark.table(table)
        finally:
            self._spark.sql(f"DROP TABLE {table}")

    def _location(self, name: str) -> str:
        """Return an absolute path, as the catalog resolves relative paths against the warehouse."""
        return FileSystem(self._spark, self._folder).absolute(
            join_path(self._folder, name)
        )


def _unique_table_name() -> str:
    return unique_name("line_run").replace("-", "_")
