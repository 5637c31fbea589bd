"""Base classes for streaming jobs with a file source, checkpointing and a persisted result.

No job sets a watermark. A duplicate invoice or an approval may arrive years late and must still be
processed, so state is retained indefinitely. State is one fixed-size row per key in RocksDB, except
in the duplicate monitor, which persists its deliveries in a table.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import cached_property
from threading import Lock
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tieout.config import DEFAULT_CONFIG, AuditConfig
from tieout.distributed.files import FileSystem, join_path
from tieout.distributed.frames import literal_rows
from tieout.distributed.scratch import temporary_table
from tieout.distributed.settings import default_settings
from tieout.sources.digests import input_digest
from tieout.sources.schemas import SCHEMAS
from tieout.sources.staging import Tables, conform
from tieout.sources.store import TableStore, Upsert

# Boolean column indicating whether an alert is active or retracted.
ALERT_ACTIVE_COLUMN = "stands"

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_MAX_BYTES_PER_BATCH = 256 * 2**30
# A query copies the session config at startup. Jobs override it briefly, so starts are serialized.
_QUERY_START_LOCK = Lock()


class FileStreamJob(ABC):
    """A streaming job over the Parquet files that arrive in ``inbox/<table>``.

    Checkpoints and results are stored in ``folder``, and a job started on the same folder resumes
    from the last checkpoint. ``tables`` holds the staged tables named in ``lookups``.
    ``expire_after`` lets a monitor delete its own superseded tables; see ``TableStore``.
    """

    name: ClassVar[str]
    feeds: ClassVar[tuple[str, ...]]
    lookups: ClassVar[tuple[str, ...]] = ()

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        tables: Tables | None = None,
        config: AuditConfig = DEFAULT_CONFIG,
        *,
        expire_after: int | None = None,
    ) -> None:
        self.spark = spark
        self.inbox = str(inbox)
        self.folder = str(folder)
        self.tables = {table: (tables or {})[table] for table in self.lookups}
        self.config = config
        self.expire_after = expire_after

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start the job with a trigger such as ``processingTime="1 minute"``."""
        writer = self._writer({table: self._feed(table) for table in self.feeds})
        writer = writer.option(
            "checkpointLocation", join_path(self.folder, f"{self.name}_progress")
        )
        settings = dict(_STATE_SETTINGS)
        sc = self.spark.sparkContext
        if sc.master.startswith("local"):
            # Each partition has its own RocksDB instance, and 200 is excessive in local mode.
            settings["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
        with _QUERY_START_LOCK, default_settings(self.spark, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all currently available files, then stop."""
        self.start(availableNow=True).awaitTermination()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self, feeds: Tables) -> DataStreamWriter:
        """Build the streaming plan and configure its sink."""

    def _feed(self, table: str) -> DataFrame:
        folder = join_path(self.inbox, table)
        FileSystem(self.spark, folder).make_folder(folder)
        reader = self.spark.readStream.schema(SCHEMAS[table]).options(
            recursiveFileLookup=True, maxBytesPerTrigger=_MAX_BYTES_PER_BATCH
        )
        return conform(reader.parquet(folder), table)


class Monitor(FileStreamJob):
    """A job that aggregates its feeds into per-entity state and maintains an alerts table.

    Each micro-batch evaluates only the entities whose state it changed. Alerts are upserted by key
    as absolute values, so replaying a batch after a crash is idempotent.

    A monitor with ``lookups`` also depends on those tables and on the audit parameters. It persists
    a state table, and re-evaluates all entities when started with changed inputs or parameters.
    """

    fields: ClassVar[str]
    key: ClassVar[tuple[str, ...]]

    @abstractmethod
    def track(self, feeds: Tables) -> DataFrame:
        """Build the stream of changes, typically an aggregation holding each entity's state."""

    @abstractmethod
    def judge(self, changed_df: DataFrame) -> DataFrame:
        """Return the alert ``fields`` and ``ALERT_ACTIVE_COLUMN`` for changed ``track`` rows."""

    def start(self, **trigger: Any) -> StreamingQuery:
        commit_notes = self._store.notes(self.name)
        if any(commit_notes.get(name) != value for name, value in self._basis.items()):
            self.refresh()
        return super().start(**trigger)

    def refresh(self) -> None:
        """Re-evaluate all entities. Call this only while the job is stopped."""
        if self._state_table in self._store:
            alerts_df = (
                self.judge(self._store.read(self._state_table))
                .filter(ALERT_ACTIVE_COLUMN)
                .drop(ALERT_ACTIVE_COLUMN)
            )
            self._store.replace(self.name, alerts_df, **self._basis)

    def result(self) -> DataFrame:
        if self.name in self._store:
            return self._store.read(self.name)
        return literal_rows(self.spark, [], self.fields)

    @cached_property
    def _store(self) -> TableStore:
        return TableStore(self.spark, self.folder, expire_after=self.expire_after)

    @cached_property
    def _basis(self) -> dict[str, Any]:
        """The alerts' static dependencies: audit parameters and a digest of the lookup tables."""
        return {
            "parameters": self.config.as_text(),
            "lookups": input_digest(self.tables),
        }

    @property
    def _state_table(self) -> str:
        return f"{self.name}_state"

    def _writer(self, feeds: Tables) -> DataStreamWriter:
        return (
            self.track(feeds).writeStream.outputMode("update").foreachBatch(self._apply)
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materializing the batch runs the stateful plan exactly once. Reading it back in the
        # caller's session gives downstream joins accurate size statistics and adaptive execution.
        with temporary_table(batch_df, self.name, self.spark) as changed_df:
            changes = {
                self.name: Upsert(
                    self.judge(changed_df), self.key, keep=ALERT_ACTIVE_COLUMN
                )
            }
            if self.lookups:
                changes[self._state_table] = Upsert(changed_df, self.key)
            self._store.commit(changes, batch=batch_id, **self._basis)
