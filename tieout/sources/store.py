"""A store of named Parquet tables with atomic commits.

Overwriting a Parquet folder in place deletes the old table before the new one exists. Instead, each
write goes to a new folder (a part), and a small versioned manifest then lists the parts of each
table. A job that fails midway leaves the last manifest, and so every table, unchanged. Nothing is
deleted unless the writer opts in. A store supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from threading import Lock
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from tieout.distributed.files import FileSystem, ManagedFolder, join_path
from tieout.distributed.frames import map_concurrently
from tieout.distributed.joins import null_safe_join

_MANIFESTS_DIR = "_manifests"
_VERSION_COLUMN = "_version"
_KEEP_COLUMN = "_keep"
_TABLE_NAME_COLUMN = "table_name"
# An upserted table is compacted into one part once it has this many, to keep reads fast.
MAX_PARTS = 16
# Stored tables consist mostly of IDs, which Snappy compresses far less effectively.
_COMPRESSION = "zstd"


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with ``rows``. Appends or upserts may follow."""

    rows: DataFrame


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to the table."""

    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Insert or update ``rows``, which must be unique on ``key``.

    Only these rows are written, so cost scales with the batch rather than the table. ``keep`` may
    name an extra boolean column; a row where it is not true is a tombstone that deletes its key.
    """

    rows: DataFrame
    key: Sequence[str]
    keep: str | None = None

    def marked(self, version: int) -> DataFrame:
        """Return the rows in storage format, with the version and keep-flag columns."""
        versioned_df = self.rows.withColumn(_VERSION_COLUMN, lit(version))
        if self.keep is None:
            return versioned_df.withColumn(_KEEP_COLUMN, lit(True))
        return versioned_df.withColumnRenamed(self.keep, _KEEP_COLUMN)


@dataclass(frozen=True)
class UncommittedTable:
    """A fully written, readable table that is not visible in the store until committed."""

    rows: DataFrame
    entry: dict[str, Any]


@dataclass(frozen=True)
class Drop:
    """Drop the table if it exists."""


Change = Replace | Append | Upsert | UncommittedTable | Drop


class TableStore:
    """Versioned Parquet tables stored under ``folder``.

    Args:
        spark: The Spark session.
        folder: The root folder for the tables and their manifests.
        at_version: Open a read-only snapshot of the store at this ``version``.
        expire_after: Delete a part this many commits after it was superseded. Only parts written
            by this instance are deleted. Set it higher than the number of commits that can occur
            during a read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        at_version: int | None = None,
        expire_after: int | None = None,
    ) -> None:
        self.spark = spark
        self.folder = str(folder)
        self._files = FileSystem(spark, folder)
        self._publishing = Lock()
        self._version = 0
        self._tables: dict[str, dict[str, Any]] = {}
        self._at_version = at_version
        self._expire_after = expire_after
        self._own_parts: dict[str, ManagedFolder] = {}
        self._superseded_at: dict[str, int] = {}

    @property
    def version(self) -> int:
        """The number of commits so far."""
        self._current()
        return self._version

    def __contains__(self, name: str) -> bool:
        return name in self._current()

    def notes(self, name: str) -> dict[str, Any]:
        """Return a table's latest commit metadata, or an empty dict if the table does not exist."""
        return self._current().get(name, {}).get("notes", {})

    def paths(self, name: str) -> list[str]:
        """Return a table's Parquet folders, oldest first. A replaced table has exactly one."""
        return [join_path(self.folder, part) for part in self._current()[name]["parts"]]

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table. Later commits do not affect the result."""
        tables = self._current()
        if name not in tables:
            raise KeyError(f"No table {name!r} is stored in {self.folder}")
        return self._resolve(tables[name])

    def replace(self, name: str, df: DataFrame, **notes: Any) -> DataFrame:
        """Create or overwrite a table with ``df``, and return the stored table."""
        self.commit({name: Replace(df)}, **notes)
        return self.read(name)

    def replace_all(
        self, tables: Mapping[str, DataFrame], **notes: Any
    ) -> dict[str, DataFrame]:
        """Like ``replace``, but for multiple tables in one atomic commit."""
        self.commit({name: Replace(df) for name, df in tables.items()}, **notes)
        return {name: self.read(name) for name in tables}

    def draft(self, name: str, df: DataFrame) -> UncommittedTable:
        """Write an uncommitted table, so that other tables in its commit can be derived from it."""
        entry = self._write(name, Replace(df), None)
        return UncommittedTable(self._resolve(entry), entry)

    def draft_split(
        self, df: DataFrame, table_col: Column, columns: Mapping[str, Sequence[str]]
    ) -> dict[str, UncommittedTable]:
        """Write uncommitted tables in one pass. ``table_col`` routes rows to a ``columns`` key."""
        part = self._new_part(next(iter(columns)))
        writer = df.withColumn(_TABLE_NAME_COLUMN, table_col).write.partitionBy(
            _TABLE_NAME_COLUMN
        )
        writer.parquet(join_path(self.folder, part), compression=_COMPRESSION)
        uncommitted_tables = {}
        for name, table_columns in columns.items():
            partition_dir = join_path(part, f"{_TABLE_NAME_COLUMN}={name}")
            self._files.make_folder(join_path(self.folder, partition_dir))
            entry = {
                "schema": df.select(*table_columns).schema.toNullable().jsonValue(),
                "parts": [partition_dir],
            }
            uncommitted_tables[name] = UncommittedTable(self._resolve(entry), entry)
        return uncommitted_tables

    def commit(self, changes: Mapping[str, Change], **notes: Any) -> None:
        """Write all ``changes`` concurrently, then publish them atomically with their ``notes``."""
        if self._at_version:
            raise ValueError("A store that was opened at a version cannot be changed")
        snapshot = self._current()
        written = map_concurrently(
            self.spark,
            lambda name: self._write(name, changes[name], snapshot.get(name)),
            (name for name, change in changes.items() if not isinstance(change, Drop)),
        )
        new_entries = {
            name: {**entry, "notes": notes} for name, entry in written.items()
        }
        with self._publishing:
            previous = self._tables
            unchanged = {
                name: entry for name, entry in previous.items() if name not in changes
            }
            manifest = json.dumps(unchanged | new_entries, indent=1)
            self._files.publish_text(self._manifest_path(self._version + 1), manifest)
            self._version, self._tables = self._version + 1, json.loads(manifest)
            self._expire(
                _referenced_folders(previous) - _referenced_folders(self._tables)
            )

    def _new_part(self, name: str) -> str:
        part_folder = self._files.claim_folder(join_path(self.folder, name), "part")
        part = join_path(name, posixpath.basename(part_folder.path))
        if self._expire_after is not None:
            self._own_parts[part] = part_folder
        return part

    def _expire(self, superseded: set[str]) -> None:
        self._superseded_at |= dict.fromkeys(
            superseded & self._own_parts.keys(), self._version
        )
        for part, version in list(self._superseded_at.items()):
            if self._version - version >= self._expire_after:
                self._own_parts.pop(part).remove()
                del self._superseded_at[part]

    def _write(
        self, name: str, change: Change, old_entry: dict | None
    ) -> dict[str, Any]:
        """Write one change to a new folder and return the table's next manifest entry."""
        if isinstance(change, UncommittedTable):
            return change.entry
        df = change.rows
        parts = (
            []
            if old_entry is None or isinstance(change, Replace)
            else old_entry["parts"]
        )
        entry: dict[str, Any] = {}
        if isinstance(change, Upsert):
            entry["key"] = list(change.key)
            df = change.marked(version=len(parts))
            if not parts:
                df = df.filter(_KEEP_COLUMN).drop(_KEEP_COLUMN, _VERSION_COLUMN)
        entry["schema"] = (
            df.drop(_KEEP_COLUMN, _VERSION_COLUMN).schema.toNullable().jsonValue()
        )
        if parts and entry["schema"] != old_entry["schema"]:
            raise ValueError(f"The change does not fit the columns of table {name!r}")
        if len(parts) > 1 and entry.get("key") != old_entry.get("key"):
            raise ValueError(
                f"The change does not fit the key of earlier changes to {name!r}"
            )

        part = self._new_part(name)
        entry["parts"] = [*parts, part]
        df.write.parquet(join_path(self.folder, part), compression=_COMPRESSION)
        if isinstance(change, Upsert) and len(entry["parts"]) >= MAX_PARTS:
            entry = self._write(name, Upsert(self._resolve(entry), change.key), None)
            # This part was compacted immediately, so no manifest will ever reference it.
            if part in self._own_parts:
                self._own_parts.pop(part).remove()
        return entry

    def _resolve(self, entry: dict[str, Any]) -> DataFrame:
        """Read a table from its manifest entry, merging any upserts into the base part."""
        base_path, *delta_paths = (
            join_path(self.folder, part) for part in entry["parts"]
        )
        schema = StructType.fromJson(entry["schema"])
        if not delta_paths or "key" not in entry:
            return self.spark.read.schema(schema).parquet(base_path, *delta_paths)

        upsert_schema = (
            StructType(list(schema))
            .add(_KEEP_COLUMN, "boolean")
            .add(_VERSION_COLUMN, "integer")
        )
        upserts_df = self.spark.read.schema(upsert_schema).parquet(*delta_paths)
        row_num = row_number().over(
            Window.partitionBy(*entry["key"]).orderBy(desc(_VERSION_COLUMN))
        )
        latest_df = upserts_df.withColumn("_age", row_num).filter(
            (col("_age") == 1) & col(_KEEP_COLUMN)
        )
        base_df = self.spark.read.schema(schema).parquet(base_path)
        unchanged_df = null_safe_join(
            base_df, upserts_df.select(*entry["key"]), entry["key"], "left_anti"
        )
        return latest_df.select(*schema.names).unionByName(unchanged_df)

    def _current(self) -> dict[str, dict[str, Any]]:
        """Return the pinned or latest manifest, which another process may have published."""
        with self._publishing:
            target_version = self._at_version or self._newest_version()
            if target_version != self._version:
                manifest = self._files.read_text(self._manifest_path(target_version))
                self._version, self._tables = target_version, json.loads(manifest)
            return self._tables

    def _newest_version(self) -> int:
        """Find the latest version by exponential search; gapless numbering avoids a listing."""
        version, step = self._version, 1
        while step:
            if self._files.exists(self._manifest_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def _manifest_path(self, version: int) -> str:
        return join_path(self.folder, _MANIFESTS_DIR, f"{version:010d}.json")


def _referenced_folders(tables: Mapping[str, dict[str, Any]]) -> set[str]:
    """Return the part folders referenced by a manifest."""
    parts = (part for entry in tables.values() for part in entry["parts"])
    return {part.partition(f"/{_TABLE_NAME_COLUMN}=")[0] for part in parts}
