"""Versioned storage for a small JSON document, retaining its full history."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

from tieout.distributed.files import FileSystem, join_path


class VersionStore:
    """Immutable, atomically published versions in ``folder``, numbered from 1."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = str(folder)
        self._files = FileSystem(spark, folder)

    def newest(self) -> int:
        """Return the latest version number, or 0 if there are no versions."""
        stems = (name.removesuffix(".json") for name in self._files.names(self._folder))
        return max((int(stem) for stem in stems if stem.isdigit()), default=0)

    def read(self, version: int) -> dict[str, Any]:
        """Return the content of the given version."""
        if not self._files.exists(self._path(version)):
            raise FileNotFoundError(f"{self._folder} holds no version {version}")
        return json.loads(self._files.read_text(self._path(version)))

    def publish(self, version: int, content: dict[str, Any]) -> None:
        """Write a new version, failing if the version number already exists."""
        self._files.publish_text(self._path(version), json.dumps(content))

    def _path(self, version: int) -> str:
        return join_path(self._folder, f"{version:010d}.json")
