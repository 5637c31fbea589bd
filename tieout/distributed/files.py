"""File operations using the Hadoop FileSystem API, so they work on any path Spark can write to."""

from __future__ import annotations

import posixpath
from uuid import uuid4

from pyspark.sql import SparkSession


def join_path(directory: str, *names: str) -> str:
    """Join ``names`` onto ``directory``, which may be a URI."""
    return posixpath.join(str(directory), *names)


def unique_name(prefix: str) -> str:
    """Generate a file or directory name that is unique across previous and concurrent runs."""
    return f"{prefix}-{uuid4().hex}"


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``directory``."""

    def __init__(self, spark: SparkSession, directory: str) -> None:
        self._context = spark.sparkContext
        self._hadoop = self._context._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._fs = self._path(str(directory)).getFileSystem(
            self._context._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._fs.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._fs.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self, directory: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path(directory))

    def claim_folder(self, parent: str, prefix: str) -> ManagedFolder:
        """Allocate a unique directory path under ``parent`` for the caller to write to."""
        path = join_path(parent, unique_name(prefix))
        return ManagedFolder(path, self._fs, self._path(path))

    def make_temporary_folder(self, parent: str, prefix: str) -> TemporaryFolder:
        """Create a unique directory under ``parent`` that is deleted on application exit."""
        path = join_path(parent, unique_name(prefix))
        self.make_folder(path)
        return TemporaryFolder(path, self._fs, self._path(path))

    def read_text(self, path: str) -> str:
        """Read the full contents of a small text file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. Fails if it already exists."""
        self.publish_bytes(path, text.encode())

    def publish_bytes(self, path: str, content: bytes) -> None:
        """Atomically create a small binary file. Fails if it already exists."""
        temp_path = join_path(posixpath.dirname(path), unique_name("_draft"))
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str, *, replace: bool = False) -> None:
        """Atomically rename a path. Fails if the target exists, unless ``replace`` is set."""
        if not self.exists(target):
            if not self._fs.rename(self._path(source), self._path(target)):
                raise OSError(f"Could not move {source} to {target}")
        elif replace:
            # Only FileContext can atomically overwrite an existing file on rename.
            options = self._context._gateway.new_array(self._hadoop.Options.Rename, 1)
            options[0] = self._hadoop.Options.Rename.OVERWRITE
            file_context = self._hadoop.FileContext.getFileContext(
                self._fs.getUri(), self._fs.getConf()
            )
            file_context.rename(self._path(source), self._path(target), options)
        else:
            raise FileExistsError(target)


class ManagedFolder:
    """A directory created by this run. The library never deletes any other path."""

    def __init__(self, path: str, hadoop_fs, hadoop_path) -> None:
        self.path = path
        self._fs = hadoop_fs
        self._hadoop_path = hadoop_path

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._fs.delete(self._hadoop_path, True)


class TemporaryFolder(ManagedFolder):
    """A directory deleted at the end of a ``with`` block, or otherwise on application exit."""

    def __init__(self, path: str, hadoop_fs, hadoop_path) -> None:
        super().__init__(path, hadoop_fs, hadoop_path)
        hadoop_fs.deleteOnExit(hadoop_path)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *exc_info) -> None:
        self.remove()
        self._fs.cancelDeleteOnExit(self._hadoop_path)
