"""Directory operations that use the Hadoop FileSystem API to support any shared storage."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. Existing entries are never overwritten."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._made: set[str] = set()

    def full_path(self) -> str:
        """Return the fully qualified path, usable from any session."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._files.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return the entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def has(self, name: str) -> bool:
        """Return whether a file or directory exists at this relative path."""
        return self._files.exists(self._to_path(self._path, name))

    def touch(self, name: str) -> None:
        """Create an empty file."""
        self._files.createNewFile(self._to_path(self._path, name))

    def make(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Call `write_fn` with a hidden staging name, then rename its output to `name`.

        Raises OSError if `name` already exists or the rename fails.
        """
        staging_name = f"_pending-{uuid.uuid4().hex}"
        write_fn(staging_name)
        source = self._to_path(self._path, staging_name)
        target = self._to_path(self._path, name)
        if self.has(name) or not self._files.rename(source, target):
            raise OSError(f"cannot rename {source} to {target}")
        self._made.add(name)

    def remove_if_made(self, name: str) -> None:
        """Delete the entry only if this instance created it with `make`."""
        if name in self._made:
            self._made.remove(name)
            self._files.delete(self._to_path(self._path, name), True)
