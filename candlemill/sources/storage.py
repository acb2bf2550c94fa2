"""Directory metadata and version logs on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Raised when a concurrent writer has already committed the same version."""


class Folder:
    """A directory accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def is_file(self) -> bool:
        """Return whether this path is a regular file."""
        return self._fs.isFile(self._path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, without fetching the rest from the JVM."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def n_bytes(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._path_type(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a small file atomically; return False if it already exists."""
        temp_path = self._path_type(self._path, f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._path_type(self._path, name)
        return not self._fs.exists(target_path) and self._fs.rename(
            temp_path, target_path
        )

    def _matches(self, pattern: str) -> Sequence:
        return self._fs.globStatus(self._path_type(self._path, pattern)) or ()


class VersionLog:
    """A commit log of numbered JSON manifests that track the current data directories.

    Data is always written to a new directory and becomes visible only when its manifest is
    committed, so an interrupted job leaves the previous version intact.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root
        self._notes = Folder(spark, f"{root}/versions")

    def latest(self) -> int:
        """Return the latest version number, or 0 if nothing has been committed."""
        name = self._notes.last_name("*.json")
        return int(name.removesuffix(".json")) if name else 0

    def read(self, version: int) -> dict:
        """Read the manifest for the given version."""
        return json.loads(self._notes.read_text(self._name(version)))

    def publish(self, version: int, manifest: dict) -> None:
        """Commit `manifest` as `version`; raise `ConcurrentWriteError` if that version exists."""
        if not self._notes.create_text(
            self._name(version), json.dumps(manifest, indent=1)
        ):
            raise ConcurrentWriteError(
                f"Version {version} of {self.root} already exists."
            )

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:010d}.json"
