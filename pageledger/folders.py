"""Directory helpers for any file system configured in Spark: local, HDFS or an object store."""

from __future__ import annotations

import functools
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A Hadoop path wrapper that supports directory listing and marker files."""

    def __init__(self, spark: SparkSession, path: str):
        if not isinstance(path, str) or not path.strip():
            raise ValueError(f"not a path: {path!r}")
        self.spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        unqualified_path = self._new_path(path)
        self._file_system = unqualified_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.uri: str = self._file_system.makeQualified(unqualified_path).toString()

    @functools.cached_property
    def _path(self) -> JavaObject:
        return self._new_path(self.uri)

    def __truediv__(self, name: str) -> Folder:
        # Bypass __init__ to avoid JVM calls for each of a table's date partitions.
        child = object.__new__(Folder)
        child.spark, child._new_path, child._file_system = (
            self.spark,
            self._new_path,
            self._file_system,
        )
        child.uri = f"{self.uri.removesuffix('/')}/{name}"
        return child

    def exists(self) -> bool:
        """Return True if a file or directory exists at this path."""
        return self._file_system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the directory doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )

    def files_by_size(self) -> list[str]:
        """Return the names of the data files directly in this directory, smallest first."""
        entries = sorted(
            (status.getLen(), status.getPath().getName())
            for status in self._file_system.listStatus(self._path)
        )
        return [name for _, name in entries if not name.startswith(("_", "."))]

    def stamp(self) -> tuple[int, str]:
        """Return a fingerprint (entry count, one entry name) that changes when Spark adds or replaces files here."""
        statuses = self._file_system.listStatus(self._path)
        return len(statuses), statuses[0].getPath().getName() if statuses else ""

    def holds(self, pattern: str) -> bool:
        """Return True if any entry matches the glob pattern."""
        return bool(self._file_system.globStatus((self / pattern)._path))

    def overlaps(self, other: Folder) -> bool:
        """True if the two are the same folder, or one lies inside the other."""
        self_prefix = f"{self.uri}/"
        other_prefix = f"{other.uri}/"
        return self_prefix.startswith(other_prefix) or other_prefix.startswith(
            self_prefix
        )

    def move_to(self, target: Folder) -> None:
        """Move this file within the same file system. Repeating a completed move is a no-op."""
        if (
            not self._file_system.rename(self._path, target._path)
            and not target.exists()
        ):
            raise OSError(f"{self.uri} could not be moved to {target.uri}")

    def mark(self, name: str) -> None:
        """Create a marker file. It is empty, so a crash can't leave it partially written."""
        self._file_system.create((self / name)._path, True).close()


class ManagedFolder(Folder):
    """A new, uniquely named directory. These are the only directories that the library deletes."""

    def __init__(self, parent: Folder, label: str):
        super().__init__(parent.spark, f"{parent.uri}/{label}-{uuid.uuid4().hex}")
        self._file_system.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Register the directory for deletion when the application exits."""
        self._file_system.deleteOnExit(self._path)


def isolated_write_options() -> dict[str, int]:
    """Return writer options that give a write its own staging directory.

    By default, all writes to a path share one, so the next commit would also publish any files left behind
    by a killed job.
    """
    return {"mapreduce.job.application.attempt.id": uuid.uuid4().int % 2**31}
