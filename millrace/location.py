"""Path utilities for any Hadoop file system that Spark is configured to use."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or folder path with the operations needed for publishing. None of them deletes data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    @property
    def parent(self) -> Location:
        """The parent folder."""
        return Location(
            self._spark, self._files.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes."""
        return self._files.getContentSummary(self._path).getLength()

    def child_names(self) -> list[str]:
        """List the names of this folder's entries."""
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]

    def last_child(self, pattern: str = "*") -> Location | None:
        """Return the last entry by name that matches the glob ``pattern``, or None if nothing matches."""
        entries = self._files.globStatus((self / pattern)._path)
        return self / entries[len(entries) - 1].getPath().getName() if entries else None

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file, failing if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class ManagedFolders:
    """Allocates unique paths under a parent folder and only deletes paths it allocated."""

    def __init__(self, parent: Location) -> None:
        self._parent = parent
        self._made: dict[str, Location] = {}

    def new(self, prefix: str) -> Location:
        """Allocate a unique path whose name starts with ``prefix``."""
        location = self._parent / f"{prefix}-{uuid.uuid4().hex}"
        self._made[location.name] = location
        return location

    def discard(self, name: str) -> None:
        """Delete a path allocated by this instance. Other names are ignored."""
        if location := self._made.pop(name, None):
            location._files.delete(location._path, True)
