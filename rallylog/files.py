"""Lightweight metadata operations on any file system available through the session's Hadoop config."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._location = str(location).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self._location}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> SharedPath:
        return SharedPath(
            self.spark, self._system.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def uri(self) -> str:
        """Return the fully qualified URI, so non-Hadoop readers resolve the same location."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def mount_path(self) -> str | None:
        """Return the local file system path, or None for HDFS and object store paths."""
        uri = self._system.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def holds(self, pattern: str) -> bool:
        """Return whether any direct child of this directory matches a glob pattern."""
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        return (
            self.exists() and len(self._system.listStatus(self._path, glob_filter)) > 0
        )

    def names(self) -> list[str]:
        """List the names of this directory's direct children."""
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        self.publish_bytes(text.encode())

    def publish_bytes(self, content: bytes) -> None:
        """Write this file atomically by renaming a temporary file. It must not already exist."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(self._location)

    def publish_folder(self, staging_dir: SharedPath) -> None:
        """Move a fully written staging directory to this path, which must not already exist."""
        staging_dir.move_to(self)

    def move_to(self, target: SharedPath) -> None:
        self._system.mkdirs(target.parent._path)
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def remove(self) -> None:
        """Delete this directory recursively. Use only on directories the caller created."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)


class TemporaryFolder(SharedPath):
    """A new, uniquely named directory, removed when the application or a ``with`` block exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "rallylog"):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}")
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def __enter__(self) -> TemporaryFolder:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()
