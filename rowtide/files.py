"""Lightweight metadata operations on local, HDFS and object store paths."""

from __future__ import annotations

from copy import copy
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._location = str(location)
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(self._location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return self._at(f"{self._location.rstrip('/')}/{name}")

    def _at(self, location: str) -> SharedPath:
        """Return another path on the same file system, reusing the FileSystem handle."""
        new_path = copy(self)
        new_path._location, new_path._path = location, self._path_type(location)
        return new_path

    def uri(self) -> str:
        """Return the fully qualified URI, with the scheme and host that non-Spark clients need."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._system.mkdirs(self._path)

    def make_temporary_folder(self, prefix: str) -> SharedPath:
        """Create a uniquely named subdirectory that is deleted when the JVM exits."""
        temp_dir = self / f"{prefix}-{uuid4().hex}"
        temp_dir.make_folder()
        self._system.deleteOnExit(temp_dir._path)
        return temp_dir

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to ``target``. Fails if the target already exists."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(
                f"Could not create {target}; another writer may have done so"
            )

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths created by the running job."""
        self._system.delete(self._path, True)

    def read_bytes(self) -> bytes:
        """Read a small file into memory."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small UTF-8 file into memory."""
        return self.read_bytes().decode()

    def create_bytes(self, content: bytes) -> None:
        """Create a small file atomically. Fails if it already exists."""
        parent, _, name = self._location.rpartition("/")
        temp_file = self._at(f"{parent}/.{name}.{uuid4().hex}.draft")
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        temp_file.move_to(self)

    def create_text(self, text: str) -> None:
        """Create a small UTF-8 file with the same guarantees as :meth:`create_bytes`."""
        self.create_bytes(text.encode())
