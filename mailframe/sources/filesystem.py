"""Minimal wrappers around the Hadoop FileSystem API for metadata operations on any storage Spark supports."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def location(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def create(self) -> None:
        """Create the folder and its parents if they are missing."""
        self._system.mkdirs(self._path)

    def names(self) -> list[str]:
        """List the names of the folder's entries, or return an empty list if it doesn't exist."""
        if not self._system.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def holds(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._system.exists(self._path_type(self._path, name))

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._path_type(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Write a small file atomically, raising `FileExistsError` if it already exists."""
        temp_path = self._path_type(self._path, f"_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._system.rename(
            temp_path, self._path_type(self._path, name)
        ):
            raise FileExistsError(f"{self._path.toString()}/{name}")

    def make_temporary(self) -> TemporaryFolder:
        """Create a uniquely named temporary subfolder."""
        path = self._system.makeQualified(
            self._path_type(self._path, f"mailframe-{uuid.uuid4().hex}")
        )
        return TemporaryFolder(self._system, path, self._path_type)


class TemporaryFolder:
    """A temporary folder created by this run. These are the only folders the library ever deletes."""

    def __init__(self, fs, path, path_type) -> None:
        self._system = fs
        self._path = path
        self._path_type = path_type
        self._handed_out: set[str] = set()
        self.location: str = path.toString()
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    def new_location(self, prefix: str) -> str:
        """Allocate a unique path inside the folder."""
        location = f"{self.location}/{prefix}-{uuid.uuid4().hex[:16]}"
        self._handed_out.add(location)
        return location

    def release(self, location: str) -> None:
        """Delete the data at a path allocated by `new_location`."""
        self._handed_out.remove(location)
        self._system.delete(self._path_type(location), True)

    def remove(self) -> None:
        """Delete the whole folder immediately instead of on application exit."""
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)
