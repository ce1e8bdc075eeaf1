"""Directory listing and small metadata file I/O on any Hadoop file system configured in Spark."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a local disk, HDFS or an object store. All names are relative paths."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._path_type = self._jvm.org.apache.hadoop.fs.Path
        root = self._path_type(location)
        self._fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.location = self._fs.makeQualified(root).toString().rstrip("/")

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the relative paths matching ``pattern``, in lexicographic order."""
        return [self._name(status) for status in self._matches(pattern)]

    def last(self, pattern: str) -> str | None:
        """Return the lexicographically last match for ``pattern``, or None if nothing matches."""
        matches = self._matches(pattern)
        return self._name(matches[len(matches) - 1]) if matches else None

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, failing if it already exists."""
        temp_path = self._path(f"{name}.{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._path(name)):
            raise FileExistsError(self / name)

    def _path(self, name: str):
        return self._path_type(self / name)

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._path(pattern)) or []

    def _name(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self.location}/")


class ManagedFolders:
    """Uniquely named subdirectories that this instance reserved and can therefore safely delete."""

    def __init__(self, parent: Folder) -> None:
        self._parent = parent
        self._names: set[str] = set()

    def reserve(self, prefix: str) -> str:
        self._names.add(name := prefix + uuid4().hex)
        return name

    def remove_if_own(self, name: str) -> None:
        """Delete a directory only if this instance reserved it or one of its ancestors."""
        if f"{name}/".startswith(
            tuple(f"{reserved_name}/" for reserved_name in self._names.copy())
        ):
            self._parent._fs.delete(self._parent._path(name), True)


class ProcessScratchDir(Folder):
    """A per-process scratch directory under a shared root."""

    _NAME = f"starmart-{uuid4().hex}"

    def __init__(self, spark: SparkSession, shared: str) -> None:
        super().__init__(spark, f"{shared}/{self._NAME}")

    def remove(self, name: str = "") -> None:
        self._fs.delete(self._path(name), True)
