"""Folder and marker file operations on any file system Spark is configured for."""

import uuid
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A local, HDFS or object-store path. Handles metadata and marker files, never row data."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, which resolves the same way on every node."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        return [entry.getPath().getName() for entry in entries]

    def any_data_file(self) -> "Location | None":
        """Return any entry in this folder that Spark readers would not skip as hidden, or None."""
        if not self.exists():
            return None
        entries = self._file_system.listStatusIterator(self._hadoop_path)
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return self / name
        return None

    def data_files(self) -> list["Location"]:
        """List the entries in this folder that Spark readers would not skip as hidden."""
        return [self / name for name in self.names() if not name.startswith(("_", "."))]

    def move_to(self, target: "Location") -> None:
        """Move this file to ``target``, which must not already exist."""
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"{self.path} could not be moved to {target.path}")

    def write_marker(self, text: str = "") -> None:
        """Create or overwrite a small text file."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create or overwrite a small file."""
        stream = self._file_system.create(self._hadoop_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_marker(self) -> str:
        """Read a small text file, returning an empty string if it does not exist."""
        if not self.exists():
            return ""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class ScratchFolder(Location):
    """A new temporary folder, deleted when its ``with`` block or the application exits."""

    def __init__(self, parent: Location):
        super().__init__(parent.spark, (parent / f"tillbook-{uuid.uuid4().hex}").path)
        self._file_system.mkdirs(self._hadoop_path)
        self._file_system.deleteOnExit(self._hadoop_path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info) -> None:
        self._file_system.delete(self._hadoop_path, True)
        self._file_system.cancelDeleteOnExit(self._hadoop_path)
