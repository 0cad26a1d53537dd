"""Access to small metadata files on any Spark-supported file system: HDFS, object stores or local disk.

This is the only module that calls the Hadoop FileSystem API. It never reads or writes table data.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A reference to a folder that may not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries matching a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._file_system.globStatus(self._entry(pattern)) or []
        ]

    def has(self, name: str) -> bool:
        """Return whether the named entry exists."""
        return self._file_system.exists(self._entry(name))

    @property
    def uri(self) -> str:
        """The fully qualified URI, in the form Spark reports for input files."""
        return self._file_system.makeQualified(self._entry()).toUri().toString()

    def size_bytes(self) -> int:
        """Return the total size of all files in the folder and its subfolders."""
        return self._file_system.getContentSummary(self._entry()).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._file_system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. An existing file is never overwritten."""
        target_path = self._entry(name)
        temp_path = self._entry(f".draft-{uuid.uuid4().hex}")
        if self._file_system.exists(target_path):
            raise FileExistsError(f"{self.path}/{name}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._file_system.rename(temp_path, target_path):
            raise OSError(f"could not create {self.path}/{name}")

    def new_temporary_child(self, prefix: str) -> Folder:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._file_system.mkdirs(self._entry(name))
        self._file_system.deleteOnExit(self._entry(name))
        return self / name

    def new_removable_child(self, prefix: str) -> tuple[Folder, Callable[[], object]]:
        """Return a uniquely named subfolder and a callback that deletes it. No other folder can be deleted."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        return self / name, lambda: self._file_system.delete(self._entry(name), True)

    def _entry(self, name: str = ".") -> JavaObject:
        return self._path_class(self.path, name)

    @cached_property
    def _path_class(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._entry().getFileSystem(self.spark._jsc.hadoopConfiguration())
