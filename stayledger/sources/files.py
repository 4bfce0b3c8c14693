"""Helpers for small files and directories on any file system available through the cluster's Hadoop configuration."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path or URI accessed through the Hadoop FileSystem API."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def absolute(self) -> Location:
        return Location(
            self.spark, self._fs.makeQualified(self._hadoop_path).toString()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def modified_at(self) -> int:
        return self._fs.getFileStatus(self._hadoop_path).getModificationTime()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._hadoop_path)
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._hadoop_path)

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists() or not self._fs.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(f"cannot move {self.path} to {target.path}")

    def read_text(self) -> str:
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write text to a new file, failing if the file already exists."""
        stream = self._fs.create(self._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class ManagedFolder:
    """A uniquely named directory created by the library. The library never deletes any other kind of path."""

    def __init__(self, parent: Location, prefix: str = "stayledger-scratch"):
        self.name = f"{prefix}-{uuid4().hex}"
        self.location = parent / self.name
        self.location.make_folder()

    def delete(self) -> None:
        self.location._fs.delete(self.location._hadoop_path, True)

    def delete_on_exit(self) -> None:
        self.location._fs.deleteOnExit(self.location._hadoop_path)
