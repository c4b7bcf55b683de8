"""Folder operations for any Hadoop-compatible file system."""

import re
from dataclasses import dataclass
from typing import Self

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_COMPLETE = "_COMPLETE"


@dataclass(frozen=True)
class Folder:
    """A folder that supports a completion marker. No method deletes or overwrites data."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.path.rstrip('/')}/{name}")

    def located(self) -> tuple[JavaObject, JavaObject]:
        """Return the folder's Hadoop ``FileSystem`` and ``Path``."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        file_system, path = self.located()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        file_system, path = self.located()
        return file_system.exists(path)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        file_system, path = self.located()
        file_system.mkdirs(path)

    def mark_complete(self) -> None:
        """Create the completion marker to signal that all writes have finished."""
        file_system, marker = (self / _COMPLETE).located()
        file_system.createNewFile(marker)

    def is_complete(self) -> bool:
        """Return whether the completion marker exists."""
        return (self / _COMPLETE).exists()

    def complete_children(self) -> list[str]:
        """Return the sorted names of subfolders that have a completion marker."""
        escaped_folder = Folder(
            self.spark, re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        )
        file_system, pattern = (escaped_folder / "*" / _COMPLETE).located()
        markers = file_system.globStatus(pattern) or []
        return sorted(marker.getPath().getParent().getName() for marker in markers)

    def move_to(self, target: Self) -> None:
        """Rename the folder to ``target``, which must not already exist."""
        file_system, source = self.located()
        _, destination = target.located()
        if file_system.exists(destination):
            raise FileExistsError(target.path)
        file_system.mkdirs(destination.getParent())
        if not file_system.rename(source, destination):
            raise OSError(f"Could not move {self.path} to {target.path}")
