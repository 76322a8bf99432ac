"""Hadoop file system operations that Spark's readers and writers don't expose."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileStatus(NamedTuple):
    """A file's path relative to the listed folder, size in bytes, and modification time in epoch milliseconds."""

    name: str
    size: int
    modified: int


class HadoopPath:
    """A path on any file system accessible through the cluster's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._system.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._system.getContentSummary(self._path).getLength()

    def files(self) -> list[FileStatus]:
        """List files recursively, skipping hidden ones as Spark's readers do. A file path lists only itself."""
        return sorted(self._walk(self._path, "")) if self.exists() else []

    def read_text(self) -> str:
        """Read a small file into a string."""
        with closing(self._system.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, text: str) -> None:
        """Write a small text file. Fails if the file already exists."""
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(text.encode())

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def touch(self) -> None:
        self._system.createNewFile(self._path)

    def move_to(self, target: str) -> None:
        if not self._system.rename(self._path, self._new_path(target)):
            raise OSError(f"Could not move {self._path} to {target}")

    def subfolders_holding(self, file_name: str) -> list[str]:
        """Return the sorted names of the direct subfolders that contain ``file_name``."""
        matches = (
            self._system.globStatus(self._new_path(self._path, f"*/{file_name}")) or []
        )
        return sorted(match.getPath().getParent().getName() for match in matches)

    def _walk(self, folder, prefix: str) -> Iterator[FileStatus]:
        for status in self._system.listStatus(folder):
            name = status.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            if status.isDirectory():
                yield from self._walk(status.getPath(), f"{prefix}{name}/")
            else:
                yield FileStatus(
                    prefix + name, status.getLen(), status.getModificationTime()
                )


class ManagedFolder(HadoopPath):
    """A new folder created and owned by this instance. Only managed folders and their contents can be deleted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self.make_folder()

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_files(self, should_remove: Callable[[str], bool]) -> None:
        for file in self.files():
            if should_remove(file.name):
                self._system.delete(self._new_path(self._path, file.name), False)


class TemporaryFolder(ManagedFolder):
    """A randomly named folder under ``parent``, deleted on application exit unless it is removed earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/venuedex-{uuid.uuid4().hex}")
        self._system.deleteOnExit(self._path)
