"""File operations using the Hadoop FileSystem API, which supports any path Spark can read."""

from __future__ import annotations

import re
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    """An entry in a directory listing. ``modified`` is in milliseconds since the Unix epoch."""

    name: str
    is_folder: bool
    size: int
    modified: int


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


class Files:
    """Wrapper around the Hadoop file systems available to a Spark session."""

    def __init__(self, spark: SparkSession):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._settings = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def absolute(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def _statuses(self, directory: str):
        fs, hadoop_path = self._locate(directory)
        return fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        return sorted(
            status.getPath().getName() for status in self._statuses(directory)
        )

    def entries(self, directory: str) -> list[FileEntry]:
        """List a directory non-recursively, returning an empty list if it does not exist."""
        return [
            FileEntry(
                status.getPath().getName(),
                status.isDirectory(),
                status.getLen(),
                status.getModificationTime(),
            )
            for status in self._statuses(directory)
        ]

    def move(self, source: str, target: str) -> None:
        """Rename a file within its file system. An existing target is never overwritten."""
        fs, hadoop_path = self._locate(target)
        if fs.exists(hadoop_path):
            raise FileExistsError(target)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically; fail if the path already exists."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        fs, hadoop_path = self._locate(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def temporary_folder(self, parent: str) -> TemporaryFolder:
        """Create a uniquely named temporary directory under ``parent``."""
        return TemporaryFolder(*self._locate(f"{parent}/temporary-{uuid4().hex}"))


class TemporaryFolder:
    """A directory created by this application and deleted when it exits.

    These directories are the only paths the library ever deletes.
    """

    def __init__(self, fs, hadoop_path):
        self._system, self._located = fs, hadoop_path
        self.path = hadoop_path.toString()
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)

    def remove(self) -> None:
        self._system.delete(self._located, True)
        self._system.cancelDeleteOnExit(self._located)
