"""Small-file operations on any Hadoop-compatible file system configured in Spark."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._hadoop = self._path(location).getFileSystem(hadoop_conf)

    def qualified(self, path: str) -> str:
        """Return ``path`` as an absolute path, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._hadoop.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def names_in(self, folder: str) -> list[str]:
        """List the entry names in ``folder``, non-recursively. Intended for small folders."""
        return [
            entry.getPath().getName()
            for entry in self._hadoop.listStatus(self._path(folder))
        ]

    def make_folder(self, path: str) -> None:
        """Create ``path`` and its parents."""
        self._hadoop.mkdirs(self._path(path))

    def move(self, source: str, destination: str) -> None:
        """Rename ``source``, raising ``FileExistsError`` if ``destination`` already exists."""
        if self.exists(destination):
            raise FileExistsError(destination)
        if not self._hadoop.rename(self._path(source), self._path(destination)):
            raise OSError(f"could not rename {source} to {destination}")

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a new file at ``path`` by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._hadoop.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named folder under ``parent`` and delete only that folder on exit."""
        folder = f"{parent}/temporary-{uuid.uuid4().hex}"
        self.make_folder(folder)
        try:
            yield folder
        finally:
            self._hadoop.delete(self._path(folder), True)
