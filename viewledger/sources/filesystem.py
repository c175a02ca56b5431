"""File operations on any file system supported by the session's Hadoop client."""

import re
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``. It exposes no delete operation."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """List a folder's entry names in sorted order, excluding those Spark treats as hidden."""
        if not self.exists(folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._hadoop.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path (with scheme and host), as Spark reports input files."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def modified_at(self, path: str) -> datetime:
        """Return the modification time as a naive UTC datetime."""
        millis = self._hadoop.getFileStatus(self._path(path)).getModificationTime()
        return datetime.fromtimestamp(millis / 1000, timezone.utc).replace(tzinfo=None)

    def make_folder(self, folder: str) -> None:
        if not self._hadoop.mkdirs(self._path(folder)):
            raise OSError(f"Could not create {folder}.")

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. The target path must not already exist."""
        destination = self._path(target)
        if self._hadoop.exists(destination):
            raise FileExistsError(target)
        self._hadoop.mkdirs(destination.getParent())
        if not self._hadoop.rename(self._path(source), destination):
            raise OSError(f"Could not move {source} to {target}.")

    def merge(self, source: str, target: str, prefix: str = "") -> None:
        """Move ``source`` to ``target``.

        If the target folder exists, move the files into it, prepending ``prefix`` to each name.
        """
        if not self.exists(target):
            self.move(source, target)
            return
        for name in self.names(source):
            self.move(f"{source}/{name}", f"{target}/{prefix}{name}")

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._hadoop.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """Read a small text file into memory."""
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
