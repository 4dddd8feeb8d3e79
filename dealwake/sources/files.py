"""File utilities for any file system that Spark is configured to use."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import SparkSession


def to_arrow_uri(path: str) -> str:
    """Convert a Hadoop path to a URI that tasks can open with Arrow's file systems."""
    return (
        path
        if path.startswith("/")
        else quote(path.replace("s3a://", "s3://", 1), ":/@")
    )


class Folder:
    """A directory on a Hadoop file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}" if name else self.path

    def qualified(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._system.makeQualified(self._at("")).toString()

    def _at(self, name: str):
        return self._new_path(self.path_of(name))

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._at(name))

    def size(self, name: str = "") -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._at(name)).getLength()

    def children(self, name: str = "") -> list[str]:
        """Return the sorted non-hidden names in a directory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._at(name))
        )
        return sorted(child for child in names if not child.startswith(("_", ".")))

    def create(self, name: str = "") -> None:
        self._system.mkdirs(self._at(name))

    def read_text(self, name: str) -> str:
        with closing(self._system.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write text to a new file. Fails if the file already exists."""
        with closing(self._system.create(self._at(name), False)) as stream:
            stream.write(text.encode())

    def publish(self, source: str, target: str) -> bool:
        """Atomically rename staged output to its final path. Return False if the target already exists.

        Renaming onto an existing directory nests the source inside it, which is how a lost race is detected.
        """
        if self.exists(target):
            return False
        if self._system.rename(self._at(source), self._at(target)):
            return not self.exists(f"{target}/{source.rpartition('/')[2]}")
        if self.exists(target):
            return False
        raise OSError(
            f"Could not publish {self.path_of(source)} as {self.path_of(target)}"
        )

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Create a unique staging directory, hidden from Spark's file listing, and yield its name.

        On exit, the directory is deleted along with any unpublished contents.
        """
        staging_dir = f"_staged-{uuid4().hex}"
        self.create(staging_dir)
        try:
            yield staging_dir
        finally:
            self._system.delete(self._at(staging_dir), True)
