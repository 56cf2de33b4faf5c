"""Small-file I/O and folder listings on the file system that Spark is configured for."""

import os
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. Deleting and overwriting are not supported."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether a file or folder exists at the given relative path."""
        return self._system.exists(self._entry(name))

    def names(self) -> list[str]:
        """List the names of the folder's entries, or return an empty list if it doesn't exist."""
        if not self.has("."):
            return []
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._entry("."))
        ]

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_path = self._entry(f"_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(temp_path, self._entry(name)):
            raise FileExistsError(f"{self.path}/{name}")
