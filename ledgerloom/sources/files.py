"""File utilities for any file system that Spark can read."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession


def without_wildcards(path: str) -> str:
    """Escape glob characters so Spark reads a path such as ``statement [1].csv`` literally."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def list_scan_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of every input file of a scan, including empty files that Spark skips.

    The paths are already in the JVM and are not transferred to Python.
    """
    spark = df.sparkSession
    array_seq = getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
    paths = array_seq.unsafeWrapArray(df._jdf.inputFiles())
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, encoder).toDF(), spark
    ).toDF("path")


class FileSystem:
    """Wrapper around the Hadoop file system for a given location."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.getFileStatus(self._path(path)).isDirectory()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, so that it resolves the same way on every node."""
        return self._fs.makeQualified(self._path(path)).toString()

    def for_arrow(self, path: str) -> str:
        """Convert the path to a URI that tasks can use to open an Arrow file system."""
        return quote(self.qualified(path).replace("s3a://", "s3://", 1), safe="/:@")

    def names(self, directory: str) -> list[str]:
        """List the file and subdirectory names in a directory, non-recursively."""
        return [
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(directory))
        ]

    def size(self, directory: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._fs.getContentSummary(self._path(directory)).getLength()

    def make_folder(self, directory: str) -> None:
        self._fs.mkdirs(self._path(directory))

    @contextmanager
    def scratch_folder(self, parent: str) -> Iterator[str]:
        """Create a randomly named temporary directory and delete it when the context exits."""
        temp_dir = f"{parent}/scratch-{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        try:
            yield temp_dir
        finally:
            self._fs.delete(self._path(temp_dir), True)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, content: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._fs.rename(temp_path, self._path(path)):
            raise (
                FileExistsError(path)
                if self.exists(path)
                else OSError(f"Cannot create {path}")
            )
