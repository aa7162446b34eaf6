"""File system operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so they work on any location the session can access and use its credentials.
"""

import uuid
from collections.abc import Iterator
from contextlib import closing
from itertools import count, takewhile
from urllib.parse import unquote

from pyspark.sql import SparkSession


class Folder:
    """A folder on shared storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path().getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self, pattern: str = "*") -> list[str]:
        """Return the names of the entries matching a glob pattern, in ascending order."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def find(self, pattern: str) -> list[str]:
        """Recursively find entries whose name matches a glob pattern and return their sorted relative paths."""
        depths = takewhile(lambda depth: len(self._glob("*/" * depth + "*")), count())
        matches = (
            (status.getPath(), depth)
            for depth in depths
            for status in self._glob("*/" * depth + pattern)
        )
        return sorted(
            "/".join(path.toString().split("/")[-depth - 1 :])
            for path, depth in matches
        )

    def uri(self) -> str:
        """Return the fully qualified URI, in the format Spark uses for input file paths."""
        return (
            self._hadoop_path(self._files.makeQualified(self._path()).toString())
            .toUri()
            .toString()
            .rstrip("/")
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob pattern, or None if nothing matches."""
        matches = self._glob(pattern)
        return matches[len(matches) - 1].getPath().getName() if len(matches) else None

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._path()).getLength()

    def create(self) -> None:
        """Create the folder and any missing parents."""
        self._files.mkdirs(self._path())

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a new text file, failing if it already exists."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a new binary file, failing if it already exists."""
        stream = self._files.create(self._path(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, name: str, target: str) -> None:
        """Move a file or subfolder to `target`, which must not already exist."""
        destination = self._hadoop_path(target)
        if self._files.exists(destination):
            raise FileExistsError(target)
        if not self._files.rename(self._path(name), destination):
            raise OSError(f"could not move {self.location}/{name} to {target}")

    def _glob(self, pattern: str):
        matches = self._files.globStatus(self._path(pattern))
        return [] if matches is None else matches

    def _path(self, name: str = ""):
        return self._hadoop_path(f"{self.location}/{name}")


def parquet_row_count(spark: SparkSession, uri: str) -> int:
    """Return the row count from a Parquet file's footer."""
    with _open_parquet_reader(spark, uri) as reader:
        return reader.getRecordCount()


def parquet_value_bytes(spark: SparkSession, uri: str) -> int:
    """Estimate a Parquet file's decoded size in bytes from its footer, assuming 8 bytes per numeric value.

    Writers older than Parquet 2.10 do not record the decoded size of strings, so their encoded size is used instead.
    """

    def estimate_decoded_bytes(chunk) -> int:
        size_stats = chunk.getSizeStatistics()
        unencoded_bytes = (
            size_stats and size_stats.getUnencodedByteArrayDataBytes().orElse(None)
        )
        return unencoded_bytes or max(
            8 * chunk.getValueCount(), chunk.getTotalUncompressedSize()
        )

    with _open_parquet_reader(spark, uri) as reader:
        row_groups = _iter_java_list(reader.getRowGroups())
        return sum(
            estimate_decoded_bytes(chunk)
            for group in row_groups
            for chunk in _iter_java_list(group.getColumns())
        )


def _open_parquet_reader(spark: SparkSession, uri: str) -> closing:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(unquote(uri))
    reader_class = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    return closing(reader_class.open(spark._jsc.hadoopConfiguration(), path))


def _iter_java_list(java_list) -> Iterator:
    """Iterate by index, since exhausting a Java iterator raises an exception that costs far more than the reads."""
    return map(java_list.get, range(java_list.size()))


class TemporaryFolder(Folder):
    """A new, randomly named folder that is deleted on application exit unless removed earlier.

    Temporary folders are the only data this package ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._path())

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._files.delete(self._path(), True)
        self._files.cancelDeleteOnExit(self._path())
