"""File system operations that Spark's readers and writers don't provide.

These use the session's Hadoop FileSystem API, so they work on any path that Spark can access.
"""

from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession

# Spark's placeholder for a null or empty value in a partition directory name.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

WRITE_CHUNK_BYTES = 2**20

# Skip the _SUCCESS marker for directories that are only read after the write has returned.
NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


class Files:
    """A wrapper around the Hadoop file system for `path`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._system.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
        if not self.exists(directory):
            return []
        entries = self._system.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def partitions(self, directory: str) -> dict[str, str]:
        """Map each unescaped partition value to the path of its `column=value` subdirectory."""
        partition_paths = {}
        for name in self.names(directory):
            _, is_partition, value = name.partition("=")
            if is_partition:
                partition_paths[
                    "" if value == HIVE_DEFAULT_PARTITION else unquote(value)
                ] = f"{directory}/{name}"
        return partition_paths

    def read_text(self, path: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Encode `text` as UTF-8 and write it with `create`."""
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Atomically create a small file, raising `FileExistsError` instead of overwriting."""
        temp_path = self._path(f"{path}.{uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            for offset in range(0, len(content), WRITE_CHUNK_BYTES):
                stream.write(content[offset : offset + WRITE_CHUNK_BYTES])
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(path)


class OwnedFolder(Files):
    """A directory with a new, unique name. Only paths allocated this way can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, parent)
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"

    def discard(self) -> None:
        """Recursively delete the directory."""
        self._system.delete(self._path(self.path), True)
