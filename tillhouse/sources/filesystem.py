"""File operations missing from the DataFrame API, for any file system Spark is configured to access."""

from urllib.parse import unquote, urlsplit
from uuid import uuid4

from pyspark.sql import SparkSession


def normalize_path(uri: str) -> str:
    """Convert a percent-encoded file URI reported by Spark to a canonical path that can be read back."""
    parts = urlsplit(uri)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path)}"


class StorageDirectory:
    """A directory on HDFS, an object store or a local disk. It can delete only the subdirectories it allocated."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        dir_path = self._hadoop_path(path)
        self._files = dir_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = normalize_path(
            self._files.makeQualified(dir_path).toUri().toString()
        )
        self._made: set[str] = set()

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists and is a directory."""
        return self._files.isDirectory(self._at(""))

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry with this name."""
        return self._files.exists(self._at(name))

    def create(self) -> None:
        """Create the directory unless the path already exists."""
        if not self.has(""):
            self._files.mkdirs(self._at(""))

    def names(self) -> list[str]:
        """List the directory's entry names, or return an empty list if it does not exist."""
        if not self.has(""):
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._at(""))
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._at("")).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise `FileExistsError` if the path already exists."""
        temp_path = self._at(f"_{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._at(name)):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")

    def new_subfolder(self) -> str:
        """Allocate a unique subdirectory path and track it for cleanup."""
        path = f"{self.path}/{uuid4().hex}"
        self._made.add(path)
        return path

    def discard_made(self, keep: frozenset[str] = frozenset()) -> None:
        """Delete the subdirectories allocated by `new_subfolder`, except those in `keep`."""
        for path in self._made - keep:
            self._files.delete(self._hadoop_path(path), True)
            self._made.remove(path)
