"""Directory listing and small text file I/O on any file system that Spark can access."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for ``root``. Paths passed to its methods are relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._new_path(root)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def address(self) -> str:
        """The fully qualified URI of the root, including the scheme even if the root is a relative path."""
        return self._fs.makeQualified(self._root).toString()

    def _path(self, relative_path: str):
        return self._new_path(self._root, relative_path)

    def _entries(self, directory: str):
        path = self._path(directory)
        return self._fs.listStatus(path) if self._fs.exists(path) else []

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._fs.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        return sorted(entry.getPath().getName() for entry in self._entries(directory))

    def count(self, directory: str) -> int:
        """Return the number of entries in a directory."""
        return len(self._entries(directory))

    def read_text(self, path: str) -> str:
        """Read the contents of a UTF-8 file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a UTF-8 file atomically. An existing file is never overwritten."""
        temp_path = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def rename(self, source_path: str, target_path: str) -> None:
        """Rename a file or directory. The target path must not exist."""
        target = self._path(target_path)
        if not self._fs.exists(target.getParent()):
            self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(
            self._path(source_path), target
        ):
            raise FileExistsError(target.toString())

    def remove(self, directory: str) -> None:
        """Recursively delete a directory. Use only on directories that the caller created."""
        self._fs.delete(self._path(directory), True)

    def walk(self, directory: str = "") -> Iterator[tuple[str, int, int]]:
        """Recursively yield each file's path, size and modification time in milliseconds."""
        for entry in self._entries(f"./{directory}"):
            path = directory + entry.getPath().getName()
            if entry.isDirectory():
                yield from self.walk(f"{path}/")
            else:
                yield path, entry.getLen(), entry.getModificationTime()
