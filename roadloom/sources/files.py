"""File utilities for any file system that Spark can access."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from urllib.parse import quote, unquote

from py4j.protocol import Py4JJavaError
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


class HadoopPath:
    """A driver-side path, accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the absolute path with its scheme, so it resolves the same way on every node."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def children(self) -> list[str]:
        """Return the sorted names of the entries in this directory."""
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def delete(self) -> None:
        self._system.delete(self._path, True)

    def delete_on_exit(self) -> None:
        self._system.deleteOnExit(self._path)

    def move(self, target: str, modified_ms: int) -> None:
        """Rename this file and set its modification time."""
        target_path = HadoopPath(self._spark, target)._path
        if not self._system.rename(self._path, target_path):
            raise OSError(f"cannot move {self.qualified()} to {target}")
        self._system.setTimes(target_path, modified_ms, -1)

    def read(self) -> bytes:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read().decode()

    def create_text(self, text: str) -> None:
        self.create(text.encode())

    def create(self, content: bytes) -> None:
        """Create the file atomically via a rename. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.pending")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        try:
            renamed = not self.exists() and self._system.rename(temp_path, self._path)
        except Py4JJavaError:
            if not self.exists():
                raise
            renamed = False
        if not renamed:
            raise FileExistsError(self.qualified())


def open_system(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a qualified path to a PyArrow file system and path, for use in tasks without JVM access."""
    scheme, _, location = path.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), "/" + location.lstrip("/")
    scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    return arrow_fs.FileSystem.from_uri(f"{scheme}:{quote(location, safe='/:@')}")


def write_atomically(path: str, chunks: Iterable[bytes]) -> None:
    """Write a file atomically from a task, so readers and task retries never see a partial file."""
    filesystem, target_path = open_system(path)
    parent_dir = target_path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.pending"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        for chunk in chunks:
            stream.write(chunk)
    filesystem.move(temp_path, target_path)


def to_folder_name(text: str) -> str:
    """Percent-encode text as a single path segment, preventing path traversal and hidden file names."""
    escaped = quote(text, safe="")
    if escaped.startswith((".", "_")):
        escaped = f"%{ord(escaped[0]):02X}{escaped[1:]}"
    return escaped or "%"


def from_folder_name(name: str) -> str:
    return "" if name == "%" else unquote(name)
