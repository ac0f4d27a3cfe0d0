"""Lightweight file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A folder, reached through Hadoop's file system API. For metadata only; rows go through Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_of(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(hadoop_path)
        self.uri: str = self._root.toString()

    @property
    def arrow_uri(self) -> str:
        """The address by which a task reaches the folder through PyArrow."""
        return quote(self.uri.replace("s3a://", "s3://", 1), safe=":/@")

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._root)

    def new_temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(temp_dir)
        self._files.deleteOnExit(temp_dir)
        return temp_dir.toString()

    @contextmanager
    def short_lived_child(self, prefix: str) -> Iterator[str]:
        """Yield a uniquely named subdirectory that is deleted when the context exits."""
        temp_dir = self.new_temporary_child(prefix)
        try:
            yield temp_dir
        finally:
            self._files.delete(self._path_of(temp_dir), True)

    def is_folder(self) -> bool:
        """Return whether the path is a directory rather than a file."""
        return self._files.getFileStatus(self._root).isDirectory()

    def has(self, name: str) -> bool:
        """Return whether ``name`` exists in the directory."""
        return self._files.exists(self._child(name))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob, including hidden entries that Spark's readers skip."""
        return sorted(
            status.getPath().getName()
            for status in self._files.globStatus(self._child(pattern)) or ()
        )

    def fingerprint(self) -> str:
        """Return a short hash that changes when files are added, removed or resized."""
        summary = self._files.getContentSummary(self._root)
        modified_at = self._files.getFileStatus(self._root).getModificationTime()
        state = (
            f"{self.uri} {summary.getFileCount()} {summary.getLength()} {modified_at}"
        )
        return hashlib.sha256(state.encode()).hexdigest()[:16]

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Never overwrites an existing file."""
        temp_name = f"_unfinished-{uuid.uuid4().hex}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, self, name)

    def move(self, name: str, target: Folder, new_name: str) -> None:
        """Move an entry to a directory on the same file system, without overwriting."""
        if target.has(new_name) or not self._files.rename(
            self._child(name), target._child(new_name)
        ):
            raise FileExistsError(f"cannot create {target.uri}/{new_name}")

    def supersede(self, names: Iterable[str]) -> None:
        """Archive entries that are about to be replaced under ``_superseded``, which Spark's readers skip."""
        archive_dir = f"_superseded/{uuid.uuid4().hex}"
        for name in names:
            self._files.mkdirs(self._child(archive_dir))
            self.move(name, self, f"{archive_dir}/{name}")

    def _child(self, name: str):
        return self._path_of(self._root, name)


def write_files(files_df: DataFrame, output_dir: str) -> None:
    """Write each (file name, bytes) row as a file in ``output_dir``, on the executors.

    File names must be trusted. Task retries are idempotent: they write the same bytes to the same paths.
    """
    target = Folder(files_df.sparkSession, output_dir)
    target.create()
    uri = target.arrow_uri

    def write_partition(rows):
        from pyarrow.fs import FileSystem

        file_system, path = FileSystem.from_uri(uri)
        for name, content in rows:
            with file_system.open_output_stream(
                f"{path}/{name}", compression=None
            ) as stream:
                stream.write(content)

    files_df.foreachPartition(write_partition)
