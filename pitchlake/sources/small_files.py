"""Distributed listing and reading of directories with millions of small files.

Spark's built-in readers keep an entry for every file on the driver and look each one up several times. Here the
listing is a DataFrame, so a join can prune files before they are opened. Tasks access the files through PyArrow.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

from pitchlake.sources.folders import Folder
from pitchlake.sources.scratch import Workspace

_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 8 << 20
_BYTES_PER_TASK = 128 << 20
# Opening a file takes about as long as reading this many bytes.
_FILE_OPEN_COST_BYTES = 16 << 10


def is_reachable(spark: SparkSession, directory: str) -> bool:
    """Return whether PyArrow can access the directory. False if the file system or credentials are Hadoop-only."""
    try:
        file_system, root = FileSystem.from_uri(Folder(spark, directory).arrow_uri)
        return file_system.get_file_info(root).type == FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def list_files(spark: SparkSession, directory: str, workspace: Workspace) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of each file visible to Spark's readers.

    Paths are relative to ``directory``, with a leading slash. Subdirectories are listed breadth-first, in parallel.
    """
    uri = Folder(spark, directory).arrow_uri

    def list_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        entries = (
            (f"{parent}/{name}", length)
            for batch in batches
            for parent in batch["path"].to_pylist()
            for name, length in _visible_entries(file_system, root + parent)
        )
        while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
            paths, lengths = zip(*chunk)
            yield pa.record_batch(
                {
                    "path": pa.array(paths, pa.string()),
                    "length": pa.array(lengths, pa.int64()),
                }
            )

    dirs_df = spark.sql("SELECT '' AS path")
    listings = []
    while True:
        listings.append(
            workspace.store(
                dirs_df.mapInArrow(list_entries, "path string, length bigint")
            )
        )
        dirs_df = listings[-1].filter("length IS NULL").select("path")
        if not (num_dirs := dirs_df.count()):
            return reduce(DataFrame.union, listings).filter("length IS NOT NULL")
        dirs_df = dirs_df.repartition(
            min(num_dirs, spark.sparkContext.defaultParallelism)
        )


def with_contents(files_df: DataFrame, directory: str) -> DataFrame:
    """Add each file's bytes as ``content`` to the output of :func:`list_files`. Only the listing is shuffled."""
    spark = files_df.sparkSession
    uri = Folder(spark, directory).arrow_uri

    def read_contents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, path in enumerate(batch["path"].to_pylist(), start=1):
                with file_system.open_input_file(root + path) as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BYTES_PER_BATCH or end == len(batch):
                    yield batch[end - len(contents) : end].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    num_files, cost_bytes = files_df.selectExpr(
        "count(*)", f"nvl(sum(length + {_FILE_OPEN_COST_BYTES}), 0)"
    ).first()
    num_tasks = max(
        cost_bytes // _BYTES_PER_TASK + 1,
        min(num_files, spark.sparkContext.defaultParallelism),
    )
    return files_df.repartition(num_tasks, "path").mapInArrow(
        read_contents, f"{files_df.schema.toDDL()}, content binary"
    )


def _visible_entries(
    file_system: FileSystem, directory: str
) -> Iterator[tuple[str, int | None]]:
    """Yield the name and size of each non-hidden directory entry. The size is ``None`` for subdirectories."""
    if isinstance(file_system, LocalFileSystem):
        # Unlike PyArrow, os.scandir does not load the entire listing into memory.
        with os.scandir(directory) as entries:
            for entry in entries:
                if _is_visible(entry.name) and (entry.is_file() or entry.is_dir()):
                    # A file that is still being written may be renamed at any moment.
                    with suppress(FileNotFoundError):
                        yield entry.name, (
                            None if entry.is_dir() else entry.stat().st_size
                        )
    else:
        for entry in file_system.get_file_info(FileSelector(directory)):
            if _is_visible(entry.base_name):
                yield entry.base_name, entry.size if entry.is_file else None


def _is_visible(name: str) -> bool:
    return not (
        name.startswith(".")
        or (name.startswith("_") and "=" not in name)
        or name.endswith("._COPYING_")
    )
