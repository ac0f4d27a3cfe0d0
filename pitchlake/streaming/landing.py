"""Landing directory loaders that append each pitch file and game document to its table exactly once."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pitchlake.functions.text import MISSING_MARKER, read_integer
from pitchlake.operators.keyed import filter_new_rows, first_per_key
from pitchlake.schemas import LOADED_DOCS, LOADED_PITCHES, RAW_PITCHES, TableSpec
from pitchlake.sources.csv_files import READ_OPTIONS
from pitchlake.sources.dataset import Dataset
from pitchlake.sources.folders import Folder
from pitchlake.sources.scratch import Workspace
from pitchlake.sources.small_files import is_reachable, list_files, with_contents
from pitchlake.sources.warehouse import Warehouse
from pitchlake.streaming.runner import FILE_STREAM_OPTIONS, start
from pitchlake.streaming.sinks import publish_batches

log = logging.getLogger(__name__)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_GAME_ID_FROM_PATH = r"regexp_extract(path, r'/([^/]*)\.json\z')"


def append_to_table(
    stream_df: DataFrame, data_dir: str, spec: TableSpec
) -> DataStreamWriter:
    """Build a sink that appends a stream to a table in ``data_dir``. Existing files stay in the table, unmodified.

    If the table has a key, each batch is deduplicated and only rows with new keys are inserted.
    """

    def append_batch(warehouse: Warehouse, df: DataFrame) -> None:
        warehouse.adopt(
            spec.name, spec.ddl, Dataset(df.sparkSession, data_dir).own_files(spec)
        )
        if spec.key:
            df = filter_new_rows(
                first_per_key(df, spec.key, ["path"]),
                warehouse.read(spec.name),
                spec.key,
            )
        warehouse.append(spec.name, df.select(*spec.columns))

    return publish_batches(
        stream_df,
        Dataset(stream_df.sparkSession, data_dir).landed_root(spec),
        append_batch,
    )


@dataclass(frozen=True)
class FolderLoader:
    """Appends the CSV files in ``landing_dir`` to the ``raw_pitches`` table in ``data_dir``.

    Subdirectories are monitored too, so daily backfill output can be loaded as is. Files must appear
    atomically: write them under a temporary name, then rename them. If ``archive_dir`` is set, Spark
    archives processed files there on a best-effort basis, which never affects what is loaded.
    """

    spark: SparkSession
    landing_dir: str
    data_dir: str
    checkpoint_dir: str
    archive_dir: str | None = None

    def start(self, load_run: int = 1, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint and load the new files, tagging their rows with ``load_run``.

        Empty files and files not matching ``*.csv`` are skipped. A header mismatch or malformed record fails
        the query before any row of its micro-batch is committed; fix the file in place and restart.
        """
        options = {**READ_OPTIONS, **FILE_STREAM_OPTIONS}
        if self.archive_dir:
            options.update(cleanSource="archive", sourceArchiveDir=self.archive_dir)
        raw_df = (
            self.spark.readStream.schema(RAW_PITCHES.ddl)
            .options(**options)
            .csv(self.landing_dir)
        )
        writer = append_to_table(
            raw_df.withColumn("load_run", F.lit(load_run)),
            self.data_dir,
            LOADED_PITCHES,
        )
        return start(writer, self.checkpoint_dir, every)

    def staged(self) -> DataFrame:
        """Return the staging table, with the ``load_run`` that appended each row (null for pre-existing rows)."""
        return _read_or_empty(Dataset(self.spark, self.data_dir), LOADED_PITCHES)

    def load_report(self) -> DataFrame:
        """Return row counts per ``load_run`` and ``game_date``, with null dates replaced by ``MISSING_MARKER``."""
        run_dates_df = (
            self.staged().select("load_run", "game_date").fillna(MISSING_MARKER)
        )
        return run_dates_df.groupBy("load_run", "game_date").agg(
            F.expr("count(*) AS row_count")
        )


@dataclass(frozen=True)
class DocumentLoader:
    """Loads the ``<game id>.json`` files in ``landing_dir`` into the ``game_docs`` table in ``data_dir``.

    Each file is stored verbatim as one row, valid JSON or not, and only the first document per game is kept. Executors
    list the directory and open only the files of games missing from the table, so the table itself tracks progress.
    A directory accessible only through Hadoop falls back to Spark's file stream source, which is much slower and
    processes each path once. In that case, retry an empty file by re-fetching it into a new subdirectory.
    """

    spark: SparkSession
    landing_dir: str
    data_dir: str
    checkpoint_dir: str

    def start(self, load_run: int = 1, every: str | None = None) -> StreamingQuery:
        """Load the new files, tagging their rows with ``load_run``."""
        if not is_reachable(self.spark, self.landing_dir):
            return start(self._file_stream(load_run), self.checkpoint_dir, every)
        trigger_df = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        writer = trigger_df.writeStream.foreachBatch(
            lambda df, _: replace(self, spark=df.sparkSession)._load(load_run)
        )
        # The rate source only triggers loads and has no state to recover, so its checkpoint is deleted on exit.
        return start(
            writer,
            Folder(self.spark, self.checkpoint_dir).new_temporary_child("clock"),
            every,
        )

    def stored(self) -> DataFrame:
        """Return the document table, with the ``load_run`` that appended each row."""
        return _read_or_empty(Dataset(self.spark, self.data_dir), LOADED_DOCS)

    def skipped(self) -> DataFrame:
        """Return the ``path`` and skip ``reason`` (``name`` or ``empty``) of each file with no stored document."""
        skipped_df = filter_new_rows(
            _with_game_ids(self._landed_paths()), self.stored(), LOADED_DOCS.key
        )
        return skipped_df.selectExpr("path", "nvl2(game_id, 'empty', 'name') AS reason")

    def _load(self, load_run: int) -> None:
        """Append the documents of all new games and publish them atomically."""
        dataset = Dataset(self.spark, self.data_dir)
        warehouse = Warehouse(self.spark, dataset.landed_root(LOADED_DOCS))
        warehouse.adopt(
            LOADED_DOCS.name, LOADED_DOCS.ddl, dataset.own_files(LOADED_DOCS)
        )
        with Folder(self.spark, self.checkpoint_dir).short_lived_child(
            "listing"
        ) as temp_dir:
            workspace = Workspace(temp_dir)
            files_df = _document_files(
                list_files(self.spark, self.landing_dir, workspace)
            )
            unloaded_df = filter_new_rows(
                files_df, warehouse.read(LOADED_DOCS.name), LOADED_DOCS.key
            )
            new_files_df = workspace.store(
                first_per_key(unloaded_df, LOADED_DOCS.key, ["path"])
            )
            if not new_files_df.isEmpty():
                docs_df = _as_documents(
                    with_contents(new_files_df, self.landing_dir), load_run
                )
                warehouse.append(LOADED_DOCS.name, docs_df.select(*LOADED_DOCS.columns))
                warehouse.publish()

    def _file_stream(self, load_run: int) -> DataStreamWriter:
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        files_df = reader.options(**FILE_STREAM_OPTIONS, pathGlobFilter="*.json").load(
            self.landing_dir
        )
        return append_to_table(
            _as_documents(_document_files(files_df), load_run),
            self.data_dir,
            LOADED_DOCS,
        )

    def _landed_paths(self) -> DataFrame:
        if is_reachable(self.spark, self.landing_dir):
            workspace = Workspace(
                Folder(self.spark, self.checkpoint_dir).new_temporary_child("listing")
            )
            full_path = F.concat(
                F.lit(Folder(self.spark, self.landing_dir).uri), "path"
            )
            return list_files(self.spark, self.landing_dir, workspace).select(
                full_path.alias("path")
            )
        # A scan skips empty files, so take the paths from its file index instead.
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(self.landing_dir)
        )
        return self.spark.createDataFrame(
            pa.table({"path": pa.array(files_df.inputFiles(), pa.string())})
        )


def load_landing_folder(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str,
    checkpoint_dir: str,
    archive_dir: str | None = None,
    load_run: int = 1,
    every: str | None = None,
) -> DataFrame:
    """Append new CSV files from the landing directory to staging, and return row counts for all runs so far."""
    loader = FolderLoader(spark, landing_dir, data_dir, checkpoint_dir, archive_dir)
    loader.start(load_run, every).awaitTermination()
    return loader.load_report()


def load_document_folder(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str,
    checkpoint_dir: str,
    load_run: int = 1,
    every: str | None = None,
) -> DataFrame:
    """Ingest new JSON game documents from the landing directory, and return each stored document's size and checksum.

    Files that are empty or not named with a game ID are skipped and logged.
    """
    loader = DocumentLoader(spark, landing_dir, data_dir, checkpoint_dir)
    loader.start(load_run, every).awaitTermination()
    for reason, num_files, example in (
        loader.skipped().groupBy("reason").agg(F.count("*"), F.min("path")).collect()
    ):
        log.warning(
            "%d files were skipped (%s), such as %s", num_files, reason, example
        )
    return loader.stored().selectExpr(
        "game_id",
        "load_run",
        "bigint(octet_length(body)) AS byte_count",
        "sha2(body, 256) AS body_sha256",
    )


def _with_game_ids(files_df: DataFrame) -> DataFrame:
    return files_df.withColumn("game_id", read_integer(_GAME_ID_FROM_PATH, "bigint"))


def _document_files(files_df: DataFrame) -> DataFrame:
    return _with_game_ids(files_df).filter("game_id IS NOT NULL AND length > 0")


def _as_documents(files_df: DataFrame, load_run: int) -> DataFrame:
    return files_df.selectExpr("game_id", "string(content) AS body", "path").withColumn(
        "load_run", F.lit(load_run)
    )


def _read_or_empty(dataset: Dataset, spec: TableSpec) -> DataFrame:
    return (
        dataset.read(spec)
        if dataset.has(spec)
        else dataset.spark.createDataFrame([], spec.ddl)
    )
