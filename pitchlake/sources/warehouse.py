"""Versioned Parquet tables with atomic commits, following the write-audit-publish pattern.

Data is only ever written to new directories under ``data/``. A numbered manifest under ``versions/`` lists
each table's directories, and readers use the latest one. Appends therefore never copy existing rows, and
a job that fails partway leaves the last version intact. Only one writer is supported at a time; a second
writer that started from the same version fails when it publishes.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from pitchlake.schemas import TableSpec
from pitchlake.sources.folders import Folder
from pitchlake.sources.scratch import materialize, scratch_path

Check = Callable[[DataFrame], None]


class Warehouse:
    """The latest published tables under ``root``, plus the changes made through this instance.

    Without a ``root``, the warehouse is created in the scratch directory, which is useful for dry runs.
    ``notes`` is free-form JSON metadata that is published together with the tables.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            Folder(spark, root).uri if root else scratch_path(spark, "warehouse")
        )
        self.notes: dict[str, Any] = {}
        self._tables: dict[str, dict[str, Any]] = {}
        self._log = Folder(spark, f"{self.root}/versions")
        self.version = self._latest_version()
        if self.version:
            self._load(f"{self.version}.json")

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def reopened(self) -> Warehouse:
        """Return a new instance at the latest published version, without any unpublished changes."""
        return Warehouse(self.spark, self.root)

    def adopt(self, name: str, schema: str, paths: Sequence[str]) -> None:
        """Register the Parquet data in ``paths`` as a table if it does not exist yet. No data is copied."""
        if name not in self:
            self.point_at(name, schema, paths)

    def point_at(self, name: str, schema: str, paths: Sequence[str]) -> None:
        """Create or replace a table backed by the Parquet data in ``paths``. No data is copied."""
        self._tables[name] = {
            "schema": schema,
            "folders": [Folder(self.spark, path).uri for path in paths],
        }

    def start_empty(self, *specs: TableSpec) -> Warehouse:
        """Register an empty table for each spec, unless the table already exists."""
        for spec in specs:
            self.adopt(spec.name, spec.ddl, [])
        return self

    def schema(self, name: str) -> str:
        """Return the table's schema as a DDL string."""
        return self._tables[name]["schema"]

    def folders(self, name: str) -> list[str]:
        """Return the table's data directories, oldest first."""
        return list(self._tables[name]["folders"])

    def arrivals(self, name: str) -> list[str]:
        """Return the directories the table's rows were originally ingested into, before any :meth:`rewrite`."""
        paths = self.folders(name)
        return [*self._tables[name].get("rewritten_from", paths[:1]), *paths[1:]]

    def read(self, name: str) -> DataFrame:
        """Return a snapshot of the table. Later changes do not affect the returned DataFrame."""
        return self.spark.read.schema(self.schema(name)).parquet(*self.folders(name))

    def append(
        self, name: str, rows: DataFrame, check: Check | None = None
    ) -> DataFrame:
        """Append rows to a table and return them as written. Table columns missing from ``rows`` read as null.

        ``check`` validates the written rows before they are added to the table, and rejects them by raising.
        """
        if name not in self:
            return self.replace(name, rows, check)
        path, written_df = self._write(name, rows, check)
        self._tables[name]["folders"].append(path)
        return written_df

    def replace(
        self, name: str, rows: DataFrame, check: Check | None = None
    ) -> DataFrame:
        """Overwrite a table's data and schema, and return the written rows. ``rows`` may derive from the same table."""
        path, written_df = self._write(name, rows, check)
        self._tables[name] = {"schema": written_df.schema.toDDL(), "folders": [path]}
        return written_df

    def rewrite(self, name: str, rows: DataFrame, check: Check | None = None) -> None:
        """:meth:`replace` a table with a new representation of the same rows, which streams must not reprocess."""
        original_paths = self.arrivals(name)
        self.replace(name, rows, check)
        self._tables[name]["rewritten_from"] = original_paths

    def merge_last(self, name: str, count: int) -> None:
        """Compact a table's last ``count`` appends into one, so that small files do not slow down reads."""
        paths = self.folders(name)
        compacted_path, _ = self._write(
            name,
            self.spark.read.schema(self.schema(name)).parquet(*paths[-count:]),
            None,
        )
        self._tables[name]["folders"] = [*paths[:-count], compacted_path]

    def new_folder(self, name: str) -> str:
        """Return a unique path for table data, or for an artifact that ``notes`` will reference."""
        return f"{self.root}/data/{name}/{uuid.uuid4().hex}"

    def publish(self) -> None:
        """Atomically commit all pending changes, making them visible to readers."""
        self._save(f"{self.version + 1}.json")
        self.version += 1

    def save_draft(self, name: str) -> None:
        """Save the unpublished changes so that a later run can resume from them."""
        self._save(f"draft-{self.version + 1}-{name}.json")

    def resume_draft(self, name: str) -> bool:
        """Load a draft based on the current version. Return False if there is none."""
        file_name = f"draft-{self.version + 1}-{name}.json"
        draft_exists = self._log.has(file_name)
        if draft_exists:
            self._load(file_name)
        return draft_exists

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no full listing is needed."""
        version, step = 0, 1
        while step:
            if self._log.has(f"{version + step}.json"):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def _write(
        self, name: str, rows: DataFrame, check: Check | None
    ) -> tuple[str, DataFrame]:
        path = self.new_folder(name)
        written_df = materialize(rows, path)
        if check:
            check(written_df)
        return path, written_df

    def _save(self, file_name: str) -> None:
        manifest = {"tables": self._tables, "notes": self.notes}
        self._log.write_new_text(file_name, json.dumps(manifest, indent=1))

    def _load(self, file_name: str) -> None:
        manifest = json.loads(self._log.read_text(file_name))
        self._tables, self.notes = manifest["tables"], manifest["notes"]
