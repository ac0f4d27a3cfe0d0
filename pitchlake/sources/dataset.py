"""Input tables for jobs, each stored as a Parquet file or folder named ``<table>.parquet``.

The same folder may also contain a warehouse. Its published tables take precedence over the files, so that
audits, features and models see newly loaded data. Each table that a folder loader appends to has its own small
warehouse under ``landed/``, so that the folder loader and the load jobs never write to the same warehouse.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake import schemas
from pitchlake.schemas import RENAMED_BY_REPAIR, TableSpec
from pitchlake.sources.folders import Folder
from pitchlake.sources.warehouse import Warehouse

_LANDED_TABLES = {spec.name: spec for spec in (schemas.RAW_PITCHES, schemas.GAME_DOCS)}


def _table_property(spec: TableSpec) -> property:
    return property(lambda self: self.read(spec), doc=f"A new scan of ``{spec.name}``.")


@dataclass(frozen=True)
class Dataset:
    """The tables under ``folder``. All reads through one instance see the same snapshot of a warehouse."""

    spark: SparkSession
    folder: str

    def path(self, spec: TableSpec) -> str:
        """Return the table's standalone Parquet path, even if a warehouse now manages the table."""
        return f"{self.folder}/{spec.name}.parquet"

    def has(self, spec: TableSpec) -> bool:
        """Return whether the table exists, as standalone files or in a warehouse."""
        return bool(self._holder(spec) or self.own_files(spec))

    def as_stored(self, spec: TableSpec) -> DataFrame:
        """Read the table with its stored schema, reflecting any columns that loads have added, dropped or renamed."""
        schema, folders = self._location(spec)
        return self.spark.read.schema(schema).parquet(*folders)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table with its declared schema. Columns dropped by a repair are omitted, so referencing them fails."""
        df = self.as_stored(spec)
        if self._holder(spec) is None:
            return df
        df = df.withColumnsRenamed(
            {new: old for old, new in RENAMED_BY_REPAIR.items() if old in spec.columns}
        )
        return spec.only(df.columns).conform(df)

    def fingerprint(self, spec: TableSpec) -> str:
        """Return a short fingerprint that changes when files are added to the table."""
        return Folder(self.spark, self.arrivals(spec)[-1]).fingerprint()

    def landed_root(self, spec: TableSpec) -> str:
        """Return the root of the warehouse where a folder loader publishes its appends to the table."""
        return f"{self.folder}/landed/{spec.name}"

    def own_files(self, spec: TableSpec) -> list[str]:
        """Return a list containing the table's :meth:`path`, or an empty list if that path does not exist."""
        return (
            [self.path(spec)]
            if Folder(self.spark, self.folder).has(f"{spec.name}.parquet")
            else []
        )

    def arrivals(self, spec: TableSpec) -> list[str]:
        """Return the paths that together contain each row of the table exactly once, as originally ingested."""
        warehouse = self._holder(spec)
        return warehouse.arrivals(spec.name) if warehouse else [self.path(spec)]

    def open_warehouse(self, root: str | None, *specs: TableSpec) -> Warehouse:
        """Open the warehouse at ``root``, initializing any of the given tables that it lacks from this dataset."""
        warehouse = Warehouse(self.spark, root)
        for spec in specs:
            warehouse.adopt(spec.name, *self._location(spec))
        return warehouse

    def stream(self, spec: TableSpec, **options: str) -> DataFrame:
        """Return a stream that reads each file in the table's :meth:`arrivals` once, including files added there later."""
        renames = {
            old: new
            for old, new in RENAMED_BY_REPAIR.items()
            if spec is schemas.PITCHES
        }
        merged_schema = ", ".join(
            [spec.ddl, *(f"{new} {spec.columns[old]}" for old, new in renames.items())]
        )
        df = (
            self.spark.readStream.schema(merged_schema)
            .options(**options)
            .parquet(_paths_to_glob(self.arrivals(spec)))
        )
        return spec.conform(
            df.withColumns({old: F.coalesce(old, new) for old, new in renames.items()})
        )

    pitches = _table_property(schemas.PITCHES)
    raw_pitches = _table_property(schemas.RAW_PITCHES)
    games = _table_property(schemas.GAMES)
    teams = _table_property(schemas.TEAMS)
    pitchers = _table_property(schemas.PITCHERS)
    code_labels = _table_property(schemas.CODE_LABELS)
    player_names = _table_property(schemas.PLAYER_NAMES)
    game_docs = _table_property(schemas.GAME_DOCS)
    ballparks = _table_property(schemas.BALLPARKS)
    stations = _table_property(schemas.STATIONS)
    observations = _table_property(schemas.OBSERVATIONS)
    odds_files = _table_property(schemas.ODDS_FILES)

    @cached_property
    def _published(self) -> Warehouse:
        return Warehouse(self.spark, self.folder)

    @cached_property
    def _landed(self) -> dict[str, Warehouse]:
        return {
            name: Warehouse(self.spark, self.landed_root(spec))
            for name, spec in _LANDED_TABLES.items()
        }

    def _holder(self, spec: TableSpec) -> Warehouse | None:
        """Return the warehouse that manages the table, if any."""
        warehouse = (
            self._landed[spec.name] if spec.name in _LANDED_TABLES else self._published
        )
        return warehouse if spec.name in warehouse else None

    def _location(self, spec: TableSpec) -> tuple[str, list[str]]:
        warehouse = self._holder(spec)
        return (
            (warehouse.schema(spec.name), warehouse.folders(spec.name))
            if warehouse
            else (spec.ddl, [self.path(spec)])
        )


def _paths_to_glob(paths: list[str]) -> str:
    """Build a glob matching exactly these paths. A file stream accepts one directory or glob, but not a file path."""
    escaped = [re.sub(r"([\\*?\[\]{},])", r"\\\1", path) for path in paths]
    parent = os.path.commonprefix(escaped).rpartition("/")[0]
    return f"{parent}/{{{','.join(path[len(parent) + 1 :] for path in escaped)}}}"
