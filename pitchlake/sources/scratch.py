"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from pitchlake.session import changed_settings
from pitchlake.sources.folders import Folder

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_application_folders: dict[tuple[str, str], str] = {}


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pitchlake-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch directory, which is deleted on exit."""
    app_id = spark.sparkContext.applicationId
    root = shared_root(spark)
    if (app_id, root) not in _application_folders:
        _application_folders[app_id, root] = Folder(spark, root).new_temporary_child(
            "pitchlake"
        )
    return f"{_application_folders[app_id, root]}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write the DataFrame to Parquet and read it back.

    This truncates the lineage, lets several consumers share one computation, and gives Spark accurate size
    statistics. Joins can broadcast the result if it is small, and otherwise split skewed partitions at
    runtime, which Spark will not do when one side comes directly from an aggregation on the join key.
    """
    spark = df.sparkSession
    path = path or scratch_path(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, *metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and also return the named aggregate metrics observed during the write."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, *metrics))
    return materialized_df, observation.get


def materialize_and_clean_shuffle(df: DataFrame, path: str | None = None) -> DataFrame:
    """Run :func:`materialize`, then immediately delete the shuffle files that are no longer needed."""
    with changed_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, path)


class Workspace:
    """Storage for one operator's intermediate tables. See :func:`workspace`."""

    def __init__(self, path: str):
        self._folder = path

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize the DataFrame in this workspace using :func:`materialize_and_clean_shuffle`."""
        return materialize_and_clean_shuffle(df, f"{self._folder}/{uuid.uuid4().hex}")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a workspace for large tables that is deleted on context exit. Results must be materialized elsewhere."""
    with Folder(spark, shared_root(spark)).short_lived_child("pitchlake") as temp_dir:
        yield Workspace(temp_dir)
