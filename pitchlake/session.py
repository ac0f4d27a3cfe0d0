"""A Spark session tuned for these jobs. Results do not depend on any of the settings."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A few columns of a wide, well compressed table can be fifty times larger than the planner estimates.
    # Broadcast only tiny tables based on estimates, and let AQE decide the rest from shuffle statistics.
    "spark.sql.autoBroadcastJoinThreshold": "2m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    # With a class loader per session, executors fetch classes remotely and recompile the same code for each stream.
    "spark.sql.artifact.isolation.enabled": "false",
    # Loads and model training run many small queries that share most of their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording Python call sites costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("pitchlake").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently and return their results. Use for jobs too small to saturate a cluster."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
