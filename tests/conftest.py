"""Shared fixtures for the Spark session and input data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pitchlake.operators.partitioning import HOT_KEY_ROWS_CONF
from pitchlake.session import build_session, changed_settings
from tests.awkward import build_edge_case_tables
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {"spark.sql.shuffle.partitions": "8", "spark.ui.showConsoleProgress": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark) -> Iterator[Callable[[Mapping[str, object]], None]]:
    """Yield a function that overrides the session config for the duration of a test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(changed_settings(spark, overrides))


@pytest.fixture
def split_small_keys(settings) -> None:
    """Lower the hot key threshold so that small test tables trigger skew handling."""
    settings({HOT_KEY_ROWS_CONF: 2})


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))
