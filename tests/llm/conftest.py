"""Shared Spark config and sample text fixtures for the corpus tests."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest


@pytest.fixture(autouse=True)
def few_partitions(settings) -> None:
    settings({"spark.sql.shuffle.partitions": 3})


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
