"""Helpers to read documents, deduplicate them by id and apply vectorized functions to their text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitchlake.llm.arrays import run_start_mask
from pitchlake.sources.scratch import materialize_and_clean_shuffle

# Sized so that the arrays derived from one slice of text fit in the CPU cache.
_SLICE_BYTES = 1 << 19


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, as required by cross-document operators.

    Rows with a null id are dropped. Among rows with the same id, the one whose text sorts last is kept.
    Texts are shuffled only if duplicate ids exist.
    """
    valid_docs = documents.where(F.col("doc_id").isNotNull())
    if _has_unique_ids(valid_docs):
        return valid_docs
    row = F.struct("*")
    ranked = valid_docs.select(
        "doc_id",
        row.alias("row"),
        F.struct("text", F.xxhash64(F.to_json(row))).alias("rank"),
    )
    return (
        ranked.groupBy("doc_id")
        .agg(F.max_by("row", "rank").alias("row"))
        .select("row.*")
    )


def apply_with_unique_ids(
    df: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator that partitions by ``doc_id`` to every row, even if ids are duplicated.

    If they are, rows are temporarily given materialized surrogate ids, so that duplicates do not skew a single task.
    """
    if _has_unique_ids(df):
        return operator(df.select("doc_id", "text"))
    rekeyed = materialize_and_clean_shuffle(
        df.selectExpr(
            "monotonically_increasing_id() AS doc_id",
            "text",
            "bigint(doc_id) AS given_id",
        )
    )
    results = operator(rekeyed.drop("given_id")).join(rekeyed.drop("text"), "doc_id")
    return results.withColumn("doc_id", F.col("given_id")).drop("given_id")


def _has_unique_ids(df: DataFrame) -> bool:
    return df.select("doc_id").groupBy("doc_id").count().agg(F.max("count")).first()[
        0
    ] in (None, 1)


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema. Requires the session, so call it on the driver, not in a task."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def get_text_bytes(batch: pa.RecordBatch | pa.Table) -> list[bytes]:
    """Return the ``text`` column as UTF-8 bytes, with nulls replaced by empty bytes."""
    return batch["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries, so each slice has at most ``slice_bytes`` of text excluding its first row."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
        )
        split_points = [
            *np.flatnonzero(run_start_mask(end_offsets // slice_bytes)),
            len(end_offsets),
        ]
        for start, stop in zip(split_points, split_points[1:]):
            yield batch.slice(start, stop - start)


def map_texts(
    df: DataFrame, func: Callable[[list[bytes]], Sequence], ddl: str
) -> DataFrame:
    """Replace ``text`` with the ``ddl`` columns that ``func`` computes from a list of texts, without a shuffle."""
    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(ddl)])
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                [*batch.drop_columns("text").columns, *func(get_text_bytes(batch))],
                schema=arrow_schema,
            )

    return df.mapInArrow(map_batches, schema)
