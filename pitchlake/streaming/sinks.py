"""Sinks that apply each micro-batch to warehouse tables exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pitchlake.schemas import TableSpec
from pitchlake.sources.warehouse import Warehouse

_CHANGE_NO = "_change_no"


def publish_batches(
    stream_df: DataFrame, root: str, apply_batch: Callable[[Warehouse, DataFrame], None]
) -> DataStreamWriter:
    """Call ``apply_batch`` for each micro-batch and publish its changes together with the batch ID.

    Spark replays the last batch if the query stopped before committing it. The published batch ID makes
    that replay idempotent. Batch IDs are specific to a checkpoint, so they are tracked per query ID.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse = Warehouse(batch_df.sparkSession, root)
        last_batch_ids = warehouse.notes.setdefault("last_batches", {})
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if batch_id <= last_batch_ids.get(query_id, -1):
            # The batch must still be evaluated for the query's state store to advance.
            batch_df.write.format("noop").mode("append").save()
            return
        apply_batch(warehouse, batch_df)
        last_batch_ids[query_id] = batch_id
        warehouse.publish()

    return stream_df.writeStream.foreachBatch(process_batch)


@dataclass(frozen=True)
class LiveTable:
    """A keyed merge-on-read table maintained by streaming upserts.

    Each batch appends only its changed rows, and reads return the latest row per key. Change sets are
    compacted into one when their count exceeds ``max_change_sets``, which keeps reads cheap.
    """

    root: str
    spec: TableSpec
    max_change_sets: int = 64

    def upsert(
        self,
        changes_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataStreamWriter:
        """Return an upsert sink for a streaming aggregation that emits each changed key once per batch.

        ``transform`` maps a batch to the table's rows. It runs as a batch job, so Spark can split skewed join keys.
        """

        def apply_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
            self._apply(
                warehouse,
                self.spec.conform(transform(batch_df) if transform else batch_df),
            )

        return publish_batches(changes_df, self.root, apply_batch).outputMode("update")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as of the last published batch."""
        changelog_spec = TableSpec(
            self.spec.name, {**self.spec.columns, _CHANGE_NO: "bigint"}
        )
        return self._newest(
            Warehouse(spark, self.root).start_empty(changelog_spec)
        ).drop(_CHANGE_NO)

    def _apply(self, warehouse: Warehouse, changes_df: DataFrame) -> None:
        warehouse.append(
            self.spec.name,
            changes_df.withColumn(_CHANGE_NO, F.lit(warehouse.version).cast("bigint")),
        )
        if len(warehouse.folders(self.spec.name)) > self.max_change_sets:
            warehouse.replace(self.spec.name, self._newest(warehouse))

    def _newest(self, warehouse: Warehouse) -> DataFrame:
        recency_rank = F.row_number().over(
            Window.partitionBy(*self.spec.key).orderBy(F.desc(_CHANGE_NO))
        )
        return (
            warehouse.read(self.spec.name)
            .withColumn("_age", recency_rank)
            .filter("_age = 1")
            .drop("_age")
        )
