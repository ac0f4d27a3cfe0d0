"""Run a streaming job incrementally over a growing table, or in replay mode over its historical data."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pitchlake.schemas import TableSpec
from pitchlake.session import changed_settings
from pitchlake.sources.dataset import Dataset
from pitchlake.sources.folders import Folder
from pitchlake.sources.scratch import scratch_path

Sink = Callable[[DataFrame], DataStreamWriter]

FILE_STREAM_OPTIONS = {
    # Cap the micro-batch size so that a failure during a backlog reprocesses at most this much data.
    "maxBytesPerTrigger": str(64 * 2**30),
    # Spark would otherwise skip a file that is more than a week older than the newest one.
    "maxFileAge": "36500d",
    "recursiveFileLookup": "true",
}

_REPLAY_DELIVERIES = 3
_POLL_INTERVAL_SECONDS = 5

# Allow one open writer per delivery partition so that tasks can skip the sort before writing.
_CONCURRENT_WRITER_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": str(_REPLAY_DELIVERIES + 1)
}
# Wide text rows are about 30x larger in a task's shuffle buffer than in Parquet.
_SPLIT_BYTES = 16 * 2**20
_SCAN_DEFAULTS = {"spark.sql.files.maxPartitionBytes": str(_SPLIT_BYTES)}

# Rows can arrive years late, so state cannot be evicted by a watermark and must be stored on disk, not on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    writer: DataStreamWriter, checkpoint_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query with ``every`` as its trigger interval, or with an available-now trigger if it is unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


@dataclass(frozen=True)
class StreamRunner:
    """Streams a table into a sink, storing the output and checkpoint under ``work_dir``."""

    data: Dataset
    work_dir: str
    every: str | None = None
    is_rehearsal: bool = False

    @classmethod
    def of(
        cls, spark: SparkSession, data_dir: str, work_dir: str | None, every: str | None
    ) -> StreamRunner:
        """Create a runner. With a ``work_dir``, each run incrementally processes the table's new files.

        Without one, it runs in replay mode in the scratch directory: rows are randomly split into several
        deliveries, and the query is stopped and resumed from its checkpoint between them.
        """
        if every and not work_dir:
            raise ValueError("a stream that keeps running needs a work_dir")
        return cls(
            Dataset(spark, data_dir),
            work_dir or scratch_path(spark, "stream"),
            every,
            not work_dir,
        )

    @property
    def output_dir(self) -> str:
        """The directory for the sink's output table."""
        return f"{self.work_dir}/output"

    def run(self, spec: TableSpec, sink: Sink, columns: Sequence[str] = ("*",)) -> None:
        """Stream the given columns of the table into ``sink``, blocking until the query terminates."""
        with self._unless_set(_SCAN_DEFAULTS):
            if self.is_rehearsal:
                self._replay(self.data.read(spec).select(*columns), sink)
            else:
                self._follow(spec, lambda df: sink(df.select(*columns)))

    def _follow(self, spec: TableSpec, sink: Sink) -> None:
        """Stream new files. Source directories are fixed at query start, so restart when a load publishes more."""
        while True:
            snapshot = replace(self.data)
            query = self._start(sink(snapshot.stream(spec, **FILE_STREAM_OPTIONS)))
            while not self.every or replace(snapshot).arrivals(
                spec
            ) == snapshot.arrivals(spec):
                if query.awaitTermination(_POLL_INTERVAL_SECONDS):
                    return
            query.processAllAvailable()
            query.stop()

    def _replay(self, history_df: DataFrame, sink: Sink) -> None:
        spark = self.data.spark
        staging_dir = Folder(spark, f"{self.work_dir}/waiting")
        source_dir = Folder(spark, f"{self.work_dir}/arrived")
        deliveries_df = history_df.withColumn(
            "delivery", F.floor(F.rand(seed=0) * _REPLAY_DELIVERIES)
        )
        with changed_settings(spark, _CONCURRENT_WRITER_CONF):
            deliveries_df.write.option("parquet.block.size", _SPLIT_BYTES).parquet(
                staging_dir.uri, partitionBy="delivery"
            )
        source_dir.create()

        reader = spark.readStream.schema(history_df.schema).options(
            **FILE_STREAM_OPTIONS
        )
        writer = sink(reader.parquet(source_dir.uri))
        for partition in (f"delivery={index}" for index in range(_REPLAY_DELIVERIES)):
            if staging_dir.has(partition):
                staging_dir.move(partition, source_dir, partition)
            self._start(writer).awaitTermination()

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        # A query copies the session config at startup, so the defaults only need to apply during this call.
        with self._unless_set(_STATE_DEFAULTS):
            return start(writer, f"{self.work_dir}/checkpoint", self.every)

    def _unless_set(self, defaults: Mapping[str, str]) -> AbstractContextManager[None]:
        """Return a context manager that applies ``defaults`` for config keys the user has not set."""
        spark = self.data.spark
        return changed_settings(
            spark,
            {key: spark.conf.get(key, default) for key, default in defaults.items()},
        )
