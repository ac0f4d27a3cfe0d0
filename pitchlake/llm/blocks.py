"""Distributed lookup of corpus-wide values for every word or n-gram of every document.

One Spark row per n-gram would shuffle ten times the corpus size. Instead, documents are hash-partitioned into blocks
of a few megabytes. A block sends one request per distinct key, and all its requests to one shard of the key space are
batched into one row of packed arrays. The shard returns one packed response per row. Even a hot key therefore produces
only one record per block, and since the number of blocks and shards scales with the corpus, their size stays constant.

With millions of shards a block would average less than one request per shard, and batching would gain nothing. In that
case requests are repacked in one extra shuffle, at a relay that serves one group of blocks and one group of shards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm.arrays import run_start_mask
from pitchlake.llm.corpus import ddl_to_arrow_schema, get_text_bytes

# Session config: target bytes of text per block. A task needs about thirty times as much memory.
BLOCK_BYTES_CONF = "spark.pitchlake.textBlockBytes"
_DEFAULT_BLOCK_BYTES = 4 << 20
_BYTES_PER_ROW = 32
# Session config: the shard count above which records are routed through relays.
DIRECT_SHARDS_CONF = "spark.pitchlake.directShards"
_DEFAULT_DIRECT_SHARDS = 1 << 15

RESPONSE_SCHEMA = "block long, shard long, reply binary"
_KEY_COUNT_DTYPE = np.dtype([("key", "<u4"), ("occurrences", "<u4")])


@dataclass(frozen=True)
class Block:
    """One block's documents, sorted by id, and the responses to its earlier requests."""

    number: int
    doc_ids: pa.Array
    texts: list[bytes]
    replies: Sequence[np.ndarray] = ()


@dataclass(frozen=True)
class ShuffleRoute:
    """Routes records of one dtype from blocks to ``shards`` by key. A ``group`` of 1 means no relay is used."""

    record: np.dtype
    shards: int
    group: int

    @classmethod
    def of(cls, spark: SparkSession, dtype: np.dtype, num_shards: int) -> ShuffleRoute:
        """Create a direct route or, above the configured limit, a relayed one with fan-out near sqrt(num_shards)."""
        is_direct = num_shards <= int(
            spark.conf.get(DIRECT_SHARDS_CONF, str(_DEFAULT_DIRECT_SHARDS))
        )
        return cls(dtype, num_shards, 1 if is_direct else math.isqrt(num_shards) + 1)

    @property
    def ddl(self) -> str:
        """The DDL schema of the rows returned by :meth:`pack`."""
        return packed_ddl(self._sent_record)

    @property
    def _sent_record(self) -> np.dtype:
        return (
            self.record
            if self.group == 1
            else np.dtype([*self.record.descr, ("onward", "<u2")])
        )

    def pack(
        self, records: np.ndarray, keys: np.ndarray, block_id: int
    ) -> list[pa.Array]:
        """Pack a block's records, already sorted by 64-bit key, into rows. Each shard covers an equal key range."""
        shard_ids = keys >> 32
        shard_ids *= np.uint64(self.shards)
        shard_ids >>= 32
        return self._packed(records, shard_ids.view(np.int64), block_id)

    def pack_for(
        self, records: np.ndarray, shard_ids: np.ndarray, block_id: int
    ) -> list[pa.Array]:
        """Like :meth:`pack`, but for unsorted records with explicit shard ids."""
        order = np.argsort(shard_ids, kind="stable")
        return self._packed(
            records.take(order), shard_ids[order].astype(np.int64), block_id
        )

    def _packed(
        self, records: np.ndarray, shard_ids: np.ndarray, block_id: int
    ) -> list[pa.Array]:
        if self.group == 1:
            return pack(records, shard_ids, block_id)
        fields = [
            *(records[name] for name in self.record.names),
            shard_ids % self.group,
        ]
        return pack(
            np.rec.fromarrays(fields, dtype=self._sent_record, shape=len(shard_ids)),
            shard_ids // self.group,
            block_id,
        )

    def delivered(self, requests: DataFrame) -> DataFrame:
        """Route rows from :meth:`pack` to their destination shards, returning rows in the :func:`packed_ddl` schema."""

        def forward_requests(table: pa.Table) -> pa.Table:
            fields = unpack(table.sort_by("block"), self._sent_record)
            order = np.argsort(fields["onward"], kind="stable")
            shard_ids = table["shard"][0].as_py() * self.group + fields.pop("onward")[
                order
            ].astype(np.int64)
            records = np.rec.fromarrays(
                [field[order] for field in fields.values()], self.record, len(order)
            )
            return pa.table(
                pack(records, shard_ids, table["relay"][0].as_py()),
                ["block", "shard", *fields],
            )

        if self.group == 1:
            return requests
        return self._by_relay(requests).applyInArrow(
            forward_requests, packed_ddl(self.record)
        )

    def returned(self, requests: DataFrame, responses: DataFrame) -> DataFrame:
        """Map responses for the :meth:`delivered` rows back to the original request rows."""

        def route_responses(
            request_table: pa.Table, response_table: pa.Table
        ) -> pa.Table:
            request_table = request_table.sort_by("block")
            order = np.argsort(
                _flatten_binary_column(request_table["onward"])[0].view("<u2"),
                kind="stable",
            )
            payloads = _flatten_binary_column(response_table.sort_by("shard")["reply"])[
                0
            ].reshape(len(order), -1)
            values = np.empty_like(payloads)
            values[order] = payloads
            return build_responses(request_table, self.record, values)

        if self.group == 1:
            return responses
        return (
            self._by_relay(requests)
            .cogroup(responses.groupBy("block"))
            .applyInArrow(route_responses, RESPONSE_SCHEMA)
        )

    def _by_relay(self, requests: DataFrame) -> GroupedData:
        return requests.withColumn(
            "relay", F.expr(f"shiftleft(block DIV {self.group}, 32) + shard")
        ).groupBy("relay")


class DocumentBlocks:
    """Documents hash-partitioned into ``count`` blocks. A document's block depends only on its id and text."""

    def __init__(self, documents: DataFrame, count: int | None = None):
        self.spark = documents.sparkSession
        self.count = count or estimate_block_count(documents)
        block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(self.count))
        self._rows = documents.select(
            block_id.alias("block"), F.col("doc_id").cast("long"), "text"
        )

    def map(
        self, func: Callable[[Block], Sequence], ddl: str, *responses: DataFrame
    ) -> DataFrame:
        """Apply ``func`` to each block with its ``responses`` attached. It must return columns matching ``ddl``."""
        schema = ddl_to_arrow_schema(ddl)
        rounds = range(len(responses))

        def process_block(table: pa.Table, payloads: Sequence[np.ndarray]) -> pa.Table:
            table = table.sort_by("doc_id")
            block = Block(
                table["block"][0].as_py(),
                table["doc_id"].combine_chunks(),
                get_text_bytes(table),
                payloads,
            )
            return pa.table(list(func(block)), schema=schema)

        def process_block_with_responses(
            table: pa.Table, response_table: pa.Table
        ) -> pa.Table:
            response_table = response_table.sort_by("shard")
            return process_block(
                table,
                [
                    _flatten_binary_column(
                        response_table["reply"].filter(
                            response_table["round"].to_numpy() == n
                        )
                    )[0]
                    for n in rounds
                ],
            )

        grouped = self._rows.groupBy("block")
        if not responses:
            return grouped.applyInArrow(lambda table: process_block(table, ()), ddl)
        all_responses = reduce(
            DataFrame.union,
            (df.withColumn("round", F.lit(n)) for n, df in enumerate(responses)),
        )
        return grouped.cogroup(all_responses.groupBy("block")).applyInArrow(
            process_block_with_responses, ddl
        )

    def ask(
        self,
        build_requests: Callable[[Block], tuple[np.ndarray, np.ndarray]],
        route: ShuffleRoute,
        handle_requests: Callable[[DataFrame], DataFrame],
        *responses: DataFrame,
    ) -> DataFrame:
        """Send each block's requests to their shards and return the responses.

        ``build_requests`` returns a block's records and their sorted 64-bit keys. ``handle_requests`` takes the packed
        rows delivered to the shards and returns the output of :func:`build_responses` for all of them.
        """
        requests = self.map(
            lambda block: route.pack(*build_requests(block), block.number),
            route.ddl,
            *responses,
        )
        return route.returned(requests, handle_requests(route.delivered(requests)))

    def count_keys(
        self, extract_keys: Callable[[list[bytes]], np.ndarray]
    ) -> DataFrame:
        """Return responses with the corpus-wide counts of each block's 64-bit keys. See :func:`occurrences`.

        Keys are truncated to 32 bits within a shard, so about one key in ten thousand collides and shares its count
        with another. Counts are never underestimated, and every block receives the same count for the same key.
        """

        def build_requests(block: Block) -> tuple[np.ndarray, np.ndarray]:
            keys, counts = np.unique(extract_keys(block.texts), return_counts=True)
            return np.rec.fromarrays([keys, counts], dtype=_KEY_COUNT_DTYPE), keys

        route = ShuffleRoute.of(self.spark, _KEY_COUNT_DTYPE, self.count)
        return self.ask(
            build_requests,
            route,
            lambda df: answer(df, _KEY_COUNT_DTYPE, _sum_occurrences_by_key),
        )


def estimate_block_count(documents: DataFrame, num_splits: int = 1) -> int:
    """Estimate the block count for each of ``num_splits`` equal splits of the corpus, with at least one per core."""
    spark = documents.sparkSession
    total_bytes = (
        documents.agg(
            F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + _BYTES_PER_ROW)
        ).first()[0]
        or 0
    )
    block_bytes = int(spark.conf.get(BLOCK_BYTES_CONF, str(_DEFAULT_BLOCK_BYTES)))
    return max(
        total_bytes // (num_splits * block_bytes) + 1,
        spark.sparkContext.defaultParallelism,
    )


def occurrences(keys: np.ndarray, response: np.ndarray) -> np.ndarray:
    """Decode the corpus-wide count of each of a block's keys from its :meth:`DocumentBlocks.count_keys` response."""
    return response.view("<u4")[np.unique(keys, return_inverse=True)[1]]


def packed_ddl(dtype: np.dtype) -> str:
    """Return the DDL schema for :func:`pack`. Each field gets its own column, as similar values compress better."""
    return ", ".join(
        ["block long", "shard long", *(f"{name} binary" for name in dtype.names)]
    )


def pack(
    records: np.ndarray, shard_ids: np.ndarray, block_id: int = 0
) -> list[pa.Array]:
    """Pack each run of records with the same shard id into one row."""
    starts = np.flatnonzero(run_start_mask(shard_ids))
    offsets = np.append(starts, len(records))
    fields = (_to_binary_array(records[name], offsets) for name in records.dtype.names)
    return [
        pa.array(np.full(len(starts), block_id)),
        pa.array(shard_ids[starts]),
        *fields,
    ]


def unpack(rows: pa.Table | pa.RecordBatch, dtype: np.dtype) -> dict[str, np.ndarray]:
    """Decode packed rows into one array per record field."""
    fields = ((name, dtype[name]) for name in dtype.names)
    return {
        name: _flatten_binary_column(rows[name])[0]
        .view(field_dtype.base)
        .reshape(-1, *field_dtype.shape)
        for name, field_dtype in fields
    }


def build_responses(
    requests: pa.Table, dtype: np.dtype, values: np.ndarray
) -> pa.Table:
    """Pack one value per request record into response rows keyed by the requesting block."""
    offsets = _flatten_binary_column(requests[dtype.names[0]])[1] // dtype[0].itemsize
    return requests.select(["block", "shard"]).append_column(
        "reply", _to_binary_array(values, offsets)
    )


def answer(
    requests: DataFrame, dtype: np.dtype, compute_values: Callable[..., np.ndarray]
) -> DataFrame:
    """Compute each shard's responses with ``compute_values``, which takes the request fields as keyword arguments."""

    def process_shard(table: pa.Table) -> pa.Table:
        return build_responses(table, dtype, compute_values(**unpack(table, dtype)))

    return requests.groupBy("shard").applyInArrow(process_shard, RESPONSE_SCHEMA)


def _sum_occurrences_by_key(key: np.ndarray, occurrences: np.ndarray) -> np.ndarray:
    packed_keys = np.sort(
        key.astype(np.uint64) << 32 | np.arange(len(key), dtype=np.uint64)
    )
    order = packed_keys.astype(np.uint32)
    starts = np.flatnonzero(run_start_mask(packed_keys >> 32))
    sums = np.add.reduceat(occurrences[order], starts, dtype=np.int64)
    totals = np.empty(len(key), "<u4")
    totals[order] = np.repeat(
        np.minimum(sums, np.iinfo(np.uint32).max), np.diff(starts, append=len(key))
    )
    return totals


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    byte_offsets = offsets.astype(np.int64) * (values.nbytes // max(len(values), 1))
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values).tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _flatten_binary_column(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary column's values as one byte array, along with their offsets."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = pa.chunked_array(column).cast(pa.large_binary()).combine_chunks()
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
