"""Aggregations and joins for tables with a few numeric fields per high-cardinality hash key.

Records are stored and shuffled as packed arrays, one row per shard of the key space. Each shard pre-aggregates its
records by key before the shuffle, so a hot key's target shard receives it only once from each of the other shards.
"""

from __future__ import annotations

import gc
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from pitchlake.llm.arrays import (
    run_start_mask,
    dense_rank_hashes,
    argsort_hash_runs,
    segment_positions,
)
from pitchlake.llm.blocks import RESPONSE_SCHEMA, ShuffleRoute, build_responses, unpack
from pitchlake.llm.corpus import ddl_to_arrow_schema
from pitchlake.sources.scratch import Workspace

Fields = dict[str, np.ndarray]

# A Python worker runs GC after every task, and scanning the imported libraries takes as long as a short shard task.
# They live as long as the worker, so freeze them once, when the worker's first such task imports this module.
if TaskContext.get():
    gc.collect()
    gc.freeze()


@dataclass(frozen=True)
class Lookup:
    """A request/response lookup into another table. The first ``question`` field is the key; the rest are summed by key.

    ``answer`` takes a shard's requests and the other table's records in that shard, and returns one ``reply`` per request.
    """

    question: np.dtype
    reply: np.dtype
    ask: Callable[[Fields], Fields]
    answer: Callable[[Fields, Fields], Fields]


@dataclass(frozen=True)
class ShardedTable:
    """Records packed into ``rows``, with each row assigned to one of ``shards`` equal ranges of 64-bit keys."""

    rows: DataFrame
    record: np.dtype
    shards: int

    def stored(self, workspace: Workspace) -> ShardedTable:
        """Materialize the table so that it is computed only once."""
        return replace(self, rows=workspace.store(self.rows))

    def select(self, *names: str) -> ShardedTable:
        """Select the named fields, so that the others are neither read nor shuffled."""
        dtype = np.dtype([(name, self.record[name]) for name in names])
        return replace(self, rows=self.rows.select("shard", *names), record=dtype)

    def union(self, other: ShardedTable) -> ShardedTable:
        """Return the union of two tables with the same fields and shards."""
        return replace(self, rows=self.rows.union(other.rows))

    def map(
        self,
        func: Callable[[Fields], Fields],
        output_dtype: np.dtype,
        shards: int | None = None,
    ) -> ShardedTable:
        """Apply ``func`` to each shard. Its output is resharded by the first field and must be ordered by that field."""
        route = ShuffleRoute.of(
            self.rows.sparkSession, output_dtype, shards or self.shards
        )
        input_dtype = self.record
        pack = _make_packer(route)
        grouped = self.rows.groupBy("shard")
        mapped = grouped.applyInArrow(
            lambda rows: pack(func(unpack(rows, input_dtype)), rows), route.ddl
        )
        return ShardedTable(route.delivered(mapped), output_dtype, route.shards)

    def join(
        self,
        other: ShardedTable,
        lookup: Lookup,
        func: Callable[[Fields], Fields],
        output_dtype: np.dtype,
    ) -> ShardedTable:
        """Like :meth:`map`, but ``func`` also receives the response fields from ``other``, one response per request."""
        spark = self.rows.sparkSession
        left_dtype = self.record
        right_dtype = other.record
        join_key = lookup.question.names[0]
        request_route = ShuffleRoute.of(spark, lookup.question, other.shards)
        output_route = ShuffleRoute.of(spark, output_dtype, self.shards)
        pack_requests = _make_packer(request_route)
        pack_output = _make_packer(output_route)

        def build_requests(rows: pa.Table) -> pa.Table:
            return pack_requests(
                sum_by_key(
                    lookup.ask(unpack(rows, left_dtype)), *lookup.question.names
                ),
                rows,
            )

        def handle_requests(requests: pa.Table, right_rows: pa.Table) -> pa.Table:
            responses = lookup.answer(
                unpack(requests, lookup.question), unpack(right_rows, right_dtype)
            )
            return build_responses(
                requests, lookup.question, to_structured_array(responses, lookup.reply)
            )

        def join_responses(rows: pa.Table, response_rows: pa.Table) -> pa.Table:
            fields = unpack(rows, left_dtype)
            (responses,) = unpack(
                response_rows.sort_by("shard"), np.dtype([("reply", lookup.reply)])
            ).values()
            responses = responses.take(dense_rank_hashes(lookup.ask(fields)[join_key]))
            return pack_output(
                func(fields | {name: responses[name] for name in lookup.reply.names}),
                rows,
            )

        grouped = self.rows.groupBy("shard")
        requests_df = grouped.applyInArrow(build_requests, request_route.ddl)
        cogrouped = (
            request_route.delivered(requests_df)
            .groupBy("shard")
            .cogroup(other.rows.groupBy("shard"))
        )
        responses_df = request_route.returned(
            requests_df, cogrouped.applyInArrow(handle_requests, RESPONSE_SCHEMA)
        )
        joined_df = grouped.cogroup(responses_df.groupBy("block")).applyInArrow(
            join_responses, output_route.ddl
        )
        return ShardedTable(
            output_route.delivered(joined_df), output_dtype, self.shards
        )


def to_structured_array(fields: Fields, dtype: np.dtype) -> np.ndarray:
    """Build a structured array from the fields named in ``dtype``, filling missing fields with 0."""
    records = np.zeros(len(fields[dtype.names[0]]), dtype)
    for name in fields.keys() & dtype.names:
        records[name] = fields[name]
    return records


def select_records(fields: Fields, selector: np.ndarray) -> Fields:
    """Select records by index array or boolean mask."""
    indices = np.flatnonzero(selector) if selector.dtype == bool else selector
    return {name: values[indices] for name, values in fields.items()}


def scatter_records(fields: Fields, indices: np.ndarray, size: int) -> Fields:
    """Scatter the records to ``indices`` in zero-filled arrays of length ``size``."""
    result = {name: np.zeros(size, values.dtype) for name, values in fields.items()}
    for name, values in fields.items():
        result[name][indices] = values
    return result


def sum_by_key(fields: Fields, key: str, *sum_fields: str) -> Fields:
    """Return one record per ``key`` hash, in hash order, summing ``sum_fields`` and taking the first value of the rest."""
    order, is_run_start = argsort_hash_runs(fields[key])
    result = select_records(fields, order[is_run_start])
    duplicate_positions = np.flatnonzero(~is_run_start)
    group_ids = duplicate_positions - np.arange(1, len(duplicate_positions) + 1)
    duplicate_indices = order[duplicate_positions]
    for name in sum_fields:
        sum_dtype = np.result_type(fields[name], np.int64)
        result[name] = result[name].astype(sum_dtype)
        np.add.at(
            result[name], group_ids, fields[name][duplicate_indices].astype(sum_dtype)
        )
    return result


def found_in(fields: Fields, key: str, lookup_keys: np.ndarray, *names: str) -> Fields:
    """Return the named fields for each lookup key, or 0 if it has no match. Keys in ``fields`` must be unique."""
    indices = pd.Index(fields[key]).get_indexer(lookup_keys)
    return {
        name: np.append(fields[name], np.zeros(1, fields[name].dtype))[indices]
        for name in names
    }


def matches(
    build_keys: np.ndarray, probe_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the build and probe indices of every pair of equal hashes. Equal ``build_keys`` must be adjacent.

    This is fast when few keys match, because a bitmap filter on the low bits rejects most non-matching keys.
    """
    bitmap = np.zeros(8 << len(build_keys).bit_length(), bool)
    bitmap[build_keys.astype(np.int64) & (len(bitmap) - 1)] = True
    candidates = np.flatnonzero(
        bitmap.take(probe_keys.astype(np.int64) & (len(bitmap) - 1))
    )
    run_starts = np.flatnonzero(run_start_mask(build_keys))
    run_ids = pd.Index(build_keys[run_starts]).get_indexer(probe_keys[candidates])
    matched = np.flatnonzero(run_ids >= 0)
    run_ids = run_ids[matched]
    probe_indices = candidates[matched]
    if len(run_starts) == len(build_keys):
        return run_ids, probe_indices
    run_lengths = np.diff(run_starts, append=len(build_keys))[run_ids]
    return np.repeat(run_starts[run_ids], run_lengths) + segment_positions(
        run_lengths
    ), np.repeat(probe_indices, run_lengths)


def _make_packer(route: ShuffleRoute) -> Callable[[Fields, pa.Table], pa.Table]:
    """Return a function that packs one shard's output records for the shuffle."""
    schema = ddl_to_arrow_schema(route.ddl)

    def pack(fields: Fields, rows: pa.Table) -> pa.Table:
        keys = fields[route.record.names[0]]
        source_shard = rows["shard"][0].as_py()
        return pa.table(
            route.pack(to_structured_array(fields, route.record), keys, source_shard),
            schema=schema,
        )

    return pack
