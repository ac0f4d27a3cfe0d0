"""Distribute exact block quotas across shards, so that each shard is an unbiased sample of all sources.

A binary tree over the shards splits the quotas: each node assigns its left child a multivariate hypergeometric sample.
This is equivalent to a global shuffle of the blocks, but only counts are moved. Each leaf then takes its slice of a
keyed permutation of each source's blocks and shuffles them locally.

Spark expands the tree a few levels at a time, with one row per node and source group. A node samples first across the
group totals and then within each group, which has the same distribution as sampling across all sources at once. Sampling
is seeded per node, so a node's rows are consistent without coordination, and a retried task samples the same blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.arrays import segment_positions, mix64
from pitchlake.llm.corpus import ddl_to_arrow_schema

_BLOCKS_PER_SHARD = 4096
_MIN_SHARDS = 16
_LEVELS_PER_STEP = 6

_PER_SOURCE_FIELDS = ("source_no", "source_size", "words", "first", "quota")
_NODE_SCHEMA = ", ".join(
    [
        "low long, high long, group long",
        *(f"{name} array<long>" for name in ("totals", *_PER_SOURCE_FIELDS)),
    ]
)
_DRAW_SCHEMA = "shard long, position long, source_no long, epoch long, block long, block_words long"


def sample_blocks(
    sources: DataFrame,
    block_words: int,
    shards: int | None = None,
    seed: int = 0,
    group_size: int = 1 << 15,
) -> DataFrame:
    """Return ``shard``, ``position``, ``source_no``, ``epoch``, ``block`` and ``block_words`` for each sampled block.

    ``sources`` has a zero-based ``source_no``, plus ``source_size`` and ``target`` in words. Each epoch of a source
    is one permutation of its blocks. The trailing partial block comes last, and the final sampled block is truncated
    to meet the target. Shard sizes differ by at most one block. A node row holds at most ``group_size`` sources.
    """
    full_epochs_sql = "words DIV source_size"
    remainder_sql = "words % source_size"
    block_count_sql = f"(({{}} + {block_words - 1}) DIV {block_words})".format
    active_sources = sources.withColumn("words", F.rint("target").cast("long")).filter(
        "words > 0"
    )
    quota_sql = f"({full_epochs_sql}) * {block_count_sql('source_size')} + {block_count_sql(remainder_sql)} AS quota"
    groups = active_sources.selectExpr(
        "*", quota_sql, "0L AS first", f"source_no DIV {group_size} AS group"
    ).groupBy("group")

    quotas = dict(groups.sum("quota").collect())
    totals = [quotas.get(group, 0) for group in range(max(quotas, default=0) + 1)]
    shards = shards or max(math.ceil(sum(totals) / _BLOCKS_PER_SHARD), _MIN_SHARDS)
    roots = groups.agg(
        F.sort_array(F.collect_list(F.struct(*_PER_SOURCE_FIELDS))).alias("own")
    )
    roots = roots.withColumns(
        {
            "low": F.lit(0),
            "high": F.lit(shards),
            "totals": F.lit(totals).cast("array<long>"),
        }
    )
    nodes = roots.select(
        "low",
        "high",
        "group",
        "totals",
        *(f"own.{name}" for name in _PER_SOURCE_FIELDS),
    )
    node_schema = ddl_to_arrow_schema(_NODE_SCHEMA)
    draw_schema = ddl_to_arrow_schema(_DRAW_SCHEMA)

    def split_nodes(
        levels: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for node in _iter_nodes(batches):
            yield pa.RecordBatch.from_pylist(
                [vars(child) for child in node.below(levels, seed)], node_schema
            )

    def sample_leaf_blocks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for node in _iter_nodes(batches):
            draws = np.hstack(
                [
                    leaf.blocks(block_words, seed)
                    for leaf in node.below(_LEVELS_PER_STEP, seed)
                ]
            )
            yield pa.record_batch(list(draws), schema=draw_schema)

    # Node rows are small but expensive to process. AQE sizes partitions by bytes, so set the partition count explicitly.
    nodes = nodes.repartition(len(totals), "group")
    height = (shards - 1).bit_length()
    for next_height in reversed(range(_LEVELS_PER_STEP, height, _LEVELS_PER_STEP)):
        nodes = nodes.mapInArrow(
            partial(split_nodes, height - next_height), _NODE_SCHEMA
        )
        nodes = nodes.repartition(
            max(shards >> next_height, len(totals)) + 1, "low", "group"
        )
        height = next_height
    return nodes.mapInArrow(sample_leaf_blocks, _DRAW_SCHEMA)


def sample_multivariate_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample ``sample_size`` items without replacement from the category ``counts``; return the count per category.

    NumPy's implementation is limited to a billion items. This one adds or removes items with equal probability
    until the sample has the right size. All items are treated alike, so every subset is equally likely.
    """
    sampled = np.zeros_like(counts)
    while shortfall := sample_size - int(sampled.sum()):
        pool = counts - sampled if shortfall > 0 else sampled
        sampled = sampled + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return sampled


@dataclass(frozen=True)
class _Node:
    """One source group's block quotas for the shard range ``[low, high)``, plus the quota ``totals`` of all groups.

    A source contributes ``words`` to the whole mix as numbered draws. This range gets ``quota`` draws starting at ``first``.
    """

    low: int
    high: int
    group: int
    totals: np.ndarray
    source_no: np.ndarray
    source_size: np.ndarray
    words: np.ndarray
    first: np.ndarray
    quota: np.ndarray

    def below(self, levels: int, seed: int) -> Iterator[_Node]:
        """Yield the descendants ``levels`` down and any shallower leaves, dropping sources with a zero quota."""
        if not levels or self.high - self.low == 1:
            yield self
            return
        for child in self._halves(seed):
            if (has_quota := child.quota > 0).any():
                active_fields = {
                    name: getattr(child, name)[has_quota] for name in _PER_SOURCE_FIELDS
                }
                yield from replace(child, **active_fields).below(levels - 1, seed)

    def blocks(self, block_words: int, seed: int) -> list[np.ndarray]:
        """Return the shard, position, source, epoch, block index and word count of each block in this leaf."""
        sources, sizes, words, first_draws, _ = (
            np.repeat(getattr(self, name), self.quota) for name in _PER_SOURCE_FIELDS
        )
        epochs, epoch_positions = np.divmod(
            first_draws + segment_positions(self.quota), -(-sizes // block_words)
        )
        keys = mix64(mix64((sources << 32 | epochs).view(np.uint64)) + np.uint64(seed))
        blocks = _permute_indices(epoch_positions, sizes // block_words, keys)
        lengths = np.minimum(
            np.minimum(words - epochs * sizes, sizes) - epoch_positions * block_words,
            block_words,
        )

        shuffled = np.random.default_rng([seed, self.low, self.high]).permutation(
            self.totals.sum()
        )
        positions = shuffled[self.totals[: self.group].sum() :][: len(sources)]
        return [
            np.full(len(sources), self.low),
            positions,
            sources,
            epochs,
            blocks,
            lengths,
        ]

    def _halves(self, seed: int) -> tuple[_Node, _Node]:
        middle = (self.low + self.high) // 2
        node_seed = [seed, self.low, self.high]
        left_capacity = (
            int(self.totals.sum()) * (middle - self.low) // (self.high - self.low)
        )
        left_totals = sample_multivariate_hypergeometric(
            np.random.default_rng(node_seed), self.totals, left_capacity
        )
        left_quota = sample_multivariate_hypergeometric(
            np.random.default_rng([*node_seed, self.group + 1]),
            self.quota,
            left_totals[self.group],
        )
        return (
            replace(self, high=middle, totals=left_totals, quota=left_quota),
            replace(
                self,
                low=middle,
                totals=self.totals - left_totals,
                first=self.first + left_quota,
                quota=self.quota - left_quota,
            ),
        )


def _iter_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[_Node]:
    for batch in batches:
        for low, high, group, *list_fields in zip(*batch.columns):
            yield _Node(
                low.as_py(),
                high.as_py(),
                group.as_py(),
                *(field.values.to_numpy() for field in list_fields),
            )


def _permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through a keyed permutation of ``[0, size)``. Out-of-range indices are left unchanged.

    Uses a Feistel network over the next power of four, with cycle walking until the index is back in range.
    """
    result = indices.copy()
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.flatnonzero(indices < sizes)
    while len(pending):
        bits = half_bits[pending]
        current = result[pending].view(np.uint64)
        mask = (np.uint64(1) << bits) - 1
        left, right = current >> bits, current & mask
        for round_no in range(6):
            left, right = (
                right,
                left ^ mix64(keys[pending] + (right << 3) + round_no) & mask,
            )
        result[pending] = left << bits | right
        pending = pending[result[pending] >= sizes[pending]]
    return result
