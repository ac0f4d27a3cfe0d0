"""Language-model scoring with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Each node is a context: the last few words before a token. Its parent is the same context without the oldest word, and
the root is the empty context. A node is pruned unless its next-token distribution diverges enough from its parent's,
and each token is scored using the longest suffix of its history that remains in the tree.

Nodes and next-token counts both grow with the corpus. A context and a context followed by a token are both n-grams,
so they are stored in a single table, sharded by n-gram hash, against which document blocks run their lookups.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.arrays import SortedHashIndex, distinct, segment_sums
from pitchlake.llm.blocks import (
    Block,
    DocumentBlocks,
    ShuffleRoute,
    estimate_block_count,
    unpack,
)
from pitchlake.llm.corpus import ddl_to_arrow_schema, apply_with_unique_ids
from pitchlake.llm.gram_counts import (
    BLOCKS_PER_SHARD,
    aggregate_by_ngram,
    count_ngrams,
    extend_context_hashes,
    ngram_hashes_by_length,
    tokenize,
)
from pitchlake.llm.sharded import (
    Fields,
    Lookup,
    ShardedTable,
    to_structured_array,
    select_records,
    found_in,
    matches,
    scatter_records,
    sum_by_key,
)
from pitchlake.sources.scratch import (
    Workspace,
    materialize_and_clean_shuffle,
    workspace,
)

# One occurrence is held out and one is discounted, so a token needs this count to favour a node over its parent.
_MIN_INFORMATIVE_COUNT = 3

_NODE_DTYPE = np.dtype(
    [
        ("context", "<u8"),
        ("parent", "<u8"),
        ("total", "<i8"),
        ("types", "<i8"),
        ("gain", "<f8"),
    ]
)
_PROBABILITY_DTYPE = np.dtype([("gram", "<u8"), ("times", "<i8"), ("chance", "<f8")])
# An informative n-gram count joined with its node's statistics.
_INFORMATIVE_COUNT_DTYPE = np.dtype([*_PROBABILITY_DTYPE.descr, *_NODE_DTYPE.descr])
_SUCCESSOR_STATS_DTYPE = np.dtype(
    [("context", "<u8"), ("repeated", "<i8"), ("twice", "<u4"), ("telling", "<u4")]
)
# Lookup result for an n-gram at the previous depth: its node statistics as a context, and its own probability.
_PARENT_STATS_DTYPE = np.dtype(
    [("total", "<i8"), ("types", "<i8"), ("gain", "<f8"), ("chance", "<f8")]
)
# Hashed n-grams are larger than their text, so scoring runs in passes that each free their shuffle before the next.
_SCORING_PASSES = 3


@dataclass(frozen=True)
class TreeSettings:
    """Pruning and root smoothing settings for a suffix tree.

    A context has up to ``max_depth`` words and must occur at least ``min_count`` times. Its count-weighted divergence
    from its parent, plus that of its retained descendants, must reach ``min_divergence`` nats. A context that occurs
    once cannot diverge, so by default pruning depends only on divergence.
    The root adds ``pseudo_count`` to the count of every known token and of one unknown token.
    """

    max_depth: int = 3
    min_count: int = 2
    min_divergence: float = 3.0
    pseudo_count: float = 0.1

    def __post_init__(self) -> None:
        if (
            self.max_depth < 0
            or min(self.min_count, self.min_divergence, self.pseudo_count) <= 0
        ):
            raise ValueError(
                "max_depth must not be negative, and the other settings must be positive"
            )


@dataclass(frozen=True)
class SuffixTree:
    """A model trained on ``train_tokens`` tokens, ``train_types`` of them distinct. See :func:`fit_suffix_tree`."""

    settings: TreeSettings
    train_tokens: int
    train_types: int
    facts: ShardedTable

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` tokens and log10 text probability as ``score``.

        ``root_score`` is the unigram log10 probability, and ``mean_depth`` is the mean length of the contexts used.

        Rows are scored independently, so null or duplicate ids and duplicate rows are preserved. Null text is treated
        as empty and contains only the end token. Texts are never truncated. Empty input produces empty output.
        """
        return apply_with_unique_ids(documents, self._scores)

    def _scores(self, documents: DataFrame) -> DataFrame:
        pass_id = F.pmod(F.hash("doc_id"), F.lit(_SCORING_PASSES))
        num_blocks = estimate_block_count(documents, _SCORING_PASSES)
        passes = (
            DocumentBlocks(documents.filter(pass_id == i), num_blocks)
            for i in range(_SCORING_PASSES)
        )
        return reduce(
            DataFrame.union,
            (materialize_and_clean_shuffle(self._walked(blocks)) for blocks in passes),
        )

    def _walked(self, blocks: DocumentBlocks) -> DataFrame:
        settings = self.settings
        root_stats = (self.train_tokens, self.train_types)
        stats_dtype = self.facts.record

        def score_block(block: Block) -> list:
            tokens, bounds = tokenize(block.texts)
            root_counts, levels = _traverse_tree(
                tokens, settings.max_depth, block.replies[0].view(stats_dtype)
            )
            probs = _root_probability(root_counts, *root_stats, settings.pseudo_count)
            root_scores = segment_sums(np.log10(probs), bounds)
            depth_sums = np.zeros(len(block.texts), np.int64)
            for positions, counts, totals, num_types in levels:
                probs[positions] = _smoothed_probability(
                    counts, totals, num_types, probs[positions]
                )
                depth_sums += np.diff(np.searchsorted(positions, bounds))
            num_tokens = np.diff(bounds)
            num_known = segment_sums(root_counts > 0, bounds)
            return [
                block.doc_ids,
                num_tokens,
                num_known,
                root_scores,
                segment_sums(np.log10(probs), bounds),
                depth_sums / num_tokens,
            ]

        output_ddl = "doc_id long, n_tokens long, n_known long, root_score double, score double, mean_depth double"
        return blocks.map(
            score_block,
            output_ddl,
            _lookup_ngram_stats(blocks, self.facts, settings.max_depth + 1),
        )


def fit_suffix_tree(
    train_df: DataFrame, settings: TreeSettings = TreeSettings()
) -> SuffixTree:
    """Fit a tree on all tokens in the ``text`` column, splitting on whitespace and lowercasing A-Z.

    Rows are not deduplicated, and null text is treated as empty. With no training rows, every text has probability 1.
    """
    spark = train_df.sparkSession
    texts = train_df.select("text")
    num_shards = math.ceil(estimate_block_count(texts) / BLOCKS_PER_SHARD)
    with workspace(spark) as results_workspace:
        # Below the root, singleton counts are discounted to zero. Their number can be derived from the context total.
        root_counts, *counts_by_depth = count_ngrams(
            texts,
            settings.max_depth,
            num_shards,
            results_workspace,
            parents_from=_MIN_INFORMATIVE_COUNT,
        )
        total, num_types, max_count = _summarize_counts(root_counts)

        def compute_root_probabilities(counts: Fields) -> Fields:
            informative = sum_by_key(
                select_records(counts, counts["times"] >= _MIN_INFORMATIVE_COUNT),
                "gram",
            )
            return informative | {
                "chance": _root_probability(
                    informative["times"] - 1,
                    total - 1,
                    num_types,
                    settings.pseudo_count,
                )
            }

        with workspace(spark) as scratch:
            levels = [root_counts.map(compute_root_probabilities, _PROBABILITY_DTYPE)]
            for counts in counts_by_depth:
                parent_level = levels[-1].select(*_PROBABILITY_DTYPE.names)
                levels.append(
                    _compute_leave_one_out_gains(
                        counts, parent_level, settings.min_count
                    ).stored(scratch)
                )
            retained_levels = _prune_tree(
                [level.select(*_NODE_DTYPE.names) for level in levels[1:]],
                settings.min_divergence,
                results_workspace,
            )

        # Counts are shuffled to the blocks in a dtype wide enough for the sum of any two.
        count_dtype = "<i4" if 2 * max_count <= np.iinfo(np.int32).max else "<i8"
        # ``types`` is the number of distinct successor tokens if the n-gram is a node, and 0 otherwise.
        stats_dtype = np.dtype(
            [("gram", "<u8"), ("times", count_dtype), ("types", count_dtype)]
        )
        stats_tables = [
            root_counts.map(lambda counts: sum_by_key(counts, "gram"), stats_dtype),
            *(
                _get_successor_stats(counts, nodes, stats_dtype).stored(
                    results_workspace
                )
                for counts, nodes in zip(counts_by_depth, retained_levels)
            ),
            *(
                nodes.select("context", "total", "types").map(
                    _get_node_stats, stats_dtype
                )
                for nodes in retained_levels
            ),
        ]
        ngram_stats = reduce(ShardedTable.union, stats_tables).map(
            _merge_ngram_stats, stats_dtype, num_shards * BLOCKS_PER_SHARD
        )
        return SuffixTree(
            settings,
            total,
            num_types,
            ShardedTable(
                materialize_and_clean_shuffle(ngram_stats.rows),
                stats_dtype,
                ngram_stats.shards,
            ),
        )


def _summarize_counts(counts: ShardedTable) -> tuple[int, ...]:
    """Return the sum, number and maximum of the counts."""
    record_dtype = counts.record

    def summarize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_counts in (unpack(batch, record_dtype)["times"] for batch in batches):
            yield pa.record_batch(
                {
                    "total": [batch_counts.sum()],
                    "types": [len(batch_counts)],
                    "most": [batch_counts.max(initial=0)],
                }
            )

    batch_summaries = counts.rows.mapInArrow(
        summarize_batches, "total long, types long, most long"
    )
    return tuple(
        value or 0
        for value in batch_summaries.selectExpr(
            "sum(total)", "sum(types)", "max(most)"
        ).first()
    )


def _root_probability(
    counts: np.ndarray, total: int, num_types: int, pseudo_count: float
) -> np.ndarray:
    return (counts + pseudo_count) / (total + pseudo_count * (num_types + 1))


def _smoothed_probability(
    counts: np.ndarray,
    total: np.ndarray,
    num_types: np.ndarray,
    parent_probs: np.ndarray,
) -> np.ndarray:
    """Apply Witten-Bell interpolation, also discounting one count per distinct token in favour of the parent."""
    return (np.maximum(counts - 1, 0) + 2 * num_types * parent_probs) / (
        total + num_types
    )


def _lookup_ngram_stats(
    blocks: DocumentBlocks, facts: ShardedTable, max_order: int
) -> DataFrame:
    """Fetch statistics for each block's n-grams of up to ``max_order`` tokens, deduplicated and in hash order.

    Most lookups miss, so a request carries only a tag: the 32 hash bits that follow those implied by the shard.
    Responses include the full hash, so the occasional tag collision is harmless.
    """
    stats_dtype = facts.record
    dropped_bits = 33 - facts.shards.bit_length()
    request_dtype = np.dtype(
        [("tag", "<u4"), ("sender", np.min_scalar_type(blocks.count))]
    )
    request_route = ShuffleRoute.of(blocks.spark, request_dtype, facts.shards)
    response_route = ShuffleRoute.of(
        blocks.spark, np.dtype([("reply", f"V{stats_dtype.itemsize}")]), blocks.count
    )
    schema = ddl_to_arrow_schema(response_route.ddl)

    def build_requests(block: Block) -> list[pa.Array]:
        ngrams = np.concatenate(
            ngram_hashes_by_length(tokenize(block.texts)[0], max_order)[1:]
        )
        ngrams >>= dropped_bits
        ngrams = distinct(ngrams)
        records = to_structured_array(
            {"tag": ngrams.astype(np.uint32), "sender": block.number}, request_dtype
        )
        ngrams <<= dropped_bits
        return request_route.pack(records, ngrams, block.number)

    def build_responses(
        shard_key: tuple, request_table: pa.Table, stats_table: pa.Table
    ) -> pa.Table:
        shard_stats = unpack(stats_table, stats_dtype)
        requests = unpack(request_table, request_dtype)
        stats_indices, request_indices = matches(
            (shard_stats["gram"] >> dropped_bits).astype(np.uint32), requests["tag"]
        )
        responses = (
            to_structured_array(shard_stats, stats_dtype)
            .view(response_route.record)
            .take(stats_indices)
        )
        return pa.table(
            response_route.pack_for(
                responses, requests["sender"][request_indices], shard_key[0].as_py()
            ),
            schema=schema,
        )

    cogrouped = (
        request_route.delivered(blocks.map(build_requests, request_route.ddl))
        .groupBy("shard")
        .cogroup(facts.rows.groupBy("shard"))
    )
    return response_route.delivered(
        cogrouped.applyInArrow(build_responses, response_route.ddl)
    ).selectExpr("shard AS block", "block AS shard", "reply")


def _traverse_tree(
    tokens: np.ndarray, max_depth: int, facts: np.ndarray
) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
    """Return each token's root count and the statistics for each deeper level.

    Each level holds the token positions that reach that depth, their counts, and their nodes' totals and type counts.
    """
    ngrams = ngram_hashes_by_length(tokens, max_depth + 1)
    index = SortedHashIndex(facts["gram"])
    counts, num_types = (np.pad(facts[name], (0, 1)) for name in ("times", "types"))
    stats_indices = index.places_of(ngrams[1])
    is_node = num_types > 0
    root_counts = counts.take(stats_indices)
    is_active = np.ones(len(tokens), bool)
    levels = []
    for depth in range(1, max_depth + 1):
        # The n-gram ending at one position is the context for the next position.
        is_active &= np.roll(is_node.take(stats_indices), 1)
        positions = np.flatnonzero(is_active)
        node_indices = stats_indices.take(positions - 1)
        lookup_positions = np.flatnonzero(is_active | np.roll(is_active, -1))
        stats_indices[lookup_positions] = index.places_of(
            ngrams[depth + 1].take(lookup_positions)
        )
        levels.append(
            (
                positions,
                counts.take(stats_indices.take(positions)),
                counts.take(node_indices),
                num_types.take(node_indices),
            )
        )
    return root_counts, levels


def _compute_leave_one_out_gains(
    counts: ShardedTable, parent_level: ShardedTable, min_count: int
) -> ShardedTable:
    """Return the informative counts of candidate contexts, with their probability (``chance``) and partial ``gain``.

    A node's gains sum to its count times its Kullback-Leibler divergence from the parent. Estimates are leave-one-out;
    otherwise every context would appear to diverge simply because it covers only a small part of the vocabulary.
    The gain from a context's rare tokens is split evenly across its informative counts.

    A context with no informative token has no descendant with one, so nothing in its subtree improves on its parent.
    ``parent_level`` holds the informative counts of the previous depth, whose n-grams are the contexts at this depth.
    """

    def build_requests(rows: Fields) -> Fields:
        """Request the context of every count, followed by the parent n-gram of every informative count."""
        ngram_counts = rows["times"]
        is_informative = rows["times"] >= _MIN_INFORMATIVE_COUNT
        parent_ngrams = extend_context_hashes(
            rows["parent"][is_informative], rows["token"][is_informative]
        )
        successor_stats = {
            "repeated": ngram_counts,
            "twice": ngram_counts == 2,
            "telling": is_informative,
        }
        padded = {
            name: np.pad(values, (0, len(parent_ngrams)))
            for name, values in successor_stats.items()
        }
        return padded | {"context": np.concatenate([rows["context"], parent_ngrams])}

    def build_responses(requests: Fields, informative: Fields) -> Fields:
        ngram_indices, request_indices = matches(
            informative["gram"], requests["context"]
        )
        sums = {
            name: np.zeros(len(informative["gram"]), np.int64)
            for name in _SUCCESSOR_STATS_DTYPE.names[1:]
        }
        for name, values in sums.items():
            np.add.at(
                values, ngram_indices, requests[name][request_indices].astype(np.int64)
            )
        node_indices = np.flatnonzero(
            (sums["telling"] > 0) & (informative["times"] >= min_count)
        )
        sums = select_records(sums, node_indices)
        total = informative["times"][node_indices]
        num_singletons = total - sums["repeated"]
        num_types = num_singletons + sums["twice"] + sums["telling"]
        # A token seen once or twice gets a fixed fraction of its parent probability, so that probability cancels out.
        singleton_gain = num_singletons * np.log(
            2 * np.maximum(num_types - 1, 1) / (total + num_types - 2)
        )
        doubleton_gain = (
            2 * sums["twice"] * np.log(2 * num_types / (total + num_types - 1))
        )
        stats = {
            "total": total,
            "types": num_types,
            "gain": (singleton_gain + doubleton_gain) / sums["telling"],
        }
        stats = scatter_records(stats, node_indices, len(informative["gram"])) | {
            "chance": informative["chance"]
        }
        return scatter_records(
            select_records(stats, ngram_indices),
            request_indices,
            len(requests["context"]),
        )

    def with_gains(fields: Fields) -> Fields:
        rows = select_records(
            fields, np.flatnonzero(fields["times"] >= _MIN_INFORMATIVE_COUNT)
        )
        rows = select_records(
            rows | {"chance": fields["chance"][len(fields["times"]) :]},
            rows["total"] > 0,
        )
        ngram_counts = rows["times"]
        num_types = rows["types"]
        parent_probs = rows["chance"]
        probs = (ngram_counts - 2 + 2 * num_types * parent_probs) / (
            rows["total"] - 1 + num_types
        )
        return aggregate_by_ngram(
            rows
            | {
                "chance": probs,
                "gain": rows["gain"] + ngram_counts * np.log(probs / parent_probs),
            }
        )

    return counts.join(
        parent_level,
        Lookup(
            _SUCCESSOR_STATS_DTYPE, _PARENT_STATS_DTYPE, build_requests, build_responses
        ),
        with_gains,
        _INFORMATIVE_COUNT_DTYPE,
    )


def _prune_tree(
    levels: list[ShardedTable], min_divergence: float, scratch: Workspace
) -> list[ShardedTable]:
    """Prune bottom-up and return the retained nodes per depth. Each ``gain`` includes that of retained children.

    Pruning a node implicitly prunes its subtree, because traversal stops there.
    """

    def sum_node_gains(informative: Fields) -> Fields:
        return sum_by_key(
            {name: informative[name] for name in _NODE_DTYPE.names}, "context", "gain"
        )

    def sum_gains_by_parent(nodes: Fields) -> Fields:
        return sum_by_key(
            {"context": nodes["parent"], "gain": nodes["gain"]}, "context", "gain"
        )

    def prune_level(partial_gains: Fields) -> Fields:
        # Records from children carry only a gain, so the node's own records must sort first.
        nodes = sum_by_key(
            select_records(
                partial_gains, np.argsort(partial_gains["total"] == 0, kind="stable")
            ),
            "context",
            "gain",
        )
        return select_records(nodes, nodes["gain"] >= min_divergence)

    retained_levels = []
    for level in reversed(levels):
        gain_tables = [
            level.map(sum_node_gains, _NODE_DTYPE),
            *(
                children.map(sum_gains_by_parent, _NODE_DTYPE)
                for children in retained_levels[:1]
            ),
        ]
        retained_levels.insert(
            0,
            reduce(ShardedTable.union, gain_tables)
            .map(prune_level, _NODE_DTYPE)
            .stored(scratch),
        )
    return retained_levels


def _get_successor_stats(
    counts: ShardedTable, nodes: ShardedTable, stats_dtype: np.dtype
) -> ShardedTable:
    """Return n-gram statistics for the tokens that follow the given nodes."""
    node_lookup = Lookup(
        np.dtype([("context", "<u8")]),
        np.dtype([("total", bool)]),
        ask=lambda rows: {"context": rows["context"]},
        answer=lambda requests, retained_nodes: found_in(
            retained_nodes, "context", requests["context"], "total"
        ),
    )
    counts = counts.select("context", "token", "times")
    nodes = nodes.select("context", "total")
    return counts.join(
        nodes,
        node_lookup,
        lambda rows: aggregate_by_ngram(select_records(rows, rows["total"])),
        stats_dtype,
    )


def _get_node_stats(nodes: Fields) -> Fields:
    return sum_by_key(
        {"gram": nodes["context"], "times": nodes["total"], "types": nodes["types"]},
        "gram",
    )


def _merge_ngram_stats(facts: Fields) -> Fields:
    """Deduplicate by n-gram. Its node and successor records have the same count, so they merge into the node record."""
    return sum_by_key(facts, "gram", "types")
