"""Exact counts of all tokens and all repeated n-grams in a corpus.

The text is tokenized once and stored in blocks. Most n-grams occur only once, so they are counted by hash alone. The
count of each repeated n-gram is then sent to one block that contains it, which expands it into a context and a token.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    dense_rank_hashes,
    mix64,
)
from pitchlake.llm.blocks import ShuffleRoute, unpack
from pitchlake.llm.corpus import ddl_to_arrow_schema, slice_batches, get_text_bytes
from pitchlake.llm.sharded import (
    Fields,
    ShardedTable,
    to_structured_array,
    select_records,
    matches,
    sum_by_key,
)
from pitchlake.llm.words import SPLIT_ON_WHITESPACE_LOWER, TokenizedTexts
from pitchlake.sources.scratch import Workspace, workspace

# Few n-grams repeat, so one shard of counts can cover this many blocks of text.
BLOCKS_PER_SHARD = 4

# Marks the end of a text, and also serves as the start token of the next one.
_EOS_TOKEN = np.uint64(1)

_TOKEN_COUNT_DTYPE = np.dtype([("token", "<u8"), ("times", "<u4")])
_NGRAM_COUNT_DTYPE = np.dtype([("gram", "<u8"), ("times", "<i8")])
_NEXT_TOKEN_COUNT_DTYPE = np.dtype(
    [("context", "<u8"), ("parent", "<u8"), ("token", "<u8"), ("times", "<i8")]
)
# A dictionary-encoded slice of text: its distinct tokens, their counts, and the token's rank at each position.
_SLICE_SCHEMA = "block long, token binary, times binary, ranks binary"
_SLICE_BYTES = 4 << 20
# Tokenize in chunks of this size so that the working arrays fit in the CPU cache.
_SPLIT_BYTES = 1 << 18
# The fractional parts of its multiples are evenly distributed between 0 and 1, for any number of multiples.
_GOLDEN_RATIO = (1 + 5**0.5) / 2
# Blocks are read back in several passes, each of which frees its shuffle data before the next.
_EXPANSION_PASSES = 3


def tokenize(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token hashes of the texts and the offsets that delimit each text."""
    text_starts = lengths_to_offsets([len(text) for text in texts])[:-1]
    chunk_offsets = [
        *np.flatnonzero(run_start_mask(text_starts // _SPLIT_BYTES)),
        len(texts),
    ]
    tokens = []
    token_counts = []
    for start, stop in zip(chunk_offsets, chunk_offsets[1:]):
        words = TokenizedTexts(texts[start:stop], SPLIT_ON_WHITESPACE_LOWER)
        tokens.append(np.insert(words.hashes, words.bounds[1:], _EOS_TOKEN))
        token_counts.append(words.counts + 1)
    return np.concatenate(tokens), lengths_to_offsets(np.concatenate(token_counts))


def extend_context_hashes(contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Return the hash of each context extended by its token. The hash of the empty context is 0."""
    return mix64(contexts * np.uint64(3) + tokens)


def ngram_hashes_by_length(tokens: np.ndarray, max_length: int) -> list[np.ndarray]:
    """Return the hash of the n-gram ending at each position, for each length from 0 to ``max_length``."""
    ngrams = [np.zeros(len(tokens), np.uint64), mix64(tokens)]
    while len(ngrams) <= max_length:
        ngrams.append(extend_context_hashes(np.roll(ngrams[-1], 1), tokens))
    return ngrams


def aggregate_by_ngram(counts: Fields) -> Fields:
    """Hash each ``context`` and ``token`` into a ``gram``, and return the counts summed and sorted by that key."""
    return _sum_ngram_counts(
        counts | {"gram": extend_context_hashes(counts["context"], counts["token"])}
    )


def count_ngrams(
    texts: DataFrame,
    max_depth: int,
    num_shards: int,
    output_workspace: Workspace,
    parents_from: int,
) -> list[ShardedTable]:
    """Count how many ``times`` each token follows each context, in one table per context length from 0 to ``max_depth``.

    The first table holds every token as a ``gram`` and is sharded by that key. The others are unordered, omit counts
    of 1, and hold the ``token`` and its ``context``. Records with a count of at least ``parents_from`` also include
    the ``parent``, which is the context without its first word.
    """
    num_blocks = num_shards * BLOCKS_PER_SHARD
    with workspace(texts.sparkSession) as scratch:
        slices = scratch.store(_build_token_slices(texts, num_blocks))
        slice_counts = slices.selectExpr(
            f"block DIV {BLOCKS_PER_SHARD} AS shard", *_TOKEN_COUNT_DTYPE.names
        )
        partial_counts = ShardedTable(slice_counts, _TOKEN_COUNT_DTYPE, num_shards).map(
            lambda counts: aggregate_by_ngram(_with_empty_context(counts)),
            _NGRAM_COUNT_DTYPE,
        )
        unigram_counts = partial_counts.map(
            _sum_ngram_counts, _NGRAM_COUNT_DTYPE
        ).stored(output_workspace)
        slices = slices.drop("times")
        repeated_counts = [
            scratch.store(_count_repeated_ngrams(slices, depth + 1, num_blocks))
            for depth in range(1, max_depth + 1)
        ]
        return (
            [
                unigram_counts,
                *_expand_repeated_ngrams(
                    slices, repeated_counts, num_shards, output_workspace, parents_from
                ),
            ]
            if repeated_counts
            else [unigram_counts]
        )


def _sum_ngram_counts(counts: Fields) -> Fields:
    return sum_by_key(counts, "gram", "times")


def _with_empty_context(counts: Fields) -> Fields:
    return counts | {"context": np.zeros_like(counts["token"])}


def _build_token_slices(texts: DataFrame, num_blocks: int) -> DataFrame:
    """Tokenize the texts into slices, assigned round-robin to ``num_blocks`` blocks regardless of content."""
    schema = ddl_to_arrow_schema(_SLICE_SCHEMA)

    def encode_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start_index = int(TaskContext.get().partitionId() * _GOLDEN_RATIO * num_blocks)
        for slice_index, batch in enumerate(
            slice_batches(batches, _SLICE_BYTES), start_index
        ):
            tokens, _ = tokenize(get_text_bytes(batch))
            ranks = dense_rank_hashes(tokens).astype("<u4", copy=False)
            frequencies = np.bincount(ranks).astype("<u4")
            vocabulary = np.empty(len(frequencies), "<u8")
            vocabulary[ranks] = tokens
            # Byte-shuffle the ranks: their high bytes are nearly identical and compress well when contiguous.
            compressed_ranks = zstandard.compress(
                ranks.view(np.uint8).reshape(-1, 4).T.copy().tobytes(), level=1
            )
            yield pa.record_batch(
                [
                    [slice_index % num_blocks],
                    [vocabulary.tobytes()],
                    [frequencies.tobytes()],
                    [compressed_ranks],
                ],
                schema=schema,
            )

    return texts.mapInArrow(encode_slices, _SLICE_SCHEMA)


def _decode_slices(slices: pa.Table | pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield the decoded token hashes of each slice."""
    for vocabulary, compressed_ranks in zip(slices["token"], slices["ranks"]):
        ranks = np.stack(
            np.frombuffer(
                zstandard.decompress(compressed_ranks.as_py()), np.uint8
            ).reshape(4, -1),
            axis=1,
        )
        yield np.frombuffer(vocabulary.as_py(), "<u8").take(ranks.view("<u4").ravel())


def _ngrams_within_texts(tokens: np.ndarray, length: int) -> np.ndarray:
    """Return the hashes of the n-grams of the given length, excluding those with an interior EOS token."""
    is_word = tokens != _EOS_TOKEN
    is_within_text = np.ones(len(tokens), bool)
    for shift in range(1, length - 1):
        is_within_text &= np.roll(is_word, shift)
    return ngram_hashes_by_length(tokens, length)[length][is_within_text]


def _count_repeated_ngrams(
    slices: DataFrame, length: int, num_blocks: int
) -> DataFrame:
    """Count the n-grams of the given length that occur more than once. ``shard`` is a block containing the n-gram."""
    record_dtype = np.dtype(
        [("gram", "<u8"), ("times", "<u4"), ("sender", np.min_scalar_type(num_blocks))]
    )
    request_route, reply_route = (
        ShuffleRoute.of(slices.sparkSession, dtype, num_blocks)
        for dtype in (record_dtype, _NGRAM_COUNT_DTYPE)
    )
    request_schema = ddl_to_arrow_schema(request_route.ddl)
    reply_schema = ddl_to_arrow_schema(reply_route.ddl)

    def count_per_slice(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, tokens in zip(
                batch["block"].to_pylist(), _decode_slices(batch)
            ):
                ngrams, frequencies = np.unique(
                    _ngrams_within_texts(tokens, length), return_counts=True
                )
                counts = to_structured_array(
                    {"gram": ngrams, "times": frequencies, "sender": block_id},
                    record_dtype,
                )
                yield pa.record_batch(
                    request_route.pack(counts, ngrams, block_id), schema=request_schema
                )

    def merge_counts(rows: pa.Table) -> pa.Table:
        # Each n-gram is routed back to its first sender, so every shard orders the senders differently to avoid skew.
        sender_ids, shard_ids = (
            rows[name].to_numpy().view(np.uint64) for name in ("block", "shard")
        )
        counts = _sum_ngram_counts(
            unpack(
                rows.take(
                    np.argsort(extend_context_hashes(mix64(shard_ids), sender_ids))
                ),
                record_dtype,
            )
        )
        counts = select_records(counts, counts["times"] > 1)
        return pa.table(
            reply_route.pack_for(
                to_structured_array(counts, _NGRAM_COUNT_DTYPE),
                counts["sender"],
                int(shard_ids[0]),
            ),
            schema=reply_schema,
        )

    partial_counts = request_route.delivered(
        slices.mapInArrow(count_per_slice, request_route.ddl)
    )
    return reply_route.delivered(
        partial_counts.groupBy("shard").applyInArrow(merge_counts, reply_route.ddl)
    )


def _expand_repeated_ngrams(
    slices: DataFrame,
    repeated_counts: list[DataFrame],
    num_shards: int,
    output_workspace: Workspace,
    parents_from: int,
) -> list[ShardedTable]:
    """Expand the output of :func:`_count_repeated_ngrams` into (context, token) counts for each depth, starting at 1."""
    depths = range(1, len(repeated_counts) + 1)
    field_names = _NEXT_TOKEN_COUNT_DTYPE.names
    # Each depth gets its own columns, so column pruning skips the other depths on read.
    ddl = ", ".join(
        [
            "shard long",
            *(f"{name}_{depth} binary" for depth in depths for name in field_names),
        ]
    )
    schema = ddl_to_arrow_schema(ddl)

    def expand_block(block_slices: pa.Table, replies: pa.Table) -> pa.Table:
        tokens = np.concatenate([*_decode_slices(block_slices)])
        columns = [[block_slices["block"][0].as_py() // BLOCKS_PER_SHARD]]
        ngrams = ngram_hashes_by_length(tokens, depths[-1] + 1)
        for depth in depths:
            counts = unpack(
                replies.filter(replies["depth"].to_numpy() == depth), _NGRAM_COUNT_DTYPE
            )
            count_indices, end_positions = matches(counts["gram"], ngrams[depth + 1])
            positions = np.empty(len(counts["gram"]), np.int64)
            positions[count_indices] = end_positions
            contexts, parents = (
                ngrams[length][positions - 1] for length in (depth, depth - 1)
            )
            parents[counts["times"] < parents_from] = 0
            columns += [
                [values.tobytes()]
                for values in (contexts, parents, tokens[positions], counts["times"])
            ]
        return pa.table(columns, schema=schema)

    def build_expansion_pass(pass_index: int) -> DataFrame:
        replies = reduce(
            DataFrame.union,
            (
                df.withColumn("depth", F.lit(depth))
                for depth, df in zip(depths, repeated_counts)
            ),
        )
        replies = replies.filter(
            F.col("shard") % _EXPANSION_PASSES == pass_index
        ).groupBy("shard")
        slices_by_block = slices.filter(
            F.col("block") % _EXPANSION_PASSES == pass_index
        ).groupBy("block")
        return slices_by_block.cogroup(replies).applyInArrow(expand_block, ddl)

    expanded_counts = reduce(
        DataFrame.union,
        (
            output_workspace.store(build_expansion_pass(pass_index))
            for pass_index in range(_EXPANSION_PASSES)
        ),
    )
    tables = (
        expanded_counts.selectExpr(
            "shard", *(f"{name}_{depth} AS {name}" for name in field_names)
        )
        for depth in depths
    )
    return [
        ShardedTable(table, _NEXT_TOKEN_COUNT_DTYPE, num_shards) for table in tables
    ]
