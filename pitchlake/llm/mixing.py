"""Weighted source mixing into shards that are each a representative sample of the whole mix.

The words of each source are concatenated and split into blocks, and its target is converted to an exact block quota.
The :mod:`splitting tree <pitchlake.llm.splitting_tree>` assigns those blocks to shards. Sources stay in a distributed
table throughout, so every web host can be a separate source.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.llm.corpus import (
    ddl_to_arrow_schema,
    map_texts,
    deduplicate_by_doc_id,
    slice_batches,
    get_text_bytes,
)
from pitchlake.llm.splitting_tree import sample_blocks
from pitchlake.llm.words import SPLIT_ON_WHITESPACE, TokenizedTexts
from pitchlake.operators.numbering import number_rows
from pitchlake.sources.scratch import materialize_and_clean_shuffle

Weights = Mapping[str | None, float] | Column

_PIECE_COLUMNS = ("shard", "position", "offset", "epoch", "first_word", "n_words")


@dataclass(frozen=True)
class MixPlan:
    """A mapping from every word in a mix to the document it comes from.

    ``documents`` has ``doc_id``, ``source``, and the word counts ``size``, ``source_size`` and the source's ``target``.
    ``pieces`` has one row per document span in a sampled block: the block's ``shard`` and ``position``, the
    span's ``offset`` within the block, the ``epoch``, and ``doc_id``, ``first_word`` and ``n_words``.
    """

    documents: DataFrame
    pieces: DataFrame
    texts: DataFrame

    def shards(self) -> DataFrame:
        """Return the pieces with their ``source`` and ``text``, partitioned by shard and sorted in reading order."""
        pieces_by_doc = self.pieces.groupBy("doc_id").agg(
            F.collect_list(F.struct(*_PIECE_COLUMNS)).alias("pieces")
        )
        ddl = ", ".join(
            [
                *(f"{name} long" for name in _PIECE_COLUMNS),
                "doc_id long, source string, text string",
            ]
        )
        schema = ddl_to_arrow_schema(ddl)

        def extract_pieces(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch(_extract_piece_texts(batch), schema=schema)
                for batch in slice_batches(batches)
            )

        pieces = self.texts.join(
            pieces_by_doc.hint("shuffle_hash"), "doc_id"
        ).mapInArrow(extract_pieces, ddl)
        return pieces.repartition("shard").sortWithinPartitions(
            "shard", "position", "offset"
        )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = 512,
    shards: int | None = None,
    seed: int = 0,
) -> MixPlan:
    """Sample ``budget`` times the corpus word count, allocated across the values of ``source`` by weight.

    ``weights`` is either a mapping from source to weight, where missing sources get 0, or an expression over
    ``source``, ``source_size`` and ``source_no`` (the source's zero-based index in code point order, nulls last). For
    example, ``pow(source_size, 0.7)`` upweights small sources. No source is read more than ``max_epochs`` times, and
    any shortfall is redistributed to the other sources. Each source contributes exactly its target, rounded to a whole
    word. The result depends on ``seed`` but not on row order or partitioning. By default a shard has a few thousand
    blocks.

    A null source is treated like any other source. A text that is null or has no words has size 0 and is never
    sampled, and a long text spans multiple blocks. The input first passes through :func:`deduplicate_by_doc_id`.
    Empty input returns an empty mix.
    """
    if budget < 0 or max_epochs <= 0 or block_words < 1:
        raise ValueError(
            "budget must not be negative, and max_epochs and block_words must be positive"
        )
    texts = deduplicate_by_doc_id(
        documents.select(
            F.col("doc_id").cast("long"), F.col("source").cast("string"), "text"
        )
    )
    doc_sizes = materialize_and_clean_shuffle(
        map_texts(
            texts,
            lambda batch: [TokenizedTexts(batch, SPLIT_ON_WHITESPACE).counts],
            "size long",
        )
    )

    sources = _plan_sources(doc_sizes, weights, budget, max_epochs)
    doc_stats = doc_sizes.join(
        sources.withColumnRenamed("source", "name"), F.expr("source <=> name")
    )
    pieces = _map_draws_to_pieces(
        _assign_word_offsets(doc_stats, seed),
        sample_blocks(sources, block_words, shards, seed),
        block_words,
    )
    return MixPlan(
        doc_stats.select("doc_id", "source", "size", "source_size", "target"),
        pieces,
        texts,
    )


def allocate_capped_shares(
    df: DataFrame, total: float, weight: Column, cap: Column
) -> Column:
    """Allocate ``total`` across rows by weight, limiting each share to ``cap`` and redistributing the excess.

    Redistribution can push more rows over their caps, so it repeats until stable, with one aggregation per iteration.
    """
    is_capped, prev_n_capped = F.lit(False), -1
    while True:
        sums = (
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        )
        n_capped, capped_total, uncapped_weight = df.agg(
            F.count_if(is_capped), *sums
        ).first()
        if not uncapped_weight:
            return F.when(weight > 0, cap).otherwise(0.0)
        share = (total - capped_total) * weight / uncapped_weight
        if n_capped <= prev_n_capped:
            return F.least(share, cap)
        is_capped, prev_n_capped = share > cap, n_capped


def _plan_sources(
    doc_sizes: DataFrame, weights: Weights, budget: float, max_epochs: float
) -> DataFrame:
    sources = doc_sizes.groupBy("source").agg(
        F.expr("sum(size) AS source_size"), F.expr("ceil(sqrt(count(*))) AS lanes")
    )
    sources = number_rows(
        sources.withColumn("is_last", F.isnull("source")),
        ["is_last", "source"],
        "place",
    )
    sources = _with_weights(
        sources.withColumn("source_no", F.col("place") - 1), weights
    )

    total_words, has_invalid_weight = sources.selectExpr(
        "sum(source_size)", "any(weight < 0 OR weight >= double('inf'))"
    ).first()
    if has_invalid_weight:
        raise ValueError("weights must be finite and not negative")
    target = allocate_capped_shares(
        sources,
        budget * (total_words or 0),
        F.col("weight"),
        max_epochs * F.col("source_size"),
    )
    return sources.select(
        "source_no", "source", "source_size", "lanes", target.alias("target")
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_table = pa.table(
            [list(weights), list(weights.values())],
            schema=ddl_to_arrow_schema("name string, weight double"),
        )
        sources = sources.join(
            sources.sparkSession.createDataFrame(weights_table),
            F.expr("source <=> name"),
            "left",
        )
        weights = F.col("weight")
    return sources.withColumn("weight", F.coalesce(weights.cast("double"), F.lit(0.0)))


def _assign_word_offsets(doc_stats: DataFrame, seed: int) -> DataFrame:
    """Compute each document's ``start`` word offset within its source.

    A source with n documents is hashed into about sqrt(n) buckets (``lane``), so both running sums use window
    partitions of only about sqrt(n) rows.
    """
    doc_hash = F.xxhash64("doc_id", F.lit(seed))
    df = doc_stats.filter("size > 0").select(
        "doc_id", "source_no", "size", F.pmod(doc_hash, "lanes").alias("lane")
    )
    bucket_sizes = df.groupBy("source_no", "lane").agg(F.sum("size").alias("words"))
    bucket_start = F.sum("words").over(
        Window.partitionBy("source_no").orderBy("lane")
    ) - F.col("words")
    df = df.join(
        bucket_sizes.withColumn("lane_start", bucket_start), ["source_no", "lane"]
    )
    offset_in_bucket = F.sum("size").over(
        Window.partitionBy("source_no", "lane").orderBy(doc_hash, "doc_id")
    ) - F.col("size")
    return df.select(
        "doc_id",
        "source_no",
        "size",
        (F.col("lane_start") + offset_in_bucket).alias("start"),
    )


def _map_draws_to_pieces(
    doc_offsets: DataFrame, sampled_blocks: DataFrame, block_words: int
) -> DataFrame:
    block_index = F.expr(
        f"explode(sequence(start DIV {block_words}, (start + size - 1) DIV {block_words}))"
    )
    # Force a sort-merge join: the sampled blocks expand from a few quota rows, so the planner underestimates their size.
    joined = doc_offsets.withColumn("block", block_index).join(
        sampled_blocks.hint("merge"), ["source_no", "block"]
    )
    block_start = F.col("block") * block_words
    piece_start = F.greatest("start", block_start)
    piece_end = F.least(
        F.col("start") + F.col("size"), block_start + F.col("block_words")
    )
    span_columns = {
        "offset": piece_start - block_start,
        "first_word": piece_start - F.col("start"),
        "n_words": piece_end - piece_start,
    }
    return (
        joined.filter(piece_end > piece_start)
        .withColumns(span_columns)
        .select(*_PIECE_COLUMNS, "doc_id")
    )


def _extract_piece_texts(batch: pa.RecordBatch) -> list:
    words = TokenizedTexts(get_text_bytes(batch), SPLIT_ON_WHITESPACE)
    pieces = batch["pieces"].flatten()
    doc_indices = np.repeat(np.arange(len(batch)), batch["pieces"].value_lengths())
    first_word_indices = (
        words.bounds[doc_indices] + pieces.field("first_word").to_numpy()
    )
    last_word_indices = first_word_indices + pieces.field("n_words").to_numpy() - 1
    texts = [
        words.joined[start:end]
        for start, end in zip(
            words.starts[first_word_indices], words.ends[last_word_indices]
        )
    ]
    return [
        *pieces.flatten(),
        batch["doc_id"].take(doc_indices),
        batch["source"].take(doc_indices),
        texts,
    ]
