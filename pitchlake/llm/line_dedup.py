"""Line-level exact and near deduplication using a partition-based similarity join (Li, Deng, Wang and Feng, 2011).

Each line is split into ``max_edits + 1`` segments, so a similar line must contain at least one of them unchanged and
at nearly the same position. Segments are indexed by line length, other lines probe the index with the few substrings
that could match a segment, and the resulting candidate pairs are verified. All keys are first counted in packed
form, so only lines that share a key become rows in the join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from pitchlake.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    distinct,
    mix64,
    segment_sums,
)
from pitchlake.llm.blocks import Block, DocumentBlocks, occurrences
from pitchlake.llm.corpus import map_texts, deduplicate_by_doc_id
from pitchlake.llm.edit_distance import is_within_edit_distance
from pitchlake.llm.words import ngram_hashes
from pitchlake.operators.partitioning import (
    prepare_for_skew_join,
    get_hot_key_threshold,
)
from pitchlake.sources.scratch import (
    Workspace,
    materialize_and_clean_shuffle,
    workspace,
)

_WHITESPACE = " \t\v\f\r"
_INITIAL_CANDIDATES = 8
_CANDIDATE_GROWTH_FACTOR = 32
_QGRAM_LENGTH = 5


@dataclass(frozen=True)
class LineMatchSettings:
    """Lines match if they are equal, or both have at least ``min_length`` code points and are within ``max_edits``."""

    max_edits: int = 2
    min_length: int = 30
    _plans: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits < self.min_length:
            raise ValueError(
                "max_edits must not be negative, and min_length must be larger"
            )

    def keys(
        self, lines: list[str], length_deltas: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe keys for finding lines longer by one of ``length_deltas``, and their per-line offsets.

        An empty range returns the index keys of each line's own segments. A short line is hashed whole as one key.
        """
        plans = [self._plan(len(line), length_deltas) for line in lines]
        keys = [
            xxh3_64_intdigest(line[span], seed)
            for line, plan in zip(lines, plans)
            for span, seed in plan
        ]
        return np.array(keys, np.uint64), lengths_to_offsets(
            [len(plan) for plan in plans]
        )

    def _plan(self, length: int, length_deltas: range) -> list[tuple[slice, int]]:
        if (length, length_deltas) not in self._plans:
            self._plans[length, length_deltas] = list(
                self._substrings(length, length_deltas)
            )
        return self._plans[length, length_deltas]

    def _substrings(
        self, length: int, length_deltas: range
    ) -> Iterator[tuple[slice, int]]:
        """Yield the slice and hash seed of each substring to use as a key.

        In any match, some unchanged segment is preceded by as many edits as segments, which bounds its shift.
        """
        if length < self.min_length:
            yield slice(None), 0
            return
        n_segments = self.max_edits + 1
        for indexed_len in (
            length + delta
            for delta in length_deltas or [0]
            if length + delta >= self.min_length
        ):
            for n_before in range(n_segments):
                start = indexed_len * n_before // n_segments
                stop = indexed_len * (n_before + 1) // n_segments
                n_after = n_segments - 1 - n_before
                shifts = range(
                    max(-n_before, length - indexed_len - n_after),
                    min(n_before, length - indexed_len + n_after) + 1,
                )
                for shift in shifts if length_deltas else [0]:
                    yield slice(
                        start + shift, stop + shift
                    ), indexed_len * n_segments + n_before


def find_duplicate_lines(
    documents: DataFrame, match: LineMatchSettings = LineMatchSettings()
) -> DataFrame:
    """Return ``doc_id``, zero-based ``line_no`` and an ``exact`` flag for each line that matches an earlier one.

    Lines are split on ``\\n`` and ordered by document id, then line number, so the first occurrence is kept, including
    within a document. Matching runs against the input: a line flagged as a duplicate can still match later lines.

    Blank lines never match, and a null text has no lines. Lines are compared in full regardless of length. The input
    first passes through :func:`deduplicate_by_doc_id`. Empty input returns no rows.
    """
    blocks = DocumentBlocks(deduplicate_by_doc_id(documents.select("doc_id", "text")))
    length_deltas = range(-match.max_edits, 1)

    def find_candidates(block: Block) -> list:
        doc_indices, line_nos, lines = _extract_non_blank_lines(block.texts)
        keys, offsets = match.keys(lines, length_deltas)
        has_shared_key = (
            segment_sums(occurrences(keys, block.replies[0]) > 1, offsets) > 0
        )
        candidate_lines = [lines[i] for i in np.flatnonzero(has_shared_key)]
        return [
            block.doc_ids.take(doc_indices[has_shared_key]),
            line_nos[has_shared_key],
            candidate_lines,
        ]

    with workspace(documents.sparkSession) as scratch:
        key_counts = blocks.count_keys(
            lambda texts: match.keys(_extract_non_blank_lines(texts)[2], length_deltas)[
                0
            ]
        )
        candidates = scratch.store(
            blocks.map(
                find_candidates, "doc_id long, line_no int, text string", key_counts
            )
        )
        candidates = candidates.select(
            F.struct("doc_id", "line_no").alias("line"), "text"
        )
        first_occurrences = scratch.store(
            candidates.groupBy("text").agg(F.min("line").alias("line"))
        )

        exact_duplicates = candidates.join(
            first_occurrences, "line", "left_anti"
        ).select("line.*", F.lit(True).alias("exact"))
        return materialize_and_clean_shuffle(
            exact_duplicates.union(
                _find_near_duplicate_lines(first_occurrences, match, scratch).select(
                    "line.*", F.lit(False)
                )
            )
        )


def remove_repeated_lines(
    documents: DataFrame, match: LineMatchSettings = LineMatchSettings()
) -> DataFrame:
    """Return each document's ``n_lines``, ``n_exact`` and ``n_near`` duplicate counts, and deduplicated ``text``.

    A null text stays null. See :func:`find_duplicate_lines` for the matching rules.
    """
    documents = deduplicate_by_doc_id(documents.select("doc_id", "text"))
    df = documents.join(
        _aggregate_by_document(find_duplicate_lines(documents, match)), "doc_id", "left"
    )
    return df.select(
        "doc_id",
        F.coalesce(F.array_size(F.split("text", "\n")), F.lit(0))
        .cast("long")
        .alias("n_lines"),
        *(F.coalesce(name, F.lit(0)).alias(name) for name in ("n_exact", "n_near")),
        _remove_lines(F.col("text"), F.col("line_nos")).alias("text"),
    )


def drop_duplicate_lines(
    documents: DataFrame, match: LineMatchSettings = LineMatchSettings()
) -> DataFrame:
    """Remove duplicate lines, preserving all columns. Documents that lose all their non-blank lines are dropped."""
    documents = deduplicate_by_doc_id(documents)
    duplicates = _aggregate_by_document(find_duplicate_lines(documents, match))
    df = documents.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )
    df = df.join(duplicates, "doc_id", "left")
    # The explode stops the optimizer from inlining the rewrite into the filter below and evaluating it twice.
    remaining_text = F.explode(
        F.array(_remove_lines(F.col("text"), F.col("line_nos")))
    ).alias("left")
    df = df.select("row", "line_nos", remaining_text).filter(
        F.col("line_nos").isNull() | F.col("left").rlike(r"\S")
    )
    return df.select(F.col("row").withField("text", F.col("left")).alias("row")).select(
        "row.*"
    )


def _aggregate_by_document(duplicates: DataFrame) -> DataFrame:
    counts = (
        F.count_if("exact").alias("n_exact"),
        F.count_if(~F.col("exact")).alias("n_near"),
    )
    return (
        duplicates.groupBy("doc_id")
        .agg(F.collect_list("line_no").alias("line_nos"), *counts)
        .hint("shuffle_hash")
    )


def _remove_lines(text: Column, line_nos: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_nos
        )
        return F.array_join(
            F.transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    return F.when(line_nos.isNull(), text).otherwise(
        F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]
    )


def _extract_non_blank_lines(
    texts: list[bytes],
) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Return the document index, line number and text of every non-blank line."""
    non_blank_lines = [
        (doc_index, line_no, line)
        for doc_index, text in enumerate(texts)
        for line_no, line in enumerate(text.decode(errors="replace").split("\n"))
        if line.strip(_WHITESPACE)
    ]
    doc_indices, line_nos, lines = (
        zip(*non_blank_lines) if non_blank_lines else ((), (), ())
    )
    return np.array(doc_indices, np.int64), np.array(line_nos, np.int32), list(lines)


def _find_near_duplicate_lines(
    lines: DataFrame, match: LineMatchSettings, scratch: Workspace
) -> DataFrame:
    """Given distinct lines, return those within ``max_edits`` of an earlier line.

    One match is enough to flag a line, so candidates that share a segment are compared in rounds of increasing size.
    Only unmatched lines advance to the next round, until their candidates are exhausted. This avoids an all-pairs
    comparison within large clusters of similar lines.
    """

    def compute_signatures(texts: list[bytes]) -> list:
        decoded = [text.decode() for text in texts]
        key_sets = (
            match.keys(decoded, range(0)),
            match.keys(decoded, range(-match.max_edits, match.max_edits + 1)),
        )
        return [
            *(
                to_list_array(keys.view(np.int64), offsets)
                for keys, offsets in key_sets
            ),
            _bigram_parities(decoded),
        ]

    long_lines = lines.filter(F.length("text") >= match.min_length)
    signatures = scratch.store(
        map_texts(
            long_lines,
            compute_signatures,
            "segments array<long>, probes array<long>, parity long",
        )
    )
    index, probes = (
        signatures.selectExpr(f"explode({key_col}) AS key", "line", "parity")
        for key_col in ("segments", "probes")
    )
    probes, max_bucket_size = _filter_probes_with_candidates(probes, index, scratch)
    if max_bucket_size > get_hot_key_threshold(lines.sparkSession):
        probes, index = _split_hot_keys(probes, index, lines, match.max_edits, scratch)
        probes, max_bucket_size = _filter_probes_with_candidates(probes, index, scratch)

    index = index.join(
        prepare_for_skew_join(probes.select("key", "size").distinct()), "key"
    )
    slot_expr = "pmod(xxhash64(line), size) AS turn"
    index = scratch.store(
        index.selectExpr("key", "line AS other", "parity AS other_parity", slot_expr)
    )
    # An edit removes at most two bigrams and adds at most two, so it flips at most four parity bits.
    is_candidate = F.expr(
        f"other < line AND bit_count(parity ^ other_parity) <= {4 * match.max_edits}"
    )

    matched = lines.select("line").limit(0)
    slot_start = 0
    slot_end = _INITIAL_CANDIDATES
    while slot_start < max_bucket_size:
        pending_probes = probes.filter(F.col("size") > slot_start).join(
            matched, "line", "left_anti"
        )
        pairs = pending_probes.join(
            index.filter(F.col("turn").between(slot_start, slot_end - 1)), "key"
        ).filter(is_candidate)
        matched = matched.union(
            scratch.store(
                _verify_candidate_pairs(
                    pairs.select("line", "other").distinct(), lines, match.max_edits
                )
            )
        )
        slot_start = slot_end
        slot_end = slot_end * _CANDIDATE_GROWTH_FACTOR
    return matched


def _filter_probes_with_candidates(
    probes: DataFrame, index: DataFrame, scratch: Workspace
) -> tuple[DataFrame, int]:
    """Return the probes whose index bucket holds an earlier line, with the bucket ``size``, and the maximum size."""
    buckets = prepare_for_skew_join(
        index.groupBy("key").agg(
            F.min("line").alias("earliest"), F.count("*").alias("size")
        )
    )
    probes = scratch.store(
        probes.join(buckets.hint("shuffle_hash"), "key")
        .filter("earliest < line")
        .drop("earliest")
    )
    return probes, probes.agg(F.max("size")).first()[0] or 0


def _split_hot_keys(
    probes: DataFrame,
    index: DataFrame,
    lines: DataFrame,
    max_edits: int,
    scratch: Workspace,
) -> tuple[DataFrame, DataFrame]:
    """On both sides of the join, replace every hot key with one sub-key for each of the line's rarest q-grams.

    Lines generated from the same template share segments, but their rarest q-grams fall where they differ. An edit
    changes at most q q-grams, so two matching lines share one of their ``q * max_edits + 1`` rarest (prefix filtering).
    """
    hot_keys = scratch.store(
        probes.filter(F.col("size") > get_hot_key_threshold(probes.sparkSession))
        .select("key")
        .distinct()
    )
    probes = probes.drop("size")
    hot_key_lines = lines.join(
        probes.unionByName(index).join(hot_keys, "key").select("line"),
        "line",
        "left_semi",
    )

    def extract_distinct_qgrams(texts: list[bytes]) -> list:
        encoded_lines = (
            np.frombuffer(text.decode().encode("utf-32-le"), "<u4").astype(np.uint64)
            for text in texts
        )
        # Add the sentinel 0 to every line, to cover lines with so few q-grams that edits could change them all.
        return [
            [
                np.append(
                    distinct(ngram_hashes(code_points, _QGRAM_LENGTH)).view(np.int64), 0
                )
                for code_points in encoded_lines
            ]
        ]

    qgrams = map_texts(hot_key_lines, extract_distinct_qgrams, "grams array<long>")
    qgrams = scratch.store(qgrams).selectExpr("line", "explode(grams) AS gram")
    rarity_rank = F.row_number().over(
        Window.partitionBy("line").orderBy("count", "gram")
    )
    ranked = qgrams.join(
        prepare_for_skew_join(qgrams.groupBy("gram").count()), "gram"
    ).withColumn("rarity", rarity_rank)
    rarest_qgrams = scratch.store(
        ranked.filter(F.col("rarity") <= _QGRAM_LENGTH * max_edits + 1).select(
            "line", "gram"
        )
    )

    def split_keys(df: DataFrame) -> DataFrame:
        rekeyed = (
            df.join(hot_keys, "key")
            .join(rarest_qgrams, "line")
            .withColumn("key", F.xxhash64("key", "gram"))
        )
        return df.join(hot_keys, "key", "left_anti").unionByName(rekeyed.drop("gram"))

    return split_keys(probes), split_keys(index)


def _bigram_parities(lines: list[str]) -> np.ndarray:
    """Return a 64-bit parity signature per line, in which each character bigram flips one bit."""
    code_points = np.frombuffer(
        "\n".join(["", *lines, ""]).encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    bit_masks = np.uint64(1) << (mix64(code_points[:-1] << 32 | code_points[1:]) >> 58)
    return np.bitwise_xor.reduceat(
        bit_masks, lengths_to_offsets([len(line) + 1 for line in lines])[:-1]
    ).view(np.int64)


def _verify_candidate_pairs(
    pairs: DataFrame, lines: DataFrame, max_edits: int
) -> DataFrame:
    """Return the lines that are within ``max_edits`` of the ``other`` line in at least one pair."""

    def filter_by_edit_distance(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_pairs = zip(batch["text"].to_pylist(), batch["other_text"].to_pylist())
            yield batch.select(["line"]).filter(
                np.array(
                    [is_within_edit_distance(*pair, max_edits) for pair in text_pairs],
                    bool,
                )
            )

    other_lines = lines.selectExpr("line AS other", "text AS other_text")
    pairs = (
        pairs.join(other_lines, "other")
        .join(lines, "line")
        .select("line", "text", "other_text")
    )
    return pairs.mapInArrow(
        filter_by_edit_distance, pairs.select("line").schema
    ).distinct()
