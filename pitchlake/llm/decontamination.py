"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each window of words, only the k-gram with the smallest hash is kept as a fingerprint. Two texts that share a
window select the same k-gram, so joining on fingerprints finds every shared window using fewer than a third of the
k-grams. Each fingerprint stores the context words on either side, which are used to extend a match.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.llm.arrays import to_list_array, run_start_mask, rolling_reduce
from pitchlake.llm.corpus import map_texts, deduplicate_by_doc_id
from pitchlake.llm.words import SPLIT_ON_PUNCTUATION_LOWER, TokenizedTexts
from pitchlake.sources.scratch import materialize_and_clean_shuffle

_FINGERPRINT_SCHEMA = """n_words long,
    prints array<struct<fingerprint: long, span: long, place: long, before: array<long>, after: array<long>>>"""

# Bits per benchmark fingerprint in the prefilter bitmap, which is capped at 32 MiB. A denser bitmap only lets
# more false positives through to the join.
_BITS_PER_FINGERPRINT = 1024
_MAX_BITMAP_BITS = 1 << 28


@dataclass(frozen=True)
class Winnowing:
    """Selects fingerprints of ``gram`` words, guaranteeing that every shared run of ``window`` words is detected."""

    window: int = 10
    gram: int = 5

    def __post_init__(self) -> None:
        if not 1 <= self.gram <= self.window:
            raise ValueError("gram must be at least 1 and at most window")

    def fingerprint(
        self,
        words: TokenizedTexts,
        spans: Sequence[int],
        predicate: Callable[[int, np.ndarray, np.ndarray], np.ndarray],
    ) -> list:
        """Return each text's word count and its fingerprints for every window length in ``spans``.

        ``predicate`` takes the span, the fingerprint hashes and their texts' word counts, and returns a mask of the
        fingerprints to keep.
        """
        chunks = [np.zeros((3, 0), np.int64)]
        for span in spans:
            positions, hashes = self._winnow(words, span)
            mask = predicate(span, hashes, words.counts[words.owners[positions]])
            chunks.append(
                np.stack(
                    (
                        hashes[mask].view(np.int64),
                        np.full(mask.sum(), span),
                        positions[mask],
                    )
                )
            )
        fingerprints = np.concatenate(chunks, axis=1)
        hashes, lengths, positions = fingerprints[:, np.argsort(fingerprints[2])]

        text_indices = words.owners[positions]
        context_offsets = np.arange(self.window - self.gram)
        fields = {
            "fingerprint": hashes,
            "span": lengths,
            "place": positions - words.bounds[text_indices],
            "before": _gather_word_hashes(
                words, text_indices, (positions - 1)[:, None] - context_offsets
            ),
            "after": _gather_word_hashes(
                words,
                text_indices,
                (positions + np.minimum(lengths, self.gram))[:, None] + context_offsets,
            ),
        }
        structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return [
            words.counts,
            to_list_array(structs, np.searchsorted(positions, words.bounds)),
        ]

    def _winnow(
        self, words: TokenizedTexts, span: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and hash of the minimum-hash k-gram in each window. Ties go to the leftmost."""
        gram_size = min(self.gram, span)
        hashes = words.grams(gram_size) + np.uint64(span)
        sort_keys = hashes >> 32 << 32 | np.arange(len(words), dtype=np.uint64)
        minima = rolling_reduce(np.minimum, sort_keys, span - gram_size + 1)
        minima = minima[words.fits(span)[: len(minima)]]
        positions = minima[run_start_mask(minima)].astype(np.uint32).astype(np.int64)
        return positions, hashes[positions]


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, winnowing: Winnowing = Winnowing()
) -> DataFrame:
    """Return each document's ``n_words``, the word ``spans`` it shares with the benchmark, and their ``item_ids``.

    ``benchmark`` has ``item_id`` and ``text``. Words are split at ASCII punctuation and compared case-insensitively
    for A-Z. An item shorter than the window must match in full. Spans are zero-based word ranges with an exclusive
    ``end``, and are merged when they overlap or are adjacent.

    A null or empty text has no words and matches nothing. Duplicate item ids are listed once, and an item with a null
    id contributes spans but is not listed. Documents may be of any length and first go through
    :func:`deduplicate_by_doc_id`. An empty benchmark flags no documents, and an empty corpus returns no rows.
    """
    word_counts, overlaps = _scan_for_contamination(
        deduplicate_by_doc_id(documents), benchmark, winnowing
    )
    array_cols = (
        F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids")
    )
    return word_counts.join(overlaps, "doc_id", "left").select(
        "doc_id", "n_words", *array_cols
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, winnowing: Winnowing = Winnowing()
) -> DataFrame:
    """Drop the documents in which :func:`find_contamination` finds a match, preserving all columns."""
    documents = deduplicate_by_doc_id(documents)
    _, overlaps = _scan_for_contamination(documents, benchmark, winnowing)
    contaminated = materialize_and_clean_shuffle(overlaps.select("doc_id"))
    return documents.join(
        contaminated, documents["doc_id"] == contaminated["doc_id"], "left_anti"
    )


def _scan_for_contamination(
    documents: DataFrame, benchmark: DataFrame, winnowing: Winnowing
) -> tuple[DataFrame, DataFrame]:
    """Return word counts for all documents, and the matching spans and item ids for contaminated ones."""

    def fingerprint_items(texts: list[bytes]) -> list:
        words = TokenizedTexts(texts, SPLIT_ON_PUNCTUATION_LOWER)
        item_spans = np.unique(
            np.minimum(words.counts[words.counts > 0], winnowing.window)
        ).tolist()
        return winnowing.fingerprint(
            words,
            item_spans,
            lambda span, _, n_words: np.minimum(n_words, winnowing.window) == span,
        )

    item_fingerprints = map_texts(
        benchmark.select("item_id", "text"), fingerprint_items, _FINGERPRINT_SCHEMA
    )
    item_fingerprints = materialize_and_clean_shuffle(
        item_fingerprints.select("item_id", F.inline("prints")).drop("place").distinct()
    )
    counts_by_span = dict(item_fingerprints.groupBy("span").count().collect())
    bitmap = documents.sparkSession.sparkContext.broadcast(
        _build_bitmap(item_fingerprints, sum(counts_by_span.values()))
    )

    def fingerprint_documents(texts: list[bytes]) -> list:
        words = TokenizedTexts(texts, SPLIT_ON_PUNCTUATION_LOWER)
        return winnowing.fingerprint(
            words,
            list(counts_by_span),
            lambda _, hashes, __: _bitmap_contains(bitmap.value, hashes),
        )

    doc_fingerprints = materialize_and_clean_shuffle(
        map_texts(
            documents.select("doc_id", "text"),
            fingerprint_documents,
            _FINGERPRINT_SCHEMA,
        )
    )
    matches = _extend_matches(
        doc_fingerprints.select("doc_id", F.inline("prints")),
        item_fingerprints,
        winnowing.gram,
    )
    return doc_fingerprints.drop("prints"), _merge_spans(matches)


def _gather_word_hashes(
    words: TokenizedTexts, text_indices: np.ndarray, positions: np.ndarray
) -> pa.ListArray:
    """Return a list of word hashes per row of ``positions``, with nulls for positions outside that row's text."""
    out_of_bounds = (positions < words.bounds[text_indices, None]) | (
        positions >= words.bounds[text_indices + 1, None]
    )
    hashes = pa.array(
        words.hashes.view(np.int64).take(positions.ravel(), mode="clip"),
        mask=out_of_bounds.ravel(),
    )
    return to_list_array(hashes, np.arange(len(positions) + 1) * positions.shape[1])


def _build_bitmap(item_fingerprints: DataFrame, num_fingerprints: int) -> np.ndarray:
    num_bits = min(
        _BITS_PER_FINGERPRINT << num_fingerprints.bit_length(), _MAX_BITMAP_BITS
    )
    bit_positions = item_fingerprints.selectExpr(
        f"shiftright(fingerprint & {num_bits - 1}, 6) AS cell",
        "int(fingerprint & 63) AS bit",
    )
    nonzero_cells = (
        bit_positions.groupBy("cell")
        .agg(F.expr("bit_or(shiftleft(1L, bit)) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _bitmap_contains(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (bitmap[(hashes >> 6) & (len(bitmap) - 1)] >> (hashes & 63) & 1).astype(bool)


def _extend_matches(
    doc_fingerprints: DataFrame, item_fingerprints: DataFrame, gram_size: int
) -> DataFrame:
    """Extend fingerprint matches in both directions while the words are equal, keeping those that cover a window."""
    item_fingerprints = item_fingerprints.withColumnsRenamed(
        {"before": "item_before", "after": "item_after"}
    )
    start = F.col("place") - _common_prefix_length("before", "item_before")
    end = (
        F.col("place")
        + F.least("span", F.lit(gram_size))
        + _common_prefix_length("after", "item_after")
    )
    matches = doc_fingerprints.join(item_fingerprints, ["fingerprint", "span"]).filter(
        end - start >= F.col("span")
    )
    return matches.select("doc_id", "item_id", start.alias("start"), end.alias("end"))


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the length of the common prefix of two array columns."""
    is_equal = F.zip_with(
        left_col, right_col, lambda left, right: F.coalesce(left == right, F.lit(False))
    )
    return F.array_position(F.array_append(is_equal, False), False) - 1


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches into spans, returning one row per document."""
    matches = matches.groupBy("doc_id", "start", "end").agg(
        F.collect_set("item_id").alias("item_ids")
    )
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    matches = matches.withColumn("opens", F.col("start") > prev_max_end).withColumn(
        "run", F.count_if("opens").over(doc_window)
    )

    item_ids = F.array_sort(
        F.array_distinct(F.flatten(F.collect_set("item_ids")))
    ).alias("item_ids")
    spans = matches.groupBy("doc_id", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), item_ids
    )
    return spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"), item_ids
    )
