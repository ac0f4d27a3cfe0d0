"""Remove substrings that already occur in an earlier document, using a distributed suffix array.

A window is the first ``length`` bytes of a suffix, and its minimizer is the smallest hash among its shorter substrings.
Equal windows have equal minimizers, so suffixes can be partitioned by minimizer and each shard processed independently:

1. Consecutive windows with the same minimizer form a piece of text. Minimizers are counted across the corpus, and a
   piece with a unique minimizer is not shuffled, because none of its windows can have a duplicate.
2. Each shard builds a suffix array of its pieces with the difference cover algorithm, making equal windows adjacent.
   Comparing adjacent prefixes finds runs of equal windows, and the smallest document id in a run keeps the window.
3. Each document block receives flags for its windows that occur in an earlier document, and removes them.

To limit skew, even a passage found in a third of all documents is shuffled only once per block. If its context varies
too much for that, the windows of its hot minimizers are partitioned individually by their own hash.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from pitchlake.llm.arrays import (
    to_list_array,
    run_start_mask,
    lengths_to_offsets,
    window_coverage_mask,
    segment_positions,
    mix64,
    rolling_reduce,
)
from pitchlake.llm.blocks import (
    Block,
    DocumentBlocks,
    ShuffleRoute,
    answer,
    occurrences,
)
from pitchlake.llm.corpus import deduplicate_by_doc_id
from pitchlake.llm.suffix_array import build_suffix_array
from pitchlake.operators.partitioning import get_hot_key_threshold
from pitchlake.sources.scratch import materialize_and_clean_shuffle

_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"

# Each piece's duplicate flags are packed as one bit per window.
_MAX_WINDOWS = 32
_NO_DOC_ID = np.iinfo(np.int64).max
# Batch sizes chosen so that the working arrays fit in the CPU cache.
_BYTES_PER_PASS = 1 << 15
_PIECES_PER_SORT = 1 << 10


def remove_repeated_substrings(documents: DataFrame, length: int = 50) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges (zero-based, ``end`` exclusive), and the
    remaining bytes as ``kept``. A removal may split a character, so ``kept`` is binary. Substrings are matched against
    the original input, never span documents, and are kept if they repeat only within their first document.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Among identical texts, the smallest id
    keeps its bytes. Documents go through :func:`deduplicate_by_doc_id` and may be any length. Empty input returns no rows.
    """
    if length < 8:
        raise ValueError("length must be at least 8 bytes")
    blocks = DocumentBlocks(deduplicate_by_doc_id(documents.select("doc_id", "text")))
    deduplicator = _BlockDeduplicator(length, get_hot_key_threshold(blocks.spark))

    def flag_duplicates(pieces: DataFrame) -> DataFrame:
        return answer(
            pieces,
            deduplicator.record,
            lambda **fields: _flag_duplicate_windows(length, **fields),
        )

    minimizer_counts = materialize_and_clean_shuffle(
        blocks.count_keys(
            lambda texts: deduplicator.anchored(
                *_concat_texts(texts, deduplicator.width)
            )[2]
        )
    )
    duplicate_flags = blocks.ask(
        deduplicator.questions,
        ShuffleRoute.of(blocks.spark, deduplicator.record, blocks.count),
        flag_duplicates,
        minimizer_counts,
    )
    return blocks.map(
        deduplicator.cut, _RESULT_SCHEMA, minimizer_counts, duplicate_flags
    )


@dataclass(frozen=True)
class _LocalDuplicates:
    """Pieces that skip the shuffle because they are identical to the pieces at ``originals`` in the same block."""

    starts: np.ndarray
    windows: np.ndarray
    originals: np.ndarray

    def mark(self, is_duplicate: np.ndarray, doc_offsets: np.ndarray) -> None:
        """Flag all windows of a copy in a later document than its original; otherwise propagate the original's flags."""
        in_later_doc = np.searchsorted(
            doc_offsets, self.starts, "right"
        ) > np.searchsorted(doc_offsets, self.originals, "right")
        copy_positions, original_positions = (
            _split_ranges(starts, self.windows, 1)[0]
            for starts in (self.starts, self.originals)
        )
        is_duplicate[copy_positions] = (
            np.repeat(in_later_doc, self.windows) | is_duplicate[original_positions]
        )


@dataclass(frozen=True)
class _BlockDeduplicator:
    """Per-block deduplication steps: select the candidate pieces to look up, then apply their duplicate flags."""

    length: int
    hot_count: int

    @property
    def width(self) -> int:
        return self.length + _MAX_WINDOWS - 1

    @property
    def record(self) -> np.dtype:
        return np.dtype(
            [
                ("doc_id", "<i8"),
                ("bucket", "<u2"),
                ("windows", "u1"),
                ("piece", "u1", self.width),
            ]
        )

    def anchored(
        self, data: np.ndarray, doc_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, window count and minimizer of each piece. Every window belongs to exactly one piece."""
        gram_length = max(self.length // 16, 1) * 8
        run_starts = [np.zeros(0, np.int64)]
        minimizers = [np.zeros(0, np.uint64)]
        for offset in range(0, doc_offsets[-1], _BYTES_PER_PASS):
            hashes = _substring_hashes(
                data[offset : offset + _BYTES_PER_PASS + self.length - 1], gram_length
            )
            min_hashes = rolling_reduce(
                np.minimum, hashes, self.length - gram_length + 1
            )
            batch_run_starts = np.flatnonzero(run_start_mask(min_hashes))
            run_starts.append(offset + batch_run_starts)
            minimizers.append(min_hashes[batch_run_starts])
        run_starts = np.concatenate(run_starts)
        minimizers = np.concatenate(minimizers)

        window_ends = np.maximum(doc_offsets[1:] - self.length, doc_offsets[:-1])
        split_points = np.sort(
            np.concatenate(
                (run_starts[run_starts < doc_offsets[-1]], doc_offsets, window_ends)
            ),
            kind="stable",
        )
        split_points = split_points[run_start_mask(split_points)]
        fits_in_doc = split_points[:-1] < np.repeat(
            window_ends, np.diff(np.searchsorted(split_points, doc_offsets))
        )
        starts, window_counts = _split_ranges(
            split_points[:-1][fits_in_doc],
            np.diff(split_points)[fits_in_doc],
            _MAX_WINDOWS,
        )
        return (
            starts,
            window_counts,
            mix64(minimizers[np.searchsorted(run_starts, starts, "right") - 1]),
        )

    def questions(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's distinct candidate pieces, each with its first document id, and their partition keys."""
        data, doc_offsets = _concat_texts(block.texts, self.width)
        starts, window_counts, partition_keys, _ = self._contested(
            data, doc_offsets, block.replies[0]
        )
        records = np.empty(len(starts), self.record)
        records["doc_id"] = block.doc_ids.to_numpy()[
            np.searchsorted(doc_offsets, starts, "right") - 1
        ]
        records["bucket"], records["windows"], records["piece"] = (
            partition_keys,
            window_counts,
            self._bytes(data, starts, window_counts),
        )
        return records, partition_keys

    def cut(self, block: Block) -> list:
        """Remove the block's duplicate windows and return the result columns."""
        data, doc_offsets = _concat_texts(block.texts, self.width)
        starts, _, _, local_duplicates = self._contested(
            data, doc_offsets, block.replies[0]
        )
        piece_indices, window_indices = np.nonzero(
            np.unpackbits(block.replies[1]).reshape(-1, _MAX_WINDOWS)
        )
        is_duplicate = np.zeros(doc_offsets[-1], bool)
        is_duplicate[starts[piece_indices] + window_indices] = True
        for duplicates in local_duplicates:
            duplicates.mark(is_duplicate, doc_offsets)

        is_removed = window_coverage_mask(is_duplicate, self.length)
        edges = np.flatnonzero(np.diff(is_removed, prepend=False))
        span_offsets = np.searchsorted(edges[::2], doc_offsets)
        doc_starts = np.repeat(doc_offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [edges[::2] - doc_starts, edges[1::2] - doc_starts], ["start", "end"]
        )
        deduplicated_texts = [
            (
                data[start : end - 1][~is_removed[start : end - 1]].tobytes()
                if span_count
                else text
            )
            for text, start, end, span_count in zip(
                block.texts, doc_offsets, doc_offsets[1:], np.diff(span_offsets)
            )
        ]
        return [
            block.doc_ids,
            np.diff(doc_offsets) - 1,
            to_list_array(spans, span_offsets),
            deduplicated_texts,
        ]

    def _contested(
        self, data: np.ndarray, doc_offsets: np.ndarray, count_response: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[_LocalDuplicates]]:
        """Return the start, window count and key of each piece to shuffle, and the local duplicates to mark in order."""
        starts, window_counts, minimizers = self.anchored(data, doc_offsets)
        minimizer_counts = occurrences(minimizers, count_response)
        candidates = np.flatnonzero(minimizer_counts > 1)
        first_indices, duplicate_pieces = self._first_copies(
            data, starts[candidates], window_counts[candidates]
        )
        candidates = candidates[first_indices]

        regular = candidates[minimizer_counts[candidates] <= self.hot_count]
        hot = candidates[minimizer_counts[candidates] > self.hot_count]
        hot_window_starts, ones = _split_ranges(starts[hot], window_counts[hot], 1)
        first_indices, duplicate_windows = self._first_copies(
            data, hot_window_starts, ones
        )
        hot_window_starts = hot_window_starts[first_indices]

        partition_keys = np.concatenate(
            (minimizers[regular], _window_hashes(data, hot_window_starts, self.length))
        )
        order = np.argsort(partition_keys, kind="stable")
        starts = np.concatenate((starts[regular], hot_window_starts))
        window_counts = np.concatenate(
            (window_counts[regular], np.ones_like(hot_window_starts))
        )
        return (
            starts[order],
            window_counts[order],
            partition_keys[order],
            [duplicate_windows, duplicate_pieces],
        )

    def _first_copies(
        self, data: np.ndarray, starts: np.ndarray, window_counts: np.ndarray
    ) -> tuple[np.ndarray, _LocalDuplicates]:
        """Deduplicate pieces by content, returning the indices of the first occurrences and the remaining duplicates."""
        first_indices, codes = _factorize_rows(
            self._bytes(data, starts, window_counts), window_counts
        )
        original_starts = starts[first_indices][codes]
        is_duplicate = starts != original_starts
        return first_indices, _LocalDuplicates(
            starts[is_duplicate],
            window_counts[is_duplicate],
            original_starts[is_duplicate],
        )

    def _bytes(
        self, data: np.ndarray, starts: np.ndarray, window_counts: np.ndarray
    ) -> np.ndarray:
        pieces = sliding_window_view(data, self.width)[starts]
        pieces *= _prefix_mask(window_counts + self.length - 1, self.width)
        return pieces


def _flag_duplicate_windows(
    length: int,
    doc_id: np.ndarray,
    bucket: np.ndarray,
    windows: np.ndarray,
    piece: np.ndarray,
) -> np.ndarray:
    """Return a bitmask per piece, flagging the windows that also occur in a document with a smaller id.

    Identical pieces are suffix-sorted once, under their smallest id. Buckets with a single piece skip the sort.
    """
    order = np.lexsort((doc_id, bucket))
    first_indices, codes = _factorize_rows(piece[order], windows[order])
    distinct_rows = order[first_indices]
    min_doc_ids = np.where(
        _prefix_mask(windows[distinct_rows], _MAX_WINDOWS),
        doc_id[distinct_rows, None],
        _NO_DOC_ID,
    )

    is_bucket_start = run_start_mask(bucket[distinct_rows])
    non_singletons = np.flatnonzero(
        ~(is_bucket_start & np.append(is_bucket_start[1:], True))
    )
    bucket_starts = np.flatnonzero(is_bucket_start[non_singletons])
    batch_offsets = [
        *bucket_starts[run_start_mask(bucket_starts // _PIECES_PER_SORT)],
        len(non_singletons),
    ]
    for start, stop in zip(batch_offsets, batch_offsets[1:]):
        rows = distinct_rows[non_singletons[start:stop]]
        min_doc_ids[non_singletons[start:stop]] = _min_doc_id_per_window(
            piece[rows], windows[rows].astype(int), doc_id[rows], length
        )

    duplicate_flags = np.empty((len(order), _MAX_WINDOWS // 8), np.uint8)
    for start in range(0, len(order), _PIECES_PER_SORT):
        batch = slice(start, start + _PIECES_PER_SORT)
        duplicate_flags[order[batch]] = np.packbits(
            min_doc_ids[codes[batch]] < doc_id[order[batch], None], axis=1
        )
    return duplicate_flags


def _min_doc_id_per_window(
    pieces: np.ndarray, window_counts: np.ndarray, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """For each window of each piece, return the smallest document id among the suffixes that start with it."""
    sizes = window_counts + length - 1
    text = pieces[_prefix_mask(sizes, pieces.shape[1])]
    output_index_by_offset = np.full(len(text), -1)
    output_index_by_offset[
        _split_ranges(lengths_to_offsets(sizes)[:-1], window_counts, 1)[0]
    ] = np.flatnonzero(_prefix_mask(window_counts, _MAX_WINDOWS))

    suffixes = build_suffix_array(text.astype(np.int64) + 1)
    suffixes = suffixes.compress(output_index_by_offset[suffixes] >= 0)
    is_run_start = np.zeros(len(suffixes), bool)
    for offset in _eight_byte_offsets(length):
        is_run_start |= run_start_mask(_sliding_uint64_view(text)[suffixes + offset])

    output_indices = output_index_by_offset[suffixes]
    run_min_doc_ids = np.minimum.reduceat(
        doc_ids[output_indices // _MAX_WINDOWS], np.flatnonzero(is_run_start)
    )
    min_doc_ids = np.full(len(pieces) * _MAX_WINDOWS, _NO_DOC_ID)
    min_doc_ids[output_indices] = run_min_doc_ids[np.cumsum(is_run_start) - 1]
    return min_doc_ids.reshape(-1, _MAX_WINDOWS)


def _concat_texts(texts: list[bytes], padding: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated texts and their offsets. A separator byte stops removed spans from merging across texts."""
    return np.frombuffer(
        b"\0".join([*texts, bytes(padding)]), np.uint8
    ), lengths_to_offsets([len(text) + 1 for text in texts])


def _split_ranges(
    starts: np.ndarray, sizes: np.ndarray, max_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split ranges into chunks of at most ``max_size``, returning their starts and sizes."""
    chunk_counts = (sizes + max_size - 1) // max_size
    chunk_offsets = segment_positions(chunk_counts) * max_size
    return np.repeat(starts, chunk_counts) + chunk_offsets, np.minimum(
        np.repeat(sizes, chunk_counts) - chunk_offsets, max_size
    )


def _prefix_mask(counts: np.ndarray, width: int) -> np.ndarray:
    """Return a boolean matrix in which the first ``counts[i]`` entries of row ``i`` are true."""
    return np.tri(width + 1, width, -1, bool)[counts]


def _factorize_rows(
    pieces: np.ndarray, window_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the rows, returning the first index of each distinct row, in order, and a code for every row."""
    rows = np.column_stack((pieces, window_counts.astype(np.uint8)))
    values = pa.Array.from_buffers(
        pa.binary(rows.shape[1]), len(rows), [None, pa.py_buffer(rows.ravel())]
    )
    codes = values.dictionary_encode().indices.to_numpy()
    return np.flatnonzero(run_start_mask(np.maximum.accumulate(codes))), codes


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """View the eight bytes starting at each offset as a uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def _eight_byte_offsets(length: int) -> list[int]:
    return [*range(0, length - 8, 8), length - 8]


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length``-byte substring starting at each offset."""
    mixed = mix64(_sliding_uint64_view(data).copy())
    count = len(data) - length + 1
    hashes = np.zeros(count, np.uint64)
    for offset in _eight_byte_offsets(length):
        hashes *= np.uint64(31)
        hashes += mixed[offset : offset + count]
    return hashes


def _window_hashes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in _eight_byte_offsets(length):
        hashes = mix64(hashes ^ _sliding_uint64_view(data)[starts + offset])
    return hashes
