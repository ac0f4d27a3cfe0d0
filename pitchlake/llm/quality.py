"""Document quality filtering: the compression ratio of prose lies in a narrow band, and text outside it is rejected."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from pitchlake.llm.arrays import lengths_to_offsets, window_coverage_mask, segment_sums
from pitchlake.llm.corpus import map_texts, slice_batches, get_text_bytes
from pitchlake.llm.words import (
    SPLIT_ON_PUNCTUATION_LOWER,
    SPLIT_ON_WHITESPACE,
    TokenizedTexts,
)

CompressionBands = tuple[tuple[int, float, float], ...]

# (length in bytes, min ratio, max ratio) for prose, where the ratio is compressed size over original size.
# Short texts give the compressor little context, so their ratios are higher.
PROSE_BANDS = (
    (64, 0.45, 1.25),
    (128, 0.38, 1.10),
    (256, 0.33, 0.97),
    (512, 0.30, 0.86),
    (1024, 0.26, 0.76),
    (2048, 0.23, 0.71),
    (4096, 0.20, 0.67),
    (16384, 0.16, 0.62),
    (65536, 0.12, 0.60),
)
# Bands for the whitespace and punctuation between words, applied when those gaps are wide. Punctuation in code or
# formulas varies enough to stay within the band, while menu separators and runs of symbols in spam fall below it.
WIDE_GAP_BANDS = (
    (64, 0.75, 2.0),
    (256, 0.50, 2.0),
    (1024, 0.33, 2.0),
    (4096, 0.25, 2.0),
    (65536, 0.21, 2.0),
)

_SYMBOLS = b"#*$%&|<>"
_SPACES_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_LETTERS_AND_DIGITS = bytes(
    code for code in range(256) if code > 127 or chr(code).isalnum()
)
_METRIC_TYPES = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "base_failed": "boolean",
    "kept": "boolean",
    "reason": "string",
    "compression_ratio": "double",
    "n_chunks": "long",
    "n_repetitive_chunks": "long",
    "n_incompressible_chunks": "long",
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    A document needs at least ``min_words`` words, of which at most ``max_repeat_percent`` may be in a repeated n-gram
    of ``repeat_window`` words. Its Zstandard compression ratio must be within ``bands``, interpolated over log
    length. At most ``max_chunk_percent`` of its chunks may be below their band, and the same limit applies above it.
    If whitespace and punctuation exceed ``wide_gap_bytes`` per word, their own ratio must not be below ``gap_bands``.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    bands: CompressionBands = PROSE_BANDS
    compression_level: int = 3
    chunk_bytes: int = 2048
    max_chunk_percent: int = 25
    wide_gap_bytes: float = 2.25
    gap_bands: CompressionBands = WIDE_GAP_BANDS


def measure_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics, ``kept`` flag and, if rejected, the first failure ``reason``.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters ``#*$%&|<>``, and ``n_dup_lines`` the
    non-blank lines that duplicate an earlier line. ``base_failed`` covers only the word count and repetition rules.

    Rows are evaluated independently, so null or duplicate ids and duplicate rows pass through. A null text is treated
    as empty: it has a null ratio and fails as too short. Texts are measured in full regardless of length. Empty input
    returns no rows.
    """

    def compute_metrics(texts: list[bytes]) -> list:
        metrics = {**_count_characters(texts), **_evaluate_quality_rules(texts, rules)}
        return [metrics[name] for name in _METRIC_TYPES]

    ddl = ", ".join(f"{name} {data_type}" for name, data_type in _METRIC_TYPES.items())
    return map_texts(documents.select("doc_id", "text"), compute_metrics, ddl)


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that :func:`measure_quality` marks as ``kept``, with all their columns and without a shuffle."""

    def filter_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield batch.filter(
                _evaluate_quality_rules(get_text_bytes(batch), rules)["kept"]
            )

    safe_names = (
        name if name == "text" else f"column_{i}"
        for i, name in enumerate(documents.columns)
    )
    df = documents.toDF(*safe_names)
    return df.mapInArrow(filter_batches, df.schema).toDF(*documents.columns)


def _evaluate_quality_rules(
    texts: list[bytes], rules: QualityRules
) -> dict[str, object]:
    words = TokenizedTexts(texts, SPLIT_ON_WHITESPACE)
    n_repeat_words = _count_repeated_words(words, rules.repeat_window)
    ratios, below_band, above_band = _check_compression_ratios(
        texts, rules.bands, rules.compression_level
    )

    chunks_by_doc = [_split_into_chunks(text, rules.chunk_bytes) for text in texts]
    chunk_offsets = lengths_to_offsets([len(chunks) for chunks in chunks_by_doc])
    _, *outlier_masks = _check_compression_ratios(
        [chunk for chunks in chunks_by_doc for chunk in chunks],
        rules.bands,
        rules.compression_level,
    )
    n_chunks_below, n_chunks_above = (
        segment_sums(mask, chunk_offsets) for mask in outlier_masks
    )
    chunk_thresholds = rules.max_chunk_percent * np.diff(chunk_offsets)

    failures = {
        "too_short": words.counts < rules.min_words,
        "repeated_words": 100 * n_repeat_words
        > rules.max_repeat_percent * words.counts,
        "repetitive": below_band,
        "incompressible": above_band,
        "repetitive_chunks": 100 * n_chunks_below > chunk_thresholds,
        "incompressible_chunks": 100 * n_chunks_above > chunk_thresholds,
        "repetitive_gaps": _has_repetitive_gaps(texts, rules),
    }
    reasons = np.select(list(failures.values()), list(failures), "")
    return {
        "n_words": words.counts,
        "n_repeat_words": n_repeat_words,
        "base_failed": failures["too_short"] | failures["repeated_words"],
        "kept": reasons == "",
        "reason": pa.array(reasons, mask=reasons == ""),
        "compression_ratio": pa.array(ratios, mask=np.isnan(ratios)),
        "n_chunks": np.diff(chunk_offsets),
        "n_repetitive_chunks": n_chunks_below,
        "n_incompressible_chunks": n_chunks_above,
    }


def _split_into_chunks(text: bytes, size: int) -> list[bytes]:
    """Split a text into chunks of exactly ``size`` bytes. The last chunk may overlap the previous one.

    A text of ``size`` bytes or fewer has no chunks.
    """
    if len(text) <= size:
        return []
    return [
        *(text[start : start + size] for start in range(0, len(text) - size, size)),
        text[-size:],
    ]


def _has_repetitive_gaps(texts: list[bytes], rules: QualityRules) -> np.ndarray:
    """Flag texts with wide, repetitive gaps between words.

    Filler between varied words barely affects the overall compression ratio, so the gaps are compressed separately.
    """
    gaps_by_doc = [text.translate(None, _LETTERS_AND_DIGITS) for text in texts]
    thresholds = (
        rules.wide_gap_bytes * TokenizedTexts(texts, SPLIT_ON_PUNCTUATION_LOWER).counts
    )
    wide_gaps = [
        gaps if len(gaps) > threshold else b""
        for gaps, threshold in zip(gaps_by_doc, thresholds)
    ]
    return _check_compression_ratios(
        wide_gaps, rules.gap_bands, rules.compression_level
    )[1]


def _check_compression_ratios(
    texts: list[bytes], bands: CompressionBands, level: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's compression ratio, and masks for whether it is below or above the band for its length."""
    compress = zstandard.ZstdCompressor(level=level, write_content_size=False).compress
    sizes = np.array([len(text) or np.nan for text in texts], float)
    ratios = np.array([len(compress(text)) for text in texts]) / sizes
    band_lengths, *limits = zip(*bands)
    min_ratios, max_ratios = (
        np.interp(np.log(sizes), np.log(band_lengths), limit) for limit in limits
    )
    return ratios, ratios < min_ratios, ratios > max_ratios


def _count_repeated_words(words: TokenizedTexts, ngram_size: int) -> np.ndarray:
    ngram_starts = np.flatnonzero(words.fits(ngram_size))
    doc_ngram_keys = (words.grams(ngram_size) + words.owners.view(np.uint64))[
        ngram_starts
    ]
    _, inverse, counts = np.unique(
        doc_ngram_keys, return_inverse=True, return_counts=True
    )
    is_repeat_start = np.zeros(len(words), bool)
    is_repeat_start[ngram_starts] = counts[inverse] > 1
    return segment_sums(window_coverage_mask(is_repeat_start, ngram_size), words.bounds)


def _count_characters(texts: list[bytes]) -> dict[str, list[int]]:
    non_blank_lines = (
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    )
    return {
        "word_chars": [
            len(text.translate(None, _SPACES_AND_CONTINUATION_BYTES)) for text in texts
        ],
        "n_symbols": [
            len(text) - len(text.translate(None, _SYMBOLS)) for text in texts
        ],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in non_blank_lines],
    }
