"""Toxicity scoring with two interpolated Kneser-Ney models, one for toxic text and one for ordinary text.

Tokens are three-byte subwords, so a stem is recognized even with a suffix unseen in training. Every order uses
continuation counts: an n-gram is counted once per distinct preceding word pair, so duplicate documents and runs of a
repeated word do not inflate counts. An n-gram keeps per-class counts only if they differ significantly. All others,
including all rare n-grams, back off to pooled counts and cancel out of the likelihood ratio.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.arrays import lengths_to_offsets, segment_positions, segment_sums
from pitchlake.llm.corpus import map_texts, slice_batches, get_text_bytes
from pitchlake.llm.words import SPLIT_ON_PUNCTUATION_LOWER, TokenizedTexts
from pitchlake.sources.scratch import workspace

_SUBWORD_BYTES = 3
_WORD_START_FLAG = 1 << 8 * _SUBWORD_BYTES
_CLASSES = ("toxic", "ordinary")
# Pseudo-counts each context reserves for backoff, in addition to the discount of one count per n-gram.
_BACKOFF_COUNTS = 2


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the two models.

    Training samples at most ``max_rows_per_class`` labelled documents per class by id hash, and keeps the
    ``max_ngrams`` most frequent n-grams of each ``order``. This bounds the size of the model, which is broadcast.
    An n-gram is counted per class if a G-test statistic of at least ``min_evidence`` shows it to be more than
    ``min_odds`` times as common in one class.
    """

    order: int = 3
    max_rows_per_class: int = 4000
    max_ngrams: int = 500_000
    min_odds: float = 3.0
    min_evidence: float = 8.0


@dataclass(frozen=True)
class ToxicityModel:
    """Both language models and their score calibration. See :func:`fit_toxicity`.

    For each order, ``tables`` holds the n-gram hashes and a four-row array: the discounted probability per class,
    then the backoff weight per class when the n-gram is a context. The last column is for unknown n-grams.
    """

    tables: list[tuple[pd.Index, np.ndarray]]
    threshold: float = 0.0
    scale: float = 1.0

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``margin`` and a ``score`` from 0 to 1, where 0.5 or more means toxic.

        The margin is the toxic log-likelihood minus the ordinary log-likelihood, in nats per subword.

        Rows are scored independently, so null or duplicate ids and duplicate rows are preserved. Text that is null
        or has no words gets a margin and score of 0. Texts are never truncated. Empty input produces empty output.
        """
        margins_df = self.margins(documents.select("doc_id", "text"))
        probability = 1 / (1 + F.exp((self.threshold - F.col("margin")) / self.scale))
        return margins_df.select(
            "doc_id",
            "margin",
            F.when(F.col("n_pieces") > 0, probability).otherwise(0.0).alias("score"),
        )

    def margins(self, df: DataFrame) -> DataFrame:
        """Replace the ``text`` column with ``margin`` and the subword count ``n_pieces``."""
        broadcast_tables = df.sparkSession.sparkContext.broadcast(self.tables)
        return map_texts(
            df,
            lambda texts: _compute_margins(texts, broadcast_tables.value),
            "margin double, n_pieces long",
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit both models on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    Null ids and null labels are ignored, and conflicting labels resolve to toxic. If either class has no words,
    the returned model classifies every text as ordinary.
    """
    labels = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
    labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("is_toxic")
    )
    toxic_labels, ordinary_labels = (
        labels.where(F.col("is_toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(settings.max_rows_per_class)
        for label in (True, False)
    )
    with workspace(documents.sparkSession) as scratch:
        sampled_labels = F.broadcast(scratch.store(toxic_labels.union(ordinary_labels)))
        sample_df = scratch.store(
            documents.select("doc_id", "text").join(sampled_labels, "doc_id")
        )
        counts = scratch.store(_continuation_counts(sample_df, settings.order))
        class_totals = counts.agg(*map(F.sum, _CLASSES)).first()
        if not all(class_totals):
            return ToxicityModel([], threshold=np.inf)

        class_priors = {
            name: total / sum(class_totals)
            for name, total in zip(_CLASSES, class_totals)
        }
        levels = [
            _estimate_ngram_probabilities(counts, order, class_priors, settings)
            for order in range(1, settings.order + 1)
        ]
        model = ToxicityModel(_build_lookup_tables(levels))
        margins = (
            model.margins(sample_df)
            .groupBy("doc_id", "is_toxic")
            .agg(F.max("margin").alias("margin"))
            .toArrow()
        )
    return replace(
        model,
        **_fit_calibration(
            margins["margin"].to_numpy(), margins["is_toxic"].to_numpy()
        ),
    )


def _split_into_subwords(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Split each word, including its trailing space, and return the subwords and the word boundary offsets."""
    lengths = words.ends - words.starts + 1
    counts = (lengths + _SUBWORD_BYTES - 1) // _SUBWORD_BYTES
    offsets = segment_positions(counts) * _SUBWORD_BYTES
    bounds = lengths_to_offsets(counts)
    sizes = np.minimum(np.repeat(lengths, counts) - offsets, _SUBWORD_BYTES)
    subwords = words.leading_bytes(np.repeat(words.starts, counts) + offsets, sizes)
    subwords[bounds[:-1]] |= _WORD_START_FLAG
    return subwords, bounds


def _lag_within_text(
    values: np.ndarray, text_bounds: np.ndarray, fill_value: int
) -> np.ndarray:
    """Lag values by one position within each text, using ``fill_value`` for the first position."""
    shifted = np.roll(values, 1)
    shifted[text_bounds[text_bounds < len(values)]] = fill_value
    return shifted


def _extend_context_hashes(contexts: np.ndarray, subwords: np.ndarray) -> np.ndarray:
    """Compute n-gram hashes from their context hashes and final subwords."""
    return (contexts + np.uint64(1)) * np.uint64(0xD1342543DE82EF95) + subwords


def _compute_margins(
    texts: list[bytes], tables: list[tuple[pd.Index, np.ndarray]]
) -> list[np.ndarray]:
    words = TokenizedTexts(texts, SPLIT_ON_PUNCTUATION_LOWER)
    subwords, word_bounds = _split_into_subwords(words)
    bounds = word_bounds[words.bounds]

    probs = np.full((2, len(subwords)), 0.5 / _WORD_START_FLAG, np.float32)
    contexts = np.zeros_like(subwords)
    context_indices = np.zeros(len(subwords), np.int64)
    for (_, lower_order_values), (index, values) in zip(tables, tables[1:]):
        ngrams = _extend_context_hashes(contexts, subwords)
        ngram_indices = index.get_indexer(ngrams)
        probs *= lower_order_values[2:].take(context_indices, axis=1)
        probs += values[:2].take(ngram_indices, axis=1)
        contexts = _lag_within_text(ngrams, bounds, 0)
        context_indices = _lag_within_text(ngram_indices, bounds, -1)
    num_subwords = np.diff(bounds)
    return [
        segment_sums(np.log(probs[0] / probs[1]), bounds) / np.maximum(num_subwords, 1),
        num_subwords,
    ]


def _continuation_counts(sample_df: DataFrame, order: int) -> DataFrame:
    """Count the distinct word pairs preceding each n-gram, per class. ``back_0`` is the n-gram's last subword."""
    ngram_cols = [f"back_{lag}" for lag in range(order)]

    def extract_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = TokenizedTexts(get_text_bytes(batch), SPLIT_ON_PUNCTUATION_LOWER)
            subwords, word_bounds = _split_into_subwords(words)
            bounds = word_bounds[words.bounds]
            columns = [subwords.astype(np.int32)]
            while len(columns) < order:
                columns.append(_lag_within_text(columns[-1], bounds, 0))
            previous_words = _lag_within_text(words.hashes, words.bounds, 0)
            pair_hashes = _extend_context_hashes(
                _lag_within_text(previous_words, words.bounds, 0), previous_words
            ).astype(np.int32)
            is_toxic = np.repeat(
                batch["is_toxic"].to_numpy(zero_copy_only=False), np.diff(bounds)
            )
            columns += [np.repeat(pair_hashes, np.diff(word_bounds)), is_toxic]
            yield pa.record_batch(columns, [*ngram_cols, "after", "is_toxic"])

    ddl = ", ".join(
        [*(f"{name} int" for name in ngram_cols), "after int, is_toxic boolean"]
    )
    continuations = sample_df.mapInArrow(extract_ngrams, ddl).distinct()
    return continuations.groupBy(ngram_cols).agg(
        F.count_if("is_toxic").alias("toxic"),
        F.expr("count_if(NOT is_toxic) AS ordinary"),
    )


def _estimate_ngram_probabilities(
    counts: DataFrame,
    order: int,
    class_priors: dict[str, float],
    settings: ToxicitySettings,
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return per-class discounted probabilities of retained n-grams and context backoff weights for one order."""
    *context_cols, token_col = (f"back_{lag}" for lag in reversed(range(order)))
    ngrams = counts.groupBy(*context_cols, token_col).agg(
        *(F.sum(name).alias(name) for name in _CLASSES)
    )
    total = F.col("toxic") + F.col("ordinary")
    is_frequent = total >= _find_count_threshold(
        ngrams.groupBy(total).count(), settings.max_ngrams
    )
    is_distinctive = _is_overrepresented(
        *_CLASSES, class_priors, settings
    ) | _is_overrepresented(*reversed(_CLASSES), class_priors, settings)

    class_counts = {
        name: F.when(is_distinctive, F.col(name)).otherwise(total * class_priors[name])
        for name in _CLASSES
    }
    discounted_counts = {
        f"{name}_left": F.when(
            is_frequent, F.greatest(class_counts[name] - class_priors[name], F.lit(0))
        )
        for name in _CLASSES
    }
    ngrams = ngrams.withColumns(class_counts | discounted_counts)
    contexts = ngrams.groupBy(context_cols).agg(
        *(F.sum(name).alias(name) for name in class_counts | discounted_counts)
    )
    ngrams, contexts = (
        df.where("toxic_left IS NOT NULL").toArrow().to_pandas()
        for df in (ngrams, contexts)
    )

    def hash_columns(pdf: pd.DataFrame, columns: list[str]) -> np.ndarray:
        initial_hashes = np.zeros(len(pdf), np.uint64)
        return (
            _extend_context_hashes(
                hash_columns(pdf, columns[:-1]), pdf[columns[-1]].to_numpy(np.uint64)
            )
            if columns
            else initial_hashes
        )

    contexts.index = hash_columns(contexts, context_cols)
    totals = contexts[list(class_counts)] + _BACKOFF_COUNTS * pd.Series(class_priors)
    discounted_probs = (
        ngrams[list(discounted_counts)].to_numpy()
        / totals.loc[hash_columns(ngrams, context_cols)].to_numpy()
    )
    return (
        pd.DataFrame(
            discounted_probs, hash_columns(ngrams, [*context_cols, token_col])
        ),
        1 - contexts[list(discounted_counts)].to_numpy() / totals,
    )


def _find_count_threshold(count_frequencies: DataFrame, max_ngrams: int) -> int:
    """Return the lowest count threshold above 1 that retains at most ``max_ngrams`` n-grams.

    The histogram is safe to collect: counts that sum to n have fewer than 2 * sqrt(n) distinct values.
    """
    num_retained = 0
    for count, num_ngrams in sorted(count_frequencies.collect(), reverse=True):
        num_retained += num_ngrams
        if num_retained > max_ngrams:
            return count + 1
    return 2


def _is_overrepresented(
    target_class: str,
    other_class: str,
    class_priors: dict[str, float],
    settings: ToxicitySettings,
) -> Column:
    """Check with a G-test whether an n-gram's count in ``target_class`` exceeds that expected at ``min_odds``."""
    expected_share = (
        settings.min_odds
        * class_priors[target_class]
        / (settings.min_odds * class_priors[target_class] + class_priors[other_class])
    )
    total = F.col(target_class) + F.col(other_class)

    def g_test_term(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)

    g_statistic = 2 * (
        g_test_term(F.col(target_class), total * expected_share)
        + g_test_term(F.col(other_class), total * (1 - expected_share))
    )
    return (F.col(target_class) > total * expected_share) & (
        g_statistic >= settings.min_evidence
    )


def _build_lookup_tables(
    levels: list[tuple[pd.DataFrame, pd.DataFrame]],
) -> list[tuple[pd.Index, np.ndarray]]:
    """Store each context's backoff weights with the matching lower-order n-gram, so one lookup returns both."""
    empty_pdf = pd.DataFrame(np.zeros((0, 2)), np.zeros(0, np.uint64))
    probabilities, backoffs = zip(*levels)
    tables = []
    for ngram_probs, backoff_weights in zip(
        (empty_pdf, *probabilities), (*backoffs, empty_pdf)
    ):
        index = ngram_probs.index.union(backoff_weights.index)
        values = np.hstack(
            (
                ngram_probs.reindex(index, fill_value=0),
                backoff_weights.reindex(index, fill_value=1),
            )
        )
        tables.append(
            (
                index,
                np.ascontiguousarray(np.vstack((values, [0, 0, 1, 1])).T, np.float32),
            )
        )
    return tables


def _fit_calibration(margins: np.ndarray, is_toxic: np.ndarray) -> dict[str, float]:
    """Find the positive threshold that minimizes errors, and a scale that scores the median toxic text near 0.95."""
    unique_margins = np.unique(np.append(margins[margins > 0], 0))
    thresholds = np.append(
        (unique_margins[:-1] + unique_margins[1:]) / 2, unique_margins[-1] + 1
    )
    toxic_margins = np.sort(margins[is_toxic])
    ordinary_margins = np.sort(margins[~is_toxic])
    threshold = thresholds[
        np.argmin(
            np.searchsorted(toxic_margins, thresholds)
            - np.searchsorted(ordinary_margins, thresholds)
        )
    ]
    return {
        "threshold": float(threshold),
        "scale": float(max(np.median(toxic_margins) - threshold, threshold) / 3),
    }
