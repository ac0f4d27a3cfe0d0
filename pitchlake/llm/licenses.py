"""License detection using the Dice coefficient between sets of word bigrams.

A license can be one sentence on a long page or an entire file, so passages of several sizes are compared with the
templates. Two sets can only reach the threshold if their sizes are close, which prunes most templates for each passage.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from pitchlake.llm.arrays import lengths_to_offsets, distinct, segment_positions
from pitchlake.llm.corpus import map_texts
from pitchlake.llm.license_templates import LicenseTemplate, build_default_templates
from pitchlake.llm.words import SPLIT_ON_PUNCTUATION_LOWER, TokenizedTexts

_MATCHES_SCHEMA = "matches array<struct<license: string, category: string, dice: double, start: long, end: long>>"

# Templates are serialized with every task, so their size is capped. All SPDX licenses total about 5 MB.
MAX_TEMPLATE_BYTES = 16 << 20
# Maximum gap of non-template words within a license, such as a copyright holder's name.
_MAX_GAP_WORDS = 12
_ROUNDING_TOLERANCE = 1e-9
# This phrase ends the copyright line of many licenses, where it does not count as a second license.
_ALL_RIGHTS_RESERVED_ID = "LicenseRef-All-Rights-Reserved"


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    threshold: float = 0.85,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``matches`` (``license``, ``category``, ``dice`` and byte range), best first.

    Text is normalized by dropping ASCII punctuation and lowercasing A-Z. Candidate passages are sentences, lines,
    paragraphs, the whole text, regions dense in template bigrams, and template-sized sentence runs and sliding word
    windows within those regions. Each passage matches its most similar template if the score reaches ``threshold``,
    with ties broken by license name. When matches overlap, the one sharing the most bigrams with its template is
    kept, unless it spans two licenses that match individually.

    Rows are scanned independently, so null ids, duplicate ids and duplicate rows pass through. A null or empty text
    has no matches. Texts are never truncated. Empty input produces an empty result.
    """
    matcher = _TemplateMatcher(
        build_default_templates() if templates is None else templates, threshold
    )
    return map_texts(
        documents.select("doc_id", "text"),
        lambda texts: [matcher.matches(texts)],
        _MATCHES_SCHEMA,
    )


class _TemplateMatcher:
    """Matches passages against the templates' bigram sets, which are sorted by ascending size."""

    def __init__(self, templates: Sequence[LicenseTemplate], threshold: float):
        texts = [template.text.encode() for template in templates]
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        if sum(map(len, texts)) > MAX_TEMPLATE_BYTES:
            raise ValueError(
                f"the templates must not exceed {MAX_TEMPLATE_BYTES} bytes"
            )
        words = TokenizedTexts(texts, SPLIT_ON_PUNCTUATION_LOWER)
        if not len(texts) or words.counts.min() < 2:
            raise ValueError(
                "there must be a template, and each needs at least two words"
            )

        bigrams = words.grams(2)
        template_sets = [
            frozenset(bigrams[start : stop - 1].tolist())
            for start, stop in zip(words.bounds, words.bounds[1:])
        ]
        entries = (
            (template_set, template.license, template.category)
            for template_set, template in zip(template_sets, templates)
        )
        self._templates = sorted(entries, key=lambda entry: len(entry[0]))
        self._sizes = [len(template_set) for template_set, _, _ in self._templates]
        self._lengths = dict(zip(template_sets, (words.counts - 1).tolist()))
        self._known = pd.Index(distinct(bigrams[words.fits(2)]))
        self._threshold = threshold
        # In any match, the smaller set and the intersection are both at least this fraction of the larger set.
        self._least_share = threshold / (2 - threshold) - _ROUNDING_TOLERANCE

    def matches(self, texts: list[bytes]) -> list[list[tuple]]:
        """Return the license matches for each text."""
        words = TokenizedTexts(texts, SPLIT_ON_PUNCTUATION_LOWER)
        bigrams = words.grams(2)
        hit_positions = np.flatnonzero(
            (self._known.get_indexer(bigrams) >= 0) & words.fits(2)
        )
        passages_by_type = list(_find_candidate_passages(words, hit_positions))
        *structural_passages, dense_regions = (
            set(self._promising(bigrams, hit_positions, *bounds))
            for bounds in passages_by_type
        )
        subspans = (
            subspan
            for region in dense_regions
            for subspan in self._parts(bigrams, passages_by_type[0][0], *region)
        )

        best_dice_by_template = defaultdict(lambda: np.zeros(len(words)))
        subspan_matches = []
        for (
            shared_count,
            dice,
            license_id,
            category,
            template_set,
            first,
            last,
        ) in self._similar(bigrams, set(subspans)):
            if not best_dice_by_template[template_set][first : last + 1].any():
                best_dice_by_template[template_set][first : last + 1] = dice
                subspan_matches.append(
                    (shared_count, dice, license_id, category, first, last)
                )
        match_id_by_word = np.zeros(len(words), np.int64)
        for match_id, (_, _, license_id, _, first, last) in enumerate(
            _select_non_overlapping_matches(len(words), subspan_matches), start=1
        ):
            if license_id != _ALL_RIGHTS_RESERVED_ID:
                match_id_by_word[first : last + 1] = match_id

        # A passage that extends into the next license may share an extra bigram by chance and would mask that license.
        passage_matches = []
        for (
            shared_count,
            dice,
            license_id,
            category,
            template_set,
            first,
            last,
        ) in self._similar(bigrams, dense_regions.union(*structural_passages)):
            span = slice(first, last + 1)
            if (
                np.count_nonzero(distinct(match_id_by_word[span])) < 2
                or dice >= best_dice_by_template[template_set][span].max()
            ):
                passage_matches.append(
                    (shared_count, dice, license_id, category, first, last)
                )

        matches = [[] for _ in texts]
        for (
            _,
            dice,
            license_id,
            category,
            first,
            last,
        ) in _select_non_overlapping_matches(
            len(words), passage_matches, subspan_matches
        ):
            text_start = words.text_starts[words.owners[first]]
            byte_range = (
                words.starts[first] - text_start,
                words.ends[last] - text_start,
            )
            matches[words.owners[first]].append(
                (license_id, category, dice, *byte_range)
            )
        return matches

    def _promising(
        self,
        bigrams: np.ndarray,
        hit_positions: np.ndarray,
        first_indices: np.ndarray,
        last_indices: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Return the first and last word indices of the passages that have enough template bigrams for their size."""
        hit_counts = np.searchsorted(hit_positions, last_indices) - np.searchsorted(
            hit_positions, first_indices
        )
        is_candidate = hit_counts >= self._least_share * self._sizes[0]
        first_indices = first_indices[is_candidate]
        last_indices = last_indices[is_candidate]
        hit_counts = hit_counts[is_candidate]

        passage_ids = np.repeat(
            np.arange(len(first_indices)), last_indices - first_indices
        )
        keys = (
            passage_ids.view(np.uint64) << 32
            | bigrams[
                first_indices[passage_ids]
                + segment_positions(last_indices - first_indices)
            ]
            >> 32
        )
        min_set_sizes = np.bincount(
            (distinct(keys) >> 32).view(np.int64), minlength=len(first_indices)
        )
        is_candidate = hit_counts >= self._least_share * min_set_sizes
        return zip(
            first_indices[is_candidate].tolist(), last_indices[is_candidate].tolist()
        )

    def _parts(
        self, bigrams: np.ndarray, sentence_starts: np.ndarray, first: int, last: int
    ) -> Iterator[tuple[int, int]]:
        """Yield a region's sentence runs and sliding windows that fit a template's size and share enough of its bigrams."""
        region_bigrams = bigrams[first:last].tolist()
        region_set = frozenset(region_bigrams)
        if self._lengths.get(region_set) == len(region_bigrams):
            return
        sentence_offsets = (
            sentence_starts[
                slice(*np.searchsorted(sentence_starts, [first, last], "right"))
            ]
            - first
        )
        run_starts = np.append(0, sentence_offsets)
        run_ends = np.append(sentence_offsets - 1, len(region_bigrams))
        for template_set, length in self._lengths.items():
            min_hits = self._least_share * len(template_set)
            if len(region_set & template_set) < min_hits:
                continue
            low, high = np.searchsorted(
                run_ends,
                [run_starts + min_hits, run_starts + length / self._least_share],
            )
            window_starts = np.arange(len(region_bigrams) - length + 1)
            starts = np.append(np.repeat(run_starts, high - low), window_starts)
            stops = np.append(
                run_ends[np.repeat(low, high - low) + segment_positions(high - low)],
                window_starts + length,
            )
            cumulative_hits = lengths_to_offsets(
                [bigram in template_set for bigram in region_bigrams]
            )
            is_candidate = cumulative_hits[stops] - cumulative_hits[starts] >= min_hits
            yield from zip(
                (first + starts[is_candidate]).tolist(),
                (first + stops[is_candidate]).tolist(),
            )

    def _similar(
        self, bigrams: np.ndarray, passages: set[tuple[int, int]]
    ) -> list[tuple]:
        """Return the best template and word range of each matching passage, sorted by descending Dice score."""
        matches = [
            (*best, first, last)
            for first, last in passages
            if (best := self._best_template(frozenset(bigrams[first:last].tolist())))
        ]
        return sorted(matches, key=lambda match: (-match[1], match[-2:]))

    def _best_template(
        self, bigrams: frozenset[int]
    ) -> tuple[int, float, str, str, frozenset[int]] | None:
        """Return the best template's shared count, Dice score, license, category and bigram set, or None if below the threshold."""
        low = bisect_left(self._sizes, len(bigrams) * self._least_share)
        high = bisect_right(self._sizes, len(bigrams) / self._least_share)
        matches = []
        for template_set, license_id, category in self._templates[low:high]:
            shared_count = len(bigrams & template_set)
            if (
                dice := 2 * shared_count / (len(bigrams) + len(template_set))
            ) >= self._threshold:
                matches.append((shared_count, dice, license_id, category, template_set))
        return min(matches, key=lambda match: (-match[1], match[2]), default=None)


def _select_non_overlapping_matches(
    word_count: int, *match_groups: list[tuple]
) -> Iterator[tuple]:
    """Greedily select non-overlapping matches, ranked by shared bigram count, then group order, then Dice score."""
    ranked = sorted(
        (-candidate[0], group_index, -candidate[1], candidate)
        for group_index, group in enumerate(match_groups)
        for candidate in group
    )
    is_covered = np.zeros(word_count, bool)
    for *_, match in ranked:
        first, last = match[-2:]
        if not is_covered[first : last + 1].any():
            is_covered[first : last + 1] = True
            yield match


def _find_candidate_passages(
    words: TokenizedTexts, hit_positions: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield first and last word indices for each passage type: sentences, lines, paragraphs, texts and dense regions."""
    text_bytes = np.frombuffer(words.joined, np.uint8)
    line_ends = np.flatnonzero(text_bytes == ord("\n"))
    terminator_positions = np.flatnonzero(
        (text_bytes == ord(".")) | (text_bytes == ord("!")) | (text_bytes == ord("?"))
    )

    line_starts = np.searchsorted(words.starts, line_ends)
    sentence_starts = np.append(
        line_starts,
        np.searchsorted(
            words.starts,
            terminator_positions[text_bytes[terminator_positions + 1] == ord(" ")],
        ),
    )
    paragraph_starts = line_starts[1:][line_starts[1:] == line_starts[:-1]]
    for passage_starts in (
        sentence_starts,
        line_starts,
        paragraph_starts,
        words.bounds,
    ):
        offsets = distinct(np.append(passage_starts, words.bounds))
        yield offsets[:-1], offsets[1:] - 1

    consecutive_hits = hit_positions[:-1][np.diff(hit_positions) == 1]
    gaps = np.flatnonzero(
        np.diff(consecutive_hits, prepend=-np.inf, append=np.inf) > _MAX_GAP_WORDS
    )
    offsets = distinct(np.append(gaps, np.searchsorted(consecutive_hits, words.bounds)))
    yield consecutive_hits[offsets[:-1]], consecutive_hits[offsets[1:] - 1] + 2
