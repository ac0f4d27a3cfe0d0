"""Suffix array construction with DC3, the difference cover modulo 3 (Kärkkäinen, Sanders and Burkhardt, 2006)."""

from __future__ import annotations

import numpy as np

from pitchlake.llm.arrays import run_start_mask


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start index of every suffix of a sequence of positive integers, in lexicographic suffix order."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    padded = np.concatenate((symbols, np.zeros(4, np.int64)))
    alphabet_size = int(padded.max()) + 1
    radix = max(alphabet_size, size + 2)
    pairs = padded[:-1] * alphabet_size + padded[1:]
    if alphabet_size * alphabet_size * radix >= 1 << 63:
        pairs = np.unique(pairs, return_inverse=True)[1]

    sample = _sort_sample_suffixes(pairs[:-1] * alphabet_size + padded[2:], size)
    ranks = np.zeros(size + 2, np.int64)
    ranks[sample] = np.arange(1, len(sample) + 1)
    one_symbol_keys = padded[:size] * radix + ranks[1:-1]
    two_symbol_keys = pairs[:size] * radix + ranks[2:]
    return _merge_suffixes(sample, one_symbol_keys, two_symbol_keys)


def _sort_sample_suffixes(triples: np.ndarray, size: int) -> np.ndarray:
    """Sort the sample suffixes, which start at positions 1 or 2 modulo 3.

    Each suffix is ranked by its first three symbols. If ranks tie, the rank sequence is suffix-sorted recursively.
    Its first half always ends in a padded triple, so comparisons never cross into the second half.
    """
    sample = np.concatenate((np.arange(1, size + 1, 3), np.arange(2, size, 3)))
    keys = triples[sample]
    order = np.argsort(keys)
    sorted_ranks = np.cumsum(run_start_mask(keys[order]))
    if sorted_ranks[-1] < len(sample):
        ranks = np.empty_like(sorted_ranks)
        ranks[order] = sorted_ranks
        order = build_suffix_array(ranks)
    return sample[order[1:] if size % 3 == 1 else order]


def _merge_suffixes(
    sample: np.ndarray, one_symbol_keys: np.ndarray, two_symbol_keys: np.ndarray
) -> np.ndarray:
    """Sort the suffixes at multiples of 3 and merge them into the sorted sample.

    Comparing one with a suffix at 1 modulo 3 takes one symbol, after which both are at sample positions and the
    sample ranks break ties. Comparing with a suffix at 2 modulo 3 takes two symbols.
    """
    non_sample = 3 * np.argsort(one_symbol_keys[::3])
    is_mod1 = sample - sample // 3 * 3 == 1
    positions = np.arange(len(non_sample))
    positions += np.searchsorted(
        one_symbol_keys[sample.compress(is_mod1)], one_symbol_keys[non_sample]
    )
    positions += np.searchsorted(
        two_symbol_keys[sample.compress(~is_mod1)], two_symbol_keys[non_sample]
    )

    merged = np.full(len(sample) + len(non_sample), -1)
    merged[positions] = non_sample
    merged[np.flatnonzero(merged < 0)] = sample
    return merged
