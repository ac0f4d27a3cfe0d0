"""Executor-side NumPy helpers shared by several operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on every input bit."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment, given the segment lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element in each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. On hashes this is several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def argsort_hash_runs(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of 64-bit hashes and the :func:`run_start_mask` of the sorted hashes.

    Sorting the hashes with their indices packed into the low bits is several times faster than ``np.argsort``. Only
    hashes with identical high bits can end up out of order, and a second sort fixes those cheaply.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.min_scalar_type(len(hashes)))
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        fixup_order = np.argsort(sorted_hashes, kind="stable")
        order = order[fixup_order]
        sorted_hashes = sorted_hashes[fixup_order]
    return order, run_start_mask(sorted_hashes)


def dense_rank_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each 64-bit hash, i.e. its index in the output of :func:`distinct`."""
    order, is_run_start = argsort_hash_runs(hashes)
    is_run_start[:1] = False
    ranks = np.empty(len(hashes), np.min_scalar_type(len(hashes)))
    ranks[order] = np.cumsum(is_run_start, dtype=ranks.dtype)
    return ranks


class SortedHashIndex:
    """Index of sorted, distinct 64-bit hashes. They are uniformly distributed, so high bits approximate position."""

    def __init__(self, hashes: np.ndarray):
        prefix_bits = len(hashes).bit_length() + 1
        self._hashes = np.append(hashes, ~np.uint64(0))
        self._shift = 64 - prefix_bits
        bucket_sizes = np.bincount(
            (hashes >> self._shift).view(np.int64) + 1, minlength=1 << prefix_bits
        )
        self._starts = np.cumsum(bucket_sizes).astype(np.min_scalar_type(len(hashes)))

    def places_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each hash in ``keys``, or one past the last index if it is not found."""
        indices = self._starts.take((keys >> self._shift).view(np.int64)).astype(
            np.int64
        )
        candidates = self._hashes.take(indices)
        pending = np.flatnonzero(candidates < keys)
        while len(pending):
            indices[pending] = next_indices = indices[pending] + 1
            candidates[pending] = next_hashes = self._hashes.take(next_indices)
            pending = pending[next_hashes < keys[pending]]
        return np.maximum(
            indices, (candidates != keys) * (len(self._hashes) - 1), out=indices
        )


def rolling_reduce(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the rolling minimum or maximum over ``width`` consecutive values in O(log width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = ufunc(values[:-step], values[step:])
        current_width += step
    return values


def window_coverage_mask(window_starts: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the positions covered by windows of ``width`` that begin where ``window_starts`` is true."""
    return rolling_reduce(
        np.maximum, np.concatenate((np.zeros(width - 1, bool), window_starts)), width
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Split ``values`` at ``offsets`` into an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
