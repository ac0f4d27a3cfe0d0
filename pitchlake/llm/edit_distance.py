"""Bounded Levenshtein distance for small thresholds, using Hyyrö's banded variant of Myers' bit-parallel algorithm."""

from __future__ import annotations


def is_within_edit_distance(source: str, target: str, max_distance: int) -> bool:
    """Return whether two strings differ by at most ``max_distance`` code point insertions, deletions and substitutions.

    Such an alignment must stay within ``max_distance`` diagonals of the main diagonal. Each column of that band is
    encoded as two bit vectors, marking the vertical deltas of +1 and -1, and the band shifts down one row per step.
    """
    distance = abs(len(source) - len(target))
    if distance > max_distance:
        return False
    common_length = _common_prefix_length(source, target)
    source = source[common_length:][::-1]
    target = target[common_length:][::-1]
    common_length = _common_prefix_length(source, target)
    source = source[common_length:]
    target = target[common_length:]

    band_mask = (1 << 2 * max_distance + 1) - 1
    last_row_bit = 1 << 2 * max_distance
    final_diagonal_bit = 1 << max_distance + len(source) - len(target)
    vertical_neg = (1 << max_distance) - 1
    vertical_pos = band_mask & ~vertical_neg
    # Maps each character to the row where it last entered the band and its match bitmask at that row.
    match_masks: dict[str, tuple[int, int]] = {}

    def get_match_mask(character: str, row: int) -> int:
        last_seen_row, mask = match_masks.get(character, (row, 0))
        return mask >> row - last_seen_row

    for row in range(len(target) + max_distance):
        if row < len(source):
            match_masks[source[row]] = (
                row,
                get_match_mask(source[row], row) | last_row_bit,
            )
        if row < max_distance:
            continue
        match_mask = get_match_mask(target[row - max_distance], row)
        diagonal_zero = (
            ((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos
            | match_mask
            | vertical_neg
        ) & band_mask
        distance += not diagonal_zero & final_diagonal_bit
        if distance > max_distance:
            return False
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = diagonal_zero & vertical_pos
        vertical_neg = diagonal_zero >> 1 & horizontal_pos
        vertical_pos = (
            horizontal_neg | ~(diagonal_zero >> 1 | horizontal_pos)
        ) & band_mask
    return True


def _common_prefix_length(source: str, target: str) -> int:
    """Return the length of the common prefix, using binary search to compare whole slices at a time."""
    low, high = 0, min(len(source), len(target))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if source[low:middle] == target[low:middle]
            else (low, middle - 1)
        )
    return low
