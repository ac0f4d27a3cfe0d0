"""Vectorized word tokenization for batches of UTF-8 texts.

Each word is represented by a 64-bit hash of its bytes, so operators compare integers and avoid per-word strings.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import xxhash

from pitchlake.llm.arrays import lengths_to_offsets, mix64

_SPACE = ord(" ")
_WHITESPACE = b" \t\n\v\f\r"
_NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Tokenization modes: byte translation tables that map each separator to a space. Lowercasing applies only to A-Z.
SPLIT_ON_WHITESPACE = bytes.maketrans(_WHITESPACE, b" " * len(_WHITESPACE))
SPLIT_ON_WHITESPACE_LOWER = SPLIT_ON_WHITESPACE.lower()
SPLIT_ON_PUNCTUATION_LOWER = bytes.maketrans(
    _NOT_ALPHANUMERIC, b" " * len(_NOT_ALPHANUMERIC)
).lower()

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


class TokenizedTexts:
    """The words in a batch of texts, in order. Byte offsets refer to ``joined``, the newline-terminated texts.

    Text ``i`` starts at byte ``text_starts[i]`` and spans words ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
    """

    def __init__(self, texts: Sequence[bytes], translation_table: bytes):
        self.joined = b"\n".join([*texts, b" " * 8])
        self._spaced = self.joined.translate(translation_table)
        in_word = np.frombuffer(self._spaced, np.uint8) != _SPACE
        edges = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = edges[::2].copy()
        self.ends = edges[1::2].copy()
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word, computed in eight-byte chunks."""
        starts = self.starts
        lengths = self.ends - self.starts
        hashes = mix64(
            self.leading_bytes(starts, lengths)
            + lengths.view(np.uint64) * _HASH_MULTIPLIER
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ self.leading_bytes(starts[pending] + offset, remaining_bytes)
            )
            pending = pending[remaining_bytes > 8]
        for word_index in pending:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self._spaced[starts[word_index] : self.ends[word_index]]
            )
        return hashes

    def leading_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Pack up to the first eight bytes of each range into a little-endian integer."""
        uint64_view = np.ndarray(
            len(self._spaced) - 7, "<u8", self._spaced, strides=(1,)
        )
        return uint64_view[starts] & _PREFIX_BYTE_MASKS.take(lengths, mode="clip")

    def grams(self, size: int) -> np.ndarray:
        """Hash the n-gram of ``size`` words starting at each word. Valid only where :meth:`fits` is true."""
        return ngram_hashes(
            np.concatenate((self.hashes, np.zeros(size - 1, np.uint64))), size
        )

    def fits(self, size: int) -> np.ndarray:
        """Return a mask of the start positions where an n-gram of ``size`` words stays within one text."""
        is_valid = np.ones(len(self), bool)
        for offset in range(1, size):
            is_valid[self.bounds[1:][self.counts >= offset] - offset] = False
        return is_valid


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``size`` hashes."""
    num_ngrams = max(len(hashes) - size + 1, 0)
    combined = hashes[:num_ngrams].copy()
    for offset in range(1, size):
        combined *= _HASH_MULTIPLIER
        combined += hashes[offset : offset + num_ngrams]
    return mix64(combined)
