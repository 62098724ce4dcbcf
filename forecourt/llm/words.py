"""Split a block of texts into words and sliding windows of consecutive words."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from forecourt.llm.arrays import (
    byte_class,
    to_binary_array,
    dictionary_encode,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_parent_indices,
)

WHITE_SPACE = byte_class(b" \t\n\v\f\r")

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def chain_hash(prefix_hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Update each sequence's 64-bit hash with its next value."""
    mixed = prefix_hashes * _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed * _ODD_MULTIPLIER + values


@dataclass(frozen=True)
class Words:
    """Each word's index in ``vocabulary`` and byte range within its text. ``offsets`` marks the text boundaries."""

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Words:
        """Split ``texts`` into words, defined as maximal runs of bytes not in ``separators``."""
        data, text_offsets = flatten_bytes(texts)
        in_word = ~separators[data]
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        codes, vocabulary = dictionary_encode(
            to_binary_array(data[in_word], lengths_to_offsets(ends - starts))
        )
        offsets = np.searchsorted(starts, text_offsets)
        text_starts = np.repeat(text_offsets[:-1], np.diff(offsets))
        return cls(vocabulary, codes, starts - text_starts, ends - text_starts, offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_parent_indices(self.offsets)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.codes))

    def count_per_text(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected words in each text. ``selection`` is a boolean mask or an array of indices."""
        return np.bincount(self.owners[selection], minlength=len(self.counts))

    def window_codes(self, window_size: int) -> np.ndarray:
        """Dictionary-encode the window starting at each word. Codes are collision-free within the block.

        A window truncated by the end of its text only matches windows of the same length.
        """
        codes, current_size = self.codes, 1
        while current_size < window_size:
            step = min(current_size, window_size - current_size)
            next_codes = np.where(self.remaining > step, np.roll(codes, -step) + 1, 0)
            codes, _ = dictionary_encode(codes.astype(np.int64) << 32 | next_codes)
            current_size += step
        return codes

    def window_hashes(self, window_size: int) -> np.ndarray:
        """Like `window_codes`, but return 64-bit hashes that are comparable across blocks."""
        hashes = self._hashes
        for step in range(1, window_size):
            hashes = chain_hash(
                hashes, np.roll(self._hashes, -step) * (self.remaining > step)
            )
        return hashes

    def within_texts(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Re-encode per-word codes so that none is shared across texts. Also return each new code's text index."""
        codes, distinct = dictionary_encode(self.owners << 32 | codes)
        return codes, distinct.to_numpy() >> 32

    @cached_property
    def _hashes(self) -> np.ndarray:
        distinct = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )[self.codes]


def window_coverage_mask(
    window_starts: np.ndarray, window_ends: np.ndarray, num_words: int
) -> np.ndarray:
    """Return a boolean mask of the words covered by at least one window."""
    deltas = np.bincount(window_starts, minlength=num_words + 1) - np.bincount(
        window_ends, minlength=num_words + 1
    )
    return np.cumsum(deltas[:-1]) > 0
