"""Directly addressable codes (DACs): a variable-length integer encoding with random access.

Each value is split into chunks, least significant bits first. Level k holds the k-th chunk of every
value that has one, plus a continuation bitmap. A rank query on that bitmap, answered in constant
time by a small directory, gives the index of the value's chunk on the next level. See
Brisaboa, Ladra and Navarro, "DACs: Bringing direct access to variable-length codes" (2013).

Serialized format, in little-endian 64-bit words: the number of levels; each level's chunk width and
length; then each level's chunks followed, except on the last level, by its bitmap and rank directory.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from forecourt.llm.arrays import lengths_to_offsets

WORD = np.dtype("<u8")

_BITS_PER_RANK = 512
_WORDS_PER_RANK = _BITS_PER_RANK // 64


@dataclass(frozen=True)
class _Level:
    """One DAC level. Chunks are bit-packed into 64-bit words and never cross a word boundary."""

    width: int
    length: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, width: int, has_next: np.ndarray) -> _Level:
        chunks_per_word = 64 // width
        chunks = np.zeros(-(-len(values) // chunks_per_word), WORD)
        for slot in range(chunks_per_word):
            slot_chunks = values[slot::chunks_per_word].astype(WORD) & (
                (1 << width) - 1
            )
            chunks[: len(slot_chunks)] |= slot_chunks << (slot * width)
        bitmap = np.zeros(
            (
                _WORDS_PER_RANK * (len(values) // _BITS_PER_RANK + 1)
                if has_next.any()
                else 0
            ),
            WORD,
        )
        if len(bitmap):
            bitmap.view(np.uint8)[: -(-len(values) // 8)] = np.packbits(
                has_next, bitorder="little"
            )
        popcounts = (
            np.bitwise_count(bitmap)
            .reshape(-1, _WORDS_PER_RANK)
            .sum(axis=1, dtype=np.int64)
        )
        return cls(
            width,
            len(values),
            chunks,
            bitmap,
            lengths_to_offsets(popcounts)[:-1].astype(WORD),
        )

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        word_idx, slots = np.divmod(indices, 64 // self.width)
        return (
            self.chunks[word_idx] >> (slots * self.width).astype(WORD)
            & ((1 << self.width) - 1)
        ).astype(np.uint32)

    def chunks_between(self, start: int, stop: int) -> np.ndarray:
        chunks_per_word = 64 // self.width
        words = self.chunks[start // chunks_per_word : -(-stop // chunks_per_word)]
        unpacked = np.empty((len(words), chunks_per_word), np.uint32)
        for slot in range(chunks_per_word):
            unpacked[:, slot] = words >> (slot * self.width) & ((1 << self.width) - 1)
        return unpacked.ravel()[start % chunks_per_word :][: stop - start]

    def goes_on_at(self, indices: np.ndarray) -> np.ndarray:
        return (self.bitmap[indices >> 6] >> (indices & 63).astype(WORD) & 1).astype(
            bool
        )

    def goes_on_between(self, start: int, stop: int) -> np.ndarray:
        bits = np.unpackbits(
            self.bitmap.view(np.uint8)[start // 8 : -(-stop // 8)], bitorder="little"
        )
        return bits[start % 8 :][: stop - start].view(bool)

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the set bits before each index."""
        blocks, bit_offsets = np.divmod(indices, _BITS_PER_RANK)
        prefix_lengths = np.clip(
            bit_offsets[:, None] - 64 * np.arange(_WORDS_PER_RANK), 0, 64
        ).astype(WORD)
        words = self.bitmap.reshape(-1, _WORDS_PER_RANK)[blocks]
        prefix_bits = np.where(
            prefix_lengths > 0, words << ((64 - prefix_lengths) & 63), 0
        )
        return (
            self.directory[blocks] + np.bitwise_count(prefix_bits).sum(axis=1)
        ).astype(np.int64)


@dataclass(frozen=True)
class AddressableCodes:
    """A DAC-encoded sequence of unsigned 32-bit integers."""

    levels: tuple[_Level, ...]

    @classmethod
    def of(cls, values: np.ndarray) -> AddressableCodes:
        """Encode ``values`` using the chunk widths that minimize the encoded size."""
        levels = []
        for width in optimal_chunk_widths(values):
            has_next = values >= 1 << width
            levels.append(_Level.of(values, width, has_next))
            values = values.take(np.flatnonzero(has_next)) >> width
        return cls(tuple(levels))

    @classmethod
    def from_words(cls, words: np.ndarray) -> AddressableCodes:
        """Deserialize without copying, so a memory-mapped file is read only where it is accessed."""
        n_levels = int(words[0])
        levels, offset = [], 1 + 2 * n_levels
        for level_number, (width, length) in enumerate(
            words[1:offset].reshape(-1, 2).tolist(), 1
        ):
            n_blocks = length // _BITS_PER_RANK + 1 if level_number < n_levels else 0
            bounds = offset + lengths_to_offsets(
                [-(-length // (64 // width)), n_blocks * _WORDS_PER_RANK, n_blocks]
            )
            levels.append(_Level(width, length, *np.split(words, bounds)[1:4]))
            offset = bounds[-1]
        return cls(tuple(levels))

    def to_words(self) -> np.ndarray:
        header = [
            len(self.levels),
            *(size for level in self.levels for size in (level.width, level.length)),
        ]
        sections = (
            section
            for level in self.levels
            for section in (level.chunks, level.bitmap, level.directory)
        )
        return np.concatenate([np.array(header, WORD), *sections])

    def __len__(self) -> int:
        return self.levels[0].length

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Decode the values at ``indices``. Each lookup reads a few words per level, regardless of position."""
        indices = np.asarray(indices, np.int64)
        if len(indices) and not 0 <= indices.min() <= indices.max() < len(self):
            raise IndexError(f"places must lie in 0 to {len(self) - 1}")
        level, *next_levels = self.levels
        values = level.chunks_at(indices)
        if next_levels:
            has_next = level.goes_on_at(indices)
            values[has_next] |= (
                AddressableCodes(tuple(next_levels)).at(level.rank(indices[has_next]))
                << level.width
            )
        return values

    def between(self, start: int, stop: int) -> np.ndarray:
        """Decode the values in ``[start, stop)``, whose chunks are contiguous on every level."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"the range must lie in 0 to {len(self)}")
        level, *next_levels = self.levels
        values = level.chunks_between(start, stop)
        if next_levels:
            continued = np.flatnonzero(level.goes_on_between(start, stop))
            (offset,) = level.rank(np.array([start]))
            values[continued] |= (
                AddressableCodes(tuple(next_levels)).between(
                    offset, offset + len(continued)
                )
                << level.width
            )
        return values


def optimal_chunk_widths(values: np.ndarray) -> tuple[int, ...]:
    """Find the chunk widths that minimize the encoded size, by dynamic programming from the highest bit down."""
    n_bits = max(int(values.max(initial=0)).bit_length(), 1)
    flag_bits = 1 + 1 / _WORDS_PER_RANK
    best = {n_bits: (0.0, ())}
    for low in reversed(range(n_bits)):
        n_chunks = np.count_nonzero(values >= 1 << low) if low else len(values)
        best[low] = min(
            (
                n_chunks * (64 / (64 // (high - low)) + flag_bits * (high < n_bits))
                + cost,
                (high - low, *widths),
            )
            for high, (cost, widths) in best.items()
        )
    return best[0][1]
