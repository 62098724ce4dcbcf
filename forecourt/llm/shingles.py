"""Min-max hash signatures and exact Jaccard comparison for sets of word shingles.

Under a random permutation, two sets have the same minimum with probability equal to their
Jaccard similarity, and likewise for the maximum. Keeping both yields two signature values per
permutation. See Ji, Li, Yan, Tian and Zhang, "Min-max hash for Jaccard similarity" (2013).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.arrays import to_list_array, lengths_to_offsets, to_struct_array
from forecourt.llm.words import Words, chain_hash

_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class Similarity:
    """Similarity settings. Texts match if their shingle sets have a Jaccard similarity of at least ``percent``.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words is a single shingle; one without words has no shingles and matches nothing.
    The number of LSH bands, each of ``band_rows`` values, is chosen so that the false negative
    probability for a pair exactly at the threshold is at most ``miss_rate``.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 6
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.band_rows) < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"settings out of range: {self}")

    @property
    def permutations(self) -> int:
        """Number of permutations. Every ``band_rows`` of them fill two bands: one of minima and one of maxima."""
        band_miss_prob = 1 - (self.percent / 100) ** self.band_rows
        min_bands = (
            math.log(self.miss_rate) / math.log(band_miss_prob) if band_miss_prob else 1
        )
        return math.ceil(min_bands / 2) * self.band_rows

    def sign(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's distinct shingle count (``n_shingles``) and LSH band hashes (``bands``)."""
        words, start_mask = self._shingle_starts(texts)
        text_ids, _ = self._distinct_shingles(words, start_mask)
        n_bands = 2 * self.permutations // self.band_rows
        signatures = self.extremes(words, start_mask).reshape(
            n_bands, self.band_rows, np.count_nonzero(words.counts)
        )
        band_hashes = np.arange(1, n_bands + 1, dtype=np.uint64)[:, None]
        for row in range(self.band_rows):
            band_hashes = chain_hash(band_hashes, signatures[:, row])
        return to_struct_array(
            n_shingles=np.bincount(text_ids, minlength=len(texts)),
            bands=to_list_array(
                band_hashes.T.ravel().view(np.int64), n_bands * (words.counts > 0)
            ),
        )

    def shingle_hashes(self, texts: pa.Array) -> pa.ListArray:
        """Return a 64-bit hash of every shingle in each text, including duplicates."""
        words, start_mask = self._shingle_starts(texts)
        return to_list_array(
            words.window_hashes(self.shingle_words)[start_mask].view(np.int64),
            words.count_per_text(start_mask),
        )

    def extremes(self, words: Words, start_mask: np.ndarray) -> np.ndarray:
        """Return the min and max hashes of the shingles at ``start_mask``, per permutation and per text with words."""
        hashes = (
            words.window_hashes(self.shingle_words)[start_mask] >> np.uint64(32)
        ).astype(np.uint32)
        shingle_counts = words.count_per_text(start_mask)
        offsets = lengths_to_offsets(shingle_counts[shingle_counts > 0])[:-1]
        factors, shifts = np.random.default_rng(self.seed).integers(
            1 << 32, size=(2, self.permutations), dtype="u4"
        )
        signatures = np.empty((2, self.permutations, len(offsets)), np.uint32)
        permuted = np.empty_like(hashes)
        for i, (factor, shift) in enumerate(zip(factors | 1, shifts)):
            np.multiply(hashes, factor, out=permuted)
            permuted += shift
            signatures[0, i] = np.minimum.reduceat(permuted, offsets)
            signatures[1, i] = np.maximum.reduceat(permuted, offsets)
        return signatures

    def compare(self, texts: pa.Array) -> np.ndarray:
        """Return a pairwise boolean match matrix for ``texts``, using exact Jaccard similarity without hashing."""
        text_ids, shingles = self._distinct_shingles(*self._shingle_starts(texts))
        sizes = np.bincount(text_ids, minlength=len(texts))
        is_shared = np.bincount(shingles) > 1
        text_ids = text_ids[is_shared[shingles]]
        columns = (np.cumsum(is_shared) - 1)[shingles[is_shared[shingles]]]

        intersections = np.zeros((len(texts), len(texts)))
        n_columns = np.count_nonzero(is_shared)
        chunk_size = max(_MATRIX_CELLS // len(texts), 1)
        for chunk_start in range(0, n_columns, chunk_size):
            chunk = slice(
                *np.searchsorted(columns, [chunk_start, chunk_start + chunk_size])
            )
            incidence = np.zeros(
                (len(texts), min(chunk_size, n_columns - chunk_start)), np.float32
            )
            incidence[text_ids[chunk], columns[chunk] - chunk_start] = 1
            intersections += incidence @ incidence.T
        np.fill_diagonal(intersections, sizes)
        return (intersections > 0) & (
            100 * intersections
            >= self.percent * (sizes[:, None] + sizes - intersections)
        )

    def _shingle_starts(self, texts: pa.Array) -> tuple[Words, np.ndarray]:
        words = Words.of(pc.ascii_lower(texts))
        return (
            words,
            words.remaining
            >= np.minimum(words.counts, self.shingle_words)[words.owners],
        )

    def _distinct_shingles(
        self, words: Words, start_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, shingle code) pairs as two arrays, sorted by code."""
        pairs = np.sort(
            (
                words.window_codes(self.shingle_words).astype(np.int64) << 32
                | words.owners
            )[start_mask]
        )
        pairs = pairs[np.diff(pairs, prepend=-1) != 0]
        return pairs & 0xFFFFFFFF, pairs >> 32
