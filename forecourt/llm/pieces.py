"""Split texts at guaranteed byte-level token boundaries so that each distinct piece is encoded only once.

Token IDs are passed around *packed*, as one byte string of little-endian unsigned 32-bit integers per text.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column

from forecourt.llm.arrays import (
    byte_class,
    to_binary_array,
    concat_binary_lists,
    dictionary_encode,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
)
from forecourt.llm.tasks import make_block_udf, iter_block_slices
from forecourt.llm.words import WHITE_SPACE

TOKEN_ID = np.dtype("<u4")

_ALPHANUMERIC = byte_class((string.ascii_letters + string.digits).encode())
_PUNCTUATION = byte_class(string.punctuation.encode())
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory`` (default: the TOKENIZER_DIR environment variable)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(directory, name)


def split_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pieces of one or more pre-tokens, returning the flattened pieces and per-text offsets.

    A piece starts where ASCII whitespace follows a non-whitespace character, or where ASCII punctuation
    follows an ASCII letter or digit. Each boundary depends only on the two adjacent characters.
    """
    data, offsets = flatten_bytes(texts)
    starts = np.flatnonzero((WHITE_SPACE | _PUNCTUATION)[data])
    prev_byte = data.take(starts - 1, mode="clip")
    prev_prev_byte = data.take(starts - 2, mode="clip")
    follows_space = WHITE_SPACE[prev_byte] | np.isin(
        prev_prev_byte.astype(np.uint16) << 8 | prev_byte, _UNICODE_SPACE_SUFFIXES
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[starts] = np.where(
        WHITE_SPACE[data[starts]], ~follows_space, _ALPHANUMERIC[prev_byte]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


def unpack_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token IDs and per-text offsets."""
    data, offsets = flatten_bytes(packed)
    return data.view(TOKEN_ID), offsets // TOKEN_ID.itemsize


def id_array(packed: Column | str) -> Column:
    """Convert packed token IDs to an integer array. Null becomes an empty array."""

    def unpack_block(block: pa.Array) -> pa.Array:
        ids, offsets = unpack_ids(block)
        return to_list_array(ids.astype(np.int32), np.diff(offsets))

    return make_block_udf(unpack_block, "array<int>")(packed)


class EncodingCache:
    """Token ID cache that calls ``encode`` only on misses. When full, it evicts the newer, typically rarer half."""

    def __init__(
        self,
        encode: Callable[[list[str]], Sequence[Sequence[int]]],
        max_bytes: int = 48 << 20,
    ) -> None:
        self._encode, self._max_bytes = encode, max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def ids_of(self, words: pa.Array) -> pa.Array:
        """Return the packed token IDs for each word."""
        codes, distinct_words = dictionary_encode(words)
        batch_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._add(distinct_words.take(misses))
        ids = self._ids.take(cache_indices).take(codes)
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        return ids

    def _add(self, words: pa.Array) -> None:
        chunks = [self._ids]
        for block_slice in iter_block_slices(words, 1 << 16):
            ids = self._encode(words[block_slice].to_pylist())
            chunks.append(
                to_binary_array(
                    np.fromiter(chain.from_iterable(ids), TOKEN_ID),
                    lengths_to_offsets(list(map(len, ids))),
                )
            )
        self._words, self._ids = pa.concat_arrays(
            [self._words, words]
        ), pa.concat_arrays(chunks)


class Tokenizer:
    """Byte-level BPE tokenizer backed by the ``tokenizers`` library.

    No special tokens are added, and special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, path: str | Path) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        modifies_text = any(map(config.get, ("normalizer", "truncation", "padding")))
        if not is_byte_level or pre_tokenizer["add_prefix_space"] or modifies_text:
            raise ValueError(
                f"{path} is no plain byte-level tokenizer, so texts cannot be encoded piece by piece"
            )

    def encode_pieces(self, pieces: pa.Array) -> pa.Array:
        return self._cache.ids_of(pieces)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token IDs for each text, identical to the library's encoding of the full text."""
        pieces, offsets = split_into_pieces(texts)
        return concat_binary_lists(self.encode_pieces(pieces), offsets)

    def __getstate__(self) -> dict:
        return {"_definition": self._definition}

    @cached_property
    def _cache(self) -> EncodingCache:
        # Spark allocates one core per task, a limit the library's thread pool would ignore.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        backend = tokenizers.Tokenizer.from_str(self._definition)
        backend.encode_special_tokens = True
        return EncodingCache(
            lambda pieces: [
                enc.ids
                for enc in backend.encode_batch_fast(pieces, add_special_tokens=False)
            ]
        )
