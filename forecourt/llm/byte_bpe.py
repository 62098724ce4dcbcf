"""Byte-level BPE that encodes each distinct word of a corpus once.

1. Each block of documents is split into pre-tokens, here called words, and stored dictionary-encoded:
   its distinct words plus the word index at every position.
2. Only the distinct words are shuffled, partitioned by hash. All requests for a word therefore reach
   one task, which encodes it and emits its token ids for every requesting block. Even the most
   frequent word is shuffled only once per block, which avoids skew.
3. The token ids are cogrouped with their block, which is not shuffled, and reassembled in position order.

Decoding is a broadcast join of the token ids with a lookup table of token bytes.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Mapping
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, inline, make_valid_utf8

from forecourt.llm.arrays import (
    to_binary_array,
    concat_binary_lists,
    dictionary_encode,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_struct_array,
)
from forecourt.llm.frames import get_shuffle_partitions, store_bucketed
from forecourt.llm.pieces import TOKEN_ID, EncodingCache, split_into_pieces, unpack_ids
from forecourt.llm.tasks import (
    Batches,
    make_block_udf,
    iter_block_slices,
    release_memory,
    distribute_package,
)

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

Ranks = Mapping[bytes, int]

_DOCUMENTS_PER_BATCH = 256
_BLOCK_SCHEMA = """block long, doc_ids array<long>, word_counts array<long>, positions binary, buckets binary,
    requests array<struct<bucket: int, words: binary>>"""


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a BPE rank file, in which each line holds a Base64-encoded token and its id."""
    lines = Path(path).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }


def encode_documents(
    docs: DataFrame, ranks: Ranks, block_bytes: int = 16 << 20
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and packed ``ids`` for every row, including duplicates and null doc ids.

    Null or empty text yields no tokens. There are no special tokens, and invalid UTF-8 is replaced with U+FFFD.
    """
    distribute_package(docs.sparkSession)
    texts_df = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    blocks_df = store_bucketed(
        _pre_tokenize_blocks(texts_df, block_bytes), "block", "pre-tokens"
    )
    word_ids_df = _encode_distinct_words(
        blocks_df.select("block", inline("requests")), ranks
    )
    cogrouped = (
        blocks_df.drop("requests")
        .alias("exploded")
        .groupBy("block")
        .cogroup(word_ids_df.groupBy("block"))
    )
    encoded_df = cogrouped.applyInArrow(
        _reassemble_documents, "doc_id long, ids binary"
    )
    return encoded_df.selectExpr(
        "doc_id", f"octet_length(ids) DIV {TOKEN_ID.itemsize} AS n_tokens", "ids"
    )


def decode(ids: Column | str, ranks: Ranks) -> Column:
    """Decode packed token ids to bytes. Null decodes to empty bytes, and an unknown id to U+FFFD."""
    id_to_token = {rank: token for token, rank in ranks.items()}
    vocab = pa.array(
        [id_to_token.get(rank, "�".encode()) for rank in range(max(id_to_token) + 2)],
        pa.binary(),
    )
    vocab_bc = SparkSession.active().sparkContext.broadcast(vocab)

    def decode_block(block: pa.Array) -> pa.Array:
        flat_ids, offsets = unpack_ids(block)
        return concat_binary_lists(
            vocab_bc.value.take(np.minimum(flat_ids, len(vocab_bc.value) - 1)), offsets
        )

    return make_block_udf(decode_block, "binary")(ids)


def merge_pairs(word: bytes, ranks: Ranks) -> list[int]:
    """BPE-encode ``word`` by merging the lowest-ranked adjacent pair, leftmost first, until no merge applies."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    end_of = list(range(1, size + 1))
    start_of = list(range(-1, size))
    heap = [
        (ranks[pair], i, i + 2)
        for i in range(size - 1)
        if (pair := word[i : i + 2]) in ranks
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = end_of[start]
        if not 0 < middle < end or end_of[middle] != end:
            continue
        end_of[start], end_of[middle], start_of[end] = end, 0, start
        if start and (pair := word[start_of[start] : end]) in ranks:
            heapq.heappush(heap, (ranks[pair], start_of[start], end))
        if end < size and (pair := word[start : end_of[end]]) in ranks:
            heapq.heappush(heap, (ranks[pair], start, end_of[end]))
    return [ranks[word[start:end]] for start, end in enumerate(end_of) if end]


def pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct `SPLIT_PATTERN` matches, the match index at each position, and the per-text offsets."""
    pieces, text_offsets = split_into_pieces(texts)
    piece_codes, pieces = dictionary_encode(pieces)
    # Most pieces are a single word, so apply the full pattern only to the rest.
    to_split = np.flatnonzero(
        ~pc.match_substring_regex(pieces, r"^ ?\p{L}+$").to_numpy(zero_copy_only=False)
    )
    matches = _split_by_pattern(pieces.take(to_split).to_pylist())
    word_codes, words = dictionary_encode(pa.concat_arrays([pieces, matches.values]))
    starts = np.arange(len(pieces))
    counts = np.ones(len(pieces), np.int32)
    starts[to_split], counts[to_split] = (
        len(pieces) + matches.offsets.to_numpy()[:-1],
        matches.value_lengths().to_numpy(),
    )
    piece_words = to_list_array(word_codes[concat_ranges(starts, counts)], counts).take(
        piece_codes
    )

    # Assign small indices to frequent words for better compression.
    frequencies = np.bincount(piece_words.values.to_numpy(), minlength=len(words))
    order = np.argsort(-frequencies, kind="stable")
    positions = np.argsort(order).astype(np.uint32)[piece_words.values.to_numpy()]
    return (
        words.take(order[: np.count_nonzero(frequencies)]),
        positions,
        piece_words.offsets.to_numpy()[text_offsets],
    )


def _split_by_pattern(texts: list[str]) -> pa.ListArray:
    # Which characters count as letters depends on the regex engine's Unicode version. This engine matches tiktoken's.
    split = tokenizers.pre_tokenizers.Split(
        tokenizers.Regex(SPLIT_PATTERN), "isolated"
    ).pre_tokenize_str
    return pa.array(
        [[word for word, _ in split(text)] for text in texts], pa.list_(pa.string())
    )


def _pre_tokenize_blocks(texts_df: DataFrame, block_bytes: int) -> DataFrame:
    n_buckets = get_shuffle_partitions(texts_df)

    def pre_tokenize_partition(batches: Batches) -> Batches:
        block_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for block_slice in iter_block_slices(batch["text"], block_bytes):
                yield _build_block_batch(next(block_ids), batch[block_slice], n_buckets)
                release_memory()

    return texts_df.mapInArrow(pre_tokenize_partition, _BLOCK_SCHEMA)


def _build_block_batch(
    block_id: int, docs: pa.RecordBatch, n_buckets: int
) -> pa.RecordBatch:
    words, positions, offsets = pre_tokenize(docs["text"])
    word_bytes = words.view(pa.binary()).to_numpy(zero_copy_only=False)
    buckets = (
        np.fromiter(map(xxhash.xxh32_intdigest, word_bytes), np.uint32, len(words))
        % n_buckets
    )
    bucket_ids, bucket_sizes = np.unique(buckets, return_counts=True)
    requests = _pack_lists(
        words.take(np.argsort(buckets, kind="stable")), lengths_to_offsets(bucket_sizes)
    )
    return pa.record_batch(
        {
            "block": [block_id],
            "doc_ids": to_list_array(docs["doc_id"], [len(docs)]),
            "word_counts": to_list_array(
                np.diff(offsets).astype(np.int64), [len(docs)]
            ),
            "positions": [_pack_numbers(positions)],
            "buckets": [_pack_numbers(buckets)],
            "requests": to_list_array(
                to_struct_array(bucket=bucket_ids.astype(np.int32), words=requests),
                [len(bucket_ids)],
            ),
        }
    )


def _encode_distinct_words(requests_df: DataFrame, ranks: Ranks) -> DataFrame:
    ranks_bc = requests_df.sparkSession.sparkContext.broadcast(ranks)

    def encode_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_ranks = ranks_bc.value
        cache = EncodingCache(
            lambda words: [merge_pairs(word.encode(), local_ranks) for word in words]
        )
        for batch in batches:
            for block_slice in iter_block_slices(batch["words"], 4 << 20):
                words, offsets = _unpack_lists(batch["words"][block_slice])
                ids = _pack_lists(cache.ids_of(words.view(pa.string())), offsets)
                yield batch[block_slice].select(["block", "bucket"]).append_column(
                    "ids", ids
                )
                release_memory()

    # Packed words are small but expensive to encode, so Spark must not coalesce their partitions by size.
    repartitioned_df = requests_df.repartition(
        get_shuffle_partitions(requests_df), "bucket"
    )
    return repartitioned_df.groupBy("bucket").applyInArrow(
        encode_bucket, "block long, bucket int, ids binary"
    )


def _reassemble_documents(block: pa.Table, answers: pa.Table) -> pa.Table:
    (row,) = block.to_pylist()
    ids, _ = _unpack_lists(answers.sort_by("bucket")["ids"].combine_chunks())
    ids = ids.take(
        np.argsort(np.argsort(_unpack_numbers(row["buckets"]), kind="stable"))
    )
    positions = _unpack_numbers(row["positions"])
    offsets = lengths_to_offsets(row["word_counts"])
    id_chunks = []
    for start in range(0, len(row["doc_ids"]), _DOCUMENTS_PER_BATCH):
        bounds = offsets[start : start + _DOCUMENTS_PER_BATCH + 1]
        id_chunks.append(
            concat_binary_lists(
                ids.take(positions[bounds[0] : bounds[-1]]), bounds - bounds[0]
            )
        )
    release_memory()
    return pa.table(
        {
            "doc_id": pa.array(row["doc_ids"], pa.int64()),
            "ids": pa.chunked_array(id_chunks),
        }
    )


def _pack_numbers(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress uint32 values, low bytes first, since each byte plane has its own distribution."""
    return zstandard.compress(
        values.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _unpack_numbers(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.stack(planes, axis=1).ravel().view("<u4")


def _pack_lists(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Serialize each list of byte strings as one compressed payload: element count, lengths, then data."""
    data, starts = flatten_bytes(values)
    payloads = []
    for first, end in pairwise(offsets):
        header = np.append(end - first, np.diff(starts[first : end + 1])).astype("<u4")
        payloads.append(
            zstandard.compress(
                header.tobytes() + data[starts[first] : starts[end]].tobytes(), 1
            )
        )
    return pa.array(payloads, pa.binary())


def _unpack_lists(payloads: pa.Array) -> tuple[pa.Array, np.ndarray]:
    chunks = []
    for payload in map(zstandard.decompress, payloads.to_pylist()):
        lengths = np.frombuffer(
            payload, "<u4", int.from_bytes(payload[:4], "little"), 4
        )
        chunks.append(
            to_binary_array(
                np.frombuffer(payload, np.uint8, offset=4 + lengths.nbytes),
                lengths_to_offsets(lengths),
            )
        )
    return pa.chunked_array(chunks, pa.binary()).combine_chunks(), lengths_to_offsets(
        list(map(len, chunks))
    )
