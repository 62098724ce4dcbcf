"""Store a corpus as a single stream of token ids in binary files with random access to any token.

A token directory contains ``segments``, files of consecutive documents, and a Parquet ``manifest`` with
each file's offset in the stream. The segments written by one task form a *run*. A segment consists of
little-endian 64-bit words: `MAGIC`, the document count, the token count, the first and last doc_id, the
run id and the token offset within that run; each doc_id; the document offsets plus the end offset; and
the token ids as `AddressableCodes`. The file ends with a single line feed.

Segments are written with Spark's text writer, which copies their bytes unchanged. This gives
exactly-once commits on any file system, although the file names end in ``.txt``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, expr, make_valid_utf8, substring

from forecourt.llm.addressable_codes import WORD, AddressableCodes
from forecourt.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    to_struct_array,
)
from forecourt.llm.frames import store, with_struct_fields, with_global_offsets
from forecourt.llm.pieces import Tokenizer, unpack_ids
from forecourt.llm.tasks import (
    Batches,
    make_block_udf,
    iter_block_slices,
    release_memory,
    distribute_package,
)

MAGIC = b"TOKDAC02"

_HEADER = ("n_docs", "n_tokens", "first_doc_id", "last_doc_id", "run", "start_in_run")
_HEADER_FIELDS = ", ".join(f"{name} long" for name in _HEADER)
_MANIFEST_SCHEMA = f"file string, start long, {_HEADER_FIELDS}"
_DOCUMENTS_PER_BATCH = 256
# Bin size, in tokens, for the range join between positions and segments.
_STRETCH = 1 << 20


@dataclass(frozen=True)
class Segment:
    """One segment file. Document ``doc_ids[i]`` spans the token ids in ``[offsets[i], offsets[i + 1])``."""

    doc_ids: np.ndarray
    offsets: np.ndarray
    ids: AddressableCodes
    run: int
    start_in_run: int

    @classmethod
    def open(cls, path: str | Path) -> Segment:
        """Memory-map a segment file, as a training job would. Token ids are decoded lazily."""
        return cls.from_bytes(np.memmap(path, mode="r"))

    @classmethod
    def from_bytes(cls, content: bytes | np.ndarray) -> Segment:
        words = np.frombuffer(content, "<i8", len(content) // 8)
        if words[:1].tobytes() != MAGIC:
            raise ValueError("this is no token segment")
        header, doc_ids, offsets, ids = np.split(
            words, lengths_to_offsets([1 + len(_HEADER), words[1], words[1] + 1])[1:]
        )
        return cls(
            doc_ids,
            offsets,
            AddressableCodes.from_words(ids.view(WORD)),
            *header[-2:].tolist(),
        )

    def to_bytes(self) -> bytes:
        header = [
            len(self.doc_ids),
            len(self.ids),
            self.doc_ids[0],
            self.doc_ids[-1],
            self.run,
            self.start_in_run,
        ]
        index = np.concatenate([header, self.doc_ids, self.offsets]).astype("<i8")
        return b"".join([MAGIC, index, self.ids.to_words()])


def write_token_files(
    docs_df: DataFrame,
    path: str,
    tokenizer: Tokenizer,
    end_id: int = 0,
    segment_tokens: int = 4_000_000,
) -> None:
    """Tokenize documents in ``doc_id`` order, append ``end_id`` to each, and write to the new directory ``path``.

    Null or empty text encodes to just ``end_id``. Rows with duplicate ids are all written, ordered by text;
    rows with a null id are dropped. A segment is flushed once it reaches ``segment_tokens`` tokens, and a
    task needs about 20 bytes of memory per buffered token.
    """
    spark = docs_df.sparkSession
    distribute_package(spark)
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    def encode_partition(batches: Batches) -> Batches:
        for segment in _encode_segments(
            batches, broadcast_tokenizer.value, end_id, segment_tokens
        ):
            yield pa.record_batch({"content": [segment.to_bytes()]})
            release_memory()

    texts_df = docs_df.select(col("doc_id").cast("long"), "text").filter(
        "doc_id IS NOT NULL"
    )
    sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    segments_df = sorted_df.withColumn("text", make_valid_utf8("text")).mapInArrow(
        encode_partition, "content binary"
    )
    segments_df.selectExpr("string(content)").write.option("maxRecordsPerFile", 1).text(
        f"{path}/segments", "none"
    )
    _write_manifest(spark, path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's ``doc_id``, stream offset ``start``, ``n_tokens`` and packed ``ids`` (end id included).

    No join or shuffle is needed: each task only needs the run offsets, one number per writer task.
    """
    distribute_package(spark)
    run_offsets = dict(
        read_manifest(spark, path)
        .filter("start_in_run = 0")
        .select("run", "start")
        .collect()
    )

    def decode_partition(batches: Batches) -> Batches:
        for batch in batches:
            for content in batch["content"]:
                segment = Segment.from_bytes(content.as_py())
                yield from _iter_document_batches(
                    segment, run_offsets[segment.run] + segment.start_in_run
                )

    segments_df = _files(spark, f"{path}/segments").select("content")
    return segments_df.mapInArrow(
        decode_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per segment with its ``file`` name, stream offset ``start`` and header fields."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")


def lookup_tokens(positions: DataFrame, path: str) -> DataFrame:
    """Return ``token_id`` and ``doc_id`` for each distinct in-range ``position``, reading only the files needed."""
    spark = positions.sparkSession
    distribute_package(spark)

    def lookup_partition(batches: Batches) -> Batches:
        for batch in batches:
            for start, content, requested in zip(
                batch["start"].to_pylist(), batch["content"], batch["positions"]
            ):
                segment = Segment.from_bytes(content.as_py())
                local_offsets = requested.values.to_numpy() - start
                doc_ids = segment.doc_ids[
                    np.searchsorted(segment.offsets, local_offsets, "right") - 1
                ]
                token_ids = segment.ids.at(local_offsets).astype(np.int64)
                yield pa.record_batch(
                    {
                        "position": requested.values,
                        "token_id": token_ids,
                        "doc_id": doc_ids,
                    }
                )

    distinct_df = positions.select(col("position").cast("long")).distinct()
    distinct_df = distinct_df.withColumn("stretch", expr(f"position DIV {_STRETCH}"))
    segment_bins = expr(
        f"explode(sequence(start DIV {_STRETCH}, (start + n_tokens - 1) DIV {_STRETCH}))"
    )
    candidates_df = distinct_df.join(
        read_manifest(spark, path).withColumn("stretch", segment_bins), "stretch"
    )
    by_file = candidates_df.filter(
        "position >= start AND position < start + n_tokens"
    ).groupBy("file", "start")
    requests_df = store(
        by_file.agg(collect_list("position").alias("positions")), "token-requests"
    )
    paths = [
        f"{path}/segments/{file}" for (file,) in requests_df.select("file").collect()
    ]
    files_df = (
        _files(spark, *paths)
        .join(requests_df, "file")
        .select("start", "content", "positions")
    )
    return files_df.mapInArrow(
        lookup_partition, "position long, token_id long, doc_id long"
    )


def _encode_segments(
    batches: Batches, tokenizer: Tokenizer, end_id: int, segment_tokens: int
) -> Iterator[Segment]:
    buffer, run_id, tokens_written = [], TaskContext.get().partitionId(), 0

    def flush_segment() -> Segment:
        nonlocal tokens_written
        doc_ids, lengths, ids = map(np.concatenate, zip(*buffer))
        buffer.clear()
        release_memory()
        start_in_run, tokens_written = tokens_written, tokens_written + len(ids)
        return Segment(
            doc_ids,
            lengths_to_offsets(lengths),
            AddressableCodes.of(ids),
            run_id,
            start_in_run,
        )

    for batch in batches:
        for block_slice in iter_block_slices(
            batch["text"], min(segment_tokens, 4 << 20)
        ):
            ids, offsets = unpack_ids(tokenizer.encode(batch["text"][block_slice]))
            doc_ids = batch["doc_id"][block_slice].to_numpy().copy()
            buffer.append(
                (doc_ids, np.diff(offsets) + 1, np.insert(ids, offsets[1:], end_id))
            )
            if sum(len(ids) for _, _, ids in buffer) >= segment_tokens:
                yield flush_segment()
    if buffer:
        yield flush_segment()


def _iter_document_batches(segment: Segment, start: int) -> Batches:
    for batch_start in range(0, len(segment.doc_ids), _DOCUMENTS_PER_BATCH):
        offsets = segment.offsets[batch_start : batch_start + _DOCUMENTS_PER_BATCH + 1]
        yield pa.record_batch(
            {
                "doc_id": segment.doc_ids[
                    batch_start : batch_start + _DOCUMENTS_PER_BATCH
                ],
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(
                    segment.ids.between(offsets[0], offsets[-1]), offsets - offsets[0]
                ),
            }
        )


def _write_manifest(spark: SparkSession, path: str) -> None:
    header = make_block_udf(_parse_headers, _HEADER_FIELDS)(
        substring("content", len(MAGIC) + 1, 8 * len(_HEADER))
    )
    headers_df = store(
        with_struct_fields(_files(spark, f"{path}/segments"), header).drop("content"),
        "segment-headers",
    )
    with_global_offsets(headers_df, "n_tokens").select(
        "file", "start", *_HEADER
    ).write.parquet(f"{path}/manifest")


def _parse_headers(headers: pa.Array) -> pa.StructArray:
    fields = flatten_bytes(headers)[0].view("<i8").reshape(-1, len(_HEADER))
    return to_struct_array(**dict(zip(_HEADER, fields.T)))


def _files(spark: SparkSession, *paths: str) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], "file string, content binary")
    return (
        spark.read.format("binaryFile")
        .load(list(paths))
        .selectExpr("_metadata.file_name AS file", "content")
    )
