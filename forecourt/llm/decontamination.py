"""Detect and remove benchmark contamination in training documents.

The benchmark items' word windows (n-grams) are broadcast as a hash set. Each task looks up its
documents' windows and verifies every hit word by word, so hash collisions cannot cause false
positives. The corpus is not shuffled unless the benchmark is too large for one broadcast.

Words are runs of digits, ASCII letters (case-insensitive) and non-ASCII characters.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, expr, sha2, size, struct

from forecourt.llm.arrays import (
    byte_class,
    dictionary_encode,
    to_list_array,
    concat_ranges,
    to_struct_array,
)
from forecourt.llm.frames import store, unique_column_name, with_struct_fields
from forecourt.llm.tasks import make_block_udf
from forecourt.llm.words import Words

WINDOW_WORDS = 10
BROADCAST_BYTES = 16 << 20

_SEPARATORS = ~byte_class(
    (string.digits + string.ascii_lowercase).encode() + bytes(range(0x80, 0x100))
)
_SPANS_TYPE = (
    "array<struct<first_word: long, end_word: long, first_byte: long, end_byte: long>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Annotate each row with its overlap with the ``text`` of the ``benchmark`` items, identified by ``item_id``.

    An item's windows are its n-grams of ``window_words`` words; a shorter item is a single window, and an
    item without words has none. A document word is a hit if it lies inside any occurrence of a window. The
    added columns are ``n_words``, ``n_hit``, ``contaminated``, the sorted distinct ``item_ids`` as strings,
    and the matched ``spans``, as half-open word and UTF-8 byte ranges. Null text has no words. An item with
    a null id still matches but is omitted from ``item_ids``. Duplicate rows each get their own result.

    A benchmark larger than ``broadcast_bytes`` is split into chunks of about that size, and the
    corpus is scanned once per chunk.
    """
    scanned_df, result_col = _scan(docs, benchmark, window_words, broadcast_bytes)
    n_hit = expr(
        "aggregate(spans, 0L, (words, span) -> words + span.end_word - span.first_word)"
    )
    annotated_df = with_struct_fields(scanned_df, col(result_col)).drop(result_col)
    return annotated_df.withColumns({"n_hit": n_hit, "contaminated": size("spans") > 0})


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags and return the rest unchanged."""
    scanned_df, result_col = _scan(docs, benchmark, window_words, broadcast_bytes)
    return scanned_df.filter(size(col(result_col).spans) == 0).drop(result_col)


def cut_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Replace each contaminated span in ``text`` with a newline, keeping all rows. Null text stays null."""
    scanned_df, result_col = _scan(docs, benchmark, window_words, broadcast_bytes)
    clean_parts_sql = f"""zip_with(
        array_prepend({result_col}.spans.end_byte, 0L), array_append({result_col}.spans.first_byte, bigint(octet_length(text))),
        (start, stop) -> string(substring(binary(text), int(start) + 1, int(stop - start))))"""
    clean_text = expr(
        f"if(size({result_col}.spans) = 0, text, array_join({clean_parts_sql}, '\\n'))"
    )
    return scanned_df.withColumn("text", clean_text).drop(result_col)


def _scan(
    docs: DataFrame, benchmark: DataFrame, window_words: int, broadcast_bytes: int
) -> tuple[DataFrame, str]:
    """Return ``docs`` with a struct column of ``n_words``, ``spans`` and ``item_ids``, plus that column's name."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    items_df = (
        benchmark.selectExpr("string(item_id) AS item_id", "text")
        .filter("text != ''")
        .distinct()
    )
    (total_bytes,) = items_df.agg(
        expr("nvl(sum(octet_length(text) + nvl(octet_length(item_id), 0)), 1)")
    ).first()
    n_chunks = math.ceil(total_bytes / broadcast_bytes)
    chunks = [
        items_df.filter(f"pmod(xxhash64(item_id, text), {n_chunks}) = {i}")
        for i in range(n_chunks)
    ]
    result_col = unique_column_name(docs, "found")
    if n_chunks == 1:
        return (
            docs.withColumn(result_col, _build_scan_column(chunks[0], window_words)),
            result_col,
        )
    return _scan_benchmark_chunks(docs, chunks, window_words, result_col), result_col


def _scan_benchmark_chunks(
    docs: DataFrame, chunks: list[DataFrame], window_words: int, result_col: str
) -> DataFrame:
    """Materialize hits per distinct text for all chunks but the first, then merge them into the first chunk's scan."""

    def materialize_hits(chunk_df: DataFrame) -> DataFrame:
        scanned_df = docs.select(
            "text", _build_scan_column(chunk_df, window_words).alias("found")
        )
        hits_df = scanned_df.filter("size(found.spans) > 0").select(
            sha2("text", 256).alias("digest"), "found"
        )
        return store(hits_df.distinct(), "benchmark-hits")

    hits_df = reduce(DataFrame.union, map(materialize_hits, chunks[1:]))
    other_hits_df = store(
        hits_df.groupBy("digest").agg(collect_list("found").alias("others")),
        "benchmark-hits",
    )
    first_chunk_scan = _build_scan_column(chunks[0], window_words).alias("own")
    scanned_df = docs.select(
        struct("*").alias("row"), sha2("text", 256).alias("digest"), first_chunk_scan
    )
    joined_df = scanned_df.join(other_hits_df, "digest", "left").selectExpr(
        "row", "array_append(nvl(others, array()), own) AS found"
    )
    spans_sql = f"""aggregate(array_sort(flatten(found.spans)), CAST(array() AS {_SPANS_TYPE}), (done, span) -> CASE
        WHEN size(done) = 0 OR span.first_word > element_at(done, -1).end_word THEN array_append(done, span)
        WHEN span.end_word <= element_at(done, -1).end_word THEN done
        ELSE array_append(slice(done, 1, size(done) - 1), named_struct(
            'first_word', element_at(done, -1).first_word, 'end_word', span.end_word,
            'first_byte', element_at(done, -1).first_byte, 'end_byte', span.end_byte)) END)"""
    merged_sql = f"""named_struct('n_words', found[0].n_words, 'spans', {spans_sql},
        'item_ids', array_sort(array_distinct(flatten(found.item_ids))))"""
    return joined_df.select("row.*", expr(merged_sql).alias(result_col))


def _build_scan_column(items_df: DataFrame, window_words: int) -> Column:
    index_bc = items_df.sparkSession.sparkContext.broadcast(
        _BenchmarkIndex.of(items_df.toArrow(), window_words)
    )
    return_type = f"n_words long, spans {_SPANS_TYPE}, item_ids array<string>"
    return make_block_udf(lambda texts: index_bc.value.scan(texts), return_type)("text")


def _split_words(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts), _SEPARATORS)


@dataclass(frozen=True)
class _WindowSet:
    """Distinct windows of one ``width``, sorted by hash, each with one start position and all its ``items``.

    ``occupied`` is a prefilter on the low hash bits that rejects most non-matching hashes.
    """

    width: int
    occupied: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    items: pa.ListArray

    @classmethod
    def of(
        cls, words: Words, starts: np.ndarray, word_to_item: np.ndarray, width: int
    ) -> _WindowSet:
        _, first_idx, windows = np.unique(
            words.window_codes(width)[starts], return_index=True, return_inverse=True
        )
        windows, items = _distinct_pairs(windows, word_to_item[starts])
        hashes = words.window_hashes(width)[starts[first_idx]]
        occupied = np.zeros(16 << len(hashes).bit_length(), bool)
        occupied[hashes.view(np.int64) & (len(occupied) - 1)] = True
        order = np.argsort(hashes)
        items = to_list_array(items.astype(np.int32), np.bincount(windows)).take(order)
        return cls(
            width,
            occupied,
            hashes[order],
            starts[first_idx][order].astype(np.int32),
            items,
        )

    def candidates(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and entry indices of the windows in ``words`` whose hash is in the set."""
        hashes = words.window_hashes(self.width)
        passes_prefilter = self.occupied[
            hashes.view(np.int64) & (len(self.occupied) - 1)
        ]
        starts = np.flatnonzero(passes_prefilter & (words.remaining >= self.width))
        left, right = (
            np.searchsorted(self.hashes, hashes[starts], side)
            for side in ("left", "right")
        )
        return np.repeat(starts, right - left), concat_ranges(left, right - left)


@dataclass(frozen=True)
class _BenchmarkIndex:
    item_ids: pa.Array
    vocabulary: pa.Array
    codes: np.ndarray
    window_sets: list[_WindowSet]

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> _BenchmarkIndex:
        items = items.sort_by("item_id")
        encoded_ids = (
            items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        words = _split_words(items["text"].combine_chunks())
        word_to_item = encoded_ids.indices.to_numpy()[words.owners]
        widths = np.minimum(words.counts, window_words)[words.owners]
        window_sets = [
            _WindowSet.of(
                words,
                np.flatnonzero((widths == width) & (words.remaining >= width)),
                word_to_item,
                width,
            )
            for width in dictionary_encode(widths)[1].to_pylist()
        ]
        return cls(encoded_ids.dictionary, words.vocabulary, words.codes, window_sets)

    def scan(self, texts: pa.Array) -> pa.StructArray:
        words = _split_words(texts)
        hit_ranges = [np.empty((2, 0), np.int64)]
        doc_item_pairs = [np.empty((2, 0), np.int64)]
        for window_set in self.window_sets:
            starts, entries = self._verified_hits(words, window_set)
            hit_ranges.append([starts, starts + window_set.width])
            # A window shared by many items may repeat within a text; deduplicate so its items are listed once.
            doc_idx, entries = _distinct_pairs(words.owners[starts], entries)
            items = window_set.items.take(entries)
            doc_item_pairs.append(
                [np.repeat(doc_idx, items.value_lengths()), items.flatten().to_numpy()]
            )
        doc_idx, items = _distinct_pairs(*np.concatenate(doc_item_pairs, axis=1))
        hit_ids = self.item_ids.take(items)
        id_counts = np.bincount(
            doc_idx[hit_ids.is_valid().to_numpy(zero_copy_only=False)],
            minlength=len(texts),
        )
        spans = _merge_spans(words, *np.concatenate(hit_ranges, axis=1))
        return to_struct_array(
            n_words=words.counts,
            spans=spans,
            item_ids=to_list_array(hit_ids.drop_null(), id_counts),
        )

    def _verified_hits(
        self, words: Words, window_set: _WindowSet
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `_WindowSet.candidates` that match their entry word for word, discarding hash collisions."""
        starts, entries = window_set.candidates(words)
        for i in range(window_set.width):
            expected = self.vocabulary.take(self.codes[window_set.starts[entries] + i])
            is_match = pc.equal(
                words.vocabulary.take(words.codes[starts + i]), expected
            ).to_numpy(zero_copy_only=False)
            starts = starts[is_match]
            entries = entries[is_match]
        return starts, entries


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(first.astype(np.int64) << 32 | second), 1 << 32)


def _merge_spans(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    """Merge overlapping or adjacent windows within each text into spans."""
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    doc_idx = words.owners[starts]
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (starts[1:] > ends[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    doc_idx = doc_idx[is_span_start]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    spans = to_struct_array(
        first_word=starts - words.offsets[doc_idx],
        end_word=ends - words.offsets[doc_idx],
        first_byte=words.starts[starts],
        end_byte=words.ends[ends - 1],
    )
    return to_list_array(spans, np.bincount(doc_idx, minlength=len(words.counts)))
