"""Character, word, line and repetition counts, computed in a single pass over each full text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from forecourt.llm.arrays import (
    byte_class,
    flatten_bytes,
    offsets_to_parent_indices,
    to_struct_array,
)
from forecourt.llm.tasks import make_block_udf
from forecourt.llm.words import Words, window_coverage_mask

REPEAT_WINDOW = 8

MEASUREMENTS = {
    "n_words": "runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return",
    "word_chars": "code points in words",
    "n_symbols": "characters out of #*$%&|<>",
    "n_capitals": "letters A-Z",
    "n_letters": "letters A-Z and a-z, and all characters beyond ASCII",
    "n_digits": "digits 0-9",
    "n_stops": "full stops, commas, colons and semicolons",
    "n_exclamations": "exclamation and question marks",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_distinct_words": "different words",
    "n_top_word": "occurrences of the most frequent word",
    "n_doubled_words": "words that the next word repeats",
    "n_repeat_words": f"words in windows of {REPEAT_WINDOW} words that the text has twice or more",
}

# Characters are classified by their first UTF-8 byte.
_CHARACTER_KINDS = {
    "uncounted": string.whitespace.encode() + bytes(range(0x80, 0xC0)),
    "symbol": b"#*$%&|<>",
    "capital": string.ascii_uppercase.encode(),
    "other_letter": string.ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    "digit": string.digits.encode(),
    "stop": b".,:;",
    "exclamation": b"!?",
}
_KIND_OF_BYTE = sum(
    kind_id * byte_class(members)
    for kind_id, members in enumerate(_CHARACTER_KINDS.values(), 1)
)
_LINE_FEED = byte_class(b"\n")


def measure_text(text: Column | str) -> Column:
    """Return a struct of the `MEASUREMENTS`, all 0 for null or empty text. Words are compared without normalization."""
    return make_block_udf(
        _measure_batch, ", ".join(f"{name} long" for name in MEASUREMENTS)
    )(text)


def _measure_batch(texts: pa.Array) -> pa.StructArray:
    counts = (
        _count_characters(texts) | _count_lines(texts) | _count_words(Words.of(texts))
    )
    return to_struct_array(**{name: counts[name] for name in MEASUREMENTS})


def _count_characters(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = flatten_bytes(texts)
    kinds = ["other", *_CHARACTER_KINDS]
    histogram = np.bincount(
        offsets_to_parent_indices(offsets) * len(kinds) + _KIND_OF_BYTE[data],
        minlength=len(texts) * len(kinds),
    )
    counts = dict(zip(kinds, histogram.reshape(-1, len(kinds)).T))
    return {
        "word_chars": np.diff(offsets) - counts["uncounted"],
        "n_symbols": counts["symbol"],
        "n_capitals": counts["capital"],
        "n_letters": counts["capital"] + counts["other_letter"],
        "n_digits": counts["digit"],
        "n_stops": counts["stop"],
        "n_exclamations": counts["exclamation"],
    }


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = Words.of(texts, _LINE_FEED)
    has_word = pc.match_substring_regex(lines.vocabulary, r"[^\x20\x09-\x0D]").to_numpy(
        zero_copy_only=False
    )
    nonblank_lines = np.flatnonzero(has_word[lines.codes])
    codes, _ = lines.within_texts(lines.codes)
    _, first_indices = np.unique(codes[nonblank_lines], return_index=True)
    n_lines = lines.count_per_text(nonblank_lines)
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines - lines.count_per_text(nonblank_lines[first_indices]),
    }


def _count_words(words: Words) -> dict[str, np.ndarray]:
    codes, text_indices = words.within_texts(words.codes)
    top_word_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(top_word_counts, text_indices, np.bincount(codes))
    windows, _ = words.within_texts(words.window_codes(REPEAT_WINDOW))
    repeated = np.flatnonzero(np.bincount(windows)[windows] > 1)
    return {
        "n_words": words.counts,
        "n_distinct_words": np.bincount(text_indices, minlength=len(words.counts)),
        "n_top_word": top_word_counts,
        "n_doubled_words": words.count_per_text(
            np.flatnonzero(codes[1:] == codes[:-1])
        ),
        "n_repeat_words": words.count_per_text(
            window_coverage_mask(repeated, repeated + REPEAT_WINDOW, len(codes))
        ),
    }
