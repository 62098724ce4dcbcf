"""Test corpus builders and pure-Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Mapping, Sequence
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from forecourt.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from forecourt.llm.pieces import resolve_tokenizer_path
from forecourt.llm.queries import TOKEN_RANKS, TOKENIZER
from tests.support import get_sample_dataset_path, read_table_rows

# Synthetic edge cases for word, line and pre-token boundaries.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "word",
    "Two words",
    "two  WORDS\n",
    "it's we'll I'M 'tis ''s a'\ns 3'd x'",
    "no break  wide 　 next\u0085 line \x1c\x1f sep à la  ᠎ end",
    "ÉCOLE école İstanbul ǅ ß 中文没有空格。😀👍🏽 ١٢٣ ½ é",
    "nul\x00byte \x7f <|endoftext|> tail   ",
    "line\nline\n\n \n \nline\r\nline",
    "#*$%&|<> a&b !!! 1,234.50",
    "a " * 30,
    "x" * 20_000,
]

CLASHING_NAMES = [
    "row",
    "fields",
    "_fields",
    "found",
    "number",
    "digest",
    "own",
    "words",
    "kept",
    "a.b",
    "N_WORDS",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate text from random pseudo-words of two or three syllables."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(num_words)
    )


def make_corpus(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    texts = pa.array(texts, pa.string())
    table = pa.table(
        {
            "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
            "text": texts,
        }
    )
    return spark.createDataFrame(table).repartition(3)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(lit("extra").alias(name) for name in CLASHING_NAMES))


def load_sample_texts(dataset: str = "sf0.01") -> dict[int, str | None]:
    return {
        row["doc_id"]: row["text"]
        for row in read_table_rows(get_sample_dataset_path(dataset), "documents")
    }


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows), f"{key} repeats"
    return {row[key]: row for row in rows}


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words: Sequence[str], ngram_size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]


def shingle_set(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = split_words(lower_ascii(text))
    return set(word_ngrams(words, min(shingle_size, len(words)))) if words else set()


def brute_force_clusters(
    texts: Mapping[int, str | None], shingle_size: int, min_jaccard_pct: int
) -> dict[int, int]:
    shingles = {
        doc_id: shingle_set(text, shingle_size) for doc_id, text in texts.items()
    }
    labels = {doc_id: doc_id for doc_id in texts}
    for left_id, right_id in combinations(texts, 2):
        sizes = len(shingles[left_id]), len(shingles[right_id])
        if (
            labels[left_id] != labels[right_id]
            and 100 * min(sizes) >= min_jaccard_pct * max(sizes) > 0
        ):
            intersection_size = len(shingles[left_id] & shingles[right_id])
            if 100 * intersection_size >= min_jaccard_pct * (
                sum(sizes) - intersection_size
            ):
                min_label, max_label = sorted((labels[left_id], labels[right_id]))
                labels = {
                    doc_id: min_label if label == max_label else label
                    for doc_id, label in labels.items()
                }
    return labels


def pack_token_ids(ids: Sequence[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def encode_with_tokenizers(text: str | None) -> list[int]:
    return _build_hf_tokenizer().encode(text or "", add_special_tokens=False).ids


def encode_with_tiktoken(text: str | None, name: str = TOKEN_RANKS) -> list[int]:
    return _build_tiktoken_encoding(name).encode_ordinary(text or "")


@cache
def _build_hf_tokenizer() -> tokenizers.Tokenizer:
    tokenizer = tokenizers.Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER)))
    tokenizer.encode_special_tokens = True
    return tokenizer


@cache
def _build_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    ranks = read_ranks(resolve_tokenizer_path(name))
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
