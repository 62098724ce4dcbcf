import random

import pytest
from pyspark.sql.functions import col, expr, lit

from forecourt.llm import queries
from forecourt.llm.pieces import Tokenizer, resolve_tokenizer_path
from forecourt.llm.token_counts import EDITS, apply_edits, count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    encode_with_tokenizers,
    generate_text,
    load_sample_texts,
    with_clashing_columns,
)
from tests.support import get_sample_dataset_path, values

REPLACEMENTS = [
    "",
    " ",
    "\n\n",
    " ",
    "'",
    "s",
    "ing",
    "7",
    ".",
    "é😀",
    " two words",
    generate_text(9, 150),
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer(resolve_tokenizer_path(queries.TOKENIZER))


def edited(counts_df, edits, tokenizer):
    edits_df = counts_df.sparkSession.createDataFrame(
        list(edits.items()), f"doc_id long, edits {EDITS}"
    )
    return apply_edits(
        counts_df.join(edits_df, "doc_id", "left"), col("edits"), tokenizer
    ).drop("edits")


def assert_token_counts(result, texts):
    rows = collect_by_id(result)
    assert rows.keys() == texts.keys()
    for doc_id, row in rows.items():
        assert (row.text, row.n_tokens) == (
            texts[doc_id],
            len(encode_with_tokenizers(texts[doc_id])),
        )
        assert row.token_tree.chars[1] == len(row.text or "")
        for sums in row.token_tree:
            assert all(
                sums[node] == sums[2 * node] + sums[2 * node + 1]
                for node in range(1, len(sums) // 2)
            )


def test_sample_counts_match_reference_tokenizer(spark, tokenizer):
    docs = queries.read_corpus_table(
        spark, get_sample_dataset_path("sf0.001"), "documents"
    )
    assert_token_counts(count_tokens(docs, tokenizer), load_sample_texts("sf0.001"))


def test_persisted_token_trees_stay_correct_across_random_edit_batches(
    spark, tmp_path, tokenizer
):
    rng = random.Random(0)
    random_texts = ["".join(rng.choices(REPLACEMENTS[:-1], k=300)) for _ in range(60)]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *random_texts,
                *(generate_text(seed, 20 * seed) for seed in range(30)),
            ]
        )
    )
    counts_df = count_tokens(make_corpus(spark, texts.values()), tokenizer)
    for batch_id in range(4):
        edits = {}
        for doc_id, text in texts.items():
            text, edits[doc_id] = text or "", []
            limit = len(text)
            for start in sorted(
                rng.choices(range(limit + 1), k=rng.choice([1, 3, 40])), reverse=True
            ):
                length = min(rng.choice([0, 0, 1, 2, 400]), limit - start)
                replacement = rng.choice(REPLACEMENTS)
                text = text[:start] + replacement + text[start + length :]
                limit = start
                edits[doc_id].insert(0, (start, length, replacement))
            texts[doc_id] = text
        edited(counts_df, edits, tokenizer).write.parquet(
            path := str(tmp_path / str(batch_id))
        )
        assert_token_counts(counts_df := spark.read.parquet(path), texts)


def test_small_edit_reencodes_only_a_short_span_of_long_text(spark, tokenizer):
    text = generate_text(0, 100_000)
    result = edited(
        count_tokens(make_corpus(spark, [text]), tokenizer),
        {0: [(300_000, 2, "new")]},
        tokenizer,
    )
    assert_token_counts(result, {0: f"{text[:300_000]}new{text[300_002:]}"})
    assert 0 < result.first().reencoded_chars < 300


def test_null_out_of_range_and_overlapping_edits(spark, tokenizer):
    cases = [
        (None, None, None),
        (None, [(5, 5, "new")], "new"),
        ("abcdef", [None, (None, 1, "x")], "abcdef"),
        ("abcdef", [(99, 1, "]"), (-2, 3, "[")], "[bcdef]"),
        ("abcdef", [(2, 3, "2"), (1, 2, "1"), (2, 1, "3")], "a123f"),
        ("abcdef", [(1, None, "+"), (3, -1, "-"), (4, 1, None)], "a+bc-df"),
        (generate_text(0, 100), [(0, 10**9, "")], ""),
    ]
    counts_df = count_tokens(
        make_corpus(spark, [text for text, _, _ in cases]), tokenizer
    )
    result = edited(
        counts_df, dict(enumerate(edits for _, edits, _ in cases)), tokenizer
    )
    assert_token_counts(result, dict(enumerate(text for _, _, text in cases)))


def test_duplicate_rows_extra_columns_and_empty_table(spark, tokenizer):
    docs = with_clashing_columns(
        make_corpus(spark, ["a b"] * 3, [1, 1, None])
    ).withColumn("n_tokens", lit("old"))
    result = apply_edits(
        count_tokens(docs, tokenizer), expr("array(struct(3, 0, ' c'))"), tokenizer
    )
    assert values(result, "doc_id", "n_tokens", "fields") == [(1, 3, "extra")] * 2 + [
        (None, 3, "extra")
    ]
    assert (
        edited(count_tokens(make_corpus(spark, []), tokenizer), {}, tokenizer).collect()
        == []
    )
