import re
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm import decontamination, queries, statements
from forecourt.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from forecourt.llm.words import Words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    lower_ascii,
    generate_text,
    word_ngrams,
    with_clashing_columns,
)
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    get_query_plan,
    get_sample_dataset_path,
    values,
)

# Synthetic benchmark items, including short, empty and duplicate items and one with a null ID.
QUESTION = generate_text(1, 25)
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION),
    (9, "Two words"),
    (2, "a a a"),
    (3, "?!"),
    (4, None),
    (None, "école"),
]


def make_benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


def expected_contamination(text):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))

    words = tokenize(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        ngram_size = min(len(tokenize(item_text)), 10)
        item_ngrams = (
            set(word_ngrams(tokenize(item_text), ngram_size)) if ngram_size else set()
        )
        for start, ngram in enumerate(word_ngrams(words, ngram_size)):
            if ngram in item_ngrams:
                matched_positions.update(range(start, start + ngram_size))
                item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, item_ids - {None})),
        bool(matched_positions),
    )


def test_sample_overlap_matches_reference_sql(spark):
    dataset = get_sample_dataset_path("sf0.01")
    overlap_df = queries.benchmark_overlap(spark, dataset)
    assert_same_rows(
        overlap_df, run_duckdb_query(dataset, statements.BENCHMARK_OVERLAP)
    )
    assert overlap_df.filter(
        "contaminated"
    ).count() > 0 and "Exchange" not in get_query_plan(overlap_df)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 100])
def test_finds_matches_in_edge_case_and_long_texts_across_broadcast_sizes(
    spark, broadcast_bytes
):
    words = QUESTION.split()
    texts = [
        *EDGE_CASE_TEXTS,
        QUESTION.upper().replace(" ", ",\n"),
        " ".join(words[:9]),
        " ".join(words[9:19]),
    ]
    texts += [
        f"{generate_text(2, 200_000)} {QUESTION} two words a a a a x {QUESTION}",
        "ends with two",
        "words to begin",
    ]
    rows_by_id = collect_by_id(
        find_contamination(
            make_corpus(spark, texts),
            make_benchmark(spark),
            broadcast_bytes=broadcast_bytes,
        )
    )
    for doc_id, text in enumerate(texts):
        row = rows_by_id[doc_id]
        assert (
            row.n_words,
            row.n_hit,
            row.item_ids,
            row.contaminated,
        ) == expected_contamination(text)
    assert [
        (span.first_word, span.end_word) for span in rows_by_id[len(texts) - 3].spans
    ] == [
        (200_000, 200_031),
        (200_032, 200_057),
    ]


def test_hash_collisions_do_not_cause_false_positives():
    with patch.object(
        Words,
        "window_hashes",
        lambda words, width: np.zeros(len(words.codes), np.uint64),
    ):
        index = decontamination._BenchmarkIndex.of(
            pa.table({"item_id": ["a", "b"], "text": ["x y", "y z"]}), 10
        )
        assert index.scan(pa.array(["x z y", "q y z"])).field(
            "item_ids"
        ).to_pylist() == [[], ["b"]]


def test_handles_repeated_ngram_shared_by_many_items():
    items = pa.table(
        {
            "item_id": [f"{index:05d}" for index in range(20_000)],
            "text": ["choose one"] * 20_000,
        }
    )
    (result,) = (
        decontamination._BenchmarkIndex.of(items, 10)
        .scan(pa.array(["choose one " * 100_000]))
        .to_pylist()
    )
    assert (
        result["item_ids"] == items["item_id"].to_pylist() and len(result["spans"]) == 1
    )


def test_removes_contaminated_documents_or_spans(spark):
    texts = [f"Début: {QUESTION}. Two words; fin é", "clean", "clean", None]
    docs = with_clashing_columns(make_corpus(spark, texts, [1, 2, 2, None]))
    filtered_df = drop_contaminated(docs, make_benchmark(spark))
    redacted_df = cut_contaminated_spans(docs, make_benchmark(spark))
    assert filtered_df.columns == redacted_df.columns == docs.columns
    assert values(filtered_df, "doc_id") == [2, 2, None]
    assert values(redacted_df, "text") == ["Début: \n; fin é", "clean", "clean", None]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(make_corpus(spark, []), make_benchmark(spark)).count() == 0
    )
    assert drop_contaminated(
        make_corpus(spark, EDGE_CASE_TEXTS), make_benchmark(spark, [])
    ).count() == len(EDGE_CASE_TEXTS)
