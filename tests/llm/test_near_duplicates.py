import random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from forecourt.llm import key_filter, near_duplicates, queries
from forecourt.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from forecourt.llm.shingles import Similarity
from forecourt.llm.words import Words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    brute_force_clusters,
    generate_text,
    load_sample_texts,
    shingle_set,
    with_clashing_columns,
)
from tests.support import NO_BROADCAST_CONF, get_sample_dataset_path, settings, values


def mutate_text(text, num_changes, seed):
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_changes):
        words[position] = f"changed{position}"
    return " ".join(words)


def assert_groups(result, texts, shingle_size, min_percent):
    groups = collect_by_id(result)
    assert {
        doc_id: row.component_id for doc_id, row in groups.items()
    } == brute_force_clusters(texts, shingle_size, min_percent)
    for doc_id, row in groups.items():
        assert (row.n_shingles, row.kept) == (
            len(shingle_set(texts[doc_id], shingle_size)),
            row.component_id == doc_id,
        )


def test_sample_clusters_match_brute_force(spark):
    assert_groups(
        queries.duplicate_groups(spark, get_sample_dataset_path("sf0.01")),
        load_sample_texts(),
        3,
        85,
    )


def test_large_clusters_transitive_matches_and_near_misses_with_small_blocks(spark):
    base_text = generate_text(0, 120)
    long_text_words = generate_text(1, 400).split()
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *[generate_text(2, 50)] * 150]
    texts += [mutate_text(base_text, 1 + seed % 6, seed) for seed in range(120)]
    texts += [
        mutate_text(mutate_text(base_text, 7, seed // 2), 1, seed)
        for seed in range(1000, 1040)
    ]
    texts += [
        " ".join(long_text_words[start : start + 100]) for start in range(0, 300, 7)
    ]
    texts = dict(zip(random.Random(0).sample(range(-500, 10**12), len(texts)), texts))
    with settings(spark, NO_BROADCAST_CONF):
        groups = near_duplicate_groups(
            make_corpus(spark, texts.values(), list(texts)), Similarity(3, 85), 5000
        )
        assert_groups(groups, texts, 3, 85)


def test_templated_pages_avoid_all_pairs_comparison_without_losing_matches(spark):
    template = generate_text(0, 100)
    texts = [
        f"{template} {generate_text(seed, 10 + seed % 10)}" for seed in range(1, 200)
    ]
    texts = dict(enumerate([*texts, f"{texts[8]} more", template]))
    with patch.object(
        near_duplicates, "_compare_tiles", wraps=near_duplicates._compare_tiles
    ) as compare_spy:
        assert_groups(
            near_duplicate_groups(
                make_corpus(spark, texts.values()), Similarity(3, 85), 4000
            ),
            texts,
            3,
            85,
        )
    assert compare_spy.call_args.args[0].filter("leader = 0").count() < 3 * len(texts)


def test_similarity_threshold_is_inclusive():
    words = [f"w{i}" for i in range(100)]
    texts = pa.array([" ".join(words[:count]) for count in (100, 85, 84)])
    assert Similarity(1, 85).compare(texts)[0].tolist() == [True, True, False]


def test_min_and_max_hashes_are_unbiased_similarity_estimators():
    pairs = [[f"{pair}-{i}" for i in range(100)] for pair in range(300)]
    words = Words.of(
        pa.array([" ".join(part) for pair in pairs for part in (pair[:80], pair[20:])])
    )
    signatures = Similarity(1).extremes(words, np.ones(len(words.codes), bool))
    agreement = signatures[:, :, ::2] == signatures[:, :, 1::2]
    assert agreement.mean(axis=(1, 2)) == pytest.approx([0.6, 0.6], abs=0.01)
    assert agreement.mean(axis=(0, 1)).var() < 0.65 * agreement[0].mean(axis=0).var()


def test_pairs_at_threshold_share_an_lsh_band():
    pairs = [[f"{pair}-{i}" for i in range(20)] for pair in range(5000)]
    texts = pa.array([" ".join(part) for pair in pairs for part in (pair, pair[:17])])
    bands = (
        Similarity(1, 85)
        .sign(texts)
        .field("bands")
        .values.to_numpy()
        .reshape(len(pairs), 2, -1)
    )
    assert (bands[:, 0] == bands[:, 1]).any(axis=1).all()
    assert not (bands[1:, 0] == bands[:-1, 0]).any()


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    long_text = generate_text(0, 200_000)
    short_text = generate_text(1, 100)
    rows = [
        (5, long_text),
        (3, mutate_text(long_text, 9, 0)),
        (7, short_text),
        (7, short_text),
        (None, short_text),
        (8, None),
        (9, None),
    ]
    docs = with_clashing_columns(
        make_corpus(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id") == [3, 7, 8, 9, None]


@pytest.mark.parametrize(
    ("max_bits", "most_others"), [(key_filter.MAX_BITS, 500), (100, 10_000)]
)
def test_bitmap_filter_has_no_false_negatives_even_when_saturated(
    spark, max_bits, most_others
):
    with patch.object(key_filter, "MAX_BITS", max_bits):
        matched_ids = values(
            spark.range(15_000).filter(
                key_filter.might_be_in(col("id"), spark.range(5000))
            ),
            "id",
        )
    assert (
        matched_ids[:5000] == list(range(5000))
        and len(matched_ids[5000:]) <= most_others
    )


def test_empty_table(spark):
    assert drop_near_duplicates(make_corpus(spark, [])).count() == 0
