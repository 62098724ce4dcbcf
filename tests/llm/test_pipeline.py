from hashlib import sha256

import pytest

import corpus_pipeline
from forecourt.llm.queries import read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    brute_force_clusters,
    encode_with_tiktoken,
    pack_token_ids,
    load_sample_texts,
    with_clashing_columns,
)
from tests.support import run_until_crash, get_sample_dataset_path, read_table_rows

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def write_dataset(docs, dataset_dir):
    docs.write.parquet(f"{dataset_dir}/documents.parquet")
    for name in ("labels", "benchmark"):
        read_corpus_table(
            docs.sparkSession, get_sample_dataset_path("sf0.01"), name
        ).write.parquet(f"{dataset_dir}/{name}.parquet")
    return str(dataset_dir)


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    """Crash and resume the pipeline on the sample plus edge cases, duplicates and extra columns; return the input and stage outputs."""
    sample_df = read_corpus_table(spark, get_sample_dataset_path("sf0.01"), "documents")
    edge_cases_df = make_corpus(
        spark, EDGE_CASE_TEXTS, [None, *range(-len(EDGE_CASE_TEXTS), -1)]
    )
    docs = with_clashing_columns(
        sample_df.union(sample_df.filter("doc_id < 50")).unionByName(
            edge_cases_df, allowMissingColumns=True
        )
    )
    dataset_dir = write_dataset(docs, tmp_path_factory.mktemp("corpus"))
    output_dir = tmp_path_factory.mktemp("stages")
    assert run_until_crash(
        lambda: corpus_pipeline.run(spark, dataset_dir, str(output_dir)),
        after_renames=1,
    )
    first_stage_files = set((output_dir / STAGE_NAMES[0]).iterdir())
    corpus_pipeline.run(spark, dataset_dir, str(output_dir))
    assert set((output_dir / STAGE_NAMES[0]).iterdir()) == first_stage_files
    return docs, [spark.read.parquet(str(output_dir / name)) for name in STAGE_NAMES]


def test_each_filter_returns_a_strict_subset_of_its_input(finished):
    docs, stages = finished
    for input_df, output_df in zip([docs, *stages], stages[:-1]):
        assert output_df.columns == docs.columns and set(output_df.collect()) < set(
            input_df.collect()
        )


def test_quality_filters_drop_low_quality_and_keep_clean_documents(finished):
    retained_ids = {row.doc_id for row in finished[1][1].collect()}
    for quality, (min_retention, max_retention) in {0: (0, 0.02), 1: (0.94, 1)}.items():
        ids = {
            row["doc_id"]
            for row in read_table_rows(get_sample_dataset_path("sf0.01"), "labels")
            if row["quality"] == quality
        }
        assert min_retention <= len(ids & retained_ids) / len(ids) <= max_retention


def test_deduplication_keeps_one_document_per_cluster(finished):
    _, (_, filtered_df, deduplicated_df, _, _) = finished
    clusters = brute_force_clusters(
        {row.doc_id: row.text for row in filtered_df.collect()}, 5, 80
    )
    assert collect_by_id(deduplicated_df).keys() == set(clusters.values())


def test_output_is_decontaminated_and_tokenized(finished):
    _, (*_, decontaminated_df, tokenized_df) = finished
    texts = load_sample_texts()
    benchmark_items = [
        row["text"]
        for row in read_table_rows(get_sample_dataset_path("sf0.01"), "benchmark")
    ]
    assert collect_by_id(tokenized_df).keys() == collect_by_id(decontaminated_df).keys()
    for doc_id, row in collect_by_id(tokenized_df).items():
        text = texts[doc_id]
        assert not any(item in text for item in benchmark_items)
        assert (row.ids, row.decoded_sha256) == (
            pack_token_ids(encode_with_tiktoken(text)),
            sha256(text.encode()).hexdigest(),
        )


def test_empty_table(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_dataset(make_corpus(spark, []), tmp_path)
        ).count()
        == 0
    )
