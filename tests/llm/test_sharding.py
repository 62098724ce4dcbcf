import math
import zlib
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from forecourt.llm import queries, sharding
from forecourt.llm.sharding import (
    CommunicationMatrix,
    draw_hypergeometric,
    shard_rows,
    shard_table,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    load_sample_texts,
    with_clashing_columns,
)
from tests.support import (
    NO_BROADCAST_CONF,
    get_query_plan,
    get_sample_dataset_path,
    settings,
    values,
)


def assert_balanced_and_contiguous(sharded_df, num_rows, num_shards):
    sizes = [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]
    expected_slots = [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]
    assert values(sharded_df, "shard", "slot") == expected_slots


def test_sample_is_shuffled_with_one_exchange(spark):
    sharded_df = queries.shuffled_shards(spark, get_sample_dataset_path("sf0.01"))
    texts = load_sample_texts()
    assert get_query_plan(sharded_df).count("- Exchange") == 1
    assert_balanced_and_contiguous(sharded_df, len(texts), 40)
    for doc_id, row in collect_by_id(sharded_df).items():
        content = (texts[doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(content) + 16, zlib.crc32(content))
        assert (row.law, row.grown_shard) == ("rows", None)
    assert (
        abs(sharded_df.corr("doc_id", "shard")) < 0.12
        and abs(sharded_df.corr("doc_id", "slot")) < 0.12
    )


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    category_sizes = np.array([3, 1, 4])
    sample_counts = Counter(
        tuple(draw_hypergeometric(rng, category_sizes, 3)) for _ in range(20_000)
    )
    assert len(sample_counts) == 7
    for sample, count in sample_counts.items():
        assert count / 20_000 == pytest.approx(
            math.prod(map(math.comb, category_sizes, sample)) / math.comb(8, 3),
            abs=0.01,
        )


@pytest.mark.parametrize("rows", [1, 7, 1000, 12_345])
def test_matrix_has_exact_row_and_column_sums(rows):
    matrix = CommunicationMatrix(rows, shards=5, receivers_per_shard=3, seed=1)
    matrix_rows = np.array(
        [matrix.line(sender) for sender in range(math.ceil(rows / matrix.sender_rows))]
    )
    assert matrix_rows.sum(axis=0).tolist() == matrix.capacities().ravel().tolist()
    assert matrix_rows.min() >= 0 and set(matrix_rows.sum(axis=1)[:-1]) <= {
        matrix.sender_rows
    }


def test_sender_assignment_scales_to_billions_of_rows():
    matrix = CommunicationMatrix(
        40_000_000_000, shards=40, receivers_per_shard=100, seed=0
    )
    assert (
        matrix.line(12_345).sum()
        == matrix.sender_rows
        == len(matrix.destinations(12_345))
    )


def test_assignments_are_uniformly_distributed():
    matrices = (
        CommunicationMatrix(5, shards=3, receivers_per_shard=1, seed=seed)
        for seed in range(6000)
    )
    assignment_counts = Counter(
        tuple(np.concatenate([matrix.destinations(sender) for sender in range(3)]))
        for matrix in matrices
    )
    assert (
        len(assignment_counts) == 30
        and 150
        < min(assignment_counts.values())
        <= max(assignment_counts.values())
        < 250
    )


def test_assignments_depend_on_seed_not_file_splits(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.range(3000, numPartitions=3).write.option("parquet.block.size", 1024).parquet(
        path
    )

    def get_assignments(seed):
        return values(
            shard_table(spark, path, 4, seed, receivers_per_shard=3),
            "id",
            "shard",
            "slot",
        )

    baseline = get_assignments(1)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2k",
            "spark.sql.shuffle.partitions": "7",
        },
    ):
        assert get_assignments(1) == baseline != get_assignments(2)


def test_non_broadcast_fallback_produces_same_assignments(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.range(900, numPartitions=12).filter("id % 7 = 0 OR id < 300").write.parquet(
        path
    )
    expected = values(shard_table(spark, path, 4), "id", "shard", "slot")
    multi_partition_conf = NO_BROADCAST_CONF | {
        "spark.sql.adaptive.coalescePartitions.enabled": "false"
    }
    with settings(spark, multi_partition_conf), patch.object(
        sharding, "_BROADCAST_BYTES", 0
    ):
        sharded_df = shard_table(spark, path, 4)
        assert (
            "Broadcast" not in get_query_plan(sharded_df)
            and values(sharded_df, "id", "shard", "slot") == expected
        )


def test_edge_case_and_duplicate_rows_are_written_in_slot_order(spark, tmp_path):
    docs = with_clashing_columns(
        make_corpus(spark, EDGE_CASE_TEXTS * 3, [None, 1, 1] * len(EDGE_CASE_TEXTS))
    )
    docs = docs.withColumns(
        {"shard": lit("old"), "_metadata": lit("extra"), "file": lit("extra")}
    )
    sharded_df = shard_rows(docs, 4, receivers_per_shard=2)
    assert_balanced_and_contiguous(sharded_df, 3 * len(EDGE_CASE_TEXTS), 4)
    assert values(sharded_df, "doc_id", "text", "_metadata", "`a.b`") == values(
        docs, "doc_id", "text", "file", "row"
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    files = list((tmp_path / "shards").glob("shard=*/*.parquet"))
    assert len(files) == 8 and all(
        set(np.diff(pq.ParquetFile(file).read()["slot"])) == {1} for file in files
    )


@pytest.mark.parametrize("rows", [0, 2])
def test_fewer_rows_than_shards(spark, rows):
    assert_balanced_and_contiguous(
        shard_rows(make_corpus(spark, ["text"] * rows), 5), rows, 5
    )
