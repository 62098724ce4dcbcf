"""Tests that compare skew-resistant operators with plain Python, using data where a hot key has a third of the rows."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    sha1,
    sha2,
    spark_partition_id,
)

from forecourt.operators.columns import with_pushdown_barrier
from forecourt.operators.components import connected_components
from forecourt.operators.neighbourhoods import neighbourhood_stats
from forecourt.operators.quantiles import exact_quantiles
from forecourt.operators.selection import max_row_per_key
from forecourt.operators.skew import (
    adaptive_join,
    get_broadcast_threshold,
    join_lookup,
    number_rows,
)
from forecourt.schemas import LONG, layout
from forecourt.storage.scratch import materialize
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    create_df,
    get_query_plan,
    collect_rows,
    settings,
    values,
)

SIXTEEN_PARTITIONS_CONF = NO_BROADCAST_CONF | {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Create 30,000 rows where a third are duplicates of one row and some have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 100 <> 1 THEN string(id % 5000) END AS key"
    return spark.range(0, 30_000, 1, 24).selectExpr(
        key_expr, "IF(id % 3 = 0, 0, id) AS value"
    )


def get_max_partition_fraction(df):
    partition_sizes = values(
        materialize(df).groupBy(spark_partition_id()).count(), "count"
    )
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(2500).selectExpr(
        "IF(id = 0, 'hot', string(id)) AS key", "id AS found"
    )
    with settings(spark, NO_BROADCAST_CONF):
        assert_same_rows(
            join_lookup(skewed, lookup_df, ["key"], how),
            collect_rows(skewed.join(lookup_df, "key", how)),
        )


def test_salted_lookup_spreads_hot_key_across_partitions(spark, skewed):
    with settings(spark, SIXTEEN_PARTITIONS_CONF):
        lookup_df = skewed.groupBy("key").count()
        assert get_max_partition_fraction(skewed.join(lookup_df, "key", "left")) > 1 / 3
        assert (
            get_max_partition_fraction(join_lookup(skewed, lookup_df, ["key"])) < 1 / 7
        )


def test_adaptive_join_splits_skewed_partition_with_aggregated_lookup(spark, skewed):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
    }
    df = skewed.withColumn(
        "payload", sha2(monotonically_increasing_id().cast("string"), 256)
    )
    with settings(spark, SIXTEEN_PARTITIONS_CONF | skew_join_conf):
        joined_df = adaptive_join(df, skewed.groupBy("key").count(), ["key"])
        assert get_max_partition_fraction(joined_df) < 1 / 7
        assert Counter(
            values(joined_df.filter("key = 'hot' OR key IS NULL"), "count")
        ) == {10_000: 10_000, None: 200}


def test_lookup_is_broadcast_only_within_threshold(spark, skewed):
    def is_salted(text_size):
        lookup_df = spark.range(10).selectExpr(
            "string(id) AS key", f"array(repeat('x', {text_size})) AS texts"
        )
        return "SortMergeJoin" in get_query_plan(
            join_lookup(skewed, lookup_df, ["key"])
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2KB"}):
        assert get_broadcast_threshold(spark) == 2048
        assert not is_salted(10)
        assert is_salted(1000)


def test_rows_are_numbered_without_gaps_or_partition_skew(spark, skewed):
    with settings(spark, SIXTEEN_PARTITIONS_CONF):
        numbered_df = number_rows(skewed, ["key"], "number", "size")
        group_sizes = Counter(values(skewed, "key"))
        expected = [
            {"key": key, "number": n + 1, "size": size}
            for key, size in group_sizes.items()
            for n in range(size)
        ]
        assert_same_rows(numbered_df.drop("value"), expected)
        assert values(numbered_df, "key", "value") == values(skewed, "key", "value")
        assert get_max_partition_fraction(numbered_df) < 1 / 7


def test_max_row_per_key_does_not_depend_on_row_order(spark):
    rows = [
        {"key": None, "merit": score, "note": note}
        for score, note in (("1", "a"), ("1", "b"), (None, "c"))
    ]
    for ordered_rows in (rows, rows[::-1]):
        result_df = max_row_per_key(
            create_df(spark, layout("key merit note"), ordered_rows),
            ["key"],
            ["merit"],
            size=count("*"),
        )
        assert collect_rows(result_df) == [
            {"key": None, "merit": "1", "note": "b", "size": 3}
        ]


def test_exact_quantiles_match_numpy(spark):
    groups = {
        "one": [5],
        "two": [-1, 1024],
        "same": [7] * 50,
        "wide": Random(1).choices(range(-9000, 9000), k=999),
    }
    rows = [
        {"key": key, "value": value}
        for key, samples in groups.items()
        for value in samples
    ]
    probabilities = {
        "lowest": 0,
        "first": 0.25,
        "middle": 0.5,
        "high": 0.99,
        "highest": 1,
    }
    expected = [
        {"key": key, "size": len(samples)}
        | {
            name: float(np.quantile(samples, float(p)))
            for name, p in probabilities.items()
        }
        for key, samples in groups.items()
    ]
    result_df = exact_quantiles(
        create_df(spark, layout("key value", value=LONG), rows),
        ["key"],
        "value",
        **probabilities,
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("radius", [0, 7])
def test_neighbourhood_stats_match_brute_force(spark, radius):
    rng = Random(radius)
    prices = [
        1,
        9,
        10,
        11,
        100,
        101,
        110,
        89_999,
        90_000,
        99_999_999,
        10**8,
        10**9,
        10**18 - 1,
    ]
    rows = [
        {
            "id": str(n),
            "key": rng.choice("ab"),
            "at": rng.randrange(-90, 90),
            "value": rng.choice([*prices, n + 1]),
        }
        for n in range(600)
    ]

    def compute_expected_stats(row):
        neighbour_values = [
            other["value"]
            for other in rows
            if other["key"] == row["key"] and abs(other["at"] - row["at"]) <= radius
        ]
        return {
            "near_count": len(neighbour_values),
            "near_sum": sum(neighbour_values),
            "near_lower": sum(v < row["value"] for v in neighbour_values),
        }

    df = create_df(spark, layout("id key at value", at=LONG, value=LONG), rows)
    assert_same_rows(
        neighbourhood_stats(df, ["key"], "at", "value", radius),
        [row | compute_expected_stats(row) for row in rows],
    )


def test_connected_components_handles_chain_and_star_graphs_in_small_batches(spark):
    nodes = [f"n{number}" for number in Random(1).sample(range(4000), 4000)]
    chain = nodes[:3000]
    star = nodes[3000:3998]
    pair = nodes[3998:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star), pair]
    edges_df = create_df(spark, layout("a b"), [{"a": a, "b": b} for a, b in edges])
    nodes_by_component = defaultdict(set)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        for node, component in connected_components(
            edges_df, edges_at_once=300
        ).collect():
            nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        set(pair),
        set(star),
        set(chain),
    ]


def test_pushdown_barrier_prevents_filters_from_recomputing_column(spark):
    df = with_pushdown_barrier(spark.range(9), digest=sha1(col("id").cast("string")))
    assert (
        get_query_plan(df.filter("digest > '1' AND digest < 'e'")).count("sha1(") == 1
    )
