"""Connected components by iterative graph contraction.

In each iteration, every task finds the local components of its edges and labels each with the node
that has the lowest hash. Local components that share a node are linked in the next, smaller graph.
Reseeding the hash shrinks even a long chain by a constant factor per iteration, as in Bögeholz, Brand
and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr, sort_array

from forecourt.operators.skew import join_lookup
from forecourt.storage.scratch import materialize_with_metric

Batches = Iterator[pa.RecordBatch]


def connected_components(
    edges_df: DataFrame, edges_at_once: int = 2_000_000
) -> DataFrame:
    """Return ``node`` and ``component`` for every node in the string or numeric edge columns ``a`` and ``b``.

    Each component is labelled with one of its nodes. A task holds about ``edges_at_once`` edges in
    memory, regardless of component size or node degree.
    """
    label_dfs = []
    remaining_edges = 1
    while remaining_edges:
        memberships_df = _merge_within_partitions(
            edges_df, len(label_dfs), edges_at_once
        )
        sets_df = memberships_df.groupBy("node").agg(
            sort_array(collect_set("merged_set")).alias("sets")
        )
        sets_df, remaining_edges = materialize_with_metric(
            sets_df, expr("sum(size(sets) - 1)")
        )
        label_dfs.append(sets_df.selectExpr("node", "sets[0] AS component"))
        edges_df = sets_df.selectExpr(
            "sets[0] AS a", "explode(slice(sets, 2, size(sets))) AS b"
        )

    components_df = label_dfs.pop()
    for label_df in reversed(label_dfs):
        mapping_df = components_df.selectExpr(
            "node AS component", "component AS merged_into"
        )
        joined_df = join_lookup(label_df, mapping_df, ["component"])
        components_df = joined_df.selectExpr(
            "node", "nvl(merged_into, component) AS component"
        )
    return components_df


def _merge_within_partitions(
    edges_df: DataFrame, seed: int, edges_at_once: int
) -> DataFrame:
    symmetric_df = edges_df.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    )
    # Sort by both endpoints so that a retried task produces the same chunks and therefore the same labels.
    sorted_df = symmetric_df.hint("rebalance", "a").sortWithinPartitions("a", "b")
    hashed_df = sorted_df.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS a_hash", f"xxhash64({seed}, b) AS b_hash"
    )
    node_type = edges_df.schema["a"].dataType.simpleString()
    return hashed_df.mapInArrow(
        _make_edge_merger(edges_at_once), f"node {node_type}, merged_set {node_type}"
    )


def _make_edge_merger(edges_at_once: int) -> Callable[[Batches], Batches]:
    """Build the ``mapInArrow`` function. Closures are pickled by value, so executors do not need this package."""

    def merge_edges(edges: pa.Table) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            edges["a"].chunks + edges["b"].chunks
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[codes] = np.concatenate([edges["a_hash"], edges["b_hash"]])
        hash_order = np.argsort(hashes)
        nodes = endpoints.dictionary.take(hash_order)
        a, b = np.argsort(hash_order)[codes].reshape(2, -1)

        parent = np.arange(len(nodes))
        while not np.array_equal(parent[a], parent[b]):
            np.minimum.at(
                parent,
                np.maximum(parent[a], parent[b]),
                np.minimum(parent[a], parent[b]),
            )
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
        return pa.record_batch(
            [nodes, nodes.take(parent)], names=["node", "merged_set"]
        )

    def merge_in_chunks(batches: Batches) -> Batches:
        buffer, num_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            num_edges += batch.num_rows
            if num_edges >= edges_at_once:
                yield merge_edges(pa.Table.from_batches(buffer))
                buffer, num_edges = [], 0
        if num_edges:
            yield merge_edges(pa.Table.from_batches(buffer))

    return merge_in_chunks
