"""Near-duplicate detection by LSH banding of min-max signatures, with candidates verified against the texts.

No step enumerates all pairs in a group or holds more than two blocks of texts in one task:

1. An aggregation reduces exact duplicates to one representative.
2. The lowest ID in an LSH bucket is its leader. Buckets with the same leader form a *candidate group*,
   so a pair that shares many bands is usually compared only once.
3. Each candidate group is split into blocks of bounded size, with the leader replicated to each. A task
   compares one block's texts using a matrix product and emits at most one edge per text.
4. In a multi-block group, members outside the largest connected component are then compared with
   all other blocks, in tiles of two blocks each.
5. If that would take many tiles, as with pages generated from one template, shingles are counted first.
   Two texts that each have many unique shingles cannot be similar, so their comparison is skipped.

The cost is therefore linear in group size for exact duplicates, near duplicates and templated texts.
Other large groups that share a band without being connected cost more, but the work is distributed
across all tasks. Most bands and texts have no match, and a bitmap filter removes them before the joins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    row_number,
    sha2,
    struct,
    unhex,
)

from forecourt.llm.frames import store, with_struct_fields
from forecourt.llm.key_filter import might_be_in
from forecourt.llm.shingles import Similarity
from forecourt.llm.tasks import make_block_udf
from forecourt.operators.components import connected_components
from forecourt.operators.skew import adaptive_join, join_lookup
from forecourt.storage.scratch import materialize, materialize_with_metric

# Added to each text's shingle count, so a block is bounded in number of texts as well as in total size.
_TEXT_OVERHEAD_WEIGHT = 400
# Counting a text's shingles costs about as much as replicating it to this many tiles.
_MIN_TILES_FOR_PRUNING = 16
# Bit flags for a member's kind. Members that share a flag do not need to be compared.
_CORE, _DISTINCTIVE = 1, 2


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = 250_000,
) -> DataFrame:
    """Group near duplicates, returning ``n_shingles``, ``component_id``, ``kept`` and ``n_rows`` per ``doc_id``.

    ``component_id`` is the lowest ID in the connected component and identifies the document to keep.
    Null, empty and blank texts never match. The ``n_rows`` rows that share an ID are treated as one
    document, with the edges of all its texts and the largest ``n_shingles``. Rows with a null ID are
    dropped. ``block_shingles`` controls memory use per task and does not affect the result.
    """
    texts = docs.select(col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")
    signature = make_block_udf(similarity.sign, "n_shingles long, bands array<long>")(
        "text"
    )
    signatures = (
        with_struct_fields(texts, signature)
        .withColumn("digest", unhex(sha2("text", 256)))
        .drop("text")
    )
    signatures = store(signatures, "signatures")

    representatives, exact_edges = _split_exact_duplicates(
        signatures.filter("n_shingles > 0")
    )
    edges = _verify_candidate_pairs(
        _build_candidate_groups(representatives), texts, similarity, block_shingles
    )
    doc_stats = signatures.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles"), count("*").alias("n_rows")
    )
    return doc_stats.join(
        _assign_min_component_ids(edges.union(exact_edges)), "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "nvl(lowest, doc_id) AS component_id",
        "nvl(lowest, doc_id) = doc_id AS kept",
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one unchanged row per group from `near_duplicate_groups`, plus all rows with a null ID.

    If several rows share the retained ID, keep the first when ordered by text.
    """
    duplicates = store(
        near_duplicate_groups(docs, similarity).filter("NOT kept OR n_rows > 1"),
        "duplicates",
    )
    rows = docs.select(struct("*").alias("row"), col("doc_id").cast("long"))
    is_candidate = col("doc_id").isNotNull() & might_be_in(
        col("doc_id"), duplicates.select("doc_id")
    )
    retained = (
        rows.filter(is_candidate)
        .join(duplicates, "doc_id", "left")
        .filter("kept IS NOT FALSE")
    )
    ranked = retained.withColumn(
        "number", row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    )
    return (
        rows.filter(~is_candidate)
        .select("row.*")
        .union(ranked.filter("number = 1").select("row.*"))
    )


def _split_exact_duplicates(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-ID representative of each distinct text, and the edges to it from its exact duplicates."""
    by_text = signatures.groupBy("digest", "n_shingles", "bands")
    representatives = store(
        by_text.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies")),
        "originals",
    )
    duplicated = representatives.filter("copies > 1").selectExpr(
        "digest", "doc_id AS b"
    )
    edges = join_lookup(
        signatures.selectExpr("digest", "doc_id AS a"), duplicated, ["digest"], "inner"
    )
    return representatives, edges.filter("a != b").select("a", "b")


def _build_candidate_groups(representatives: DataFrame) -> DataFrame:
    """Return ``leader``, ``doc_id`` and ``weight`` for each member of each candidate group, including the leader."""
    bands = representatives.selectExpr(
        "explode(bands) AS band",
        "doc_id",
        f"n_shingles + {_TEXT_OVERHEAD_WEIGHT} AS weight",
    )
    buckets = bands.groupBy("band").agg(
        F.min("doc_id").alias("leader"), count("*").alias("members")
    )
    shared_buckets = store(buckets.filter("members > 1").drop("members"), "buckets")
    candidates = bands.filter(might_be_in(col("band"), shared_buckets.select("band")))
    members = adaptive_join(candidates, shared_buckets, ["band"], "inner")
    return store(members.select("leader", "doc_id", "weight").distinct(), "circles")


def _verify_candidate_pairs(
    groups: DataFrame, texts: DataFrame, similarity: Similarity, block_shingles: int
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all similar pairs in the candidate groups."""
    ids = materialize(groups.select("doc_id").distinct())
    texts = texts.filter(might_be_in(col("doc_id"), ids)).join(ids, "doc_id")
    texts = store(texts.distinct(), "candidates")
    block_counts = groups.groupBy("leader").agg(
        expr(f"ceil(sum(weight) / {block_shingles}) AS blocks")
    )
    multi_block_groups = store(block_counts.filter("blocks > 1"), "wide-circles")
    members = join_lookup(groups, multi_block_groups, ["leader"]).fillna({"blocks": 1})
    block_ids_expr = "if(doc_id = leader, sequence(0L, blocks - 1), array(pmod(xxhash64(doc_id), blocks)))"
    edges = _compare_tiles(
        members.selectExpr("doc_id", "leader", f"explode({block_ids_expr}) AS tile"),
        texts,
        similarity,
    )
    if multi_block_groups.isEmpty():
        return edges
    components = store(
        connected_components(edges).toDF("doc_id", "component"), "groups"
    )
    members = members.filter("blocks > 1").join(components, "doc_id", "left")
    members = store(
        members.selectExpr(
            "doc_id", "leader", "weight", "nvl(component, doc_id) AS component"
        ),
        "members",
    )
    cross_block_tiles = _assign_cross_block_tiles(
        members, texts, similarity, block_shingles
    )
    return components.toDF("a", "b").union(
        _compare_tiles(cross_block_tiles, texts, similarity)
    )


def _assign_cross_block_tiles(
    members: DataFrame, texts: DataFrame, similarity: Similarity, block_size: int
) -> DataFrame:
    """Assign members to tiles so every pair in a group shares one, unless both are core or both are distinctive.

    A group's *core* is its largest connected component. Block ``4 * i + kind`` is the i-th block of that kind.
    """
    needs_pruning = expr(f"blocks[0] > {_MIN_TILES_FOR_PRUNING}")
    flagged = members.withColumn("is_distinctive", lit(False))
    layouts, n_large_groups = materialize_with_metric(
        _plan_block_layouts(flagged, block_size), count_if(needs_pruning)
    )
    if n_large_groups:
        large_groups = layouts.filter(needs_pruning).selectExpr(
            "leader", "true AS is_crowded"
        )
        flagged = _mark_distinctive(
            join_lookup(members, large_groups, ["leader"]), texts, similarity
        )
        layouts = _plan_block_layouts(flagged, block_size)

    kind_expr = (
        f"if(component = core, {_CORE}, 0) + if(is_distinctive, {_DISTINCTIVE}, 0)"
    )
    other_kinds_expr = (
        "filter(sequence(0, 3), other -> other & kind = 0 AND blocks[other] > 0)"
    )
    block_pairs = (
        join_lookup(flagged, layouts, ["leader"], "inner")
        .withColumn("kind", expr(kind_expr))
        .selectExpr(
            "doc_id",
            "leader",
            "4 * pmod(xxhash64(doc_id), blocks[kind]) + kind AS own",
            f"explode(flatten(transform({other_kinds_expr}, other -> sequence(other, 4 * blocks[other] - 1, 4)))) AS other",
        )
    )
    return block_pairs.selectExpr(
        "doc_id",
        "leader",
        "shiftleft(least(own, other), 32) + greatest(own, other) AS tile",
    )


def _plan_block_layouts(members: DataFrame, block_size: int) -> DataFrame:
    """Return the ``core`` and the number of ``blocks`` per kind for each candidate group with multiple components."""
    component_weights = members.groupBy("leader", "component").agg(
        expr("sum(if(is_distinctive, 0, weight)) AS plain"),
        expr("sum(if(is_distinctive, weight, 0)) AS marked"),
    )
    group_stats = component_weights.groupBy("leader").agg(
        expr("max(struct(plain + marked, component, plain, marked)) AS core"),
        F.sum("plain").alias("plain"),
        F.sum("marked").alias("marked"),
        count("*").alias("groups"),
    )
    weights_expr = (
        "array(plain - core.plain, core.plain, marked - core.marked, core.marked)"
    )
    blocks_expr = (
        f"transform({weights_expr}, weight -> ceil(weight / {block_size})) AS blocks"
    )
    return group_stats.filter("groups > 1").selectExpr(
        "leader", "core.component AS core", blocks_expr
    )


def _mark_distinctive(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Add ``is_distinctive``, flagging members of large (``is_crowded``) groups that have many unique shingles.

    Suppose a text has u shingles found in no other text of those groups, and s shared shingles. Two texts
    can reach similarity t only if their u / s ratios sum to at most (1 - t) / t, so they cannot match
    if both ratios exceed half of that bound.
    """
    candidates = texts.join(
        members.filter("is_crowded").select("doc_id").distinct(), "doc_id"
    )
    hashed = candidates.select(
        "doc_id",
        make_block_udf(similarity.shingle_hashes, "array<long>")("text").alias(
            "hashes"
        ),
    )
    shingle_sets = hashed.withColumn("hashes", array_distinct("hashes"))
    versions = shingle_sets.selectExpr(
        "doc_id", "xxhash64(hashes) AS version", "size(hashes) AS size", "hashes"
    )
    by_shingle = versions.withColumn("shingle", explode("hashes")).groupBy("shingle")
    text_keys = ["doc_id", "version", "size"]
    shingle_counts = by_shingle.agg(
        count("*").alias("uses"), *(F.min(name).alias(name) for name in text_keys)
    )
    unique_counts = shingle_counts.filter("uses = 1").groupBy(*text_keys).count()
    distinctive = unique_counts.filter(
        f"count * {2 * similarity.percent} > (size - count) * {100 - similarity.percent}"
    )
    # An ID with multiple texts is distinctive only if all of them are.
    non_distinctive = (
        candidates.select("doc_id")
        .exceptAll(distinctive.select("doc_id"))
        .selectExpr("doc_id", "true AS is_plain")
    )
    flagged = members.join(non_distinctive.distinct(), "doc_id", "left")
    return store(
        flagged.withColumn(
            "is_distinctive", expr("is_crowded IS TRUE AND is_plain IS NULL")
        ),
        "members",
    )


def _compare_tiles(
    seats: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compare texts within each tile and emit an edge from each document to the lowest ID in its component.

    ``seats`` holds the tile assignments as ``doc_id``, ``leader`` and ``tile``.
    """

    def find_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        ids = tile["doc_id"].to_numpy()
        root_ids = ids[
            _label_components(similarity.compare(tile["text"].combine_chunks()))
        ]
        return pa.table({"a": ids[ids != root_ids], "b": root_ids[ids != root_ids]})

    tiles = seats.join(texts, "doc_id").groupBy("leader", "tile")
    return store(tiles.applyInArrow(find_edges, "a long, b long"), "links")


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of an adjacency matrix with the lowest row index in its connected component."""
    labels = np.full(len(adjacency), -1)
    for row in range(len(adjacency)):
        frontier = [row] if labels[row] < 0 else []
        while len(frontier):
            labels[frontier] = row
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


def _assign_min_component_ids(edges: DataFrame) -> DataFrame:
    members = store(connected_components(edges), "components")
    min_ids = members.groupBy("component").agg(F.min("node").alias("lowest"))
    return join_lookup(members, min_ids, ["component"], "inner").selectExpr(
        "node AS doc_id", "lowest"
    )
