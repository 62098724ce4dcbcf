"""Detect listings of the same car. A repost gets a new ID but keeps most of its images."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    size,
    sort_array,
    xxhash64,
)

from forecourt.operators.components import connected_components
from forecourt.operators.selection import top_n_per_key
from forecourt.operators.skew import join_lookup
from forecourt.storage.scratch import materialize

# An image used by more listings than this is a stock image and does not identify a car.
MAX_LISTINGS_PER_IMAGE = 20


def group_listings_by_shared_images(
    images: DataFrame, max_listings: int = MAX_LISTINGS_PER_IMAGE
) -> DataFrame:
    """Count non-stock images (``photos``), grouped by the exact sorted set of listings using them (``holders``).

    One listing over the limit is enough to detect a stock image, so the rest are dropped before the shuffle.
    """
    # URLs share a common prefix, so sorting by their hash first is much faster.
    hashed_images = images.withColumn("url_hash", xxhash64("image_url"))
    image_key = ["url_hash", "image_url"]
    capped_rows = top_n_per_key(
        hashed_images, image_key, ["listing_id"], max_listings + 1, "holder_no"
    )
    listings_per_image = capped_rows.groupBy(*image_key).agg(
        sort_array(collect_list("listing_id")).alias("holders")
    )
    return (
        listings_per_image.filter(size("holders") <= max_listings)
        .groupBy("holders")
        .agg(count("*").alias("photos"))
    )


def cluster_relistings(
    images: DataFrame, max_listings: int = MAX_LISTINGS_PER_IMAGE
) -> DataFrame:
    """Label each listing with the minimum ID and size of its connected component in the shared-image graph."""
    # Edges from a set's first listing to each of the others are enough to connect the whole set.
    listing_sets = group_listings_by_shared_images(images, max_listings)
    edges = listing_sets.selectExpr(
        "holders[0] AS a", "explode(slice(holders, 2, size(holders))) AS b"
    )
    components = connected_components(edges)
    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    cluster_assignments = join_lookup(
        components, clusters, ["component"], costly_rows=True
    ).withColumnRenamed("node", "listing_id")
    listings = (
        images.select("listing_id")
        .distinct()
        .join(cluster_assignments, "listing_id", "left")
    )
    return listings.selectExpr(
        "listing_id",
        "nvl(cluster_id, listing_id) AS cluster_id",
        "nvl(cluster_size, 1) AS cluster_size",
    )


def find_similar_pairs(
    images: DataFrame,
    min_similarity: float = 0.5,
    max_listings: int = MAX_LISTINGS_PER_IMAGE,
) -> DataFrame:
    """Find all listing pairs whose image sets have a Jaccard similarity of at least ``min_similarity``.

    Stock images are excluded from the sets, so each image pairs a listing with fewer than
    ``max_listings`` others and the cost is linear in the size of the image table.
    """
    listing_sets = materialize(group_listings_by_shared_images(images, max_listings))
    set_members = listing_sets.selectExpr(
        "*", "posexplode(holders) AS (position, listing_a)"
    )
    candidate_pairs = set_members.selectExpr(
        "*", "explode(slice(holders, position + 2, size(holders))) AS listing_b"
    )
    pairs = candidate_pairs.groupBy("listing_a", "listing_b").agg(
        expr("int(sum(photos)) AS shared_photos")
    )

    by_listing = set_members.groupBy(col("listing_a").alias("member"))
    image_counts = by_listing.agg(
        F.sum("photos").alias("set_size"), expr("max(size(holders)) > 1 AS shares")
    ).filter("shares")
    pair_members = pairs.withColumn("member", explode(array("listing_a", "listing_b")))
    members_with_counts = join_lookup(
        pair_members, image_counts.drop("shares"), ["member"], "inner", costly_rows=True
    )
    similarity = expr("shared_photos / (sum(set_size) - shared_photos) AS similarity")
    return (
        members_with_counts.groupBy(*pairs.columns)
        .agg(similarity)
        .filter(col("similarity") >= min_similarity)
    )
