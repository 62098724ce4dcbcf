"""Market segmentation: k-means clustering of offers by price, age and mileage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, expr, floor, lit, struct

from forecourt.plans.market.offers import OFFER
from forecourt.plans.models.pricing import plausible_offers
from forecourt.storage.scratch import materialize

# Prices outside this range are treated as bait pricing or typos.
PLAUSIBLE_PRICE_RANGE = (1000, 300_000)

_FEATURES = ("ln(fct_price)", "double(fct_year)", "double(fct_mileage)")
_SCALED_FEATURE_COLUMNS = ("price_axis", "year_axis", "mileage_axis")
_CELLS_PER_STDDEV = 8

Point = Sequence[float]


def segment_offers(prod: DataFrame, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Assign each plausible offer a ``segment``, numbered from 1 by ascending mean price.

    Log price, year and mileage are standardized to mean 0 and variance 1. Every segment is non-empty
    unless there are fewer than ``num_segments`` distinct offers.
    """
    offers = materialize(
        plausible_offers(prod.filter(col("fct_price").between(*PLAUSIBLE_PRICE_RANGE)))
    )
    feature_stats = offers.selectExpr(
        *(f"array(avg({feature}), stddev_pop({feature}))" for feature in _FEATURES)
    ).first()
    if feature_stats[0][0] is None:
        return offers.withColumn("segment", lit(1))
    scaled_features = (
        f"({feature} - {mean}D) / {stddev or 1.0}D"
        for feature, (mean, stddev) in zip(_FEATURES, feature_stats)
    )
    points = offers.withColumns(
        dict(zip(_SCALED_FEATURE_COLUMNS, map(expr, scaled_features)))
    )

    # The default solver fails when there are fewer distinct points than segments.
    k_means = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=100,
        tol=0.02,
        weightCol="offers",
        solver="row",
    )
    model = k_means.fit(_aggregate_to_grid(points))
    centroids = _rank_centroids_by_price(
        points, [centroid.tolist() for centroid in model.clusterCenters()], num_segments
    )
    return _with_nearest_centroid(points, centroids).select(*OFFER, "segment")


def _aggregate_to_grid(points: DataFrame) -> DataFrame:
    """Aggregate points to a mean and count per cell of a fine grid, so that k-means iterates over fewer rows."""
    cells = points.groupBy(
        *(
            floor(col(axis) * _CELLS_PER_STDDEV).alias(f"{axis}_cell")
            for axis in _SCALED_FEATURE_COLUMNS
        )
    )
    means = array(
        *(expr(f"nvl(round(avg({axis}), 9), 0)") for axis in _SCALED_FEATURE_COLUMNS)
    )
    return cells.agg(
        means.alias("features"), count("*").alias("offers")
    ).sortWithinPartitions("features")


def _rank_centroids_by_price(
    points: DataFrame, centroids: list[Point], num_segments: int
) -> list[Point]:
    """Return the centroids of non-empty clusters in ascending order of mean price.

    While there are fewer than ``num_segments``, the point farthest from its centroid seeds a new cluster.
    """
    farthest = F.max(
        struct("distance", array(*_SCALED_FEATURE_COLUMNS).alias("point"))
    ).alias("farthest")
    while True:
        clusters = _with_nearest_centroid(points, centroids).groupBy("segment")
        cluster_stats = clusters.agg(
            avg("fct_price").alias("price"), farthest
        ).collect()
        centroids = [
            centroids[row.segment - 1]
            for row in sorted(cluster_stats, key=lambda row: (row.price, row.segment))
        ]
        outlier = max(row.farthest for row in cluster_stats)
        if len(centroids) == num_segments or outlier.distance == 0:
            return centroids
        centroids.append(outlier.point)


def _with_nearest_centroid(points: DataFrame, centroids: Sequence[Point]) -> DataFrame:
    """Add the nearest centroid's ``segment`` and squared ``distance``. Tie-breaking is independent of centroid order."""

    def build_candidate_sql(segment: int, centroid: Point) -> str:
        distance = " + ".join(
            f"pow({axis} - {coord}D, 2)"
            for axis, coord in zip(_SCALED_FEATURE_COLUMNS, centroid)
        )
        return f"struct({distance} AS distance, {sorted(centroids).index(centroid)} AS tie_break, {segment} AS segment)"

    candidates = ", ".join(
        build_candidate_sql(segment, centroid)
        for segment, centroid in enumerate(centroids, start=1)
    )
    assigned = points.withColumn("nearest", expr(f"array_min(array({candidates}))"))
    return assigned.select(*points.columns, "nearest.segment", "nearest.distance")
