"""Measure data skew by region and by repeatedly scraped listings."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    least,
    lit,
    sha2,
)

from forecourt.functions.text import normalize_model
from forecourt.operators.selection import top_n_per_key
from forecourt.operators.skew import join_lookup, number_rows
from forecourt.plans.market.sightings import get_observations_with_id
from forecourt.storage.scratch import materialize


def compute_region_shares(staging: DataFrame, state_regions: DataFrame) -> DataFrame:
    """Count rows and distinct listings per region, with shares of both totals. Unknown states get a null region."""
    rows_with_region = join_lookup(
        staging.select("state", "listing_id"), state_regions, ["state"]
    )
    count_exprs = (
        count("*").alias("row_count"),
        count_distinct("listing_id").alias("listings"),
    )
    region_counts = materialize(rows_with_region.groupBy("region").agg(*count_exprs))
    totals = region_counts.selectExpr(
        "struct(sum(row_count) AS row_count, sum(listings) AS listings)"
    ).scalar()
    return region_counts.withColumn("totals", totals).selectExpr(
        *region_counts.columns,
        "try_divide(row_count, totals.row_count) AS row_share",
        "try_divide(listings, totals.listings) AS listing_share",
    )


def sample_per_state(staging: DataFrame, per_state: int = 50) -> DataFrame:
    """Draw a deterministic stratified sample: each state's listing IDs with the lowest SHA-256, with sampling weights."""
    candidates = (
        staging.select("state", "listing_id")
        .filter("listing_id IS NOT NULL")
        .distinct()
    )
    sample = top_n_per_key(
        candidates, ["state"], [sha2("listing_id", 256)], per_state, "draw_no"
    )
    state_counts = candidates.groupBy("state").agg(count("*").alias("state_listings"))
    weight = col("state_listings") / least("state_listings", lit(per_state))
    return sample.join(state_counts, "state").withColumn("weight", weight)


def number_duplicate_rows(staging: DataFrame) -> DataFrame:
    """Return every staging row with its row number and group size, partitioned by listing and model."""
    output_cols = ["price", "state", "processing_date"]
    rows = staging.select(
        "listing_id", normalize_model("car_model").alias("car_model"), *output_cols
    )
    numbered = number_rows(rows, ["listing_id", "car_model"], "row_num", "copies")
    return numbered.select("listing_id", "car_model", "row_num", "copies", *output_cols)


def compute_duplicate_bias(staging: DataFrame) -> DataFrame:
    """Compare the mean price over all observations with the mean counting each listing once, per model and state."""
    by_listing = get_observations_with_id(staging).groupBy(
        "car_model", "state", "listing_id"
    )
    listing_prices = by_listing.agg(
        count("amount").alias("sightings"), avg("amount").alias("price")
    ).filter("sightings > 0")
    group_stats = listing_prices.groupBy("car_model", "state").agg(
        expr("sum(sightings) AS row_count"),
        expr("count(*) AS listings"),
        expr("sum(price * sightings) / sum(sightings) AS row_mean"),
        expr("avg(price) AS listing_mean"),
        expr("max(sightings) AS most_sightings"),
    )
    ratio_exprs = (
        "row_mean / listing_mean AS bias_ratio",
        "most_sightings / row_count AS top_listing_share",
    )
    return group_stats.selectExpr("*", *ratio_exprs).drop("most_sightings")


def find_heavy_hitters(staging: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return all listings with at least ``min_share`` of their model's rows, and none below half that share.

    Uses a single-pass frequent-items sketch per model to avoid shuffling by listing. The sketch tracks
    ``40 / min_share`` listings, which bounds the count error to a tenth of ``min_share``.
    """
    report_threshold = 0.75 * min_share
    sketch_sql = f"approx_top_k(listing_id, {math.ceil(2 / min_share)}, {math.ceil(40 / min_share)})"
    top_k_per_model = (
        get_observations_with_id(staging)
        .groupBy("car_model")
        .agg(expr(f"{sketch_sql} AS top"), count("*").alias("model_rows"))
    )
    candidates = top_k_per_model.selectExpr(
        "car_model", "inline(top) AS (listing_id, estimated_rows)", "model_rows"
    )
    return candidates.filter(
        col("estimated_rows") >= report_threshold * col("model_rows")
    )
