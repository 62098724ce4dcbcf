"""Market reports over a dataset directory. Reports that persist a table write it to a temporary warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans.market import (
    concentration,
    histories,
    price_stats,
    reposts,
    sellers,
    turnover,
)
from forecourt.sources.datasets import read_table
from forecourt.storage.warehouse import Warehouse


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each listing's price history as SCD Type 2 versions with validity dates."""
    return Warehouse.temporary(spark).store(
        histories.build_price_history(_read_staging(spark, data_dir)), "price_history"
    )


def price_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the count, timing and size of asking price cuts per listing."""
    return histories.summarize_price_cuts(_read_staging(spark, data_dir))


def mileage_rollbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings whose stated mileage fell below an earlier value."""
    return histories.find_mileage_rollbacks(_read_staging(spark, data_dir))


def weekly_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings added, removed or repriced between the last two weeks."""
    return histories.compare_week_over_week(_read_staging(spark, data_dir))


def weekly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weekly asking price index per model that is unaffected by changes in the listing mix."""
    return histories.compute_matched_price_index(_read_staging(spark, data_dir))


def daily_market_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, active and last-seen listings per model and day."""
    return turnover.compute_daily_flow(_read_staging(spark, data_dir))


def time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a survival curve per model: the share of listings still active after each number of days."""
    return turnover.estimate_survival_curve(_read_staging(spark, data_dir))


def approx_active_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per model and day, and use the sketches to estimate daily and weekly distinct listings."""
    sketches = Warehouse.temporary(spark).store(
        turnover.build_daily_sketches(_read_staging(spark, data_dir)), "daily_sketches"
    )
    return turnover.estimate_active_listings(sketches).withColumnRenamed(
        "period_listings", "week_listings"
    )


def region_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure regional skew as each region's share of rows and listings."""
    return concentration.compute_region_shares(
        _read_staging(spark, data_dir), read_table(spark, data_dir, "state_regions")
    )


def balanced_state_sample(
    spark: SparkSession, data_dir: str, per_state: int = 50
) -> DataFrame:
    """Draw a deterministic sample of up to ``per_state`` listings per state to offset regional skew."""
    return concentration.sample_per_state(_read_staging(spark, data_dir), per_state)


def number_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staging rows, numbered within each listing and model."""
    return concentration.number_duplicate_rows(_read_staging(spark, data_dir))


def duplicate_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much repeated observations bias mean prices."""
    return concentration.compute_duplicate_bias(_read_staging(spark, data_dir))


def approx_most_repeated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which pinned or frequently scraped listings make up 1% or more of a model's rows."""
    return concentration.find_heavy_hitters(_read_staging(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentile asking prices per model and state."""
    return price_stats.estimate_price_quantiles(_read_staging(spark, data_dir))


def incremental_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build price statistics from staging, merge the sink into them, and write the result."""
    statistics = price_stats.PriceStatistics(Warehouse.temporary(spark))
    statistics.build(_read_staging(spark, data_dir))
    statistics.add(read_table(spark, data_dir, "daily_sink"), "daily_sink")
    return statistics.publish()


def seller_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare asking prices across seller types for the same model and year."""
    return sellers.compute_seller_price_levels(
        read_table(spark, data_dir, "lake_listings")
    )


def relisting_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings of the same car by following shared images transitively across reposts."""
    return reposts.cluster_relistings(read_table(spark, data_dir, "listing_images"))


def similar_photo_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of listings with similar image sets."""
    return reposts.find_similar_pairs(read_table(spark, data_dir, "listing_images"))


def _read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staging_listings")
