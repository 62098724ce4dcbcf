"""Dashboard queries over a dataset directory. Charts read from the snapshot if the warehouse has published one."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.bands import PriceBands
from forecourt.plans.dashboard import feed, page, summaries
from forecourt.sources.datasets import read_table
from forecourt.storage.warehouse import Warehouse

# Price bands for the exploratory chart. Labels are display names only: the fifth band extends to RM 500,000.
EXPLORATORY_BANDS = PriceBands(
    edges=(0, 10_000, 20_000, 30_000, 40_000, 500_000, math.inf),
    labels=("0-10k", "10k-20k", "20k-30k", "30k-40k", "40k-50k", "50k+"),
)


def publish_listing_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one JSON document per production listing with all its images, and read the documents back."""
    feed_path = (Warehouse.temporary(spark).folder / "feed").path
    feed.write_feed(
        read_table(spark, data_dir, "prod_listings"),
        read_table(spark, data_dir, "listing_images"),
        feed_path,
    )
    return feed.read_feed(spark, feed_path)


def newest_cars(spark: SparkSession, data_dir: str, per_model: int = 5) -> DataFrame:
    """Return a preview of each model's newest listings by manufacturing year."""
    return summaries.get_newest_per_model(
        read_table(spark, data_dir, "prod_listings"), per_model
    )


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write production price statistics by model, state and year, including all subtotals."""
    cube = summaries.build_price_cube(read_table(spark, data_dir, "prod_listings"))
    return Warehouse.temporary(spark).store(cube, "dashboard/price_cube")
