"""Normalize staging rows into listing observations with a date and asking price for the market reports.

Staging is heavily skewed towards a single pinned listing, so reports aggregate each listing to one
row per day or week before sorting its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, to_date
from pyspark.sql.window import WindowSpec

from forecourt.functions.numbers import parse_positive_amount


def normalize_observations(staging: DataFrame) -> DataFrame:
    """Lowercase ``car_model`` and add ``day`` and ``amount`` (the parsed asking price, or null)."""
    return staging.withColumns(
        {
            "car_model": lower("car_model"),
            "day": to_date("processing_date"),
            "amount": parse_positive_amount("price"),
        }
    )


def get_observations_with_id(staging: DataFrame) -> DataFrame:
    """Return the normalized observations with a non-null listing ID."""
    return normalize_observations(staging.filter("listing_id IS NOT NULL"))


def daily_prices(staging: DataFrame) -> DataFrame:
    """Return the minimum ``price`` per listing and ``day``, omitting days with no valid price."""
    return (
        get_observations_with_id(staging)
        .groupBy("listing_id", "day")
        .agg(F.min("amount").alias("price"))
        .filter("price > 0")
    )


def listing_day_window() -> WindowSpec:
    """Return a window partitioned by listing and ordered by day."""
    return Window.partitionBy("listing_id").orderBy("day")
