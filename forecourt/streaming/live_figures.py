"""Streaming aggregates over staged rows. They are order-independent, so late rows need no special handling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, to_date, window

from forecourt.functions.numbers import parse_finite_double, parse_positive_amount
from forecourt.functions.text import normalize_model
from forecourt.operators.selection import max_row_per_key
from forecourt.schemas import DATE, DOUBLE, LONG, TIMESTAMP, layout
from forecourt.streaming.runner import UpsertingJob


class CurrentListings(UpsertingJob):
    """Tracks each listing's lowest price at its latest timestamp, and when and how often it was seen with a price."""

    name = "current_listings"
    reads = ("staging_listings",)
    keys = ["listing_id"]
    schema = layout(
        "listing_id car_model state price first_seen last_seen sightings",
        price=LONG,
        first_seen=TIMESTAMP,
        last_seen=TIMESTAMP,
        sightings=LONG,
    )

    def prepare(self, staging_df: DataFrame) -> DataFrame:
        valid_df = staging_df.withColumn(
            "price", parse_positive_amount("price")
        ).filter("listing_id IS NOT NULL AND price > 0")
        sightings_df = valid_df.selectExpr(
            "listing_id", "processing_date AS last_seen", "price", "car_model", "state"
        )
        order_by = ["last_seen", -col("price")]
        return max_row_per_key(
            sightings_df,
            self.keys,
            order_by,
            first_seen=F.min("last_seen"),
            sightings=count("*"),
        )


class RollingStatePrices(UpsertingJob):
    """Tracks row counts and mean price per model and state over seven-day sliding windows starting each midnight."""

    name = "rolling_state_prices"
    reads = ("staging_listings",)
    keys = ["period_start", "car_model", "state"]
    schema = layout(
        "period_start car_model state listings priced mean_price",
        period_start=DATE,
        listings=LONG,
        priced=LONG,
        mean_price=DOUBLE,
    )

    def prepare(self, staging_df: DataFrame) -> DataFrame:
        listings_df = staging_df.withColumns(
            {
                "car_model": normalize_model("car_model"),
                "price": parse_finite_double("price"),
            }
        )
        windowed_df = listings_df.groupBy(
            window("processing_date", "7 days", "1 day"), "car_model", "state"
        ).agg(
            count("*").alias("listings"),
            count("price").alias("priced"),
            avg("price").alias("mean_price"),
        )
        return windowed_df.withColumn("period_start", to_date("window.start"))
