"""Dashboard summaries of the production listings table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    count,
    count_distinct,
    desc,
    stddev_samp,
)

from forecourt.operators.columns import cast_decimals_to_bigint
from forecourt.operators.selection import top_n_per_key

CUBE_DIMENSIONS = ["dim_car_model", "dim_state", "fct_year"]


def build_price_cube(prod: DataFrame) -> DataFrame:
    """Aggregate prices for every combination of model, state and year. A null dimension means all values."""
    priced_listings = cast_decimals_to_bigint(prod).dropna(
        subset=[*CUBE_DIMENSIONS, "fct_price"]
    )
    return priced_listings.cube(*CUBE_DIMENSIONS).agg(
        count("*").alias("cars"),
        count_distinct("listing_id").alias("listings"),
        avg("fct_price").alias("mean_price"),
        stddev_samp("fct_price").alias("std_price"),
        F.min("fct_price").alias("min_price"),
        F.max("fct_price").alias("max_price"),
    )


def get_newest_per_model(prod: DataFrame, per_model: int = 5) -> DataFrame:
    """Return each model's top ``per_model`` distinct listings by manufacturing year, newest first."""
    output_cols = ["listing_id", "fct_year", "dim_state", "fct_price", "url"]
    listings = cast_decimals_to_bigint(prod).dropna(
        subset=["dim_car_model", "listing_id", "fct_year"]
    )
    order_by = [
        desc("fct_year"),
        *map(asc_nulls_last, ("listing_id", "fct_price", "dim_state", "url")),
    ]
    distinct_listings = listings.select("dim_car_model", *output_cols).distinct()
    top_listings = top_n_per_key(
        distinct_listings, ["dim_car_model"], order_by, per_model, "row_no"
    )
    return top_listings.select("dim_car_model", "row_no", *output_cols)
