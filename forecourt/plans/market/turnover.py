"""Listing turnover metrics. A listing is identified by its listing id and lowercase model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    product,
    sequence,
    xxhash64,
)

from forecourt.plans.market.sightings import get_observations_with_id
from forecourt.storage.scratch import materialize

# 2^14 registers keep the standard error of a distinct count near 0.8%, using 8 kB per model and day.
_SKETCH_BITS = 14


def compute_daily_flow(staging: DataFrame) -> DataFrame:
    """Count the listings seen, first seen, last seen and on the market for each model and calendar day.

    A listing is on the market from its first observation through its last.
    """
    listings = (
        get_observations_with_id(staging)
        .groupBy("car_model", "listing_id")
        .agg(expr("sort_array(collect_set(day)) AS days"))
    )
    observations = listings.selectExpr(
        "car_model",
        "size(days) - 1 AS last",
        "posexplode(days) AS (position, market_date)",
    )
    daily_counts = materialize(
        observations.groupBy("car_model", "market_date").agg(
            expr("count(*) AS seen"),
            expr("count_if(position = 0) AS arrived"),
            expr("count_if(position = last) AS departed"),
        )
    )

    date_range = daily_counts.select(
        sequence(F.min("market_date"), F.max("market_date"))
    ).scalar()
    models = daily_counts.select("car_model").distinct().withColumn("days", date_range)
    date_spine = models.selectExpr("car_model", "explode(days) AS market_date")
    flow = date_spine.join(daily_counts, date_spine.columns, "left").fillna(0)
    closing_inventory = expr("sum(arrived - departed)").over(
        Window.partitionBy("car_model").orderBy("market_date")
    )
    return flow.withColumn("on_market", closing_inventory + col("departed"))


def estimate_survival_curve(staging: DataFrame, grace_days: int = 7) -> DataFrame:
    """Estimate each model's Kaplan-Meier curve: the share of listings still active after each observed duration.

    A listing has ended if it was not seen on the dataset's last day or in the ``grace_days`` before it.
    """
    observations = get_observations_with_id(staging)
    listings = observations.groupBy("car_model", "listing_id").agg(
        expr("datediff(max(day), min(day)) + 1 AS days_listed"),
        F.max("day").alias("last_day"),
    )
    has_ended = (
        datediff(observations.select(F.max("day")).scalar(), "last_day") > grace_days
    )
    durations = (
        listings.withColumn("has_ended", has_ended)
        .groupBy("car_model", "days_listed")
        .agg(
            expr("count_if(has_ended) AS ended"),
            expr("count_if(NOT has_ended) AS running"),
        )
    )
    model_window = Window.partitionBy("car_model")
    at_risk = expr("sum(ended + running)").over(
        model_window.orderBy(desc("days_listed"))
    )
    survival_probability = product(expr("1 - ended / at_risk")).over(
        model_window.orderBy("days_listed")
    )
    return durations.withColumn("at_risk", at_risk).select(
        "car_model",
        "days_listed",
        "at_risk",
        "ended",
        "running",
        survival_probability.alias("still_listed"),
    )


def build_daily_sketches(staging: DataFrame) -> DataFrame:
    """Return the exact row count and a mergeable HyperLogLog ``sketch`` of listing ids per model and day."""
    daily_groups = get_observations_with_id(staging).groupBy(
        "car_model", col("day").alias("seen_date")
    )
    # Hash the ids first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("listing_id"), _SKETCH_BITS)
    return daily_groups.agg(count("*").alias("row_count"), sketch.alias("sketch"))


def estimate_active_listings(sketches: DataFrame, period_days: int = 7) -> DataFrame:
    """Estimate distinct listings per day and trailing period, using only the output of `build_daily_sketches`."""
    period_end = explode(sequence("seen_date", date_add("seen_date", period_days - 1)))
    period_groups = sketches.withColumn("period_end", period_end).groupBy(
        "car_model", "period_end"
    )
    periods = period_groups.agg(
        expr("max(row_count) FILTER (WHERE seen_date = period_end) AS row_count"),
        expr("hll_union_agg(sketch) FILTER (WHERE seen_date = period_end) AS day"),
        expr("hll_union_agg(sketch) AS period"),
    )
    # Union each sketch with itself: a raw sketch's estimate depends on row order, but a union's does not.
    estimates = (
        f"hll_sketch_estimate(hll_union({span}, {span})) AS {span}_listings"
        for span in ("day", "period")
    )
    observed_days = periods.filter("row_count IS NOT NULL")
    return observed_days.selectExpr(
        "car_model", "period_end AS seen_date", "row_count", *estimates
    )
