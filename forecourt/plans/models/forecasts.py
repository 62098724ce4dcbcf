"""Predictive models trained on earlier listings and applied to later ones."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    row_number,
    unix_date,
)

from forecourt.functions.numbers import parse_mileage, parse_year
from forecourt.operators.selection import max_row_per_key
from forecourt.plans.market.offers import OFFER, offer_rows
from forecourt.plans.market.sightings import get_observations_with_id
from forecourt.plans.models.pricing import FairPriceModel
from forecourt.storage.scratch import materialize

# Asking prices are bucketed in steps of 4% above or below the fair price, with twelve buckets on each side.
_PREMIUM_STEP = 0.04
_PREMIUM_STEPS = 12
# Pseudocount used to smooth each bucket's price cut rate towards the overall rate.
_PRIOR_LISTING_COUNT = 30


def predict_fair_prices(
    prod: DataFrame, learn_before: date, model_path: str
) -> DataFrame:
    """Fit a `FairPriceModel` to the offers first seen before ``learn_before``, save it, and score later offers."""
    dated_offers = (
        offer_rows(prod).groupBy(*OFFER).agg(F.min("dim_processing_date").alias("day"))
    )
    examples = materialize(dated_offers).selectExpr(
        "*",
        "dim_car_model AS model",
        "fct_year AS year",
        "fct_mileage AS mileage",
        "fct_price AS price",
    )
    model = FairPriceModel.fit(examples.filter(col("day") < learn_before.isoformat()))
    model.save(model_path)
    return model.estimate(
        examples.filter(col("day") >= learn_before.isoformat())
    ).select(*OFFER, "fair_price")


def label_price_cuts(staging: DataFrame, horizon_days: int) -> DataFrame:
    """Return each listing as of its first priced ``day``, with ``was_cut`` marking a cut within ``horizon_days``."""
    observations = get_observations_with_id(staging).selectExpr(
        "listing_id", "day", "amount AS price", "car_model AS model", "year", "mileage"
    )
    daily_prices = max_row_per_key(
        observations, ["listing_id", "day"], [-col("price")]
    ).filter("price > 0")
    listing_window = Window.partitionBy("listing_id").orderBy(unix_date("day"))
    min_price = F.min("price").over(
        listing_window.rangeBetween(Window.unboundedPreceding, horizon_days)
    )
    labelled = daily_prices.withColumns(
        {
            "was_cut": min_price < col("price"),
            "day_no": row_number().over(listing_window),
        }
    )
    parsed_columns = {"year": parse_year("year"), "mileage": parse_mileage("mileage")}
    return labelled.filter("day_no = 1").drop("day_no").withColumns(parsed_columns)


def predict_price_cut_risk(
    staging: DataFrame, learn_before: date, score_until: date, horizon_days: int = 21
) -> DataFrame:
    """Predict the probability of a price cut within ``horizon_days``.

    Scores listings first priced from ``learn_before`` through ``score_until``. Sellers who ask more
    than the fair price cut more often, so the risk is the smoothed cut rate of training listings in
    the same initial premium bucket. Features come only from a listing's first day.
    """
    listings = materialize(
        label_price_cuts(staging, horizon_days).filter(
            col("day") <= score_until.isoformat()
        )
    )
    is_training = col("day") < learn_before.isoformat()
    bucket_sql = f"int(rint(ln(price / fair_price) / {_PREMIUM_STEP}D))"
    premium_bucket = expr(
        f"greatest(-{_PREMIUM_STEPS}, least({_PREMIUM_STEPS}, nvl({bucket_sql}, 0)))"
    )
    bucketed = (
        FairPriceModel.fit(listings.filter(is_training))
        .estimate(listings)
        .withColumn("premium", premium_bucket)
    )

    # Safe to collect: one row per premium bucket, so at most 25.
    bucket_counts = (
        bucketed.filter(is_training)
        .groupBy("premium")
        .agg(count_if("was_cut"), count("*"))
        .collect()
    )
    overall_rate = (sum(cuts for _, cuts, _ in bucket_counts) + 1) / (
        sum(total for _, _, total in bucket_counts) + 2
    )
    cut_rates = dict.fromkeys(range(-_PREMIUM_STEPS, _PREMIUM_STEPS + 1), overall_rate)
    cut_rates |= {
        bucket: (cuts + _PRIOR_LISTING_COUNT * overall_rate)
        / (total + _PRIOR_LISTING_COUNT)
        for bucket, cuts, total in bucket_counts
    }

    risk = get(lit(list(cut_rates.values())), col("premium") + _PREMIUM_STEPS)
    scored = bucketed.filter(~is_training).withColumn("cut_risk", risk)
    return scored.selectExpr(
        "listing_id", "day AS first_date", "price AS first_price", "was_cut", "cut_risk"
    )
