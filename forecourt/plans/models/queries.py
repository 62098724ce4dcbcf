"""Entry points that run the models against a dataset directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans.models import forecasts, loan_rates, regional, segments, variants
from forecourt.sources.datasets import read_table
from forecourt.storage.scratch import scratch_folder


def fair_price_model(
    spark: SparkSession,
    data_dir: str,
    learn_before: date = date(2024, 11, 1),
    model_path: str | None = None,
) -> DataFrame:
    """Train a price model on earlier offers, save it, and predict a fair price for each later offer."""
    model_path = model_path or (scratch_folder(spark, "models") / "fair_price").path
    return forecasts.predict_fair_prices(
        read_table(spark, data_dir, "prod_listings"), learn_before, model_path
    )


def price_cut_risk(
    spark: SparkSession,
    data_dir: str,
    learn_before: date = date(2025, 1, 1),
    score_until: date = date(2025, 1, 24),
) -> DataFrame:
    """Predict the probability of a price cut within three weeks, as of each listing's first day."""
    return forecasts.predict_price_cut_risk(
        read_table(spark, data_dir, "staging_listings"), learn_before, score_until
    )


def fill_missing_variant(
    spark: SparkSession, data_dir: str, learn_before: date = date(2025, 1, 15)
) -> DataFrame:
    """Train a classifier on titles and predict variants for later and unlabelled listings."""
    return variants.fill_variants(
        read_table(spark, data_dir, "staging_listings"), learn_before
    )


def market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster offers into five segments by price, age and mileage."""
    return segments.segment_offers(read_table(spark, data_dir, "prod_listings"))


def state_price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each state's price level, controlling for model and year."""
    return regional.fit_state_price_levels(read_table(spark, data_dir, "prod_listings"))


def region_balance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weights that roughly equalize region totals while preserving the model and year distribution."""
    return regional.compute_raking_weights(
        read_table(spark, data_dir, "prod_listings"),
        read_table(spark, data_dir, "state_regions"),
    )


def implied_loan_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monthly payment's implied interest rate, to validate the rate used for installment estimates."""
    return loan_rates.compute_implied_rates(
        read_table(spark, data_dir, "prod_listings")
    )
