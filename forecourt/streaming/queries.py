"""Streaming queries over a dataset folder. Each runs in a temporary warehouse until caught up and returns its table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.datasets import stream_table
from forecourt.storage.warehouse import Warehouse
from forecourt.streaming.alerts import NewListings, PriceChanges
from forecourt.streaming.ingest import LakeIngest
from forecourt.streaming.live_figures import CurrentListings, RollingStatePrices
from forecourt.streaming.page_matching import CardDetailMatch
from forecourt.streaming.runner import StreamJob

STREAMS = {
    job.name: job
    for job in (
        LakeIngest,
        NewListings,
        PriceChanges,
        CurrentListings,
        RollingStatePrices,
        CardDetailMatch,
    )
}


def stream_lake_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load lake files into staging as they land, and count each file's rows by outcome."""
    return _run_until_caught_up(LakeIngest, spark, data_dir)


def stream_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit only listings that are new or reappear after more than seven days."""
    return _run_until_caught_up(NewListings, spark, data_dir)


def stream_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a listing's price differs from its previously observed price."""
    return _run_until_caught_up(PriceChanges, spark, data_dir)


def stream_latest_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each listing's current price up to date."""
    return _run_until_caught_up(CurrentListings, spark, data_dir)


def stream_rolling_state_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain counts and mean prices per model and state over seven-day sliding windows."""
    return _run_until_caught_up(RollingStatePrices, spark, data_dir)


def stream_card_detail_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match cards to their detail pages, and report URLs with no successful fetch within ten minutes."""
    return _run_until_caught_up(CardDetailMatch, spark, data_dir)


def _run_until_caught_up(
    job: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    return job(Warehouse.temporary(spark)).catch_up(
        *(stream_table(spark, data_dir, name) for name in job.reads)
    )
