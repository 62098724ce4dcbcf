"""Pipelines run against a dataset directory, each in a temporary warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from forecourt.plans.runs.nightly import run_nightly
from forecourt.plans.runs.refresh import FullRefresh
from forecourt.sources.datasets import read_table, create_temp_warehouse
from forecourt.sources.lake import Lake
from forecourt.storage.warehouse import Warehouse


def nightly_run(
    spark: SparkSession, data_dir: str, run_time: datetime = datetime(2025, 3, 15, 1)
) -> DataFrame:
    """Run the nightly pipeline in a warehouse seeded with the dataset's staging table."""
    warehouse = create_temp_warehouse(spark, data_dir, "staging_listings")
    return run_nightly(
        read_table(spark, data_dir, "lake_listings"), warehouse, run_time
    )


def full_refresh_from_pages(
    spark: SparkSession, data_dir: str, run_time: datetime = datetime(2025, 3, 22, 1)
) -> DataFrame:
    """Run a full refresh from landed pages and CSV drops, and return each stage's status and row count."""
    return FullRefresh.of_dataset(
        data_dir, Lake.temporary(spark), Warehouse.temporary(spark), run_time
    ).run()
