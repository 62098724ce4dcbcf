"""Load jobs over a dataset directory. Jobs write to a temporary warehouse and return the written rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forecourt import schemas
from forecourt.operators.columns import cast_decimals_to_bigint
from forecourt.plans.loading import csv_drops, memory, sink
from forecourt.sources.datasets import read_documents, read_table, create_temp_warehouse
from forecourt.storage.scratch import materialize
from forecourt.storage.warehouse import Warehouse


def csv_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the well-formed, malformed and complete records in each CSV drop."""
    return csv_drops.count_records(read_documents(spark, data_dir, "csv_drops"))


def union_raw_eras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the CSV drops and lake rows and write them as a single raw history table."""
    history = csv_drops.build_raw_history(
        read_documents(spark, data_dir, "csv_drops"),
        read_table(spark, data_dir, "lake_listings"),
    )
    return Warehouse.temporary(spark).store(history, "raw_history")


def lake_to_daily_sink(
    spark: SparkSession, data_dir: str, run_time: datetime = datetime(2025, 3, 14, 1)
) -> DataFrame:
    """Append the lake files for the run date to the sink, and return the appended rows."""
    warehouse = Warehouse.temporary(spark)
    sink.load_sink(
        read_table(spark, data_dir, "lake_listings"),
        warehouse,
        run_time.date(),
        run_time,
    )
    return warehouse.sink.read()


def sink_to_staging(
    spark: SparkSession, data_dir: str, run_time: datetime = datetime(2025, 3, 1, 1)
) -> DataFrame:
    """Load sink rows into typed staging, skipping recently processed listings, and return the loaded rows."""
    warehouse = create_temp_warehouse(spark, data_dir, "recent_listings")
    sink.stage_new_listings(
        read_table(spark, data_dir, "daily_sink"), warehouse, run_time
    )
    return warehouse.typed_staging.read()


def roll_recent_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert sink listings into the seven-day dedup state, drop expired entries, and return the state."""
    warehouse = create_temp_warehouse(spark, data_dir, "recent_listings")
    memory.roll_memory(read_table(spark, data_dir, "daily_sink"), warehouse)
    return cast_decimals_to_bigint(warehouse.recent.read())


def seen_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the sink listings suppressed by the seven-day dedup state."""
    return memory.summarize_suppressed_adverts(
        read_table(spark, data_dir, "daily_sink"),
        read_table(spark, data_dir, "recent_listings"),
    )


def replay_recent_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay seven-day deduplication over the sink history, starting from an empty state."""
    return memory.replay_dedup(read_table(spark, data_dir, "daily_sink"))
