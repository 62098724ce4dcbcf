"""Data quality checks run against a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from forecourt.plans.quality import arrivals, batches, drift, layers, rules
from forecourt.sources.datasets import read_table
from forecourt.storage.warehouse import Warehouse

# Warehouse key constraints: maps the rule name used in violation reports to (table, key columns).
DECLARED_KEYS = {
    "prod_listing": ("prod_listings", ["listing_id"]),
    "prod_listing_day": ("prod_listings", ["listing_id", "dim_processing_date"]),
    "recent": ("recent_listings", ["listing_id"]),
    "images": ("listing_images", ["listing_id", "image_url"]),
    "audit": ("batch_log", ["batch_id", "job_name"]),
}
LAYERS = {
    "lake": "lake_listings",
    "sink": "daily_sink",
    "staging": "staging_listings",
    "prod": "prod_listings",
}


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every key value that violates one of the `DECLARED_KEYS`."""
    return rules.find_key_violations(
        {
            name: (read_table(spark, data_dir, table), key_cols)
            for name, (table, key_cols) in DECLARED_KEYS.items()
        }
    )


def prod_length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged values that exceed their production column's maximum length."""
    return rules.find_length_violations(read_table(spark, data_dir, "staging_listings"))


def parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values in numeric columns that production or the dashboard cannot parse."""
    return rules.find_unparseable_values(
        read_table(spark, data_dir, "staging_listings")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the type, populated values and null placeholders of every lake, sink and staging column."""
    table_names = ("lake_listings", "daily_sink", "staging_listings")
    return layers.profile_tables(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings by the layers they appear in, to show where they stall or are dropped."""
    return layers.reconcile_layers(
        {layer: read_table(spark, data_dir, table) for layer, table in LAYERS.items()}
    )


def lake_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the loadable lake files with their date stamps and row counts."""
    return arrivals.build_file_inventory(read_table(spark, data_dir, "lake_listings"))


def lake_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the lake file for each model and day is missing, late or on time."""
    return arrivals.classify_arrivals(read_table(spark, data_dir, "lake_listings"))


def lake_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each raw field's daily fill rate with the preceding week to detect site markup changes."""
    return drift.detect_field_drift(read_table(spark, data_dir, "lake_listings"))


def upsert_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert job status records into the audit table of a temporary warehouse, and return that table."""
    warehouse = Warehouse.temporary(spark)
    batches.merge_into_audit(
        read_table(spark, data_dir, "batch_log"), warehouse, "initial"
    )
    return warehouse.audit.read()


def status_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported statuses that the audit table would reject."""
    return batches.find_invalid_statuses(read_table(spark, data_dir, "batch_log"))


def restart_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next job to run for each incomplete batch."""
    return batches.find_resume_points(read_table(spark, data_dir, "batch_log"))


def batch_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each successful batch's row count with its job's median over the preceding week."""
    return batches.classify_batch_volumes(read_table(spark, data_dir, "batch_log"))
