"""Production jobs run against a dataset directory. Writes go to a temporary warehouse and the results are returned."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.columns import cast_decimals_to_bigint
from forecourt.operators.skew import join_lookup
from forecourt.plans.loading.memory import roll_memory
from forecourt.plans.loading.sink import stage_new_listings
from forecourt.plans.production import appends, extracts, images, merges, purge
from forecourt.plans.production.transform import (
    PROD_KEY,
    with_prod_names,
    with_prod_values,
)
from forecourt.schemas import PROD
from forecourt.sources.catalog import CatalogSchema
from forecourt.sources.datasets import read_table, create_temp_warehouse
from forecourt.sources.views import live_views
from forecourt.storage.scratch import materialize, scratch_folder
from forecourt.storage.warehouse import Warehouse

WAREHOUSE_TABLES = (
    "daily_sink",
    "staging_listings",
    "prod_listings",
    "recent_listings",
    "listing_images",
    "batch_log",
)

_BATCH_ID = "first"


def typed_staging_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the numeric columns of every staging row, estimating missing monthly installments."""
    return with_prod_values(
        with_prod_names(read_table(spark, data_dir, "staging_listings"))
    ).select(
        "listing_id",
        "dim_car_model",
        "fct_price",
        "fct_installment",
        "estimated",
        "fct_year",
        "fct_mileage",
        "dim_processing_date",
    )


def staging_to_prod(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and cast staging rows, append them to production, and return them with their raw price string."""
    appended_df = appends.load_prod(
        read_table(spark, data_dir, "staging_listings"), Warehouse.temporary(spark)
    )
    return appended_df.select(
        *PROD_KEY, *(name for name in PROD.names if name not in PROD_KEY)
    )


def audited_prod_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staging into production in daily batches, and return the audit table."""
    warehouse = Warehouse.temporary(spark)
    appends.load_prod_by_day(read_table(spark, data_dir, "staging_listings"), warehouse)
    return warehouse.audit.read()


def upsert_prod_by_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staging into production, keeping the latest record for each listing."""
    warehouse = create_temp_warehouse(spark, data_dir, "prod_listings")
    merged_df = merges.upsert_by_listing(
        read_table(spark, data_dir, "staging_listings"), warehouse, _BATCH_ID
    )
    result_df = _with_merge_outcome(
        warehouse.prod_by_listing.read(), merged_df, ["listing_id"], "action"
    )
    return result_df.select(
        "listing_id",
        "dim_car_model",
        "fct_price",
        "dim_state",
        "dim_processing_date",
        "action",
    )


def merge_prod_by_listing_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staging into a production history table with one row per listing and day."""
    warehouse = create_temp_warehouse(spark, data_dir, "prod_listings")
    keys = ["listing_id", "dim_processing_date"]
    merged_df = merges.merge_by_day(
        read_table(spark, data_dir, "staging_listings"), warehouse, _BATCH_ID
    )
    result_df = _with_merge_outcome(
        warehouse.prod_by_day.read(), merged_df, keys, "action", "superseded"
    )
    return result_df.select(*keys, "fct_price", "dim_state", "action", "superseded")


def checked_prod_load(
    spark: SparkSession, data_dir: str, run_time: datetime = datetime(2025, 3, 1, 1)
) -> DataFrame:
    """Load new sink listings through typed staging and validation into production, keyed by extraction time."""
    warehouse = create_temp_warehouse(spark, data_dir, "recent_listings")
    stage_new_listings(read_table(spark, data_dir, "daily_sink"), warehouse, run_time)
    extracts.load_extracts(warehouse.typed_staging.read(), warehouse, _BATCH_ID)
    return cast_decimals_to_bigint(warehouse.prod_by_extract.read())


def load_listing_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged listing images into the image table, and return the table with new rows flagged."""
    warehouse = create_temp_warehouse(spark, data_dir, "listing_images")
    inserted_df = images.load_images(
        read_table(spark, data_dir, "staging_listings"), warehouse, _BATCH_ID
    )
    return _with_merge_outcome(
        warehouse.images.read(), inserted_df, warehouse.images.keys, "true AS is_new"
    ).fillna(False)


def orphan_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return image rows with no matching listing in production."""
    return images.find_orphan_images(
        read_table(spark, data_dir, "listing_images"),
        read_table(spark, data_dir, "prod_listings"),
    )


def purge_with_cascade(
    spark: SparkSession, data_dir: str, keep_days: int = 90
) -> DataFrame:
    """Delete stale listings and their images, and return the remaining images with their listing's last-seen date."""
    warehouse = create_temp_warehouse(
        spark, data_dir, "prod_listings", "listing_images"
    )
    purge.purge_stale_listings(warehouse, keep_days)
    return join_lookup(
        warehouse.images.read(),
        purge.get_last_seen_dates(warehouse.prod.read()),
        ["listing_id"],
    )


def warehouse_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the warehouse tables in a new catalog schema, and describe its contents."""
    folder = scratch_folder(spark, "forecourt")
    catalog = CatalogSchema(folder, folder.name.replace("-", "_"))
    catalog.bootstrap(
        {name: read_table(spark, data_dir, name) for name in WAREHOUSE_TABLES}
    )
    return catalog.describe()


def live_warehouse_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same summary query on four warehouse tables before and after a load, dedup state update and purge."""
    warehouse = Warehouse.temporary(spark)
    sink_df = read_table(spark, data_dir, "daily_sink")
    date_exprs = {
        "recent_listings": "extracted_date",
        "prod_listings": "dim_processing_date",
        "listing_images": "NULL",
    }
    for name in date_exprs:
        warehouse.tables()[name].fill(read_table(spark, data_dir, name))
    date_exprs["daily_sink"] = "extracted_date"
    prefix = warehouse.folder.name.replace("-", "_") + "_"
    statement = " UNION ALL ".join(
        f"""SELECT '{name}' AS table_name, count(*) AS row_count, count(DISTINCT listing_id) AS listings,
            min(date({date_expr})) AS first_day, max(date({date_expr})) AS last_day FROM {prefix}{name}"""
        for name, date_expr in date_exprs.items()
    )
    with live_views(warehouse, date_exprs, prefix):
        before_df = materialize(spark.sql(statement))
        warehouse.sink.put(sink_df, _BATCH_ID)
        roll_memory(sink_df, warehouse)
        purge.purge_stale_listings(warehouse)
        after_df = materialize(spark.sql(statement))
    return before_df.selectExpr("'before' AS moment", "*").union(
        after_df.selectExpr("'after'", "*")
    )


def _with_merge_outcome(
    target_df: DataFrame, merged_df: DataFrame, keys: list[str], *outcome: str
) -> DataFrame:
    """Left-join the merge outcome for each key onto the target table."""
    return cast_decimals_to_bigint(target_df).join(
        merged_df.selectExpr(*keys, *outcome), keys, "left"
    )
