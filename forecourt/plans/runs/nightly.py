"""The nightly pipeline: lake -> staging -> production -> snapshot -> dashboard metrics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr

from forecourt.functions.text import normalize_model
from forecourt.functions.times import format_timestamp
from forecourt.plans.dashboard.charts import select_cars
from forecourt.plans.dashboard.snapshot import read_snapshot, update_snapshot
from forecourt.plans.loading.staging import load_lake
from forecourt.plans.production.appends import promote_new_batches
from forecourt.sources.lake import Lake
from forecourt.storage.publishing import resolve_published_folder, publish
from forecourt.storage.warehouse import Warehouse


def run_nightly(
    lake: Lake | DataFrame, warehouse: Warehouse, run_time: datetime
) -> DataFrame:
    """Run the stages that have not yet succeeded for ``run_time``, and return the published metrics per model.

    Every stage is idempotent, so an interrupted run can be resumed from any point.
    """
    batch_id = format_timestamp(run_time)
    metrics_folder = (
        warehouse.folder / "dashboard" / "model_figures" / f"batch_id={batch_id}"
    )
    warehouse.audit.run_stages(
        batch_id,
        {
            "load_staging": lambda: load_lake(lake, warehouse, run_time, batch_id),
            "load_prod": lambda: promote_new_batches(warehouse, batch_id),
            "snapshot": lambda: update_snapshot(
                warehouse.staging, warehouse.snapshot.path
            ),
            "dashboard": lambda: publish(
                model_figures(warehouse, batch_id), metrics_folder
            ),
        },
    )
    return warehouse.spark.read.parquet(resolve_published_folder(metrics_folder).path)


def model_figures(warehouse: Warehouse, batch_id: str) -> DataFrame:
    """Compute per-model row counts for the staged batch, snapshot and production, plus the mean snapshot price."""
    loaded_df = warehouse.staging.read([batch_id]).withColumn(
        "car_model", normalize_model("car_model")
    )
    cars_df = select_cars(read_snapshot(warehouse.spark, warehouse.snapshot.path))
    combined_df = (
        cars_df.selectExpr("car_model", "'snapshot' AS layer", "price")
        .union(loaded_df.selectExpr("car_model", "'loaded'", "NULL"))
        .union(warehouse.prod.read().selectExpr("dim_car_model", "'prod'", "NULL"))
    )
    counts = (
        expr(f"count_if(layer = '{layer}') AS {layer}_rows")
        for layer in ("loaded", "snapshot", "prod")
    )
    return combined_df.groupBy("car_model").agg(
        *counts, avg("price").alias("mean_price")
    )
