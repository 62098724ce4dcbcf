"""Batch log checks: latest job statuses, resume points, invalid statuses and volume anomalies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    date_add,
    explode,
    expr,
    lit,
    map_from_entries,
    sequence,
    to_date,
    when,
)

from forecourt import schemas
from forecourt.functions.text import is_full_match
from forecourt.operators.quantiles import exact_quantiles
from forecourt.operators.selection import max_row_per_key
from forecourt.operators.skew import join_lookup
from forecourt.storage.warehouse import Warehouse


def normalize_status() -> Column:
    """Map ``status`` case-insensitively to its canonical audit table value, or null if it is unknown."""
    return coalesce(
        *(
            when(is_full_match(col("status"), f"(?i){status}"), status)
            for status in schemas.STATUSES
        )
    )


def get_latest_status_records(batch_log_df: DataFrame) -> DataFrame:
    """Return the latest valid record per batch and job, breaking ties by status precedence, then highest row count."""
    valid_df = batch_log_df.withColumn("status", normalize_status()).filter(
        "status IS NOT NULL"
    )
    status_rank = array_position(lit(list(schemas.STATUSES)), col("status"))
    return max_row_per_key(
        valid_df, ["batch_id", "job_name"], ["processed_time", status_rank, "row_count"]
    )


def merge_into_audit(
    batch_log_df: DataFrame, warehouse: Warehouse, batch_id: str
) -> int:
    """Merge status records into the audit table, quarantine invalid ones, and return the table's row count."""
    invalid_df = batch_log_df.filter(normalize_status().isNull()).withColumn(
        "reason", lit("invalid_status")
    )
    warehouse.set_aside(invalid_df, f"audit-{batch_id}")
    audit_table = warehouse.audit.table
    return audit_table.replace(
        get_latest_status_records(audit_table.read().unionByName(batch_log_df))
    )


def find_invalid_statuses(batch_log_df: DataFrame) -> DataFrame:
    """Return the statuses per job that violate the audit table's check constraint. As in SQL, null passes."""
    rejected_df = batch_log_df.filter(
        col("status").isNotNull() & normalize_status().isNull()
    )
    return rejected_df.groupBy("job_name", "status").agg(
        count("*").alias("records"),
        count_distinct("batch_id").alias("batches"),
        F.max("processed_time").alias("last_seen"),
    )


def find_resume_points(
    batch_log_df: DataFrame, job_order: Sequence[str] = schemas.JOB_ORDER
) -> DataFrame:
    """For each incomplete batch, return the first job that has never succeeded and its failure count."""
    normalized_df = batch_log_df.withColumn("status", normalize_status())
    jobs_df = normalized_df.groupBy("batch_id", "job_name").agg(
        expr(f"count_if(status = '{schemas.SUCCESS}') > 0 AS is_done"),
        expr(
            f"count(DISTINCT IF(status = '{schemas.FAILED}', processed_time, NULL)) AS failures"
        ),
        F.max("processed_time").alias("last_activity"),
    )
    progress = when(
        col("job_name").isin(*job_order),
        expr("struct(job_name, struct(is_done, failures))"),
    )
    batches_df = jobs_df.groupBy("batch_id").agg(
        map_from_entries(collect_list(progress)).alias("progress"),
        F.max("last_activity").alias("last_activity"),
    )
    resume_job = expr(
        "get(filter(job_order, job -> progress[job].is_done IS NOT TRUE), 0)"
    )
    batches_df = batches_df.withColumn("job_order", lit(list(job_order))).withColumn(
        "resume_job", resume_job
    )
    return batches_df.filter("resume_job IS NOT NULL").selectExpr(
        "batch_id",
        "resume_job",
        "int(size(job_order) - array_position(job_order, resume_job) + 1) AS jobs_left",
        "nvl(progress[resume_job].failures, 0) AS failures",
        "last_activity",
    )


def classify_batch_volumes(
    batch_log_df: DataFrame,
    lookback_days: int = 7,
    min_batches: int = 3,
    tolerance: float = 2.0,
) -> DataFrame:
    """Compare each successful batch's row count with its job's median over the preceding ``lookback_days`` days.

    The verdict is ``low`` or ``high`` if the count deviates by more than a factor of ``tolerance``,
    and ``unknown`` if the baseline has fewer than ``min_batches`` batches.
    """
    successes_df = (
        batch_log_df.filter(
            (normalize_status() == schemas.SUCCESS)
            & expr("processed_time IS NOT NULL AND row_count >= 0")
        )
        .selectExpr(
            "batch_id", "job_name", "processed_time", "bigint(row_count) AS row_count"
        )
        .distinct()
        .withColumn("day", to_date("processed_time"))
    )
    lookback_df = successes_df.withColumn(
        "day", explode(sequence(date_add("day", 1), date_add("day", lookback_days)))
    )
    baselines_df = exact_quantiles(
        lookback_df, ["job_name", "day"], "row_count", baseline=0.5
    )
    joined_df = join_lookup(
        successes_df,
        baselines_df.filter(col("size") >= min_batches),
        ["job_name", "day"],
    )
    row_count = col("row_count")
    baseline = col("baseline")
    verdict = (
        when(baseline.isNull(), "unknown")
        .when(row_count < baseline / tolerance, "low")
        .when(row_count > baseline * tolerance, "high")
        .otherwise("normal")
    )
    return joined_df.select(
        "batch_id",
        "job_name",
        "processed_time",
        row_count,
        baseline,
        verdict.alias("verdict"),
    )
