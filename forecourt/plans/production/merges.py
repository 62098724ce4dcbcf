"""Merge staging into the keyed production tables: one row per listing, or one per listing and day.

Both tables are bootstrapped from the append-only production table, which may contain duplicates. Deduplication
prefers the latest day, then staging over production, then the latest timestamp, then the lowest price.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from forecourt import schemas
from forecourt.concurrency import run_concurrently
from forecourt.operators.columns import cast_decimals_to_bigint
from forecourt.operators.rules import column_rules, first_broken
from forecourt.operators.selection import max_row_per_key
from forecourt.operators.skew import join_lookup
from forecourt.plans.production.transform import (
    list_processing_days,
    with_prod_names,
    with_prod_values,
)
from forecourt.storage.scratch import materialize
from forecourt.storage.warehouse import Warehouse


def merge_new_batches(
    merge_fn: Callable[..., DataFrame], warehouse: Warehouse, batch_id: str
) -> DataFrame:
    """Run ``merge_fn`` (`upsert_by_listing` or `merge_by_day`) on the staging batches it has not processed yet."""
    pending_batches = warehouse.audit.open_batches(
        merge_fn.__name__, warehouse.staging.partitions()
    )
    with warehouse.audit.tracking(merge_fn.__name__, *pending_batches) as row_counts:
        merged = merge_fn(warehouse.staging.read(pending_batches), warehouse, batch_id)
        row_counts.update(warehouse.staging.row_counts(pending_batches))
    return merged


def upsert_by_listing(
    staging: DataFrame, warehouse: Warehouse, batch_id: str
) -> DataFrame:
    """Upsert each listing's latest row into ``prod_by_listing``, and return the merged rows with the ``action`` taken.

    Once the table exists, only the listings in ``staging`` are merged.
    """
    table = warehouse.prod_by_listing
    is_initial_load = not table.exists()
    staged_ids = staging.select(*table.keys).distinct()
    existing = (
        warehouse.prod.read()
        if is_initial_load
        else join_lookup(table.read(), staged_ids, table.keys, "left_semi")
    )
    action = "CASE WHEN candidates = staged THEN 'inserted' WHEN staged_at IS NULL THEN 'kept' ELSE 'updated' END"
    deduplicated = _deduplicate_by_key(
        staging, existing, table.keys, warehouse, f"prod_by_listing-{batch_id}"
    )
    merged = deduplicated.selectExpr(*schemas.PROD.names, f"{action} AS action")
    table.upsert(merged if is_initial_load else merged.filter("action <> 'kept'"))
    return merged


def merge_by_day(staging: DataFrame, warehouse: Warehouse, batch_id: str) -> DataFrame:
    """Merge one row per listing and day into ``prod_by_day``, reading and rewriting only partitions with new rows.

    Returns the rows of the written partitions with the ``action`` taken and the number of rows ``superseded``.
    """
    table = warehouse.prod_by_day
    existing = (
        table.read(map(str, list_processing_days(staging)))
        if table.partitions()
        else warehouse.prod.read()
    )
    action = "CASE staged WHEN candidates THEN 'inserted' WHEN 0 THEN 'kept' ELSE 'updated' END"
    deduplicated = _deduplicate_by_key(
        staging,
        existing,
        ["listing_id", table.column],
        warehouse,
        f"prod_by_day-{batch_id}",
    )
    table.put_all(deduplicated)
    return deduplicated.selectExpr(
        *schemas.PROD.names, f"{action} AS action", "candidates - 1 AS superseded"
    )


def _deduplicate_by_key(
    staging: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    warehouse: Warehouse,
    quarantine_id: str,
) -> DataFrame:
    """Return the highest-precedence row per key, with the key's total (``candidates``) and ``staged`` row counts.

    Rows with a null in any key column are quarantined.
    """
    staged = with_prod_values(with_prod_names(staging)).selectExpr(
        *schemas.PROD.names, "processing_date AS staged_at"
    )
    candidates = staged.unionByName(
        cast_decimals_to_bigint(existing), allowMissingColumns=True
    )
    has_null_key = expr(" OR ".join(f"{key} IS NULL" for key in keys))
    invalid_rows = candidates.filter(has_null_key).withColumn(
        "reason", first_broken(column_rules(keys, {}))
    )
    precedence = ["dim_processing_date", "staged_at", -col("fct_price")]
    valid_rows = candidates.filter(~has_null_key)
    latest_rows = max_row_per_key(
        valid_rows, keys, precedence, candidates=count("*"), staged=count("staged_at")
    )
    deduplicated, _ = run_concurrently(
        warehouse.spark,
        lambda: materialize(latest_rows),
        lambda: warehouse.set_aside(invalid_rows, quarantine_id),
    )
    return deduplicated
