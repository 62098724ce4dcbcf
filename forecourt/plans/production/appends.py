"""Append staging rows to the production table, deduplicated by listing and price.

A batch's rows become visible only after its check results and keys are written. Recorded keys are
ignored until the rows exist, so the next run overwrites any partial output from an interrupted run.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from forecourt import schemas
from forecourt.functions.times import format_date_stamp, timestamp_literal
from forecourt.operators.columns import create_literal_df
from forecourt.operators.rules import Rule, column_rules, count_violations
from forecourt.plans.production.purge import exclude_purged_rows
from forecourt.plans.production.transform import (
    PROD_KEY,
    get_earliest_records,
    list_processing_days,
    with_prod_names,
    with_prod_values,
)
from forecourt.storage.publishing import publish
from forecourt.storage.scratch import materialize
from forecourt.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

JOB_NAME = "load_prod"
_BATCH_NAME = "prod"
_TYPED_KEY = ["listing_id", "dim_car_model", "fct_price"]

_NUMERIC_SOURCE_COLUMNS = {
    "fct_price": "price_text",
    "fct_installment": "installment",
    "fct_year": "year",
    "fct_mileage": "mileage",
}
_MAX_LENGTHS = {
    name if name in schemas.PROD.names else f"dim_{name}": limit
    for name, limit in schemas.PROD_LENGTHS.items()
}
_RULES = [
    *(
        Rule(
            numeric_col,
            "parseable",
            f"{source_col} IS NOT NULL AND {numeric_col} IS NULL",
        )
        for numeric_col, source_col in _NUMERIC_SOURCE_COLUMNS.items()
    ),
    *column_rules((), _MAX_LENGTHS),
]


def load_prod(staging: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append new rows to production as one audited batch and return them with their source text."""
    _finalize_pending_audits(warehouse)
    batch_id = warehouse.prod.next_batch(_BATCH_NAME)
    with warehouse.audit.tracking(JOB_NAME, batch_id) as row_counts:
        rows = find_unloaded_rows(staging, warehouse)
        row_counts[batch_id] = _append(rows, warehouse, batch_id)
    return rows


def promote_new_batches(warehouse: Warehouse, batch_id: str) -> int:
    """Append new rows to production as ``batch_id``, unless that batch exists, and return its row count.

    Only staging batches that have not already been promoted are read.
    """
    committed_batches = warehouse.prod.partitions()
    if batch_id in committed_batches:
        return warehouse.prod.read([batch_id]).count()
    promoted_batches = {
        row["staging_batch"]
        for row in warehouse.prod_sources.read(committed_batches).collect()
    }
    new_batches = sorted(set(warehouse.staging.partitions()) - promoted_batches)
    warehouse.prod_sources.put(
        create_literal_df(
            warehouse.spark, warehouse.prod_sources.schema, zip(new_batches)
        ),
        batch_id,
    )
    return _append(
        find_unloaded_rows(warehouse.staging.read(new_batches), warehouse),
        warehouse,
        batch_id,
    )


def load_prod_by_day(
    staging: DataFrame, warehouse: Warehouse, days_per_step: int = 31
) -> int:
    """Append staging as one audited batch per processing day, named YYYYMMDD, skipping days that succeeded.

    Each row is loaded for the first day it appears. A backlog is processed oldest first, in single-pass
    steps of ``days_per_step`` days, so an interruption loses at most one step's work.
    Late-arriving rows for a completed day are left to `load_prod`; `find_unloaded_rows` lists them.
    Returns the total row count for the days that were pending.
    """
    pending_days = warehouse.audit.open_batches(
        JOB_NAME, [f"{day:%Y%m%d}" for day in list_processing_days(staging)]
    )
    return sum(
        _load_days(staging, warehouse, days)
        for days in batched(pending_days, days_per_step)
    )


def find_unloaded_rows(staging: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the earliest typed record for each listing, model and price in ``staging`` not yet in production."""
    rows = with_prod_values(
        get_earliest_records(
            exclude_purged_rows(with_prod_names(staging), "processing_date", warehouse)
        )
    )
    committed_batches = set(warehouse.prod.partitions())
    batches_with_keys = committed_batches.intersection(warehouse.prod_keys.partitions())
    # Imported batches have no recorded keys or price text, so their join key uses the numeric price.
    key_sources = (warehouse.prod_keys, batches_with_keys, PROD_KEY), (
        warehouse.prod,
        committed_batches - batches_with_keys,
        _TYPED_KEY,
    )
    for table, batch_ids, join_keys in key_sources:
        if batch_ids:
            loaded_df = exclude_purged_rows(
                table.read(batch_ids), "dim_processing_date", warehouse
            )
            loaded_df = loaded_df.selectExpr(
                *(f"{name} AS loaded_{name}" for name in join_keys)
            )
            rows = rows.join(
                loaded_df,
                [expr(f"{name} <=> loaded_{name}") for name in join_keys],
                "left_anti",
            )
    return materialize(rows)


def _load_days(staging: DataFrame, warehouse: Warehouse, days: Sequence[str]) -> int:
    with warehouse.audit.tracking(JOB_NAME, *days) as row_counts:
        if unwritten_days := sorted(set(days) - set(warehouse.prod.partitions())):
            start = datetime.fromisoformat(unwritten_days[0])
            end = datetime.fromisoformat(unwritten_days[-1]) + timedelta(days=1)
            # The range filter is pushed down to the scan; the isin filter excludes completed days within the range.
            in_range_df = staging.filter(
                col("processing_date").between(
                    timestamp_literal(start), timestamp_literal(end)
                )
            )
            rows = find_unloaded_rows(
                in_range_df.filter(
                    format_date_stamp("processing_date").isin(unwritten_days)
                ),
                warehouse,
            )
            rows = rows.withColumn("batch_id", format_date_stamp("processing_date"))
            write_report = partial(
                _report, rows, warehouse, f"{unwritten_days[0]}-{unwritten_days[-1]}"
            )
            warehouse.prod.put_all(
                rows, after=[write_report, partial(warehouse.prod_keys.put_all, rows)]
            )
        row_counts.update(warehouse.prod.row_counts(days))
    return sum(row_counts.values())


def _finalize_pending_audits(warehouse: Warehouse) -> None:
    """Complete the audit of any `load_prod` run that was interrupted just after writing its rows."""
    committed_batches = [
        name for name in warehouse.prod.partitions() if name.startswith(_BATCH_NAME)
    ]
    if pending_batches := warehouse.audit.open_batches(JOB_NAME, committed_batches):
        with warehouse.audit.tracking(JOB_NAME, *pending_batches) as row_counts:
            row_counts.update(warehouse.prod.row_counts(pending_batches))


def _append(rows: DataFrame, warehouse: Warehouse, batch_id: str) -> int:
    write_report = partial(_report, rows, warehouse, batch_id)
    return warehouse.prod.put(
        rows,
        batch_id,
        after=[write_report, partial(warehouse.prod_keys.put, rows, batch_id)],
    )


def _report(rows: DataFrame, warehouse: Warehouse, batch_id: str) -> None:
    """Write counts of unparseable numbers and length violations in the rows about to be loaded."""
    target = warehouse.folder / "prod_checks" / f"batch_id={batch_id}"
    publish(count_violations(rows, _RULES), target)
    log.info("batch %s: checks stored in %s", batch_id, target.path)
