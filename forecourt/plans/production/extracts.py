"""Final step of the daily pipeline: load typed staging into production, keyed by listing and extraction time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from forecourt import schemas
from forecourt.functions.loans import estimated_installment
from forecourt.functions.text import normalize_model
from forecourt.operators.rules import Rule, column_rules, first_broken
from forecourt.operators.selection import max_row_per_key
from forecourt.storage.warehouse import Warehouse

JOB_NAME = "load_prod_by_extract"

_RULES = [
    *column_rules(("listing_id", "extracted_date", "price"), {}),
    Rule("price", "positive", "price <= 0"),
    *column_rules((), schemas.EXTRACT_LENGTHS),
]


def load_pending_extracts(warehouse: Warehouse) -> int:
    """Run `load_extracts` for each typed staging batch not yet loaded into production."""
    batch_ids = warehouse.audit.open_batches(
        JOB_NAME, warehouse.typed_staging.partitions()
    )
    return sum(
        load_extracts(warehouse.typed_staging.read([batch_id]), warehouse, batch_id)
        for batch_id in batch_ids
    )


def load_extracts(typed_staging: DataFrame, warehouse: Warehouse, batch_id: str) -> int:
    """Run `store_extracts` as an audited batch."""
    with warehouse.audit.tracking(JOB_NAME, batch_id) as row_counts:
        row_counts[batch_id] = store_extracts(typed_staging, warehouse, batch_id)
    return row_counts[batch_id]


def store_extracts(
    typed_staging: DataFrame, warehouse: Warehouse, batch_id: str
) -> int:
    """Validate typed staging, quarantine invalid rows, and upsert the rest into ``prod_by_extract``.

    A valid row has a positive price and strings within the column length limits. Rows are deduplicated
    by listing and extraction time, keeping the lowest price. Returns the number of rows written.
    """
    table = warehouse.prod_by_extract
    validated = typed_staging.withColumn("reason", first_broken(_RULES))
    warehouse.set_aside(
        validated.filter("reason IS NOT NULL"), f"prod_by_extract-{batch_id}"
    )
    valid_rows = _to_prod_schema(validated.filter("reason IS NULL"))
    return table.upsert(max_row_per_key(valid_rows, table.keys, [-col("fct_price")]))


def _to_prod_schema(typed_staging: DataFrame) -> DataFrame:
    derived_columns = {
        "car_model": normalize_model("car_model"),
        "installment": coalesce("installment", estimated_installment(col("price"))),
    }
    target_columns = schemas.PROD_EXTRACTS.names
    source_columns = (
        name.removeprefix("dim_").removeprefix("fct_") for name in target_columns
    )
    return (
        typed_staging.withColumns(derived_columns)
        .select(*source_columns)
        .toDF(*target_columns)
    )
