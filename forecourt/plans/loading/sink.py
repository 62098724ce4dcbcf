"""Daily load from the lake into the raw sink table, and from the sink into typed staging."""

from __future__ import annotations

import logging
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, expr, lit

from forecourt import schemas
from forecourt.functions.images import first_link
from forecourt.functions.numbers import parse_sink_year, parse_rounded_bigint
from forecourt.functions.text import has_value, null_words_to_null
from forecourt.functions.times import timestamp_literal, format_timestamp
from forecourt.plans.loading import memory
from forecourt.sources.lake import is_lake_file
from forecourt.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGING_LOAD_JOB = "load_typed_staging"


def to_sink_rows(lake_rows: DataFrame, extracted_date: Column) -> DataFrame:
    """Convert raw rows with a non-null ``state`` to the sink schema, preserving nulls."""
    derived_cols = {
        "car_model": col("model"),
        "year": parse_sink_year("year"),
        "image": first_link("image"),
        "extracted_date": extracted_date,
    }
    return (
        lake_rows.filter("state IS NOT NULL")
        .withColumns(derived_cols)
        .select(*schemas.DAILY_SINK.names)
    )


def load_sink(
    lake_rows: DataFrame, warehouse: Warehouse, run_date: date, run_time: datetime
) -> int:
    """Append all lake files with ``run_date`` in their path as one batch, and return its row count.

    A rerun overwrites that date's batch. Raises `FileNotFoundError` if no matching file has rows.
    """
    date_key = f"{run_date:%Y%m%d}"
    daily_rows = lake_rows.filter(is_lake_file() & col("file_path").contains(date_key))
    if daily_rows.isEmpty():
        raise FileNotFoundError(
            f"the lake has no file with rows for the run date {date_key}"
        )
    sink_rows = to_sink_rows(daily_rows, timestamp_literal(run_time))
    metrics = Observation()
    count_exprs = (expr(f"count({name}) AS {name}") for name in sink_rows.columns)
    row_count = warehouse.sink.put(sink_rows.observe(metrics, *count_exprs), date_key)
    non_null_counts = metrics.get
    for name, data_type in sink_rows.dtypes:
        log.info(
            "sink %s: %s %s, %d non-null",
            date_key,
            name,
            data_type,
            non_null_counts[name],
        )
    return row_count


def read_sink_batch(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Read the batch written by `load_sink` for ``run_date``. Raises `FileNotFoundError` if it is missing."""
    date_key = f"{run_date:%Y%m%d}"
    if date_key not in warehouse.sink.partitions():
        raise FileNotFoundError(
            f"the sink has not been loaded for the run date {date_key}"
        )
    return warehouse.sink.read([date_key])


def cast_sink_rows(sink: DataFrame, run_time: datetime) -> DataFrame:
    """Cast sink rows to the typed staging schema, converting null placeholders and parsing numeric columns."""
    string_cols = {
        name: null_words_to_null(name)
        for name, data_type in sink.dtypes
        if data_type == "string"
    }
    numeric_cols = {
        name: parse_rounded_bigint(name) for name in ("price", "installment", "mileage")
    }
    typed_rows = sink.withColumns(
        string_cols | numeric_cols | {"processing_date": timestamp_literal(run_time)}
    )
    return typed_rows.select(*schemas.TYPED_STAGING.names)


def quarantine_unidentified(
    sink: DataFrame, warehouse: Warehouse, batch_id: str
) -> int:
    """Quarantine sink rows with no listing ID, and return their count."""
    invalid_rows = sink.filter(~has_value("listing_id")).withColumn(
        "reason", lit("not_null:listing_id")
    )
    return warehouse.set_aside(invalid_rows, f"typed_staging-{batch_id}")


def stage_new_listings(
    sink: DataFrame, warehouse: Warehouse, run_time: datetime
) -> int:
    """Append sink rows for unseen listings to typed staging, and upsert those listings into the dedup state.

    The batch ID is derived from ``run_time``. The state is updated only after the batch is written, and
    only from the written rows. Batches interrupted between those steps are completed first, so a restart
    with any run time neither loses nor duplicates rows. Returns the batch's row count.
    """
    batch_id = format_timestamp(run_time)
    table = warehouse.typed_staging
    written_batches = table.partitions()
    interrupted_batches = warehouse.audit.open_batches(
        STAGING_LOAD_JOB, [batch for batch in written_batches if batch != batch_id]
    )
    for batch in (*interrupted_batches, batch_id):
        with warehouse.audit.tracking(STAGING_LOAD_JOB, batch) as row_counts:
            if batch in written_batches:
                row_counts[batch] = table.read([batch]).count()
            else:
                unseen_rows = cast_sink_rows(
                    memory.filter_unseen_rows(sink, warehouse.recent.read()), run_time
                )
                quarantine = partial(quarantine_unidentified, sink, warehouse, batch)
                row_counts[batch] = table.put(unseen_rows, batch, after=[quarantine])
            warehouse.recent.upsert(memory.get_latest_entries(table.read([batch])))
    return row_counts[batch_id]
