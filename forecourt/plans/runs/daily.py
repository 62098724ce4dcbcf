"""The daily pipeline: one date's lake files -> sink -> seven-day deduplication -> typed staging -> production."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame

from forecourt.functions.times import format_timestamp
from forecourt.plans.loading import memory, sink
from forecourt.plans.production.extracts import load_pending_extracts
from forecourt.storage.warehouse import Warehouse


def run_daily(
    lake_df: DataFrame, warehouse: Warehouse, run_date: date, run_time: datetime
) -> int:
    """Load the new listings for ``run_date`` into ``prod_by_extract``, and return their count.

    To resume an interrupted run, rerun with the same or a later ``run_time``.
    """
    batch_id = format_timestamp(run_time)
    stages = {
        "load_sink": lambda: sink.load_sink(lake_df, warehouse, run_date, run_time)
    }
    warehouse.audit.run_stages(batch_id, stages)
    sink_df = sink.read_sink_batch(warehouse, run_date)
    memory.purge_expired_entries(warehouse, run_time.date())
    sink.stage_new_listings(sink_df, warehouse, run_time)
    memory.roll_memory(sink_df, warehouse)
    return load_pending_extracts(warehouse)
