"""Tests for sink and staging loads: parity with Python's CSV reader, idempotency and crash recovery."""

import json
import logging
import os
from datetime import date, datetime
from itertools import count

import pytest

from forecourt import schemas
from forecourt.plans.loading import csv_drops, memory, queries, sink
from forecourt.storage.warehouse import Warehouse
from tests import by_hand
from tests.support import (
    assert_same_rows,
    create_df,
    run_until_crash,
    create_lake_df,
    read_table_rows,
    values,
)

RUN_TIME = datetime(2025, 3, 15, 1)


def test_csv_records_are_counted_per_file(spark, dataset):
    expected = [
        {
            "file_id": file["file_id"],
            "file_path": file["file_path"],
            "records": len(records),
            "malformed": malformed,
        }
        | {
            "complete": sum(
                {"listing_id", "year", "state", "price", "url"} <= record.keys()
                for record in records
            )
        }
        for file, records, malformed in by_hand.csv_files(dataset)
    ]
    assert_same_rows(queries.csv_row_counts(spark, dataset), expected)


def test_raw_history_unions_csv_and_parquet_records(spark, dataset):
    csv_rows = [
        record | {"era": "csv", "model": "myvi", "file_path": file["file_path"]}
        for file, records, _ in by_hand.csv_files(dataset)
        for record in records
    ]
    parquet_rows = [
        row | {"era": "parquet"}
        for row in read_table_rows(dataset, "lake_listings")
        if row["file_path"].startswith("raw/listings/")
        and row["file_path"].lower().endswith(".parquet")
    ]
    columns = csv_drops.RAW_HISTORY.names
    expected = [
        {name: None if row.get(name) == "" else row.get(name) for name in columns}
        for row in csv_rows + parquet_rows
    ]
    assert_same_rows(queries.union_raw_eras(spark, dataset), expected)


def test_sink_loads_each_file_for_date_once_and_logs_column_stats(
    spark, warehouse, caplog
):
    lake_df = create_lake_df(
        spark, myvi_20250314=["1"], city_20250314=["2", None], myvi_20250313=["3"]
    )
    sink.load_sink(lake_df, warehouse, date(2025, 3, 14), RUN_TIME)
    with caplog.at_level(logging.INFO, "forecourt"):
        sink.load_sink(lake_df, warehouse, date(2025, 3, 14), RUN_TIME)
    assert values(warehouse.sink.read(), "price") == ["1", "2", None]
    assert "price string, 2 non-null" in caplog.text


def test_sink_load_fails_when_no_file_matches_date(spark, warehouse):
    with pytest.raises(FileNotFoundError, match="20250314"):
        sink.load_sink(
            create_lake_df(spark, myvi_20250313=["1"]),
            warehouse,
            date(2025, 3, 14),
            RUN_TIME,
        )
    assert not warehouse.sink.exists()


def create_sink_df(spark, **days_by_id):
    """Create a sink DataFrame from a mapping of listing ID to extraction days in February 2025."""
    rows = [
        {"listing_id": key, "extracted_date": datetime(2025, 2, day)}
        for key in days_by_id
        for day in days_by_id[key]
    ]
    return create_df(spark, schemas.DAILY_SINK, rows, price="RM 1,000")


def create_recent_listings_df(spark, **day_by_id):
    rows = [
        {"listing_id": key, "extracted_date": date(2025, 2, day)}
        for key, day in day_by_id.items()
    ]
    return create_df(spark, schemas.RECENT_LISTINGS, rows)


def test_stage_new_listings_recovers_from_crash_at_any_step(spark, tmp_path):
    sink_df = create_sink_df(spark, new=[1, 2], seen=[2], nan=[2])
    for crash_point in count():
        warehouse = Warehouse(spark, str(tmp_path / str(crash_point)))
        warehouse.recent.start_from(create_recent_listings_df(spark, seen=1))
        crashed = run_until_crash(
            lambda: sink.stage_new_listings(sink_df, warehouse, RUN_TIME), crash_point
        )
        sink.stage_new_listings(sink_df, warehouse, RUN_TIME)
        assert (
            values(warehouse.typed_staging.read(), "listing_id", "price")
            == [("new", 1000)] * 2
        )
        assert values(warehouse.recent.read(), "listing_id") == ["new", "seen"]
        assert values(warehouse.quarantine.read(), "reason") == ["not_null:listing_id"]
        assert values(warehouse.audit.read(), "status", "row_count") == [("Success", 2)]
        if not crashed:
            break


@pytest.mark.parametrize("stop", [2, 3, 4])
def test_stage_new_listings_adds_no_duplicates_when_restarted_later(
    spark, warehouse, stop
):
    sink_df = create_sink_df(spark, new=[1])
    assert run_until_crash(
        lambda: sink.stage_new_listings(sink_df, warehouse, RUN_TIME), stop
    )
    sink.stage_new_listings(sink_df, warehouse, RUN_TIME.replace(hour=2))
    assert values(warehouse.typed_staging.read(), "listing_id") == ["new"]
    assert values(warehouse.recent.read(), "listing_id") == ["new"]


def test_dedup_state_update_is_crash_safe_and_idempotent(spark, warehouse):
    warehouse.recent.fill(create_recent_listings_df(spark, expired=3, kept=4))
    sink_df = create_sink_df(spark, new=[10])
    assert run_until_crash(lambda: memory.roll_memory(sink_df, warehouse), 0)
    assert values(warehouse.recent.read(), "listing_id") == ["expired", "kept"]
    for _ in range(2):
        memory.roll_memory(sink_df, warehouse)
        assert values(warehouse.recent.read(), "listing_id") == ["kept", "new"]


def test_replay_deduplicates_against_initial_state(spark):
    result_df = memory.replay_dedup(
        create_sink_df(spark, a=[2, 8, 9, 9, 16, 17], b=[3]),
        create_recent_listings_df(spark, a=1, b=1),
    )
    expected = [("a", 1, date(2025, 2, 9), 3), ("a", 2, date(2025, 2, 17), 1)]
    assert (
        values(result_df, "listing_id", "pass_no", "passed_date", "rows_covered")
        == expected
    )
