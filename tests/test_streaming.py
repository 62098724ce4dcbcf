"""Tests that streaming results are independent of micro-batch boundaries, arrival order and restarts."""

from collections import defaultdict
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import DoubleType

from forecourt import schemas
from forecourt.sources.datasets import stream_table
from forecourt.storage.publishing import publish
from forecourt.streaming import queries
from forecourt.streaming.alerts import NewListings, PriceChanges
from forecourt.streaming.history import EventHistory
from forecourt.streaming.ingest import LakeIngest
from forecourt.streaming.live_figures import CurrentListings, RollingStatePrices
from forecourt.streaming.page_matching import CardDetailMatch
from tests import awkward, by_hand
from tests.support import (
    VALID_LISTING_FIELDS,
    NO_BROADCAST_CONF,
    assert_same_rows,
    create_df,
    settings,
    run_reference_query,
    values,
    write_dataset,
    write_parquet_file,
)

SPECS = {
    LakeIngest: "stream_lake_to_staging",
    NewListings: "stream_new_listings",
    PriceChanges: "stream_price_changes",
    CurrentListings: "stream_latest_listing",
    RollingStatePrices: "stream_rolling_state_prices",
    CardDetailMatch: None,
}


def compute_expected_matches(dataset):
    fetches_by_url = defaultdict(list)
    for detail in by_hand.details(dataset):
        if detail.fetch["html"] is not None:
            fetches_by_url[detail.fetch["url"]].append(detail.fetch)
    matches = {}
    for card in by_hand.cards(dataset):
        if card.link:
            candidates = [
                (fetch["fetched_at"] - card.page["fetched_at"], fetch["fetch_id"])
                for fetch in fetches_by_url[card.link]
            ]
            in_window = [
                candidate
                for candidate in candidates
                if timedelta(0) <= candidate[0] <= timedelta(minutes=10)
            ]
            delay, fetch_id = min(in_window, default=(None, None))
            match_fields = {
                "fetch_id": fetch_id,
                "wait_seconds": None if delay is None else delay.seconds,
            }
            matches[card.page["page_id"], card.link] = match_fields
    return [
        {"page_id": page_id, "url": link} | match_fields
        for (page_id, link), match_fields in matches.items()
    ]


def split_into_out_of_order_batches(rows):
    """Split rows by event time into four batches: middle (with gaps), earliest, the rows from the gaps, and latest."""
    sorted_rows = sorted(
        rows,
        key=lambda row: next(
            value for value in row.values() if isinstance(value, datetime)
        ),
    )
    quintiles = [
        sorted_rows[len(rows) * index // 5 : len(rows) * (index + 1) // 5]
        for index in range(5)
    ]
    late_rows = [row for index, row in enumerate(quintiles[2]) if index % 4]
    return (
        quintiles[1] + quintiles[2][::4] + quintiles[3],
        quintiles[0],
        late_rows,
        quintiles[4],
    )


def test_cards_match_first_fetch_within_ten_minutes(spark, dataset):
    assert_same_rows(
        queries.stream_card_detail_match(spark, dataset),
        compute_expected_matches(dataset),
    )


@pytest.mark.parametrize("job", SPECS, ids=lambda job: job.name)
def test_late_rows_and_replayed_batch_do_not_change_result(
    spark, warehouse, awkward_dataset, tmp_path, job
):
    tables = awkward.tables()
    original_store = job.store

    def write_input_batch(batch_index):
        return write_dataset(
            tmp_path / "arriving",
            {
                name: split_into_out_of_order_batches(tables[name])[batch_index]
                for name in job.reads
            },
        )

    def run_stream(input_dir):
        return job(warehouse).catch_up(
            *(
                stream_table(spark, input_dir, name, files_per_batch=1)
                for name in job.reads
            )
        )

    def store_and_fail(self, batch_df, batch_id):
        original_store(self, batch_df, batch_id)
        raise OSError("stopped before Spark could note the micro-batch as done")

    run_stream(write_input_batch(0))
    with patch.object(job, "store", store_and_fail), pytest.raises(
        StreamingQueryException
    ):
        run_stream(write_input_batch(1))
    write_input_batch(2)
    expected = (
        run_reference_query(awkward_dataset, SPECS[job])
        if SPECS[job]
        else compute_expected_matches(awkward_dataset)
    )
    with settings(
        spark, NO_BROADCAST_CONF | {"spark.sql.session.timeZone": "Asia/Kuala_Lumpur"}
    ):
        assert_same_rows(run_stream(write_input_batch(3)), expected)
    if job is LakeIngest:
        assert warehouse.staging.read().count() == sum(
            row["loaded"] for row in expected
        )


def test_stream_loads_files_with_different_column_types(spark, lake, warehouse):
    file_specs = [
        (schemas.STRING, ["1"]),
        (schemas.LONG, [2]),
        (DoubleType(), [3.5, None]),
    ]
    for index, (price_type, prices) in enumerate(file_specs):
        file_schema = schemas.layout(
            "listing_id model state url image price",
            image=schemas.STRING_ARRAY,
            price=price_type,
        )
        write_parquet_file(
            Path(lake.drops.path, f"myvi_{index}.parquet"),
            file_schema,
            [VALID_LISTING_FIELDS | {"price": p} for p in prices],
        )
    load_counts_df = LakeIngest(warehouse).catch_up(
        stream_table(spark, lake.root.path, "lake_listings")
    )
    assert values(load_counts_df, "loaded", "refused") == [(1, 0), (1, 0), (1, 1)]
    assert values(warehouse.staging.read(), "price") == ["1", "2", "3.5"]


@pytest.mark.parametrize(("job", "rows"), [(NewListings, 2), (PriceChanges, 1)])
def test_in_order_rows_do_not_scan_old_history(spark, warehouse, job, rows):
    def create_observation_df(month):
        row = {
            "listing_id": "a",
            "extracted_date": datetime(2025, month, 1),
            "price": str(month),
        }
        return create_df(spark, schemas.DAILY_SINK, [row])

    job = job(warehouse)
    job.store(job.prepare(create_observation_df(1)), 0)
    for file in Path(job.history.table.folder.path).rglob("*.parquet"):
        file.write_text("made up for the test: this is not Parquet")
    job.store(job.prepare(create_observation_df(2)), 1)
    assert job.result().count() == rows


def test_late_prices_scan_history_only_back_to_previous_price(spark, warehouse):
    job = PriceChanges(warehouse)

    def process_batch(batch_id, *observations):
        rows = [
            {
                "listing_id": listing_id,
                "extracted_date": datetime(year, month, 1),
                "price": str(price),
            }
            for listing_id, year, month, price in observations
        ]
        job.store(job.prepare(create_df(spark, schemas.DAILY_SINK, rows)), batch_id)

    process_batch(0, ("a", 2023, 1, 90))
    for file in Path(job.history.table.folder.path).rglob("*.parquet"):
        file.write_text("made up for the test: this is not Parquet")
    process_batch(1, ("a", 2025, 1, 80), ("a", 2025, 3, 60), ("b", 2025, 3, 10))
    process_batch(2, ("a", 2025, 2, 70), ("b", 2025, 2, 20))
    expected_changes = [("a", 70, 60), ("a", 80, 70), ("a", 90, 80), ("b", 20, 10)]
    assert (
        values(job.result(), "listing_id", "old_price", "new_price") == expected_changes
    )


def test_daily_history_is_compacted_as_batches_accumulate(spark, warehouse):
    history = EventHistory(
        warehouse.folder / "history",
        schemas.layout("id", id=schemas.LONG),
        "id div 100",
    )
    for batch_id in range(9):
        history.add(spark.range(batch_id + 1), batch_id)
        history.compact(lambda events_df: events_df.distinct())
    assert history.table.partitions() == ["0_0_0000000008", "0_1_0000000007"]
    assert values(history.read([(0, 0)]), "id") == sorted([*range(8), *range(9)])
