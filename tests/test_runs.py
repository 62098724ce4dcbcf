"""Tests for the end-to-end pipelines: cross-table consistency and recovery after a failure."""

from datetime import date, datetime
from unittest.mock import patch

import pytest
from pyspark.sql.functions import explode, lit, to_date

from forecourt import schemas
from forecourt.plans.loading.memory import simulate_daily_dedup
from forecourt.plans.runs import daily, nightly, refresh
from tests import by_hand
from tests.support import (
    create_df,
    run_until_crash,
    create_lake_df,
    collect_rows,
    get_sample_dataset_path,
    create_staging_df,
    values,
)

RUN_TIME = datetime(2025, 3, 22, 1)


def test_nightly_run_records_failure_and_skips_completed_stages(spark, warehouse):
    lake_df = create_lake_df(spark, a=["10", "10", "40", None])
    with patch.object(nightly, "update_snapshot", side_effect=OSError), pytest.raises(
        OSError
    ):
        nightly.run_nightly(lake_df, warehouse, RUN_TIME)
    expected_statuses = [
        ("load_prod", "Success"),
        ("load_staging", "Success"),
        ("snapshot", "Failed"),
    ]
    assert values(warehouse.audit.read(), "job_name", "status") == expected_statuses

    with patch.object(nightly, "load_lake", side_effect=AssertionError):
        metrics_df = nightly.run_nightly(lake_df, warehouse, RUN_TIME)
    assert collect_rows(metrics_df) == [
        dict(
            car_model="Myvi", loaded_rows=3, snapshot_rows=3, prod_rows=2, mean_price=20
        )
    ]


def test_nightly_run_recovers_from_repeated_crashes(spark, warehouse):
    warehouse.staging.fill(create_staging_df(spark, ("1", 1, "10")))
    lake_df = create_lake_df(spark, a=["10", "40"])
    for stop in (4, 6, 3):
        assert run_until_crash(
            lambda: nightly.run_nightly(lake_df, warehouse, RUN_TIME), stop
        )
    metrics_df = nightly.run_nightly(lake_df, warehouse, RUN_TIME)
    assert values(metrics_df, "loaded_rows", "snapshot_rows", "prod_rows") == [
        (2, 3, 2)
    ]


def test_nightly_run_loads_incrementally(spark, warehouse):
    nightly.run_nightly(create_lake_df(spark, a=["10"]), warehouse, RUN_TIME)
    metrics_df = nightly.run_nightly(
        create_lake_df(spark, a=["10"], b=["10", "40"]),
        warehouse,
        datetime(2025, 3, 23, 1),
    )
    assert values(metrics_df, "loaded_rows", "snapshot_rows", "prod_rows") == [
        (2, 3, 2)
    ]
    assert values(warehouse.prod_sources.read(["20250323010000"]), "staging_batch") == [
        "20250323010000"
    ]


def test_daily_run_deduplicates_listing_until_unseen_for_a_week(spark, warehouse):
    def run_for_day(day, listing_id):
        lake_df = create_lake_df(
            spark, **{f"data_202503{day}": ["10", "20"]}
        ).withColumn("listing_id", lit(listing_id))
        return daily.run_daily(
            lake_df, warehouse, date(2025, 3, day), datetime(2025, 3, day, 1)
        )

    assert run_until_crash(lambda: run_for_day(10, "a"), 7)
    assert [run_for_day(10, "a"), run_for_day(17, "a"), run_for_day(25, "a")] == [
        1,
        0,
        1,
    ]
    assert values(warehouse.prod_by_extract.read(), "fct_price") == [10, 10]


def test_refresh_deduplication_matches_daily_run(spark, warehouse):
    for day, listing_ids in {10: "abc", 15: "a", 17: "b", 20: "ac"}.items():
        lake_df = create_lake_df(spark, **{f"data_202503{day}": ["10"]})
        lake_df = lake_df.withColumn("listing_id", explode(lit([*listing_ids])))
        daily.run_daily(
            lake_df, warehouse, date(2025, 3, day), datetime(2025, 3, day, 1)
        )
    simulated_df = simulate_daily_dedup(
        warehouse.sink.read(), create_df(spark, schemas.RECENT_LISTINGS, [])
    )
    staged_df = warehouse.typed_staging.read().withColumn(
        "passed_date", to_date("extracted_date")
    )
    expected = [
        (listing_id, date(2025, 3, day))
        for listing_id, day in zip("abcc", (10, 10, 10, 20))
    ]
    assert (
        values(simulated_df, *simulated_df.columns)
        == values(staged_df, *simulated_df.columns)
        == expected
    )


@pytest.mark.parametrize("stop", [7, 11])
def test_daily_run_restarted_later_loads_rows_exactly_once(spark, warehouse, stop):
    lake_df = create_lake_df(spark, data_20250322=["10"])
    assert run_until_crash(
        lambda: daily.run_daily(lake_df, warehouse, RUN_TIME.date(), RUN_TIME), stop
    )
    assert warehouse.typed_staging.exists()
    daily.run_daily(lake_df, warehouse, RUN_TIME.date(), RUN_TIME.replace(hour=2))
    assert (
        warehouse.typed_staging.read().count()
        == warehouse.prod_by_extract.read().count()
        == 1
    )


def test_daily_and_nightly_runs_can_share_warehouse_and_run_time(spark, warehouse):
    lake_df = create_lake_df(spark, data_20250322=["10"])
    daily.run_daily(lake_df, warehouse, RUN_TIME.date(), RUN_TIME)
    assert values(
        nightly.run_nightly(lake_df, warehouse, RUN_TIME), "loaded_rows", "prod_rows"
    ) == [(1, 1)]


def test_full_refresh_resumes_and_populates_all_tables(lake, warehouse):
    dataset = get_sample_dataset_path("sf0.01")
    run_refresh = refresh.FullRefresh.of_dataset(dataset, lake, warehouse, RUN_TIME).run
    with patch.object(refresh, "load_images", side_effect=OSError), pytest.raises(
        OSError
    ):
        run_refresh()
    with patch.object(refresh, "land_by_model", side_effect=AssertionError):
        stages_df = run_refresh()

    assert set(values(stages_df, "status")) == {"Success"}
    row_counts = dict(values(stages_df, "job_name", "row_count"))
    extracted_cards = [card for card in by_hand.cards(dataset) if card.is_kept]
    assert row_counts["extract"] == len(extracted_cards)
    assert row_counts["load_sink"] == sum(
        card.detail.fields()["state"] is not None for card in extracted_cards
    )
    assert (
        0
        < row_counts["roll_memory"]
        <= row_counts["load_typed_staging"]
        < row_counts["load_sink"]
    )
    assert (
        0
        < row_counts["load_prod_by_extract"]
        == warehouse.prod_by_extract.read().count()
    )
    assert row_counts["snapshot"] == row_counts["load_csv"] + row_counts["load_staging"]

    staging_df = warehouse.staging.read().selectExpr(
        "listing_id", "price", "IF(car_model ILIKE 'myvi', '', car_model)"
    )
    assert (
        row_counts["load_prod"]
        == staging_df.distinct().count()
        == warehouse.prod.read().count()
    )
    assert row_counts["load_images"] > 0
    assert (
        warehouse.images.read()
        .join(warehouse.prod.read(), "listing_id", "left_anti")
        .isEmpty()
    )
    assert row_counts["dashboard"] > 0
