"""Tests for production jobs: stored output, idempotency and crash recovery."""

from datetime import date, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest

from forecourt import schemas
from forecourt.plans.production import appends, extracts, images, merges, purge, queries
from forecourt.storage.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    create_df,
    run_until_crash,
    collect_rows,
    run_reference_query,
    create_staging_df,
    values,
)


def prod_rows(spark, *rows):
    """Create a production DataFrame from (listing ID, processing date) tuples."""
    return create_df(
        spark,
        schemas.PROD,
        [{"listing_id": key, "dim_processing_date": day} for key, day in rows],
    )


def create_listing_images_df(spark, *listing_ids):
    return create_df(
        spark,
        schemas.LISTING_IMAGES,
        [{"listing_id": key} for key in listing_ids],
        image_url="https://x",
    )


def test_audit_records_new_row_count_per_daily_batch(spark, dataset):
    audit_df = queries.audited_prod_load(spark, dataset)
    expected = [
        dict(row, job_name="load_prod", status="Success")
        for row in run_reference_query(dataset, "rows_per_daily_batch")
    ]
    assert_same_rows(
        audit_df.filter("processed_time IS NOT NULL").drop("processed_time"), expected
    )


def test_load_writes_prod_columns_check_results_and_audit_row(spark, warehouse):
    appends.load_prod(
        create_staging_df(spark, ("a", 1, "POA"), ("a" * 256, 1, "5")), warehouse
    )
    assert spark.read.parquet(warehouse.prod.folder.path).columns == [
        *schemas.PROD.names,
        "batch_id",
    ]
    failed_checks_df = spark.read.parquet(
        f"{warehouse.folder.path}/prod_checks"
    ).filter("violations > 0")
    assert values(failed_checks_df, "column_name", "rule_name") == [
        ("fct_price", "parseable"),
        ("listing_id", "max_length"),
    ]
    assert values(warehouse.audit.read(), "status", "row_count") == [("Success", 2)]


def test_load_recovers_from_crash_at_any_step(spark, tmp_path):
    staging_df = create_staging_df(
        spark,
        ("a", 1, "5"),
        ("a", 2, "5"),
        ("a", 2, "5.0"),
        (None, 1, "7"),
        (None, 2, "7"),
    )
    for crash_point in count(1):
        warehouse = Warehouse(spark, str(tmp_path / str(crash_point)))
        crashed = run_until_crash(
            lambda: appends.load_prod(staging_df, warehouse), crash_point
        )
        appends.load_prod(staging_df, warehouse)
        assert values(warehouse.prod.read(), "listing_id", "fct_price") == [
            ("a", 5),
            ("a", 5),
            (None, 7),
        ]
        assert set(values(warehouse.audit.read(), "status")) == {"Success"}
        assert sum(values(warehouse.audit.read(), "row_count")) == 3
        if not crashed:
            break


def test_daily_load_skips_completed_days_and_resumes_partial_ones(spark, warehouse):
    first_day_rows = [("a", 1, "5")]
    appends.load_prod_by_day(create_staging_df(spark, *first_day_rows), warehouse)
    initial_audit_rows = collect_rows(warehouse.audit.read())
    staging_df = create_staging_df(
        spark,
        *first_day_rows,
        ("a", 2, "5"),
        ("b", 3, "5"),
        ("b", 4, "5"),
        ("c", 4, "5"),
    )
    crash_points = count(1)
    while len(warehouse.prod.partitions()) < 2:
        assert run_until_crash(
            lambda: appends.load_prod_by_day(staging_df, warehouse), next(crash_points)
        )
    assert values(warehouse.audit.read(), "status") == ["Pending"] * 3 + ["Success"]

    assert [appends.load_prod_by_day(staging_df, warehouse) for _ in range(2)] == [2, 0]
    assert values(warehouse.prod.read(), "listing_id") == ["a", "b", "c"]
    expected_counts = [
        ("20250101", 1),
        ("20250102", 0),
        ("20250103", 1),
        ("20250104", 1),
    ]
    assert values(warehouse.audit.read(), "batch_id", "row_count") == expected_counts
    assert initial_audit_rows[0] in collect_rows(warehouse.audit.read())


def test_failed_backfill_preserves_completed_days(spark, warehouse):
    staging_df = create_staging_df(
        spark, ("a", 1, "5"), ("a", 2, "5"), ("a", 3, "5"), ("b", 3, "5")
    )
    with patch.object(appends, "_report", side_effect=[None, OSError]), pytest.raises(
        OSError
    ):
        appends.load_prod_by_day(staging_df, warehouse, days_per_step=2)
    statuses = [
        status for _, status in values(warehouse.audit.read(), "batch_id", "status")
    ]
    assert statuses == ["Success", "Success", "Failed"]
    assert appends.load_prod_by_day(staging_df, warehouse, days_per_step=2) == 1
    with_late_row_df = staging_df.union(create_staging_df(spark, ("late", 1, "5")))
    assert values(
        appends.find_unloaded_rows(with_late_row_df, warehouse), "listing_id"
    ) == ["late"]


def test_imported_rows_are_not_loaded_again(spark, warehouse):
    warehouse.prod.fill(
        create_df(
            spark,
            schemas.PROD,
            [{"listing_id": "a", "dim_car_model": "Myvi", "fct_price": 5000}],
        )
    )
    appends.load_prod(
        create_staging_df(spark, ("a", 1, "RM 5,000"), ("a", 2, "4000")), warehouse
    )
    assert values(warehouse.prod.read(), "fct_price") == [4000, 5000]


def test_incremental_merge_processes_only_listings_in_new_batches(spark, warehouse):
    for batch_id, listing_id in (("first", "a"), ("second", "b")):
        warehouse.staging.put(create_staging_df(spark, (listing_id, 1, "1")), batch_id)
        merged_df = merges.merge_new_batches(
            merges.upsert_by_listing, warehouse, batch_id
        )
        assert values(merged_df, "listing_id", "action") == [(listing_id, "inserted")]
    assert values(warehouse.prod_by_listing.read(), "listing_id") == ["a", "b"]


def test_upsert_is_crash_safe_and_idempotent(spark, warehouse):
    warehouse.prod.fill(
        prod_rows(spark, ("a", date(2025, 1, 1)), ("b", date(2025, 1, 9)))
    )
    merges.upsert_by_listing(
        create_staging_df(spark, ("c", 1, "1"), (None, 1, "1")), warehouse, "first"
    )
    updates_df = create_staging_df(spark, ("a", 2, "2"), ("b", 2, "2"))
    assert run_until_crash(
        lambda: merges.upsert_by_listing(updates_df, warehouse, "second"), 1
    )
    assert values(warehouse.prod_by_listing.read(), "listing_id", "fct_price") == [
        ("c", 1),
        ("a", None),
        ("b", None),
    ]
    for _ in range(2):
        merges.upsert_by_listing(updates_df, warehouse, "second")
        assert values(warehouse.prod_by_listing.read(), "listing_id", "fct_price") == [
            ("a", 2),
            ("c", 1),
            ("b", None),
        ]
    assert values(warehouse.quarantine.read(), "reason") == ["not_null:listing_id"]


def test_merge_by_day_does_not_rewrite_other_partitions(spark, warehouse):
    merges.merge_by_day(
        create_staging_df(spark, ("a", 1, "1"), ("a", 2, "1"), ("b", 2, "1")),
        warehouse,
        "first",
    )
    first_partition_dir = Path(
        warehouse.prod_by_day.folder.path, "dim_processing_date=2025-01-01"
    )
    original_files = set(first_partition_dir.iterdir())
    for _ in range(2):
        merged_df = merges.merge_by_day(
            create_staging_df(spark, ("a", 2, "9")), warehouse, "second"
        )
        assert values(merged_df, "listing_id", "action") == [
            ("a", "updated"),
            ("b", "kept"),
        ]
        assert values(warehouse.prod_by_day.read(), "listing_id", "fct_price") == [
            ("a", 1),
            ("a", 9),
            ("b", 1),
        ]
    assert set(first_partition_dir.iterdir()) == original_files


def test_extract_load_quarantines_invalid_rows(spark, warehouse):
    rows = [
        {"price": 25000},
        {"price": 26000},
        {"price": 0},
        {"price": None},
        {"price": 1, "state": "s" * 21},
    ]
    typed_staging_df = create_df(
        spark,
        schemas.TYPED_STAGING,
        rows,
        listing_id="a",
        extracted_date=datetime(2025, 1, 1),
    )
    for _ in range(2):
        extracts.load_extracts(typed_staging_df, warehouse, "batch")
    assert values(warehouse.prod_by_extract.read(), "fct_price", "fct_installment") == [
        (25000, 264)
    ]
    assert values(warehouse.quarantine.read(), "reason") == [
        "max_length:state",
        "not_null:price",
        "positive:price",
    ]


def test_image_load_quarantines_invalid_urls_and_deduplicates(spark, warehouse):
    rows = [
        {"image": '["x", "x", "", "%s"]' % ("l" * 256)},
        {"image": "NaN"},
        {"image": '["x"]', "listing_id": None},
    ]
    staging_df = create_df(spark, schemas.STAGING, rows, listing_id="a")
    assert [
        images.load_images(staging_df, warehouse, "batch").count() for _ in range(2)
    ] == [1, 0]
    assert values(warehouse.images.read(), "listing_id", "image_url") == [("a", "x")]
    expected_reasons = [
        "max_length:image_url",
        "not_empty:image_url",
        "not_null:listing_id",
        "readable:image",
    ]
    assert values(warehouse.quarantine.read(), "reason") == expected_reasons


def create_warehouse_with_stale_listings(spark, path):
    """Create a warehouse with two batches, each with one stale listing's dated row and the other's null-date row."""
    warehouse = Warehouse(spark, str(path))
    stale_date = date(2024, 1, 1)
    warehouse.prod.start_from(prod_rows(spark, ("x", stale_date), ("y", None)), "first")
    retained_rows = [
        ("live", date(2025, 1, 1)),
        ("live", stale_date),
        ("undated", None),
        (None, stale_date),
    ]
    warehouse.prod.start_from(
        prod_rows(spark, ("y", stale_date), ("x", None), *retained_rows), "second"
    )
    warehouse.images.start_from(
        create_listing_images_df(spark, "x", "live", "undated", "orphan")
    )
    return warehouse


def test_purge_returns_deleted_row_counts(spark, tmp_path):
    warehouse = create_warehouse_with_stale_listings(spark, tmp_path)
    assert [purge.purge_stale_listings(warehouse) for _ in range(2)] == [(4, 2), (0, 0)]


def test_purge_recovers_from_crash_at_any_step(spark, tmp_path):
    for crash_point in count(1):
        warehouse = create_warehouse_with_stale_listings(
            spark, tmp_path / str(crash_point)
        )
        if not run_until_crash(
            lambda: purge.purge_stale_listings(warehouse), crash_point
        ):
            break
        purge.purge_stale_listings(warehouse)
        assert values(warehouse.prod.read(), "listing_id") == [
            "live",
            "live",
            "undated",
            None,
        ]
        assert values(warehouse.images.read(), "listing_id") == ["live", "undated"]
    assert crash_point == 4


def test_purged_listing_is_reloaded_only_after_new_observation(spark, warehouse):
    def load_observations(*observations):
        staging_df = create_staging_df(spark, *observations).fillna(
            {"image": '["https://x"]'}
        )
        appends.load_prod(staging_df, warehouse)
        images.load_images(staging_df, warehouse, "batch")
        return values(warehouse.prod.read(), "listing_id"), values(
            warehouse.images.read(), "listing_id"
        )

    initial_observations = [("gone", 1, "5"), ("gone", 2, "5"), ("live", 20, "5")]
    load_observations(*initial_observations)
    assert purge.purge_stale_listings(warehouse, keep_days=10) == (1, 1)
    assert load_observations(*initial_observations) == (["live"], ["live"])
    for _ in range(2):
        assert load_observations(*initial_observations, ("gone", 21, "5")) == (
            ["gone", "live"],
            ["gone", "live"],
        )
