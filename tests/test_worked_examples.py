"""Tests for report queries on small inputs with manually calculated expected results."""

from datetime import date, datetime

import pytest

from forecourt.queries import QUERIES
from forecourt.sources.datasets import TABLES
from tests.support import values, write_dataset


@pytest.fixture
def report(spark, tmp_path):
    def run_report(query_name, **tables):
        result_df = QUERIES[query_name](
            spark, write_dataset(tmp_path, dict.fromkeys(TABLES, []) | tables)
        )
        rows = values(result_df, *result_df.columns)
        return {
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in rows
        }

    return run_report


def make_january_timestamp(day):
    return datetime(2025, 1, day, 12)


def make_january_date(day):
    return date(2025, 1, day)


def make_price_observations(**observations_by_listing):
    return [
        {
            "listing_id": listing_id,
            "car_model": "City",
            "processing_date": make_january_timestamp(day),
            "price": price,
        }
        for listing_id, observations in observations_by_listing.items()
        for day, price in observations
    ]


def make_job_run_records(*rows):
    return [
        dict(
            zip(("batch_id", "job_name", "processed_time", "status", "row_count"), row)
        )
        for row in rows
    ]


def test_restart_plan(report):
    batch_log = make_job_run_records(
        ("a", "extract", make_january_timestamp(1), "success"),
        *[("a", "load_sink", make_january_timestamp(2), "Failed")] * 2,
        ("a", "load_sink", make_january_timestamp(3), "FAILED"),
        ("a", "load_prod", make_january_timestamp(4), "Success"),
        ("b", "extract", None, "Pending"),
        *(
            ("c", job, make_january_timestamp(1), "Success")
            for job in ("extract", "load_sink", "load_staging", "load_prod", "snapshot")
        ),
    )
    assert report("restart_plan", batch_log=batch_log) == {
        ("a", "load_sink", 4, 2, make_january_timestamp(4)),
        ("b", "extract", 5, 0, None),
    }


def test_batch_volume_check(report):
    batch_volumes = dict(
        zip(
            "abcdefgh",
            [(1, 10), (1, 20), (1, 40), (1, 90), (8, 14), (8, 60), (8, 61), (16, 1)],
        )
    )
    batch_log = make_job_run_records(
        *(
            (batch_id, "extract", make_january_timestamp(day), "Success", row_count)
            for batch_id, (day, row_count) in batch_volumes.items()
        )
    )
    results_by_batch = {
        row[0]: row[-2:] for row in report("batch_volume_check", batch_log=batch_log)
    }
    expected_with_baseline = {"e": (30, "low"), "f": (30, "normal"), "g": (30, "high")}
    assert (
        results_by_batch
        == dict.fromkeys("abcdh", (None, "unknown")) | expected_with_baseline
    )


def test_key_violations(report):
    prod_rows = [
        {"listing_id": key, "dim_processing_date": make_january_date(day)}
        for key, day in (("a", 1), ("a", 2), (None, 1))
    ]
    assert report(
        "key_violations",
        prod_listings=prod_rows,
        batch_log=make_job_run_records(*[("b", "extract")] * 3),
    ) == {
        ("prod_listing", "a", None, 2, "duplicate"),
        ("prod_listing", None, None, 1, "null_key"),
        ("prod_listing_day", None, "2025-01-01", 1, "null_key"),
        ("audit", "b", "extract", 3, "duplicate"),
    }


def test_lake_arrival_report(report):
    arrivals = [
        ("myvi_20250101", 1),
        ("myvi_20250101", 1),
        ("CITY_20250102", 3),
        ("data_20250109", 9),
    ]
    rows = [
        {
            "file_path": f"raw/listings/{name}.parquet",
            "landed_at": make_january_timestamp(day),
        }
        for name, day in arrivals
    ]
    expected_missing = [("myvi", 2), ("city", 1), ("vios", 1), ("vios", 2)]
    assert report("lake_arrival_report", lake_listings=rows) == {
        ("myvi", make_january_date(1), 1, 2, make_january_timestamp(1), "on_time"),
        ("city", make_january_date(2), 1, 1, make_january_timestamp(3), "late"),
        *(
            (model, make_january_date(day), 0, 0, None, "missing")
            for model, day in expected_missing
        ),
    }


def test_time_on_market(report):
    day_ranges = {"a": (1, 1), "b": (1, 3), "c": (18, 20), "d": (9, 13)}
    rows = make_price_observations(
        **{
            listing_id: [(day, "1") for day in days]
            for listing_id, days in day_ranges.items()
        }
    )
    assert report("time_on_market", staging_listings=rows) == {
        ("city", 1, 4, 1, 0, 0.75),
        ("city", 3, 3, 1, 1, 0.5),
        ("city", 5, 1, 0, 1, 0.5),
    }


def test_weekly_price_index(report):
    rows = make_price_observations(
        a=[(6, "100"), (12, "900"), (13, "400"), (27, "1")],
        b=[(7, "50"), (14, "50")],
        c=[(15, "7")],
    )
    assert report("weekly_price_index", staging_listings=rows) == {
        ("city", make_january_date(6), 2, 0, 1, 100),
        ("city", make_january_date(13), 3, 2, 2, 200),
        ("city", make_january_date(27), 1, 0, 1, 200),
    }


def test_price_history(report):
    rows = make_price_observations(
        a=[
            (1, "RM 1,000"),
            (3, "1000"),
            (4, "1000"),
            (4, "900"),
            (5, "POA"),
            (6, "1000"),
        ]
    )
    assert report("price_history", staging_listings=rows) == {
        ("a", 1, 1000, make_january_date(1), make_january_date(4), 2),
        ("a", 2, 900, make_january_date(4), make_january_date(6), 1),
        ("a", 3, 1000, make_january_date(6), None, 1),
    }


def test_seller_price_gap(report):
    offers = [
        ("a", "Dealer", "400"),
        ("a", "Dealer", "900"),
        ("b", "Private", "100"),
        ("c", None, "5"),
    ]
    common_fields = {
        "file_path": "raw/listings/a.parquet",
        "model": "City",
        "year": "2018",
    }
    rows = [
        common_fields | dict(zip(("listing_id", "seller", "price"), offer))
        for offer in offers
    ]
    assert report("seller_price_gap", lake_listings=rows) == {
        ("city", "Dealer", 1, 2),
        ("city", "Private", 1, 0.5),
    }
