"""Tests for incrementally merging status records into the audit table and detecting field completeness drift."""

from datetime import date, datetime

from forecourt import schemas
from forecourt.plans.quality.batches import merge_into_audit
from forecourt.plans.quality.drift import detect_field_drift
from tests.support import create_df, create_lake_df, values


def test_late_and_replayed_records_do_not_overwrite_latest_status(spark, warehouse):
    def create_audit_df(*records):
        rows = [
            {"status": status, "processed_time": datetime(2025, 1, day)}
            for status, day in records
        ]
        return create_df(spark, schemas.AUDIT, rows, batch_id="b", job_name="extract")

    merge_into_audit(create_audit_df(("success", 2)), warehouse, "first")
    for _ in range(2):
        merge_into_audit(
            create_audit_df(("Pending", 1), ("Running", 3), (None, 3)),
            warehouse,
            "second",
        )
        assert values(warehouse.audit.read(), "status") == ["Success"]
        assert values(warehouse.quarantine.read(), "reason") == ["invalid_status"] * 2


def test_field_completeness_drop_is_detected_on_first_day(spark):
    lake_df = create_lake_df(
        spark,
        myvi_20250301=["1", "1"],
        myvi_20250302=["1", None],
        city_20250303=["1", "", None, None],
    )
    assert values(
        detect_field_drift(lake_df).filter("has_dropped"), "file_date", "field"
    ) == [(date(2025, 3, 3), "price")]
