"""Tests that tables and published directories stay consistent when a write is interrupted at any point."""

from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from forecourt.concurrency import run_concurrently
from forecourt.schemas import RECENT_LISTINGS, layout
from forecourt.sources.views import live_views
from forecourt.storage.folders import Folder
from forecourt.storage.publishing import list_expired_versions
from forecourt.storage.scratch import materialize, scratch_folder
from forecourt.storage.tables import KeyedTable, PartitionedTable
from tests.support import create_df, run_until_crash, create_staging_df, values

KEY_VALUE_SCHEMA = layout("key value")


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "table"))


@pytest.fixture
def pairs(spark):
    return lambda **values_by_key: create_df(
        spark,
        KEY_VALUE_SCHEMA,
        [{"key": key, "value": value} for key, value in values_by_key.items()],
    )


def test_batch_rerun_overwrites_partition_and_archives_previous_version(
    spark, folder, pairs
):
    table = PartitionedTable(folder, KEY_VALUE_SCHEMA)
    assert table.read().count() == 0
    assert table.put(pairs(a="1", b="1"), "first") == 2
    table.put(pairs(c="1"), "second")
    table.put(pairs(a="2"), "first")

    assert values(table.read(labelled=True), "batch_id", "key", "value") == [
        ("first", "a", "2"),
        ("second", "c", "1"),
    ]
    assert values(spark.read.parquet(folder.path), "key") == ["a", "c"]
    assert len((folder / "_replaced").names()) == 1


def test_partition_overwrite_is_atomic(folder, pairs):
    for stop in count():
        table = PartitionedTable(folder / str(stop), KEY_VALUE_SCHEMA)
        table.put(pairs(a="old"), "batch")
        if not run_until_crash(lambda: table.put(pairs(a="new"), "batch"), stop):
            break
        assert values(table.read(), "value") in (["old"], ["new"])
        table.put(pairs(a="again"), "batch")
        assert values(table.read(), "value") == ["again"]
    assert stop == 3


def test_row_deletion_can_be_retried_after_crash_at_any_step(folder, pairs):
    for stop in count():
        table = PartitionedTable(folder / str(stop), KEY_VALUE_SCHEMA)
        table.put(pairs(a="1", b="2").coalesce(1).union(pairs(c="1")), "batch")
        crashed = run_until_crash(
            lambda: table.withdraw(["batch"], col("value") == "1"), stop
        )
        table.withdraw(["batch"], col("value") == "1")
        assert values(table.read(), "key") == ["b"]
        if not crashed:
            break


def test_failed_write_leaves_no_files(folder, pairs):
    table = PartitionedTable(folder, KEY_VALUE_SCHEMA)
    with pytest.raises(PySparkException):
        table.put(
            materialize(pairs(a="1")).selectExpr("key", "raise_error('no') AS value"),
            "batch",
        )
    assert not table.exists()
    assert not [path for path in Path(folder.path).rglob("*") if path.is_file()]


def test_partition_is_not_published_if_prerequisite_fails(folder, pairs):
    table = PartitionedTable(folder, KEY_VALUE_SCHEMA)
    with pytest.raises(ZeroDivisionError):
        table.put(pairs(a="1"), "batch", after=[lambda: 1 / 0])
    assert not table.exists()


def test_rejects_path_traversal_in_batch_id(folder, pairs):
    with pytest.raises(ValueError):
        PartitionedTable(folder, KEY_VALUE_SCHEMA).put(pairs(), "../elsewhere")


def test_table_reads_seed_rows_until_overwritten(folder, pairs):
    table = PartitionedTable(folder, KEY_VALUE_SCHEMA)
    table.start_from(pairs(a="1"), "old")
    table.put(pairs(b="1"), "007")
    assert values(table.read(labelled=True), "batch_id", "key") == [
        ("007", "b"),
        ("old", "a"),
    ]
    table.put(pairs(), "old")
    assert values(table.read(), "key") == ["b"]


def test_keyed_table_upserts_deletes_and_compacts(folder, pairs):
    table = KeyedTable(folder, KEY_VALUE_SCHEMA, ["key"], max_changes=2)
    table.upsert(pairs(a="1", b="1", c="1"))
    table.upsert(pairs(a="2"), deleted=pairs(b=None))
    assert values(table.read(), "key", "value") == [("a", "2"), ("c", "1")]
    for value in "345":
        table.upsert(pairs(b=value))
    assert values(table.read(), "key", "value") == [("a", "2"), ("b", "5"), ("c", "1")]
    assert "revision=0000000001-full" not in folder.names()


def test_keyed_table_read_fails_if_seed_rows_are_missing(folder, pairs):
    table = KeyedTable(folder, KEY_VALUE_SCHEMA, ["key"])
    table.start_from(pairs(a="1"))
    table.upsert(pairs(b="1"))
    assert values(table.read(), "key") == ["a", "b"]
    with pytest.raises(FileNotFoundError):
        KeyedTable(folder, KEY_VALUE_SCHEMA, ["key"]).read()


def test_archived_versions_expire_oldest_first(spark, folder, pairs):
    table = PartitionedTable(folder, KEY_VALUE_SCHEMA)
    for value in "1234":
        table.put(pairs(a=value), "batch")
    assert values(
        spark.read.parquet(
            *(version.path for version in list_expired_versions(folder.parent, keep=1))
        ),
        "value",
    ) == ["1", "2"]


def test_views_reflect_interrupted_overwrites_upserts_and_deletes(spark, warehouse):
    def create_recent_df(**models_by_id):
        return create_df(
            spark,
            RECENT_LISTINGS,
            [
                {"listing_id": key, "car_model": models_by_id[key]}
                for key in models_by_id
            ],
        )

    with live_views(warehouse, ["staging_listings", "recent_listings"]):
        for stop, expected in ((1, "old"), (2, "new")):
            warehouse.staging.put(create_staging_df(spark, ("old", 1, "1")), "batch")
            assert run_until_crash(
                lambda: warehouse.staging.put(
                    create_staging_df(spark, ("new", 1, "1")), "batch"
                ),
                stop,
            )
            assert values(
                spark.sql("SELECT * FROM staging_listings"), "listing_id"
            ) == [expected]
        warehouse.recent.replace(create_recent_df(a="1", b="1", c="1"))
        warehouse.recent.upsert(create_recent_df(a="2", d="2"))
        warehouse.recent.upsert(
            create_recent_df(a="3"), deleted=create_recent_df(b=None, d=None)
        )
        assert values(
            spark.sql("SELECT * FROM recent_listings"), "listing_id", "car_model"
        ) == [("a", "3"), ("c", "1")]
        warehouse.recent.replace(create_recent_df())
        assert spark.sql("SELECT * FROM recent_listings").count() == 0


def test_audit_marks_job_pending_then_failed_or_successful(warehouse):
    audit = warehouse.audit
    with pytest.raises(ZeroDivisionError), audit.tracking("job", "batch"):
        assert values(audit.read(), "status", "row_count") == [("Pending", None)]
        raise ZeroDivisionError
    assert values(audit.read(), "status") == ["Failed"]
    with audit.tracking("job", "batch") as row_counts:
        row_counts["batch"] = 7
    assert values(audit.read(), "status", "row_count") == [("Success", 7)]


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 3
    assert checkpoint_dir in Path(scratch_folder(spark, "test").path).parents


def test_run_concurrently_raises_after_other_actions_complete(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
