"""Tests for the data sources: lake files on disk, dataset tables and the Spark catalog."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from forecourt import schemas
from forecourt.plans.loading.csv_drops import parse_records
from forecourt.sources.catalog import CatalogSchema, list_schemas
from forecourt.sources.datasets import read_table
from forecourt.sources.lake import Lake
from forecourt.storage.folders import Folder
from tests.support import (
    create_df,
    run_until_crash,
    write_lake_files,
    values,
    write_parquet_file,
)

NOTES_SCHEMA = schemas.layout("number note", number=schemas.LONG)


def test_lake_files_are_found_by_prefix_and_suffix(spark, tmp_path):
    root = tmp_path / "a laké+1"
    expected_paths = [
        "raw/listings/a+b 100%.parquet",
        "raw/listings/city.PARQUET",
        "raw/listings/manual/myvi [1].parquet",
    ]
    for path in [
        *expected_paths,
        "raw/listings/myvi.parquet.tmp",
        "archive/listings/myvi.parquet",
    ]:
        write_parquet_file(
            root / path, schemas.layout("listing_id"), [{"listing_id": "1"}]
        )
    listings_df = Lake(spark, str(root)).read_listings()
    assert values(listings_df, "file_path", "listing_id", "image") == [
        (path, "1", None) for path in expected_paths
    ]
    assert (
        listings_df.drop("part", "uri").dtypes
        == create_df(spark, schemas.LAKE_LISTINGS, []).dtypes
    )


def test_files_with_different_column_types_are_read_together_as_strings(lake):
    write_lake_files(lake, text=["035800"])
    columns_by_file = {
        "whole": {"price": [35800, None], "image": ["https://x", None]},
        "fractional": {
            "price": [35800.0, 1.2e7, 1.5e-7, float("nan")],
            "year": [2018] * 4,
            "image": [None] * 4,
        },
    }
    for name, columns in columns_by_file.items():
        pq.write_table(pa.table(columns), Path(lake.drops.path, f"{name}.parquet"))
    listings_df = lake.read_listings()
    assert values(listings_df, "price") == [
        "0.00000015",
        "035800",
        "12000000.0",
        "35800",
        "35800.0",
        None,
        None,
    ]
    assert values(listings_df, "year") == ["2018"] * 4 + [None] * 3
    assert values(listings_df, "image") == [["https://x"]] * 2 + [None] * 5


def test_lake_file_stays_readable_during_overwrite(lake):
    for stop, expected in enumerate(["old", "old", "new"]):
        write_lake_files(lake, myvi=["old"])
        assert run_until_crash(lambda: write_lake_files(lake, myvi=["new"]), stop)
        assert values(lake.read_listings(), "file_path", "price") == [
            ("raw/listings/myvi.parquet", expected)
        ]


def test_path_filter_prunes_files(lake):
    write_parquet_file(
        Path(lake.drops.path, "myvi_20250314.parquet"),
        schemas.RAW_LISTING,
        [{"listing_id": "1"}],
    )
    Path(lake.drops.path, "myvi_20250313.parquet").write_text(
        "made up for the test: this is not Parquet"
    )
    assert values(
        lake.read_listings().filter(col("file_path").contains("20250314")), "listing_id"
    ) == ["1"]


def test_csv_files_round_trip(spark, lake):
    listing = {
        "listing_id": "1",
        "title": 'a, "b"\nc\\',
        "image": ["https://x/1", "https://x/2"],
    }
    file_name = lake.land_csv(
        create_df(spark, schemas.CSV_LISTING, [listing] * 3).repartition(3),
        datetime(2025, 1, 2),
    )
    records_df = parse_records(lake.read_csv_files()).filter("record IS NOT NULL")
    assert (
        values(records_df, "file_path", *listing)
        == [(f"raw/listings/{file_name}", *listing.values())] * 3
    )


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table staging_listings"):
        read_table(spark, str(tmp_path), "staging_listings")


def create_notes_df(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "id AS number", "IF(id = 0, NULL, 'é ') AS note"
    )


def test_catalog_bootstrap_populates_only_missing_or_empty_tables(spark, tmp_path):
    catalog = CatalogSchema(Folder(spark, str(tmp_path / "schema")), "showroom")
    assert catalog.list_tables() == []
    assert catalog.bootstrap(
        {"filled": create_notes_df(spark, 2), "empty": create_notes_df(spark, 0)}
    ) == ["filled", "empty"]
    assert catalog.bootstrap(
        {"filled": create_notes_df(spark, 9), "empty": create_notes_df(spark, 3)}
    ) == ["empty"]
    assert dict(values(catalog.describe(), "table_name", "row_count")) == {
        "empty": 3,
        "filled": 2,
    }
    assert "showroom" in list_schemas(spark)

    catalog.drop_table("filled")
    catalog.drop_table("filled")
    assert catalog.list_tables() == ["empty"]
    catalog.bootstrap({"filled": create_notes_df(spark, 9)})
    assert catalog.read("filled").count() == 9
