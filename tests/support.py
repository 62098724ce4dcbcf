"""Test helpers for building DataFrames, comparing results and simulating job crashes."""

from __future__ import annotations

import io
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt import schemas, sql_specs
from forecourt.sources.datasets import TABLES
from forecourt.sources.lake import Lake, file_name
from forecourt.storage.folders import Folder

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Adding a price to these fields gives a raw row that passes staging validation.
VALID_LISTING_FIELDS = {
    "listing_id": "1",
    "model": "myvi",
    "state": "Torvana",
    "url": "u",
    "image": ["https://x"],
}


def get_sample_dataset_path(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the sample datasets sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def create_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping], **defaults
) -> DataFrame:
    """Create a DataFrame from ``rows``, filling missing columns from ``defaults`` or with null."""
    return spark.createDataFrame(
        _to_arrow_table(schema, [defaults | row for row in rows]), schema
    )


def create_lake_df(spark: SparkSession, **files: Sequence[str | None]) -> DataFrame:
    """Create lake rows for a single listing from a mapping of file name to prices, one row per price."""
    rows = [
        {"file_path": f"raw/listings/{name}.parquet", "price": price}
        for name in files
        for price in files[name]
    ]
    return create_df(spark, schemas.LAKE_LISTINGS, rows, **VALID_LISTING_FIELDS)


def write_lake_files(lake: Lake, **files: Sequence[str | None]) -> None:
    """Write the rows from `create_lake_df` to the lake, overwriting files with the same names."""
    lake.land_listings(create_lake_df(lake.spark, **files), file_name())


def create_staging_df(
    spark: SparkSession, *observations: tuple[str | None, int, str]
) -> DataFrame:
    """Create a staging DataFrame from (listing ID, day in January 2025, price) tuples."""
    rows = [
        {
            "listing_id": listing_id,
            "processing_date": datetime(2025, 1, day),
            "price": price,
        }
        for listing_id, day, price in observations
    ]
    return create_df(spark, schemas.STAGING, rows, car_model="myvi", state="Torvana")


def write_dataset(
    dataset_dir: Path, tables: Mapping[str, Sequence[Mapping]], files: int = 1
) -> str:
    """Append each table's rows to a dataset, distributed round-robin across ``files`` new files."""
    for name, rows in tables.items():
        table_dir = dataset_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        for part in range(files):
            write_parquet_file(
                table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
                TABLES[name],
                rows[part::files],
            )
    return str(dataset_dir)


def write_parquet_file(path: Path, schema: StructType, rows: Sequence[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)


def read_table_rows(dataset: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{dataset}/{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def values(df: DataFrame, *columns: str) -> list:
    """Collect the sorted values of one column, or sorted tuples for multiple columns."""
    rows = sorted(map(tuple, df.select(*columns).collect()), key=_sort_key)
    return rows if len(columns) > 1 else [value for (value,) in rows]


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def run_reference_query(dataset: str, spec_name: str) -> list[dict]:
    """Run one of the library's SQL specs in DuckDB and return its rows."""
    return run_duckdb_query(dataset, sql_specs.statement(spec_name))


def run_duckdb_query(dataset: str, statement: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(dataset).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        result = connection.sql(statement)
        columns = result.columns
        return [dict(zip(columns, row)) for row in result.fetchall()]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, including duplicates, with floats equal within ``tolerance``."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    columns = sorted(expected[0]) if expected else []
    assert (
        not (actual and expected) or sorted(actual[0]) == columns
    ), "the columns differ"
    actual_rows, expected_rows = (
        sorted(([*map(row.get, columns)] for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _values_match(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), f"{columns}\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, wanted {len(expected_rows)}"


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


class SimulatedCrash(BaseException):
    """Simulates process termination, so the job cannot record the failure."""


def run_until_crash(job: Callable[[], object], after_renames: int) -> bool:
    """Run ``job``, allowing ``after_renames`` commits before a simulated crash. Return whether it crashed."""
    original_move_to = Folder.move_to
    rename_counter = count()

    def move_or_crash(source: Folder, target: Folder) -> None:
        if next(rename_counter) >= after_renames:
            raise SimulatedCrash
        original_move_to(source, target)

    with patch.object(Folder, "move_to", move_or_crash):
        try:
            job()
        except SimulatedCrash:
            return True
    return False


def _to_arrow_table(schema: StructType, rows: Sequence[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def _sort_key(row: Sequence) -> list:
    """Build a sort key with exact values before floats, so rounding errors cannot change the order."""
    exact_values = [
        _to_comparable(value) for value in row if not isinstance(value, float | None)
    ]
    return [
        [value is None for value in row],
        exact_values,
        [value for value in row if isinstance(value, float)],
    ]


def _to_comparable(value: object) -> object:
    return repr(value) if isinstance(value, list) else value


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected and (
        type(actual) is type(expected) or Decimal in (type(actual), type(expected))
    )
