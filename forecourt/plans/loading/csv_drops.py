"""Parse the legacy scraper's CSV files, which contain only Myvi listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    element_at,
    explode_outer,
    expr,
    lit,
    size,
    transform,
    when,
)

from forecourt import schemas
from forecourt.functions import csv_text
from forecourt.functions.images import extract_quoted_links
from forecourt.functions.text import blank_to_null
from forecourt.operators.columns import with_pushdown_barrier
from forecourt.sources.lake import has_suffix, is_lake_file

CSV_MODEL = "myvi"

# Fields a record must have to be usable in the price reports.
REQUIRED_FIELDS = ("listing_id", "year", "state", "price", "url")

RAW_HISTORY = schemas.layout(
    "era file_path listing_id model title installment year variant mileage transmission color seller location state "
    "listing_image price url image",
    image=schemas.STRING_ARRAY,
)


def parse_records(csv_files: DataFrame) -> DataFrame:
    """Parse each ``.csv`` file into one row per record, matching `schemas.CSV_LISTING` fields by header name.

    Empty fields and missing columns are null. ``flaw`` holds the parse error for a malformed record and is null
    otherwise; ``record`` holds the raw text. A file with no records yields one row with a null ``record``.
    """
    field_names = schemas.CSV_LISTING.names
    positions_sql = ", ".join(
        f"int(array_position(header, '{name}')) - 1 AS {name}" for name in field_names
    )
    files = csv_files.filter(has_suffix(".csv")).withColumn(
        "header", csv_text.parse_header("content")
    )
    files = files.selectExpr(
        "file_id",
        "file_path",
        "content",
        "size(header) AS width",
        f"struct({positions_sql}) AS at",
    )

    records = files.withColumn(
        "record", explode_outer(csv_text.split_records("content"))
    ).drop("content")
    records = records.withColumn("raw", csv_text.split_raw_fields("record"))
    parse_error = (
        when(col("record").isNull(), None)
        .when(csv_text.has_unclosed_quote(element_at("raw", -1)), "cut_off_in_quotes")
        .when(size("raw") != col("width"), "wrong_field_count")
    )
    records = with_pushdown_barrier(
        records, flaw=parse_error, fields=transform("raw", csv_text.unquote)
    )
    field_exprs = (
        f"nullif(get(fields, at.{name}), '') AS {name}" for name in field_names
    )
    parsed_records = records.selectExpr(
        "file_id", "file_path", "record", "flaw", *field_exprs
    )
    return parsed_records.withColumn("image", extract_quoted_links("image"))


def count_records(csv_files: DataFrame) -> DataFrame:
    """Count each file's well-formed, malformed and complete (well-formed with all `REQUIRED_FIELDS`) records."""
    is_complete = " AND ".join(
        ["flaw IS NULL", *(f"{name} IS NOT NULL" for name in REQUIRED_FIELDS)]
    )
    by_file = parse_records(csv_files).groupBy("file_id", "file_path")
    return by_file.agg(
        expr("count(record) - count(flaw) AS records"),
        expr("count(flaw) AS malformed"),
        expr(f"count_if({is_complete}) AS complete"),
    )


def build_raw_history(csv_files: DataFrame, lake_rows: DataFrame) -> DataFrame:
    """Union well-formed CSV records and lake rows into a common schema, converting blanks to null."""
    csv_records = parse_records(csv_files).filter("record IS NOT NULL AND flaw IS NULL")
    csv_records = csv_records.withColumns({"era": lit("csv"), "model": lit(CSV_MODEL)})
    parquet_records = lake_rows.filter(is_lake_file()).withColumn("era", lit("parquet"))
    string_cols = (
        blank_to_null(name).alias(name) for name in RAW_HISTORY.names if name != "image"
    )
    return csv_records.unionByName(parquet_records, allowMissingColumns=True).select(
        *string_cols, "image"
    )
