"""Map staging string columns to production column names and types."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, to_date, when

from forecourt.functions.loans import estimated_installment
from forecourt.functions.numbers import parse_rounded_bigint
from forecourt.functions.text import normalize_model
from forecourt.operators.selection import max_row_per_key

# Deduplication key for production loads: one row per listing, model and raw price string.
PROD_KEY = ["listing_id", "dim_car_model", "price_text"]


def with_prod_names(staging_df: DataFrame) -> DataFrame:
    """Select and rename the staging columns that feed production. Numeric columns remain strings."""
    return staging_df.withColumn(
        "dim_car_model", normalize_model("car_model")
    ).selectExpr(
        "listing_id",
        "dim_car_model",
        "price AS price_text",
        "processing_date",
        "installment",
        "year",
        "mileage",
        "color AS dim_color",
        "location AS dim_location",
        "state AS dim_state",
        "url",
        "image",
    )


def get_earliest_records(renamed_df: DataFrame) -> DataFrame:
    """Return the earliest `with_prod_names` record for each `PROD_KEY`. Null IDs are treated as equal."""
    negated_timestamp = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00' - processing_date")
    return max_row_per_key(renamed_df, PROD_KEY, [negated_timestamp])


def with_prod_values(renamed_df: DataFrame) -> DataFrame:
    """Add the production numeric and date columns to `with_prod_names` output; unparseable values become null.

    The installment is estimated, and the row flagged ``estimated``, only when the source installment is null.
    """
    is_estimated = col("installment").isNull()
    installment = when(is_estimated, estimated_installment(col("fct_price"))).otherwise(
        parse_rounded_bigint("installment")
    )
    return renamed_df.withColumn(
        "fct_price", parse_rounded_bigint("price_text")
    ).withColumns(
        {
            "fct_installment": installment,
            "estimated": is_estimated,
            "fct_year": parse_rounded_bigint("year").try_cast("int"),
            "fct_mileage": parse_rounded_bigint("mileage"),
            "dim_processing_date": to_date("processing_date"),
        }
    )


def list_processing_days(staging_df: DataFrame) -> list[date]:
    """Return the distinct processing dates in staging, in ascending order."""
    return sorted(
        row[0]
        for row in staging_df.select(to_date("processing_date"))
        .dropna()
        .distinct()
        .collect()
    )
