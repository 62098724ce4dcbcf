"""Validation of warehouse key constraints, column lengths and numeric formats."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length, lit

from forecourt import schemas
from forecourt.functions.numbers import parse_finite_double, parse_rounded_bigint
from forecourt.operators.columns import with_pushdown_barrier
from forecourt.operators.rules import too_long

# Staging string columns parsed as numbers by production and by the dashboard, respectively.
PROD_NUMERIC_COLUMNS = ("price", "installment", "year", "mileage")
DASHBOARD_NUMERIC_COLUMNS = ("price", "year")


def find_key_violations(
    rules: Mapping[str, tuple[DataFrame, Sequence[str]]],
) -> DataFrame:
    """Return the keys that are duplicated or contain a null for each rule. Keys must have one or two columns."""
    keys_df = reduce(
        DataFrame.union,
        (_select_key_values(name, *rule) for name, rule in rules.items()),
    )
    counts_df = keys_df.groupBy("rule_name", "key_1", "key_2", "has_null").agg(
        count("*").alias("row_count")
    )
    violation_type = expr("IF(has_null, 'null_key', 'duplicate')")
    return (
        counts_df.filter("has_null OR row_count > 1")
        .withColumn("problem", violation_type)
        .drop("has_null")
    )


def find_length_violations(
    staging_df: DataFrame, max_lengths: Mapping[str, int] = schemas.PROD_LENGTHS
) -> DataFrame:
    """Return each distinct staged value that exceeds its character limit, with its row count and first-seen time."""
    structs_sql = ", ".join(
        f"struct('{name}' AS column_name, {name} AS bad_value, {limit} AS max_length)"
        for name, limit in max_lengths.items()
    )
    invalid_df = staging_df.filter(
        " OR ".join(too_long(name, limit) for name, limit in max_lengths.items())
    )
    values_df = invalid_df.selectExpr(
        f"inline(array({structs_sql}))", "processing_date"
    )
    return (
        values_df.withColumn("value_length", length("bad_value"))
        .filter("value_length > max_length")
        .groupBy("column_name", "bad_value", "max_length", "value_length")
        .agg(
            count("*").alias("row_count"), F.min("processing_date").alias("first_seen")
        )
    )


def find_unparseable_values(staging_df: DataFrame) -> DataFrame:
    """Return each distinct string in a numeric column that production or the dashboard would parse as null."""
    values_df = staging_df.unpivot(
        [], list(PROD_NUMERIC_COLUMNS), "column_name", "bad_value"
    ).filter("bad_value IS NOT NULL")
    counts_df = values_df.groupBy("column_name", "bad_value").agg(
        count("*").alias("row_count")
    )
    flagged_df = with_pushdown_barrier(
        counts_df,
        prod_fails=parse_rounded_bigint("bad_value").isNull(),
        dashboard_fails=col("column_name").isin(*DASHBOARD_NUMERIC_COLUMNS)
        & parse_finite_double("bad_value").isNull(),
    )
    failures_df = flagged_df.filter("prod_fails OR dashboard_fails")
    return failures_df.select(
        "column_name", "bad_value", "prod_fails", "dashboard_fails", "row_count"
    )


def _select_key_values(
    rule_name: str, df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    if len(key_cols) not in (1, 2):
        raise ValueError(f"the key of {rule_name} must have one or two columns")
    return df.select(
        lit(rule_name).alias("rule_name"),
        col(key_cols[0]).cast("string").alias("key_1"),
        (col(key_cols[1]) if key_cols[1:] else lit(None)).cast("string").alias("key_2"),
        expr(" OR ".join(f"`{name}` IS NULL" for name in key_cols)).alias("has_null"),
    )
