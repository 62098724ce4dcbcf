"""Helpers for conforming to a schema, blocking predicate pushdown and creating literal DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, from_json, inline, lit, struct
from pyspark.sql.types import StructField, StructType

from forecourt import schemas


def conform_to_schema(df: DataFrame, schema: Iterable[StructField]) -> DataFrame:
    """Select the columns of ``schema`` by name, in schema order, and cast them to its types."""
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def cast_decimals_to_bigint(df: DataFrame) -> DataFrame:
    """Cast the warehouse's integer-valued decimal columns to bigint, which is lossless and faster to process."""
    decimal_cols = [
        field.name for field in df.schema if field.dataType == schemas.DECIMAL
    ]
    return df.withColumns({name: expr(f"bigint(`{name}`)") for name in decimal_cols})


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive ``columns`` so that downstream filters reuse their values instead of recomputing them.

    Spark pushes a filter below ``withColumn`` by inlining the column's expression once per reference.
    It cannot do this with generator output, so the columns are added through a generator.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(values)))


def create_literal_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small single-partition DataFrame. Unlike ``createDataFrame``, this starts no Python workers."""
    records_json = json.dumps(
        [dict(zip(schema.names, row, strict=True)) for row in rows], default=str
    )
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(records_json), f"array<{schema.simpleString()}>"))
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any union or join."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
