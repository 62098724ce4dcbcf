"""Profiling and reconciliation across warehouse layers."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from forecourt.functions.text import has_value
from forecourt.operators.profile import profile_columns


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run `profile_columns` on each table and union the results, tagged by table name."""
    profiles = (
        profile_columns(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, profiles)


def reconcile_layers(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Group listings by the set of layers they appear in, and return listing counts and per-layer row counts."""
    tagged_dfs = (
        df.select("listing_id", lit(index).alias("layer"))
        for index, df in enumerate(layers.values())
    )
    row_counts = [
        expr(f"count_if(layer = {index}) AS {name}_rows")
        for index, name in enumerate(layers)
    ]
    listings_df = (
        reduce(DataFrame.union, tagged_dfs)
        .filter(has_value("listing_id"))
        .groupBy("listing_id")
        .agg(*row_counts)
    )
    return listings_df.groupBy(
        *(expr(f"{name}_rows > 0 AS in_{name}") for name in layers)
    ).agg(
        count("*").alias("listings"),
        *(F.sum(f"{name}_rows").alias(f"{name}_rows") for name in layers),
    )
