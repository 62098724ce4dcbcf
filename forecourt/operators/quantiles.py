"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, shiftright

_BUCKET_BITS = 10


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, **quantiles: float
) -> DataFrame:
    """Return the group ``size`` and each named quantile of the integer column ``value`` per key.

    Quantile p is interpolated at position ``p * (size - 1)`` of the sorted values. Keys and values
    must not be null. Spark's ``percentile`` collects a group's values in one task; this function
    first counts them in buckets of 1,024 consecutive integers, then sorts only the buckets that
    contain a quantile position.
    """
    histogram_df = df.groupBy(*keys, col(value).cast("long").alias("_value")).agg(
        count("*").alias("_copies")
    )
    histogram_df = histogram_df.withColumn(
        "_bucket", shiftright("_value", _BUCKET_BITS)
    )

    key_window = Window.partitionBy(*keys)
    buckets_df = histogram_df.groupBy(*keys, "_bucket").agg(
        F.sum("_copies").alias("_held")
    )
    buckets_df = buckets_df.withColumns(
        {
            "_start": F.sum("_held").over(key_window.orderBy("_bucket")) - col("_held"),
            "size": F.sum("_held").over(key_window),
        }
    )
    positions = {name: f"({float(p)}D * (size - 1))" for name, p in quantiles.items()}
    has_quantile = " OR ".join(
        f"(ceil({pos}) >= _start AND floor({pos}) < _start + _held)"
        for pos in positions.values()
    )

    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy("_value")
    ranked_df = histogram_df.join(
        buckets_df.filter(has_quantile), [*keys, "_bucket"]
    ).withColumn(
        "_rank", col("_start") + F.sum("_copies").over(bucket_window) - col("_copies")
    )
    return ranked_df.groupBy(*keys, "size").agg(
        *(_interpolate_quantile(pos).alias(name) for name, pos in positions.items())
    )


def _interpolate_quantile(position: str) -> Column:
    lower, upper = (
        f"max(IF(_rank <= {round_fn}({position}), double(_value), NULL))"
        for round_fn in ("floor", "ceil")
    )
    return expr(f"{lower} + ({position} - floor({position})) * ({upper} - {lower})")
