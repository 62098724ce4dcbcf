"""Per-key row selection. Rows are reduced map-side first, so hot keys shuffle little data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from forecourt.functions.text import ColumnOrName


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], **aggs: Column
) -> DataFrame:
    """Return the row with the highest ``order_by`` values per key, plus ``aggs`` over all of the key's rows.

    ``order_by`` columns are compared in order, with nulls lowest. The remaining columns break ties, so the
    result is deterministic regardless of row order or task retries. Null keys are grouped together.
    """
    non_key_cols = ", ".join(f"`{name}`" for name in df.columns if name not in keys)
    candidate = struct(
        struct(*order_by).alias("merit"), expr(f"struct({non_key_cols}) AS row")
    )
    agg_exprs = [agg.alias(name) for name, agg in aggs.items()]
    max_df = (
        df.withColumn("_candidate", candidate)
        .groupBy(*keys)
        .agg(F.max("_candidate").alias("_best"), *agg_exprs)
    )
    return max_df.select(*keys, "_best.row.*", *aggs)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order_by``, numbered from 1 in ``rank_col``.

    Spark also applies limits below ``spark.sql.optimizer.windowGroupLimitThreshold`` before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)
