"""Statistics over each row's neighbours in one dimension, without a self-join.

Counts and sums within a radius are differences of running totals. To also count the neighbours
with a lower value, values are compared digit by digit: the first digit that differs decides which
is higher. Each row is therefore exploded into one entry per digit and grouped with the entries that
share the preceding prefix, and a running total is kept for each of the ten digits.

For example, the neighbours greater than or equal to ``358`` start with 4 to 9, with 36 to 39, or with
358 or 359. The row's three entries have ``_path`` 3, 35 and 358, and each contributes one count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from forecourt.operators.skew import join_lookup

_RADII_PER_BIN = 10


def neighbourhood_stats(
    df: DataFrame, keys: Sequence[str], position_col: str, value_col: str, radius: int
) -> DataFrame:
    """Add ``near_count``, ``near_sum`` and ``near_lower`` over the rows with the same key within ``radius``.

    Each row counts as its own neighbour. Rows must be distinct and have no nulls in the given columns;
    ``position_col`` and ``value_col`` must be bigint, and values must be positive. ``df`` is read more than once.
    """
    prefixes_df = df.withColumn("_code", _sortable_digits(value_col)).selectExpr(
        "*", "explode(sequence(1, length(_code))) AS _depth"
    )
    prefixes_df = prefixes_df.selectExpr(
        *df.columns,
        "left(_code, _depth) AS _path",
        "_depth = length(_code) AS _is_last",
    )
    point_keys = [*keys, "_path", position_col]
    points_df = prefixes_df.groupBy(*point_keys).agg(
        count("*").alias("_rows"),
        F.expr(
            f"sum(IF(length(_path) = 1, CAST({value_col} AS decimal(20, 0)), NULL)) AS _sum"
        ),
    )
    totals_df = join_lookup(
        prefixes_df,
        _aggregate_within_radius(points_df, keys, position_col, radius),
        point_keys,
        "inner",
    )
    return totals_df.groupBy(*df.columns).agg(
        F.expr("max(_near_count) AS near_count"),
        F.expr("max(_near_sum) AS near_sum"),
        F.expr(
            "max(_near_count) - sum(IF(_is_last, _same_or_higher, _higher)) AS near_lower"
        ),
    )


def _sortable_digits(value_col: str) -> Column:
    """Encode a number as an order-preserving digit string that is short for typical prices: 35800 becomes ``358``.

    Numbers below 90000 are zero-padded to five digits; larger ones are prefixed with a nine and their length.
    """
    digits = f"string({value_col})"
    code = f"IF({value_col} < 90000, lpad({digits}, 5, '0'), concat(string(900 + length({digits})), {digits}))"
    return F.expr(f"trim(TRAILING '0' FROM {code})")


def _aggregate_within_radius(
    points_df: DataFrame, keys: Sequence[str], position_col: str, radius: int
) -> DataFrame:
    """For each point, aggregate the rows within ``radius`` whose ``_path`` differs in at most the last digit.

    Positions are binned, and points near a boundary are replicated into the adjacent bin. A window
    partition thus holds at most ten points per position of one bin, regardless of the underlying row count.
    """
    bin_width = _RADII_PER_BIN * max(radius, 1)
    partition_cols = [*keys, "_stem", "_stretch"]

    def bin_sql(offset: int) -> str:
        return f"({position_col} + {offset}) div {bin_width}"

    def range_sum_sql(expr: str) -> str:
        window_spec = f"PARTITION BY _group_hash, {', '.join(partition_cols)} ORDER BY {position_col}"
        running_sum = (
            f"sum({expr}) OVER ({window_spec} RANGE BETWEEN UNBOUNDED PRECEDING AND"
        )
        return f"{running_sum} {radius} FOLLOWING) - nvl({running_sum} {radius + 1} PRECEDING), 0)"

    binned_df = points_df.selectExpr(
        "*",
        "left(_path, length(_path) - 1) AS _stem",
        "int(right(_path, 1)) AS _digit",
        f"explode(array_distinct(array({bin_sql(-radius)}, {bin_sql(radius)}))) AS _stretch",
    ).withColumn("_group_hash", xxhash64(*partition_cols))
    digit_counts = ", ".join(
        range_sum_sql(f"IF(_digit >= {digit}, _rows, 0)") for digit in range(10)
    )
    totals_df = binned_df.selectExpr(
        "*",
        f"array({digit_counts}, 0) AS _from_digit",
        f"{range_sum_sql('_sum')} AS _near_sum",
    )
    return totals_df.filter(f"_stretch = {bin_sql(0)}").selectExpr(
        *keys,
        "_path",
        position_col,
        "_near_sum",
        "_from_digit[0] AS _near_count",
        "_from_digit[_digit] AS _same_or_higher",
        "_from_digit[_digit + 1] AS _higher",
    )
