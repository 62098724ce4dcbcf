"""Profile every column of a table in a single pass."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forecourt.functions.text import NULL_WORDS

# Missing floats are also spelled "NaN" after JSON serialization.
_NULL_SPELLINGS = ", ".join(f"'{word}'" for word in (*NULL_WORDS, "NaN"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's type and non-null count, plus empty count, null-like count and max length for strings."""
    profiles_sql = ", ".join(
        _column_profile_sql(name, data_type) for name, data_type in df.dtypes
    )
    return df.selectExpr(f"array({profiles_sql}) AS profiles").selectExpr(
        "inline(profiles)"
    )


def _column_profile_sql(name: str, data_type: str) -> str:
    empty_count = "bigint(NULL)"
    null_like_count = "bigint(NULL)"
    max_length = "int(NULL)"
    if data_type == "string":
        empty_count = f"count_if(`{name}` = '')"
        null_like_count = f"count_if(`{name}` IN ({_NULL_SPELLINGS}))"
        max_length = f"max(length(`{name}`))"
    return (
        f"struct('{name}' AS column_name, '{data_type}' AS data_type, count(*) AS row_count, "
        f"count(`{name}`) AS non_null, {empty_count} AS empty_text, {null_like_count} AS null_words, "
        f"{max_length} AS max_length)"
    )
