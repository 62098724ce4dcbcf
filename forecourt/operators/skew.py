"""Joins and row numbering that handle skewed keys, such as a pinned advert or the busiest state."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from forecourt.storage.scratch import materialize, materialize_with_metric

_SALTS_PER_PARTITION = 8
_BYTES_PER_FIELD = 8


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    costly_rows: bool = False,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to ``lookup_df``, which has one row per key.

    The lookup is materialized eagerly to estimate its size. It is broadcast if it fits the session's
    broadcast threshold; otherwise the join is salted. Salting reads ``df`` twice, so set ``costly_rows``
    to materialize it first. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    field_sizes = (
        f"{_BYTES_PER_FIELD}L + nvl(octet_length(CAST(`{name}` AS string)), 0)"
        for name in lookup_df.columns
    )
    lookup_df, size_bytes = materialize_with_metric(
        lookup_df, expr(f"sum({' + '.join(field_sizes)})")
    )
    if size_bytes <= get_broadcast_threshold(df.sparkSession):
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(materialize(df) if costly_rows else df, lookup_df, keys, how)


def adaptive_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Like `join_lookup`, but in a single pass with no materialization, relying on AQE to handle skew.

    AQE splits a skewed partition only if both sides come directly from a shuffle. Adding the key hash as
    an extra join key ensures this, even for a lookup that has just been grouped by the same keys.
    """
    hashed_df, hashed_lookup_df = (
        side.withColumn("_key_hash", xxhash64(*keys)) for side in (df, lookup_df)
    )
    return hashed_df.join(hashed_lookup_df, ["_key_hash", *keys], how).drop("_key_hash")


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join that salts each hot key of ``df`` and replicates its lookup row for every salt value."""
    hot_keys_df = _find_hot_keys(df, keys)
    all_salts = expr("explode(sequence(0, nvl(_slices, 1) - 1))")
    replicated_df = (
        _with_salt_count(lookup_df, keys, hot_keys_df)
        .withColumn("_slice", all_salts)
        .drop("_slices")
    )
    # Put the hash first: Spark's sort prefix is the first eight bytes of the first key, which all URLs share.
    joined_df = _with_salt(df, keys, hot_keys_df).join(
        replicated_df.hint("merge"), ["_key_hash", *keys, "_slice"], how
    )
    return joined_df.drop("_key_hash", "_slice", "_slices")


def number_rows(
    df: DataFrame, keys: Sequence[str], row_number_col: str, count_col: str
) -> DataFrame:
    """Add a 1-based row number, in arbitrary order, and a row count per key. Null keys are grouped together.

    Hot keys are numbered per salt bucket, offset by the size of the preceding buckets. Only the rows of
    hot keys are materialized, so that counting and numbering see the same bucket assignment.
    """
    salted_df = _with_salt(df, keys, materialize(_find_hot_keys(df, keys))).drop(
        "_key_hash"
    )
    hot_rows_df = materialize(salted_df.filter("_slices IS NOT NULL")).withColumn(
        "_key", struct(*keys)
    )
    key_window = Window.partitionBy("_key")
    bucket_sizes_df = hot_rows_df.groupBy("_key", "_slice").count()
    offsets_df = bucket_sizes_df.select(
        "_key",
        "_slice",
        (F.sum("count").over(key_window.orderBy("_slice")) - col("count")).alias(
            "_offset"
        ),
        F.sum("count").over(key_window).alias("_total"),
    )
    # Safe to broadcast: there are at most twice as many offsets as the salt buckets `_find_hot_keys` targets.
    hot_rows_df = hot_rows_df.join(broadcast(offsets_df), ["_key", "_slice"]).drop(
        "_key"
    )
    bucket_window = Window.partitionBy(*keys, "_slice").orderBy("_slice")
    full_bucket_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return hot_rows_df.unionByName(
        salted_df.filter("_slices IS NULL"), allowMissingColumns=True
    ).select(
        *df.columns,
        (row_number().over(bucket_window) + expr("nvl(_offset, 0)")).alias(
            row_number_col
        ),
        coalesce("_total", count("*").over(full_bucket_window)).alias(count_col),
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative where broadcasting is switched off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash and salt count of each key with more than one salt bucket's share of the rows.

    Fewer than ``target_buckets`` keys can each exceed a share of ``1 / target_buckets``, regardless of data size.
    """
    target_buckets = _SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    counts_df = df.groupBy(xxhash64(*keys).alias("_key_hash")).count()
    salt_count = ceil(
        col("count") / counts_df.agg(F.sum("count")).scalar() * target_buckets
    ).cast("int")
    return counts_df.select("_key_hash", salt_count.alias("_slices")).filter(
        "_slices > 1"
    )


def _with_salt_count(
    df: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame
) -> DataFrame:
    hashed_df = df.withColumn("_key_hash", xxhash64(*keys))
    return hashed_df.join(broadcast(hot_keys_df), "_key_hash", "left")


def _with_salt(df: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame) -> DataFrame:
    # The partition id spreads duplicate rows across salts and, unlike a random number, is stable across task retries.
    row_hash = xxhash64(spark_partition_id(), *df.columns)
    salt = when(col("_slices").isNull(), 0).otherwise(
        pmod(row_hash, "_slices").cast("int")
    )
    return _with_salt_count(df, keys, hot_keys_df).withColumn("_slice", salt)
