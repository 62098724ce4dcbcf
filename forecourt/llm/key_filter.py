"""A single-hash Bloom filter on join keys that drops most non-matching rows before the shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bitmap_construct_agg,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

MAX_BITS = 1 << 29

_BITS_PER_KEY = 32
# Size of the bitmaps produced by Spark's ``bitmap_construct_agg``.
_BITS_PER_PAGE = 1 << 15


def might_be_in(key: Column, keys_df: DataFrame) -> Column:
    """Test whether ``key`` may be in ``keys_df``, with no false negatives and about 3% false positives.

    ``keys_df`` must have a single column of the same type as ``key``. The bitmap is broadcast and capped at
    `MAX_BITS` (64 MB). Past that cap the false positive rate rises, leaving more work for the downstream join.
    """
    n_bits = min(max(keys_df.count() * _BITS_PER_KEY, 1), MAX_BITS)
    bits_df = keys_df.select(pmod(xxhash64(*keys_df.columns), lit(n_bits)).alias("bit"))
    by_page = (
        bits_df.withColumn("page", expr(f"bit DIV {_BITS_PER_PAGE}"))
        .repartition("page")
        .groupBy("page")
    )
    pages = np.zeros((-(-n_bits // _BITS_PER_PAGE), _BITS_PER_PAGE // 8), np.uint8)
    for page, page_bitmap in by_page.agg(
        bitmap_construct_agg(col("bit") % _BITS_PER_PAGE)
    ).collect():
        pages[page] = np.frombuffer(page_bitmap, np.uint8)
    bitmap_bc = keys_df.sparkSession.sparkContext.broadcast(pages.ravel())

    def is_bit_set(indices: pa.Array) -> pa.Array:
        indices = indices.to_numpy()
        return pa.array(bitmap_bc.value[indices >> 3] >> (indices & 7) & 1 == 1)

    return arrow_udf(is_bit_set, "boolean")(pmod(xxhash64(key), lit(n_bits)))
