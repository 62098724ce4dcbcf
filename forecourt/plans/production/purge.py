"""Purge stale listings and their images from production."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub

from forecourt.operators.skew import join_lookup
from forecourt.storage.scratch import materialize
from forecourt.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


class PurgeCounts(NamedTuple):
    """Counts of the rows deleted by a purge."""

    prod_rows: int
    image_rows: int


def get_last_seen_dates(prod: DataFrame) -> DataFrame:
    """Return the latest processing date of each listing in production, or null if it has none."""
    listing_groups = prod.filter("listing_id IS NOT NULL").groupBy("listing_id")
    return listing_groups.agg(F.max("dim_processing_date").alias("last_seen"))


def exclude_purged_rows(
    df: DataFrame, date_col: str, warehouse: Warehouse
) -> DataFrame:
    """Drop rows of purged listings where ``date_col`` is null or before the listing's latest purge cutoff.

    Old observations cannot restore a purged listing, but a new one can, even at the same price.
    """
    if not warehouse.purged_listings.exists():
        return df
    cutoffs = (
        warehouse.purged_listings.read()
        .groupBy("listing_id")
        .agg(F.max("cutoff").alias("cutoff"))
    )
    with_cutoffs = join_lookup(df, cutoffs, ["listing_id"])
    return with_cutoffs.filter(f"cutoff IS NULL OR date({date_col}) >= cutoff").select(
        *df.columns
    )


def purge_stale_listings(warehouse: Warehouse, keep_days: int = 90) -> PurgeCounts:
    """Delete listings last seen more than ``keep_days`` before production's latest date, and all orphaned images.

    Stale listings are first recorded in ``purged_listings``, and images are deleted before their listings.
    This preserves referential integrity throughout and lets a rerun complete an interrupted purge.
    """
    prod = warehouse.prod.read()
    purge_log = warehouse.purged_listings
    listings = get_last_seen_dates(prod)
    if previous_batch := purge_log.partitions()[-1:]:
        # An interrupted purge may have left only a listing's undated rows, which would otherwise be retained.
        previously_purged = purge_log.read(previous_batch).withColumnRenamed(
            "last_seen", "listed_as_seen"
        )
        listings = listings.join(previously_purged, "listing_id", "left")
        listings = listings.selectExpr(
            "listing_id", "nvl(last_seen, listed_as_seen) AS last_seen"
        )
    cutoff = prod.select(date_sub(F.max("dim_processing_date"), keep_days)).scalar()
    listings = materialize(
        listings.withColumn("cutoff", cutoff).selectExpr(
            "*", "(last_seen < cutoff) IS TRUE is_stale"
        )
    )
    purge_log.put(listings.filter("is_stale"), purge_log.next_batch("purge"))

    images = warehouse.images.read()
    retained_images = join_lookup(
        images,
        listings.filter("NOT is_stale").select("listing_id"),
        ["listing_id"],
        "left_semi",
    )
    deleted_image_count = images.count() - warehouse.images.replace(retained_images)
    deleted_prod_count = _delete_stale(
        warehouse, listings.filter("is_stale").select("listing_id", "is_stale")
    )
    log.info(
        "purged %d production rows and %d photo rows",
        deleted_prod_count,
        deleted_image_count,
    )
    return PurgeCounts(deleted_prod_count, deleted_image_count)


def _delete_stale(warehouse: Warehouse, stale_listings: DataFrame) -> int:
    """Rewrite the affected production batches without ``stale_listings``, and return the number of rows deleted.

    Batches that become empty are retained because they record that their staging data has been loaded.
    """
    flagged = join_lookup(
        warehouse.prod.read(labelled=True), stale_listings, ["listing_id"]
    )
    deleted_by_batch = dict(
        flagged.filter("is_stale").groupBy("batch_id").count().collect()
    )
    retained_rows = flagged.filter(
        col("batch_id").isin(*deleted_by_batch) & col("is_stale").isNull()
    )
    warehouse.prod.rewrite(retained_rows, deleted_by_batch)
    return sum(deleted_by_batch.values())
